-- uses: dated_trips
SELECT service_date, count(*) AS row_count, strftime(service_date, '%d.%m') AS day_label,
       ['Январь', 'Февраль', 'Март', 'Апрель', 'Май', 'Июнь', 'Июль', 'Август', 'Сентябрь',
        'Октябрь', 'Ноябрь', 'Декабрь'][month(service_date)] AS month_name
FROM dated_trips
GROUP BY ALL
