SELECT strftime(date_event, '%m_%Y') AS month_key, count(*) AS row_count,
       date_trunc('month', date_event)::DATE AS first_day, last_day(date_event) AS last_day
FROM forecast_incidents
GROUP BY ALL
