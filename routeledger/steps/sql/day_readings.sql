-- uses: dated_trips
SELECT raw_date AS service_date, count(*) AS row_count, t.service_date AS service_day
FROM dated_trips t
GROUP BY raw_date, t.service_date
