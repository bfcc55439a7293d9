-- uses: service_trips
WITH arrivals AS (
    SELECT service_date, (exported_at::DATE - service_date)::INT AS lag_days, count(*) AS arrived,
           count(planned_start) AS planned, count(*) - count(reason) AS ran
    FROM service_trips
    GROUP BY ALL
)
SELECT a.service_date, a.lag_days, a.arrived AS arrived_rows,
       (sum(b.planned) FILTER (b.lag_days <= a.lag_days))::BIGINT AS plan_trips,
       (sum(b.ran) FILTER (b.lag_days <= a.lag_days))::BIGINT AS fact_trips,
       sum(b.arrived) FILTER (b.lag_days <= a.lag_days) / sum(b.arrived) AS known_share
FROM arrivals a JOIN arrivals b USING (service_date)
GROUP BY ALL
