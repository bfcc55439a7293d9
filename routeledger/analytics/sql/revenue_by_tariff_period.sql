-- uses: allocated_trips
WITH cells AS (
    SELECT * FROM (
        SELECT t.report_month, t.planned_start, t.reason,
               t.distance_km::DECIMAL(20, 3) * t.capacity AS place_km, r.* EXCLUDE (route)
        FROM allocated_trips t LEFT JOIN route_tariffs r ON t.route = upper(r.route)
        WHERE place_km IS NOT NULL
    ) UNPIVOT INCLUDE NULLS (tariff FOR tariff_period IN (COLUMNS('^p[0-9]{8}_[0-9]{8}$')))
)
SELECT report_month, tariff_period,
       replace(report_month, '-', '') || '01' BETWEEN tariff_period[2:9] AND tariff_period[11:18]
           AS in_force,
       count(tariff) AS priced_rows, count(*) - count(tariff) AS unpriced_rows,
       coalesce(sum(place_km * tariff) FILTER (planned_start IS NOT NULL), 0)::TEXT::DOUBLE AS plan_cost,
       coalesce(sum(place_km * tariff) FILTER (reason IS NULL), 0)::TEXT::DOUBLE AS fact_cost
FROM cells
GROUP BY ALL
