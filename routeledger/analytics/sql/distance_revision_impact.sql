-- uses: priced_trips, distance_versions
WITH changed AS (
    SELECT t.*, v.effective_date AS previous_date,
           t.distance_km::DECIMAL(20, 3)
               - if(direction IN ('от НП', 'Прямое', 'НП'), v.km_forward, v.km_reverse) AS extra_km
    FROM priced_trips t
    ASOF JOIN distance_versions v ON t.route = v.route AND t.effective_date > v.effective_date
    WHERE reason IS NULL AND cost IS NOT NULL
)
SELECT route, effective_date, previous_date, count(*) AS run_trips,
       sum(extra_km)::TEXT::DOUBLE AS km_change,
       sum(extra_km * tariff * capacity)::TEXT::DOUBLE AS revenue_change
FROM changed
WHERE extra_km IS NOT NULL
GROUP BY ALL
