-- uses: priced_trips
SELECT report_month, route, count(*) AS plan_trips, count(*) - count(reason) AS fact_trips,
       sum(distance_km)::TEXT::DOUBLE AS plan_km,
       sum(if(reason IS NULL, distance_km, 0))::TEXT::DOUBLE AS fact_km
FROM priced_trips
WHERE distance_km IS NOT NULL
GROUP BY ALL
