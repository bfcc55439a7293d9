-- uses: priced_trips
SELECT site, isodow(service_date)::INT AS iso_weekday, start_minute // 60 AS start_hour,
       count(*) AS plan_trips, count(reason) AS lost_trips, lost_trips / plan_trips AS loss_rate,
       coalesce(sum(cost) FILTER (reason IS NOT NULL), 0)::TEXT::DOUBLE AS lost_cost
FROM priced_trips
WHERE site IS NOT NULL AND start_minute IS NOT NULL
GROUP BY CUBE (site, iso_weekday, start_hour)
HAVING plan_trips > 0
