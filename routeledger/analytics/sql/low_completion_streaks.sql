-- uses: route_day_counts
WITH days AS (
    SELECT *, 10 * fact_trips < 9 * plan_trips AS low,
           count(*) FILTER (NOT low) OVER calendar AS good_days_before,
           lead(service_date) OVER calendar IS NULL AS is_last
    FROM route_day_counts
    WHERE plan_trips > 0
    WINDOW calendar AS (PARTITION BY route ORDER BY service_date)
)
SELECT route, min(service_date) AS first_date, max(service_date) AS last_date,
       count(*)::INT AS low_days, sum(plan_trips)::BIGINT AS plan_trips,
       sum(fact_trips)::BIGINT AS fact_trips, bool_or(is_last) AS ongoing
FROM days
WHERE low
GROUP BY route, good_days_before
HAVING low_days >= 3
