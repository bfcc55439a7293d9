-- uses: priced_trips
WITH months AS (
    SELECT route, report_month, date_trunc('month', service_date) AS first_day,
           count(planned_start) AS p, count(*) - count(reason) AS f,
           sum(cost) FILTER (reason IS NULL) AS r
    FROM priced_trips
    WHERE cost IS NOT NULL
    GROUP BY ALL
    HAVING p > 0 AND f > 0
)
SELECT now.route, now.report_month, was.r::TEXT::DOUBLE AS prior_revenue, now.r::TEXT::DOUBLE AS revenue,
       (now.p - was.p) / was.p * prior_revenue + 0 AS schedule_effect,
       (now.f * was.p - now.p * was.f) / (was.p * was.f) * prior_revenue + 0 AS completion_effect,
       ((now.r * was.f - was.r * now.f) * 10)::TEXT::DOUBLE / (was.f * 10) AS value_effect
FROM months now
JOIN months was ON was.route = now.route AND was.first_day + INTERVAL 1 MONTH = now.first_day
