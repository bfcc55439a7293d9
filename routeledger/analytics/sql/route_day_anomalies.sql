-- uses: route_day_counts
WITH days AS (
    SELECT * EXCLUDE (fact_trips), lost_trips / plan_trips AS loss_rate
    FROM route_day_counts WHERE plan_trips > 0
), usual AS (
    SELECT route, (quantile_disc(loss_rate, 0.5) - quantile_disc(-loss_rate, 0.5)) / 2 AS usual_rate
    FROM days GROUP BY route HAVING count(*) >= 14
), spreads AS (
    SELECT route, (quantile_disc(gap, 0.5) - quantile_disc(-gap, 0.5)) / 2 AS spread
    FROM (SELECT route, abs(loss_rate - usual_rate) AS gap FROM days JOIN usual USING (route))
    GROUP BY route
)
SELECT days.*, usual_rate, (loss_rate - usual_rate) / (1.4826 * greatest(spread, 0.01)) AS score
FROM days JOIN usual USING (route) JOIN spreads USING (route)
WHERE lost_trips >= 3 AND score > 3.5
