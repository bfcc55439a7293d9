-- uses: completion_counts
WITH short AS (
    SELECT report_month, fleet_column, route, sum(planned)::BIGINT AS plan_trips,
           sum(ran)::BIGINT AS fact_trips, sum(planned - ran)::BIGINT AS shortfall
    FROM completion_counts
    GROUP BY ALL
    HAVING shortfall > 0
)
SELECT report_month, fleet_column,
       (row_number() OVER (rivals ORDER BY shortfall DESC, plan_trips, route))::INT AS route_rank,
       route, plan_trips, fact_trips, shortfall,
       shortfall / sum(shortfall) OVER rivals AS shortfall_share
FROM short
WINDOW rivals AS (PARTITION BY report_month, fleet_column)
QUALIFY route_rank <= 5
