-- uses: priced_trips, valued_entries
WITH both_sides AS (
    SELECT report_month, fleet_column, planned_start IS NOT NULL AS planned, reason IS NULL AS ran,
           distance_km, cost
    FROM priced_trips
    UNION ALL BY NAME
    SELECT report_month, column_num AS fleet_column, kind, damage FROM valued_entries
), scores AS (
    SELECT report_month, fleet_column,
           count(*) FILTER (planned) AS plan_trips, count(*) FILTER (ran) AS fact_trips,
           coalesce(sum(distance_km) FILTER (ran), 0)::TEXT::DOUBLE AS fact_km,
           coalesce(sum(cost) FILTER (planned AND NOT ran), 0)::TEXT::DOUBLE AS lost_cost,
           coalesce(sum(damage) FILTER (kind = 'forecast'), 0)::TEXT::DOUBLE AS forecast_damage,
           coalesce(sum(damage) FILTER (kind = 'act'), 0)::TEXT::DOUBLE AS confirmed_damage,
           confirmed_damage / nullif(fact_km, 0) AS damage_per_km
    FROM both_sides
    WHERE fleet_column IS NOT NULL
    GROUP BY report_month, fleet_column
)
SELECT *, CASE WHEN damage_per_km IS NOT NULL THEN (
    SELECT 1 + count(*) FROM scores worse
    WHERE worse.report_month = s.report_month AND worse.damage_per_km > s.damage_per_km
)::INT END AS damage_rank
FROM scores s
