-- uses: completion_counts
SELECT route, fleet_column, site, service_date, planned AS plan_trips, ran AS fact_trips,
       round_even(ran / nullif(planned, 0) * 100 * 100, 0) / 100 AS completion_pct
FROM completion_counts
