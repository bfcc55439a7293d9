-- uses: priced_trips
WITH causes AS (
    SELECT report_month, cause, count(*) AS lost_trips, coalesce(sum(cost), 0) AS cost
    FROM priced_trips
    WHERE reason IS NOT NULL AND planned_start IS NOT NULL
    GROUP BY ALL
)
SELECT report_month, cause, lost_trips, cost::TEXT::DOUBLE AS lost_cost,
       (row_number() OVER dearest_first)::INT AS cause_rank,
       lost_cost / nullif(sum(cost) OVER whole_month, 0)::TEXT::DOUBLE AS cost_share,
       (sum(cost) OVER dearest_first)::TEXT::DOUBLE
           / nullif(sum(cost) OVER whole_month, 0)::TEXT::DOUBLE AS cumulative_share
FROM causes
WINDOW whole_month AS (PARTITION BY report_month),
       dearest_first AS (PARTITION BY report_month ORDER BY cost DESC, cause)
