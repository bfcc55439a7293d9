-- uses: read_allocations
SELECT column_label, count(*) AS row_count, fleet_column FROM read_allocations GROUP BY ALL
