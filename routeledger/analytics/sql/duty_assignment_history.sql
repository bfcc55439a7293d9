-- uses: read_allocations
WITH days AS (
    SELECT route, duty_number, alloc_date, first(fleet_column ORDER BY src_order) AS fleet_column
    FROM (SELECT *, unnest(duty_numbers) AS duty_number FROM read_allocations)
    WHERE route IS NOT NULL AND alloc_date IS NOT NULL
    GROUP BY route, duty_number, alloc_date
), marked AS (
    SELECT *, lag(fleet_column) OVER duty AS column_before,
           row_number() OVER duty
               - row_number() OVER (PARTITION BY route, duty_number, fleet_column ORDER BY alloc_date)
               AS days_elsewhere
    FROM days
    WINDOW duty AS (PARTITION BY route, duty_number ORDER BY alloc_date)
)
SELECT route, duty_number, min(alloc_date) AS first_date, max(alloc_date) AS last_date,
       count(*)::INT AS listed_days, fleet_column,
       first(column_before ORDER BY alloc_date) AS previous_column
FROM marked
GROUP BY route, duty_number, fleet_column, days_elsewhere
