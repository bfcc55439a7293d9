-- uses: dated_trips
WITH marked AS (
    SELECT *, route IS NOT NULL AND service_date IS NOT NULL AND direction IS NOT NULL
              AND planned_start IS NOT NULL AND duty IS NOT NULL AS identified
    FROM dated_trips
)
SELECT route, service_date, direction, planned_start, duty, raw_reason AS reason,
       if(identified, count(*) OVER trip, 1) AS versions,
       identified AND count(DISTINCT [raw_reason]) OVER trip > 1 AS amended
FROM marked
WINDOW trip AS (PARTITION BY route, service_date, direction, planned_start, duty)
QUALIFY row_number() OVER (trip ORDER BY exported_at DESC, raw_reason NULLS FIRST) = 1
     OR NOT identified
