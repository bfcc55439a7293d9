-- uses: dated_trips
SELECT * FROM (
    SELECT route, raw_date AS service_date, raw_reason AS reason, direction, planned_start, duty,
           t.service_date IS NULL AS bad_date,
           NOT EXISTS (SELECT 1 FROM route_distances d WHERE d.route = t.route) AS bad_route,
           coalesce(direction NOT IN ('от НП', 'Прямое', 'НП', 'от КП', 'Обратное', 'КП'), true)
               AS bad_direction,
           duty_number IS NULL AS bad_duty,
           planned_start IS NOT NULL AND start_minute IS NULL AS bad_start,
           coalesce(regexp_full_match(raw_reason, ' *'), false) AS blank_reason
    FROM dated_trips t
)
WHERE bad_date OR bad_route OR bad_direction OR bad_duty OR bad_start OR blank_reason
