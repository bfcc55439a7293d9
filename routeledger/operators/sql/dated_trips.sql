-- Every raw trip with its day, duty and start read, and with a reason only if it was lost.
SELECT
    route,
    CASE WHEN regexp_full_match(service_date, '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}')
          AND service_date NOT LIKE '%.0000'
         THEN try_strptime(service_date, '%d.%m.%Y')::DATE END AS service_date,
    CASE WHEN NOT regexp_matches(reason, '[рР]/[сС]') THEN reason END AS reason,
    direction,
    planned_start,
    duty,
    trips.service_date AS raw_date,
    trips.reason AS raw_reason,
    actual_start,
    exported_at,
    CASE WHEN regexp_full_match(duty, ' *[0-9]{1,9} *') THEN duty::INT END AS duty_number,
    CASE WHEN regexp_full_match(planned_start, '([01]?[0-9]|2[0-3]):[0-5][0-9]')
         THEN split_part(planned_start, ':', 1)::INT * 60 + split_part(planned_start, ':', 2)::INT
    END AS start_minute,
    lower(trim(string_split(trips.reason, ',')[1], ' ')) AS cause
FROM trips
