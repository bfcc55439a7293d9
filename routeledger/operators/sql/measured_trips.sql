-- Every raw trip with its distance version, its capacity and its number of usable tariff rows.
-- uses: dated_trips, distance_versions, current_capacity
SELECT t.*, v.effective_date, v.src_order AS version_src_order, v.km_forward, v.km_reverse,
       CASE WHEN direction IN ('от НП', 'Прямое', 'НП') THEN km_forward
            WHEN direction IS NOT NULL THEN km_reverse END AS distance_km,
       c.capacity,
       (SELECT count(p20250401_20250630) FROM route_tariffs r WHERE upper(r.route) = t.route)
           AS tariff_rows
FROM dated_trips t
ASOF LEFT JOIN distance_versions v ON t.route = v.route AND t.service_date >= v.effective_date
LEFT JOIN current_capacity c ON t.route = c.route
