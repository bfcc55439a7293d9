-- uses: valued_entries
SELECT kind, id, report_month, date_event, route, column_num, event, reason_event,
       responsible_department, potential_damage::TEXT::DOUBLE AS potential_damage,
       flight_price::TEXT::DOUBLE AS flight_price
FROM valued_entries
