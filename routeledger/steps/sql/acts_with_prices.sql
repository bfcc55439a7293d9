-- uses: extract_priced_incidents
SELECT id, date_event, potential_damage, flight_price FROM extract_priced_incidents WHERE kind = 'act'
