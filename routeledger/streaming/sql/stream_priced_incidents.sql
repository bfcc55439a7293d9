-- uses: valued_entries
SELECT id, date_event, route, flight_price::TEXT::DOUBLE AS flight_price, damage::TEXT::DOUBLE AS damage
FROM valued_entries
WHERE kind = 'forecast'
