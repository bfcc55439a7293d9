-- uses: valued_entries
SELECT kind, id, date_event, potential_damage::TEXT::DOUBLE AS potential_damage,
       flight_price::TEXT::DOUBLE AS flight_price, imputed, damage::TEXT::DOUBLE AS damage
FROM valued_entries
