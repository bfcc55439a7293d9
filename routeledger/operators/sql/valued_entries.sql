-- The standing entries, once for each price row, with their damage.
-- uses: logged_entries, entry_prices
SELECT *, coalesce(responsible_department IS NULL AND potential_damage = 0, false) AS imputed,
       CASE WHEN imputed AND exempt THEN flight_price::DECIMAL(30, 4)
            WHEN imputed THEN flight_price::DECIMAL(20, 2) * 1.01 + 1000
            ELSE potential_damage END AS damage
FROM logged_entries JOIN entry_prices USING (kind, id)
WHERE date_event IS NOT NULL AND NOT cancelled AND NOT off_route
