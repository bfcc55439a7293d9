-- uses: logged_entries, entry_prices
SELECT kind, id,
       CASE WHEN count(e.id) = 0 THEN 'orphan_price'
            WHEN count(p.id) = 0 THEN 'unpriced'
            WHEN count(DISTINCT flight_price) > 1 THEN 'conflicting'
            WHEN count(p.id) > 1 THEN 'repeated'
            WHEN count(flight_price) = 0 THEN 'null_price' END AS finding,
       count(p.id) AS price_rows,
       min(flight_price)::TEXT::DOUBLE AS lowest_price, max(flight_price)::TEXT::DOUBLE AS highest_price
FROM logged_entries e FULL JOIN entry_prices p USING (kind, id)
GROUP BY 1, 2
HAVING finding IS NOT NULL
