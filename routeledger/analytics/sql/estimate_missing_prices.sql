WITH incidents AS (
    SELECT id, route, column_num, max(flight_price)::DECIMAL(20, 3) AS price
    FROM forecast_incidents LEFT JOIN forecast_prices ON id = cds_id
    GROUP BY ALL
), peers AS (
    SELECT *,
           {'price': median(price) OVER by_route, 'basis': 'route', 'n': count(price) OVER by_route} AS r,
           {'price': median(price) OVER by_column, 'basis': 'column', 'n': count(price) OVER by_column} AS c,
           {'price': median(price) OVER (), 'basis': 'all', 'n': count(price) OVER ()} AS a,
           CASE WHEN route IS NOT NULL AND r['n'] > 0 THEN r
                WHEN column_num IS NOT NULL AND c['n'] > 0 THEN c ELSE a END AS chosen
    FROM incidents
    WINDOW by_route AS (PARTITION BY route), by_column AS (PARTITION BY column_num)
)
SELECT id, route, column_num, chosen.price::TEXT::DOUBLE AS estimated_price, chosen.basis AS basis,
       chosen.n AS basis_incidents
FROM peers
WHERE price IS NULL
