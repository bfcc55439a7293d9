-- The price rows of both logs.
SELECT 'forecast' AS kind, cds_id AS id, flight_price FROM forecast_prices
UNION ALL
SELECT 'act', acts_id, flight_price FROM act_prices
