-- uses: valued_entries
WITH entries AS (
    SELECT kind, id, date_event, column_num, max(flight_price) AS price
    FROM valued_entries GROUP BY ALL
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY kind, date_event, column_num, price ORDER BY id) AS turn
    FROM entries
)
SELECT f.id AS forecast_id, a.id AS act_id,
       CASE WHEN a.id IS NULL THEN 'forecast_only' WHEN f.id IS NULL THEN 'act_only'
            ELSE 'matched' END AS match_kind,
       date_event, column_num, price::TEXT::DOUBLE AS trip_price
FROM (SELECT * FROM numbered WHERE kind = 'forecast') f
FULL JOIN (SELECT * FROM numbered WHERE kind = 'act') a USING (date_event, column_num, price, turn)
