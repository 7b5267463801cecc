-- Changes of a monthly price value between successive fetches.
WITH pf AS (SELECT series, anyo, fk_periodo, fetch_id, fetched_at, max(valor) AS value, max(fk_tipodato) AS type
         FROM price_records GROUP BY ALL),
p AS (SELECT series, anyo AS year, fk_periodo AS month, lag(fetch_id) OVER w AS old_fetch_id, fetch_id AS new_fetch_id,
               lag(value) OVER w AS old_value, value AS new_value, lag(type) OVER w AS old_type, type AS new_type
        FROM pf WINDOW w AS (PARTITION BY series, anyo, fk_periodo ORDER BY fetched_at, fetch_id))
SELECT * FROM p WHERE old_fetch_id IS NOT NULL AND old_value IS DISTINCT FROM new_value
