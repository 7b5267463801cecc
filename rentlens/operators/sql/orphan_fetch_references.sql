-- Fetch ids used by landed data but unknown to the log.
WITH known AS (SELECT DISTINCT fetch_id FROM fetches)
SELECT 'indicator_rows' AS source_table, fetch_id, count(*) AS rows FROM indicator_rows WHERE fetch_id NOT IN (SELECT fetch_id FROM known) GROUP BY fetch_id
UNION ALL
SELECT 'price_records', fetch_id, count(*) FROM price_records WHERE fetch_id NOT IN (SELECT fetch_id FROM known) GROUP BY fetch_id
UNION ALL
SELECT 'landed_docs', fetch_id, count(*) FROM landed_docs WHERE fetch_id NOT IN (SELECT fetch_id FROM known) GROUP BY fetch_id
