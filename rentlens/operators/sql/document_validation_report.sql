-- Status, copies and row counts of every landed document.
WITH docs AS (SELECT DISTINCT ON (fetch_id) fetch_id, received_at, content_type, body FROM landed_docs),
kinds AS (
  SELECT *, json_valid(body) AS ok,
         CASE WHEN NOT json_valid(body) THEN 'not_json'
              WHEN json_type(body) = 'OBJECT' AND json_type(body, '$.valors') = 'ARRAY' THEN 'indicator'
              WHEN json_type(body) = 'OBJECT' AND json_type(body, '$.Data') = 'ARRAY' THEN 'price'
              WHEN json_type(body) = 'OBJECT' AND json_exists(body, '$."Àmbits"') THEN 'missing_valors'
              ELSE 'other' END AS status
  FROM docs
),
copies AS (SELECT fetch_id, count(*) AS copies FROM landed_docs GROUP BY fetch_id)
SELECT k.fetch_id, content_type, copies, status,
       CAST(CASE WHEN status = 'indicator' THEN json_array_length(body, '$.valors')
                 WHEN status = 'price' THEN json_array_length(body, '$.Data') END AS BIGINT) AS n_rows,
       CAST(CASE WHEN status = 'indicator' THEN len(list_filter(json_extract(body, '$.valors[*]'),
                 lambda x: json_type(x) <> 'ARRAY' OR json_array_length(x) <> 5)) END AS BIGINT) AS n_bad_rows,
       CASE WHEN status IN ('indicator', 'missing_valors') THEN coalesce(json_type(body, '$."Àmbits"') = 'OBJECT', false) END AS has_code_list
FROM kinds AS k JOIN copies AS c ON k.fetch_id = c.fetch_id
