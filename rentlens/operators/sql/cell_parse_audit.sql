-- Cells per indicator failing the silver parsing rules.
WITH r AS (SELECT r.*, i.measure FROM indicator_rows AS r LEFT JOIN indicators AS i USING (indicator_id))
SELECT indicator_id, count(*) AS rows,
       count(*) FILTER (WHERE year IS NULL) AS null_year,
       count(*) FILTER (WHERE year IS NOT NULL AND NOT regexp_matches(trim(year), '^[+-]?[0-9]+([.][0-9]+)?$')) AS bad_year,
       count(*) FILTER (WHERE quarter IS NULL OR quarter NOT IN ('-1', '1', '2', '3', '4')) AS odd_quarter,
       count(*) FILTER (WHERE value IS NULL) AS null_value,
       count(*) FILTER (WHERE value IS NOT NULL AND NOT regexp_matches(trim(value), '^[+-]?[0-9]+([.][0-9]+)?$')) AS bad_value,
       count(*) FILTER (WHERE measure = 'quantity' AND regexp_matches(trim(value), '^[+-]?[0-9]+([.][0-9]+)?$') AND contains(value, '.')) AS fractional_count
FROM r GROUP BY indicator_id
