-- One annual figure per catalog indicator, geography and year.
WITH fetch_rank AS (
  SELECT indicator_id, area, sub_area, fetch_id,
         row_number() OVER (PARTITION BY indicator_id, area, sub_area ORDER BY fetched_at DESC, fetch_id DESC) AS rn
  FROM (SELECT DISTINCT indicator_id, area, sub_area, fetch_id, fetched_at FROM indicator_rows) AS f
),
snapshot AS (
  SELECT r.* FROM indicator_rows AS r JOIN fetch_rank AS w
    ON w.rn = 1 AND r.indicator_id = w.indicator_id AND r.area IS NOT DISTINCT FROM w.area
   AND r.sub_area = w.sub_area AND r.fetch_id = w.fetch_id
),
typed_all AS (
  SELECT s.indicator_id, s.area, s.sub_area, i.measure, CASE WHEN regexp_matches(trim(s.year), '^[+-]?[0-9]+([.][0-9]+)?$') THEN TRY_CAST(regexp_extract(trim(s.year), '^([+-]?[0-9]+)', 1) AS INTEGER) END AS year, CASE WHEN regexp_matches(trim(s.value), '^[+-]?[0-9]+([.][0-9]+)?$') THEN TRY_CAST(trim(s.value) AS DOUBLE) END AS v, s.quarter
  FROM snapshot AS s JOIN indicators AS i ON s.indicator_id = i.indicator_id
),
series_groups AS (
  SELECT indicator_id, area, sub_area, year, any_value(measure) AS measure,
         avg(CASE WHEN quarter = '-1' THEN v END) AS pub_mean,
         max(CASE WHEN quarter = '-1' THEN v END) AS pub_max,
         avg(CASE WHEN quarter IN ('1','2','3','4') THEN v END) AS q_mean,
         sum(CASE WHEN quarter IN ('1','2','3','4') THEN v END) AS q_sum
  FROM typed_all WHERE year IS NOT NULL GROUP BY indicator_id, area, sub_area, year
),
annual_series AS (
  SELECT indicator_id, area, sub_area, year,
         CASE WHEN measure = 'amount' THEN coalesce(pub_mean, q_mean) ELSE coalesce(pub_max, q_sum) END AS value,
         CASE WHEN (CASE WHEN measure = 'amount' THEN pub_mean ELSE pub_max END) IS NOT NULL THEN 'published'
              ELSE 'quarters' END AS source
  FROM series_groups
  WHERE (CASE WHEN measure = 'amount' THEN coalesce(pub_mean, q_mean) ELSE coalesce(pub_max, q_sum) END) IS NOT NULL
)
SELECT indicator_id, area, sub_area, year, value, source FROM annual_series
