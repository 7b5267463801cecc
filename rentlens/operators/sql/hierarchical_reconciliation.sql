-- Municipal counts scaled to region totals, neighbourhood counts to reconciled municipal totals.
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
),
vals AS (SELECT s.indicator_id, area, sub_area, year, value FROM annual_series AS s
            JOIN indicators AS i ON s.indicator_id = i.indicator_id WHERE i.measure = 'quantity'),
links AS (SELECT g.area, g.sub_area, p.area AS parent_area, p.sub_area AS parent_sub_area
          FROM geographies AS g JOIN geographies AS p ON p.sub_area = g.parent_sub_area),
m_children AS (SELECT v.*, parent_area, parent_sub_area FROM vals AS v LEFT JOIN links USING (area, sub_area) WHERE v.area = '105'),
m_sums AS (SELECT indicator_id, parent_area, parent_sub_area, year, sum(value) AS children_sum, count(*) AS n
           FROM m_children WHERE parent_sub_area IS NOT NULL GROUP BY ALL),
municipal AS (
  SELECT c.*, p.value AS parent_total, s.children_sum,
         CASE WHEN p.value IS NULL THEN c.value WHEN s.children_sum = 0 THEN p.value / s.n
              ELSE c.value * (p.value / s.children_sum) END AS reconciled
  FROM m_children AS c LEFT JOIN m_sums AS s USING (indicator_id, parent_area, parent_sub_area, year)
  LEFT JOIN vals AS p ON p.indicator_id = c.indicator_id AND p.area = c.parent_area AND p.sub_area = c.parent_sub_area AND p.year = c.year),
n_children AS (SELECT v.*, parent_area, parent_sub_area FROM vals AS v LEFT JOIN links USING (area, sub_area) WHERE v.area = '107'),
n_sums AS (SELECT indicator_id, parent_area, parent_sub_area, year, sum(value) AS children_sum, count(*) AS n
           FROM n_children WHERE parent_sub_area IS NOT NULL GROUP BY ALL),
neighbourhood AS (
  SELECT c.*, p.reconciled AS parent_total, s.children_sum,
         CASE WHEN p.reconciled IS NULL THEN c.value WHEN s.children_sum = 0 THEN p.reconciled / s.n
              ELSE c.value * (p.reconciled / s.children_sum) END AS reconciled
  FROM n_children AS c LEFT JOIN n_sums AS s USING (indicator_id, parent_area, parent_sub_area, year)
  LEFT JOIN municipal AS p ON p.indicator_id = c.indicator_id AND p.area = c.parent_area AND p.sub_area = c.parent_sub_area AND p.year = c.year)
SELECT indicator_id, area, sub_area, year, value, parent_area, parent_sub_area, parent_total, children_sum, reconciled
FROM (SELECT * FROM municipal UNION ALL SELECT * FROM neighbourhood)
