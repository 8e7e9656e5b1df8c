-- Per site: stored usage rows, repeated rows beyond the first, their liters, and ids that rows with other values share.
WITH d AS (
  SELECT *, count(*) AS copies FROM usage_log GROUP BY ALL
), i AS (
  SELECT site_id, insertId, count(*) AS kept FROM d GROUP BY ALL
), s AS (
  SELECT site_id, CAST(sum(copies) AS BIGINT) AS n_rows, CAST(sum(copies - 1) AS BIGINT) AS n_removed,
         coalesce(round(sum((copies - 1) * usage_liters), 5), 0) AS liters_removed
  FROM d GROUP BY site_id
)
SELECT s.*, (SELECT count(*) FROM i WHERE i.site_id = s.site_id AND kept > 1) AS n_conflicts FROM s
