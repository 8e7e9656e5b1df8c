-- Per site and year: gallons up to 31 March 2024 or of the whole year, against the same dates a year earlier.
WITH days AS (
  SELECT CAST(d AS DATE) AS day, timezone('US/Pacific', d) AS ps, timezone('US/Pacific', d + INTERVAL 1 DAY) AS pe
  FROM range(TIMESTAMP '2020-01-01', TIMESTAMP '2024-04-01', INTERVAL 1 DAY) t(d)
), daily AS (
  SELECT site_id, day, round(sum(usage_liters * CASE WHEN time_start = time_end THEN 1.0
           ELSE CAST(epoch_us(least(time_end, pe)) - epoch_us(greatest(time_start, ps)) AS DOUBLE)
                / (epoch_us(time_end) - epoch_us(time_start)) END), 5) * 0.2641722 AS gallons
  FROM usage_log JOIN days ON time_end >= ps AND time_start < pe
  GROUP BY site_id, day
), years AS (
  SELECT CAST(y AS INT) AS year, make_date(CAST(y AS INT), 1, 1) AS first, least(make_date(CAST(y AS INT), 12, 31), DATE '2024-03-31') AS last FROM range(2021, 2025) t(y)
), totals AS (
  SELECT s.site_id, year, coalesce(sum(gallons) FILTER (day BETWEEN first AND last), 0) AS gallons,
         coalesce(sum(gallons) FILTER (day BETWEEN first - INTERVAL 1 YEAR AND last - INTERVAL 1 YEAR), 0) AS last_year_gallons
  FROM (SELECT DISTINCT site_id FROM usage_log) s CROSS JOIN years LEFT JOIN daily d ON d.site_id = s.site_id
  GROUP BY ALL
)
SELECT *,
       CASE WHEN last_year_gallons <> 0 THEN gallons / last_year_gallons - 1 END AS change,
       CASE WHEN last_year_gallons <> 0 THEN CASE WHEN gallons / last_year_gallons - 1 >= 0 THEN 'up' ELSE 'down' END END AS direction,
       CASE WHEN last_year_gallons = 0 THEN 'zero' WHEN abs(gallons / last_year_gallons - 1) <= 0.05 THEN 'neutral'
            WHEN gallons / last_year_gallons - 1 >= 0 THEN 'negative' ELSE 'positive' END AS verdict
FROM totals
