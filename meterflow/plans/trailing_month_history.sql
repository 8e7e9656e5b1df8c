-- Per site and date since 2023: gallons of the 30 local dates up to it and of the same dates a year earlier, with cost and verdict.
WITH days AS (
  SELECT CAST(d AS DATE) AS day, timezone('US/Pacific', d) AS ps, timezone('US/Pacific', d + INTERVAL 1 DAY) AS pe
  FROM range(TIMESTAMP '2021-12-01', TIMESTAMP '2024-04-01', INTERVAL 1 DAY) t(d)
), daily AS (
  SELECT site_id, day, round(sum(usage_liters * CASE WHEN time_start = time_end THEN 1.0
           ELSE CAST(epoch_us(least(time_end, pe)) - epoch_us(greatest(time_start, ps)) AS DOUBLE)
                / (epoch_us(time_end) - epoch_us(time_start)) END), 5) * 0.2641722 AS gallons
  FROM usage_log JOIN days ON time_end >= ps AND time_start < pe
  GROUP BY site_id, day
), ends AS (
  SELECT site_id, day AS end_date FROM (SELECT DISTINCT site_id FROM usage_log), days WHERE day >= DATE '2023-01-01'
), totals AS (
  SELECT e.site_id, e.end_date,
         coalesce(sum(gallons) FILTER (day BETWEEN end_date - 29 AND end_date), 0) AS gallons,
         coalesce(sum(gallons) FILTER (day BETWEEN end_date - 29 - INTERVAL 1 YEAR AND end_date - INTERVAL 1 YEAR), 0) AS last_year_gallons
  FROM ends e LEFT JOIN daily d ON d.site_id = e.site_id AND day BETWEEN end_date - 400 AND end_date
  GROUP BY e.site_id, e.end_date
)
SELECT *, gallons * 0.0197 AS cost_usd,
       CASE WHEN last_year_gallons <> 0 THEN gallons / last_year_gallons - 1 END AS change,
       CASE WHEN last_year_gallons <> 0 THEN CASE WHEN gallons / last_year_gallons - 1 >= 0 THEN 'up' ELSE 'down' END END AS direction,
       CASE WHEN last_year_gallons = 0 THEN 'zero' WHEN abs(gallons / last_year_gallons - 1) <= 0.05 THEN 'neutral'
            WHEN gallons / last_year_gallons - 1 >= 0 THEN 'negative' ELSE 'positive' END AS verdict
FROM totals
