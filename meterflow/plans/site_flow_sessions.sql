-- Runs of continuous flow per site: distinct stored pulse rows no more than 60 s apart.
WITH p AS (
  SELECT DISTINCT insertId, site_id, time_end AS t, usage_liters FROM usage_log
  WHERE usage_meter_units = 1 AND time_start = time_end
), g AS (
  SELECT *, lag(t) OVER (PARTITION BY site_id ORDER BY t, insertId, usage_liters) AS prev FROM p
), s AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR epoch_us(t) - epoch_us(prev) > 60000000 THEN 1 ELSE 0 END)
            OVER (PARTITION BY site_id ORDER BY t, insertId, usage_liters ROWS UNBOUNDED PRECEDING) AS run
  FROM g
)
SELECT site_id, min(t) AS session_start, max(t) AS session_end, count(*) AS n_pulses, sum(usage_liters) AS liters
FROM s GROUP BY site_id, run
