-- Pulses per device and US/Pacific date of the pulse, with the kept closing edges of that date (by edge time)
-- that bounced because an opening edge followed within 300 ms.
WITH e AS (SELECT DISTINCT device_id, ts, level FROM switch_edges),
o AS (
  SELECT *, lag(level) OVER (PARTITION BY device_id ORDER BY ts, level) AS prev,
         min(CASE WHEN level = 1 THEN ts END) OVER (PARTITION BY device_id ORDER BY ts, level
                                                    ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS next_open
  FROM e
), c AS (
  SELECT device_id, ts,
         (next_open IS NULL OR epoch_us(next_open) - epoch_us(ts) > 300000) AS is_pulse
  FROM o WHERE level = 0 AND coalesce(prev, 1) <> 0
), d AS (
  SELECT device_id,
         CAST(timezone('US/Pacific', CASE WHEN is_pulse THEN ts + INTERVAL 300 MILLISECOND ELSE ts END) AS DATE) AS local_date,
         is_pulse
  FROM c
)
SELECT device_id, local_date, count(*) FILTER (WHERE is_pulse) AS n_pulses,
       count(*) FILTER (WHERE NOT is_pulse) AS bounced_edges
FROM d GROUP BY 1, 2 HAVING count(*) FILTER (WHERE is_pulse) > 0
