-- Debounced pulses: distinct edges per device ordered by (ts, level), the level before the first edge open (1);
-- a kept closing edge is a pulse unless an opening edge follows within 300 ms; stamped when the hold ends.
WITH e AS (SELECT DISTINCT device_id, ts, level FROM switch_edges),
o AS (
  SELECT *, lag(level) OVER (PARTITION BY device_id ORDER BY ts, level) AS prev,
         min(CASE WHEN level = 1 THEN ts END) OVER (PARTITION BY device_id ORDER BY ts, level
                                                    ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS next_open
  FROM e
)
SELECT device_id, ts + INTERVAL 300 MILLISECOND AS pulse_time,
       date_trunc('second', ts + INTERVAL 300 MILLISECOND) AS pulse_second
FROM o
WHERE level = 0 AND coalesce(prev, 1) <> 0
  AND (next_open IS NULL OR epoch_us(next_open) - epoch_us(ts) > 300000)
