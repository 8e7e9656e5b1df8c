-- Device counter right after each debounced pulse: accepted overwrites set it, pulses add one;
-- a pulse at an overwrite's instant counts first, overwrites at one instant apply in ascending value order.
WITH e AS (SELECT DISTINCT device_id, ts, level FROM switch_edges),
o AS (
  SELECT *, lag(level) OVER (PARTITION BY device_id ORDER BY ts, level) AS prev,
         min(CASE WHEN level = 1 THEN ts END) OVER (PARTITION BY device_id ORDER BY ts, level
                                                    ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS next_open
  FROM e
), pulses AS (
  SELECT device_id, ts + INTERVAL 300 MILLISECOND AS t FROM o
  WHERE level = 0 AND coalesce(prev, 1) <> 0 AND (next_open IS NULL OR epoch_us(next_open) - epoch_us(ts) > 300000)
), p AS (
  SELECT *, regexp_extract(argument, '^\s*([+-]?)([0-9]*)', 1) AS sign,
         ltrim(regexp_extract(argument, '^\s*([+-]?)([0-9]*)', 2), '0') AS mag,
         regexp_extract(argument, '^\s*([+-]?)([0-9]*)', 2) AS digits
  FROM counter_fixes
), fixes AS (
  SELECT device_id, called_at AS t, CAST(CASE WHEN mag = '' THEN '0' ELSE mag END AS BIGINT) AS value FROM p
  WHERE argument IS NOT NULL AND digits <> '' AND NOT (mag = '' AND argument <> '0') AND NOT (sign = '-' AND mag <> '')
    AND NOT (length(mag) > 10 OR (length(mag) = 10 AND mag > '2147483647'))
), ev AS (
  SELECT device_id, t, 0 AS kind, CAST(NULL AS BIGINT) AS value FROM pulses
  UNION ALL SELECT device_id, t, 1, value FROM fixes
), seg AS (
  SELECT *, sum(kind) OVER (PARTITION BY device_id ORDER BY t, kind, value ROWS UNBOUNDED PRECEDING) AS fix_no FROM ev
), c AS (
  SELECT *, coalesce(max(CASE WHEN kind = 1 THEN value END) OVER (PARTITION BY device_id, fix_no), 0)
            + sum(1 - kind) OVER (PARTITION BY device_id, fix_no ORDER BY t, kind, value ROWS UNBOUNDED PRECEDING) AS counter,
         max(CASE WHEN kind = 1 THEN t END) OVER (PARTITION BY device_id, fix_no) AS since_fix
  FROM seg
)
SELECT device_id, t AS pulse_time, CAST(counter AS BIGINT) AS counter, since_fix FROM c WHERE kind = 0
