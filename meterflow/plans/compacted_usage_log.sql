-- The usage table with single pulses before the last eight local days merged into one row per site and local day.
WITH u AS (
  SELECT *, time_start = time_end AND time_end < timezone('US/Pacific', TIMESTAMP '2024-03-24') AS old,
         CAST(timezone('US/Pacific', time_end) AS DATE) AS day
  FROM usage_log
)
SELECT insertId, site_id, time_start, time_end, usage_liters, usage_meter_units, meter_reading, CAST(NULL AS BIGINT) AS n_merged
FROM u WHERE NOT old
UNION ALL
SELECT 'merged:' || sha256(concat_ws('|', site_id, CAST(day AS VARCHAR), min(insertId), max(insertId), count(*))), site_id,
       min(time_start), max(time_end), sum(usage_liters), CAST(sum(usage_meter_units) AS BIGINT),
       arg_max(meter_reading, (time_end, meter_reading)) FILTER (meter_reading IS NOT NULL), count(*)
FROM u WHERE old GROUP BY site_id, day
