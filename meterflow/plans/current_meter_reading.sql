-- Each site's newest device report row by (time_generated, sequence, publish_sec, delivery_sec), nulls first.
WITH report AS (
  SELECT site_id,
         strftime(timezone('US/Pacific', time_generated), '%Y-%m-%d %H:%M:%S') || CASE WHEN (epoch(timezone('US/Pacific', time_generated)) - epoch(time_generated)) < 0 THEN '-' ELSE '+' END || lpad(CAST(CAST(abs(epoch(timezone('US/Pacific', time_generated)) - epoch(time_generated)) AS BIGINT) // 3600 AS VARCHAR), 2, '0') || ':' || lpad(CAST((CAST(abs(epoch(timezone('US/Pacific', time_generated)) - epoch(time_generated)) AS BIGINT) % 3600) // 60 AS VARCHAR), 2, '0') AS label,
         time_generated, sequence, meter_reading, battery_v, battery_pct, wifi_strength_pct, wifi_quality_pct,
         wifi_signal_dbm, wifi_snr_db,
         CAST(floor(epoch(time_sent)) AS BIGINT) - CAST(floor(epoch(time_generated)) AS BIGINT) AS publish_sec,
         CAST(floor(epoch(time_received)) AS BIGINT) - CAST(floor(epoch(time_sent)) AS BIGINT) AS delivery_sec,
         network_retry_count, firmware_version
  FROM status_log
  WHERE time_generated >= TIMESTAMPTZ '2024-03-30 20:00:00+00:00' AND time_generated < TIMESTAMPTZ '2024-03-31 20:59:59+00:00'
)
SELECT site_id,
       arg_max_null(meter_reading, (time_generated, coalesce(sequence, -9223372036854775808), publish_sec, delivery_sec, coalesce(meter_reading, -9223372036854775808))) AS meter_reading,
       max(time_generated) AS time_generated
FROM report GROUP BY site_id
