-- Long-format non-null health metric values of the device report (as_of 2024-03-31 20:20:00 UTC, US/Pacific).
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
SELECT site_id, metric, time_generated AS time, value FROM (
  SELECT site_id, time_generated, 'battery_pct' AS metric, CAST(battery_pct AS DOUBLE) AS value FROM report
  UNION ALL SELECT site_id, time_generated, 'battery_v', CAST(battery_v AS DOUBLE) FROM report
  UNION ALL SELECT site_id, time_generated, 'wifi_strength_pct', CAST(wifi_strength_pct AS DOUBLE) FROM report
  UNION ALL SELECT site_id, time_generated, 'wifi_quality_pct', CAST(wifi_quality_pct AS DOUBLE) FROM report
  UNION ALL SELECT site_id, time_generated, 'publish_sec', CAST(publish_sec AS DOUBLE) FROM report
  UNION ALL SELECT site_id, time_generated, 'delivery_sec', CAST(delivery_sec AS DOUBLE) FROM report
) WHERE value IS NOT NULL
