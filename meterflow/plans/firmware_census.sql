-- Devices per firmware version of each device's newest status row.
WITH newest AS (
  SELECT device_id,
         arg_max_null(firmware_version, (time_generated, coalesce(sequence, -9223372036854775808), time_sent, time_received, firmware_version)) AS firmware_version
  FROM status_log GROUP BY device_id
)
SELECT firmware_version, count(*) AS n_devices FROM newest GROUP BY firmware_version
