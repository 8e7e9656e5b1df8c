-- Devices per firmware version and US/Pacific day; a device counts once a day, under the version of its newest row.
WITH r AS (
  SELECT device_id, CAST(timezone('US/Pacific', time_generated) AS DATE) AS local_date, coalesce(firmware_version, 'unknown') AS version,
         (time_generated, coalesce(sequence, -9223372036854775808), time_sent, time_received) AS place
  FROM status_log
), newest AS (
  SELECT local_date, device_id, arg_max(version, (place, version)) AS firmware_version FROM r GROUP BY ALL
)
SELECT local_date, firmware_version, count(*) AS n_devices FROM newest GROUP BY ALL
