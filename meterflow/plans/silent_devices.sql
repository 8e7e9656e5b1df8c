-- Devices whose newest status row at or before 2024-03-31 20:20:00 UTC is more than 14,400 seconds old.
WITH newest AS (
  SELECT device_id, max(time_generated) AS last_generated,
         arg_max(site_id, (time_generated, site_id)) AS site_id
  FROM status_log WHERE time_generated <= TIMESTAMPTZ '2024-03-31 20:20:00+00:00'
  GROUP BY device_id
)
SELECT device_id, site_id, last_generated,
       CAST(epoch(TIMESTAMPTZ '2024-03-31 20:20:00+00:00') AS BIGINT) - CAST(floor(epoch(last_generated)) AS BIGINT) AS silent_sec
FROM newest
WHERE CAST(epoch(TIMESTAMPTZ '2024-03-31 20:20:00+00:00') AS BIGINT) - CAST(floor(epoch(last_generated)) AS BIGINT) > 14400
