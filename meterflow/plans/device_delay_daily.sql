-- Publish and delivery delay statistics per device and US/Pacific local date of generation.
SELECT device_id, CAST(timezone('US/Pacific', time_generated) AS DATE) AS local_date,
       count(*) AS n_rows,
       avg(CAST(floor(epoch(time_sent)) AS BIGINT) - CAST(floor(epoch(time_generated)) AS BIGINT)) AS avg_publish_sec,
       max(CAST(floor(epoch(time_sent)) AS BIGINT) - CAST(floor(epoch(time_generated)) AS BIGINT)) AS max_publish_sec,
       avg(CAST(floor(epoch(time_received)) AS BIGINT) - CAST(floor(epoch(time_sent)) AS BIGINT)) AS avg_delivery_sec,
       max(CAST(floor(epoch(time_received)) AS BIGINT) - CAST(floor(epoch(time_sent)) AS BIGINT)) AS max_delivery_sec,
       count(*) FILTER (WHERE network_retry_count > 0) AS retried_rows
FROM status_log
GROUP BY device_id, CAST(timezone('US/Pacific', time_generated) AS DATE)
