-- Per device and US/Pacific date of generation: status rows, min and mean battery percent and volts.
SELECT device_id, CAST(timezone('US/Pacific', time_generated) AS DATE) AS local_date, count(*) AS n_rows,
       min(battery_pct) AS min_battery_pct, avg(battery_pct) AS avg_battery_pct,
       min(battery_v) AS min_battery_v, avg(battery_v) AS avg_battery_v
FROM status_log GROUP BY 1, 2
