-- One registry row per device: its greatest (site_id, liters_per_meter_pulse) and its number of listings.
SELECT device_id,
       arg_max(site_id, (site_id, liters_per_meter_pulse)) AS site_id,
       arg_max(liters_per_meter_pulse, (site_id, liters_per_meter_pulse)) AS liters_per_meter_pulse,
       count(*) AS n_mappings
FROM meter_sites GROUP BY device_id
