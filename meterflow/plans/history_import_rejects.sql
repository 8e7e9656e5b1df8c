-- Exported history rows that cannot be imported, each with its first failing check.
WITH h AS (
  SELECT *, trim(site_id) AS s FROM history_import
), k AS (
  SELECT h.*, m.site_id IS NOT NULL AS known
  FROM h LEFT JOIN (SELECT DISTINCT site_id FROM meter_sites) m ON m.site_id = h.s
), c AS (
  SELECT *,
    CASE WHEN regexp_full_match(time_start, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN timezone('UTC', try_strptime(time_start, '%Y-%m-%d %H:%M:%S'))
         WHEN regexp_full_match(time_start, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})') THEN TRY_CAST(time_start AS TIMESTAMPTZ) END AS ts0,
    CASE WHEN regexp_full_match(time_end, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN timezone('UTC', try_strptime(time_end, '%Y-%m-%d %H:%M:%S'))
         WHEN regexp_full_match(time_end, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})') THEN TRY_CAST(time_end AS TIMESTAMPTZ) END AS ts1,
    CASE WHEN regexp_full_match(usage_liters, '[+-]?(\d+(\.\d*)?|\.\d+)') THEN TRY_CAST(usage_liters AS DOUBLE) END AS liters,
    (coalesce(trim(usage_meter_units), '') <> '' AND NOT (regexp_full_match(trim(usage_meter_units), '[+-]?\d+') AND TRY_CAST(trim(usage_meter_units) AS BIGINT) IS NOT NULL))
    OR (coalesce(trim(meter_reading), '') <> '' AND NOT (regexp_full_match(trim(meter_reading), '[+-]?\d+') AND TRY_CAST(trim(meter_reading) AS BIGINT) IS NOT NULL)) AS bad_number
  FROM k
), r AS (
  SELECT site_id, time_start, time_end, usage_liters, usage_meter_units, meter_reading,
    CASE WHEN coalesce(s, '') = '' THEN 'no_site'
         WHEN NOT known THEN 'unknown_site'
         WHEN ts0 IS NULL OR ts1 IS NULL THEN 'bad_time'
         WHEN liters IS NULL OR isnan(liters) OR isinf(liters) THEN 'bad_liters'
         WHEN bad_number THEN 'bad_number' END AS reason
  FROM c
)
SELECT * FROM r WHERE reason IS NOT NULL
