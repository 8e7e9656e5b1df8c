-- Valid exported history rows as usage intervals: trimmed site, UTC times, exact repeats once.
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
), v AS (
  SELECT * FROM c
  WHERE coalesce(s, '') <> '' AND known AND ts0 IS NOT NULL AND ts1 IS NOT NULL
    AND liters IS NOT NULL AND NOT isnan(liters) AND NOT isinf(liters) AND NOT bad_number
)
SELECT DISTINCT 'import:' || s || ':' || CAST(floor(epoch(ts1)) AS BIGINT) AS insertId, s AS site_id,
       ts0 AS time_start, ts1 AS time_end, liters AS usage_liters,
       TRY_CAST(nullif(trim(usage_meter_units), '') AS BIGINT) AS usage_meter_units,
       TRY_CAST(nullif(trim(meter_reading), '') AS BIGINT) AS meter_reading
FROM v
