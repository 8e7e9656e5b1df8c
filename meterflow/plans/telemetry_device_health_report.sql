-- Device health rows over the status rows batch ingest stores from raw messages (as_of 2024-03-31 20:20:00 UTC, US/Pacific).
WITH report AS (
  SELECT site_id,
         strftime(timezone('US/Pacific', time_generated), '%Y-%m-%d %H:%M:%S') || CASE WHEN (epoch(timezone('US/Pacific', time_generated)) - epoch(time_generated)) < 0 THEN '-' ELSE '+' END || lpad(CAST(CAST(abs(epoch(timezone('US/Pacific', time_generated)) - epoch(time_generated)) AS BIGINT) // 3600 AS VARCHAR), 2, '0') || ':' || lpad(CAST((CAST(abs(epoch(timezone('US/Pacific', time_generated)) - epoch(time_generated)) AS BIGINT) % 3600) // 60 AS VARCHAR), 2, '0') AS label,
         time_generated, sequence, meter_reading, battery_v, battery_pct, wifi_strength_pct, wifi_quality_pct,
         wifi_signal_dbm, wifi_snr_db,
         CAST(floor(epoch(time_sent)) AS BIGINT) - CAST(floor(epoch(time_generated)) AS BIGINT) AS publish_sec,
         CAST(floor(epoch(time_received)) AS BIGINT) - CAST(floor(epoch(time_sent)) AS BIGINT) AS delivery_sec,
         network_retry_count, firmware_version
  FROM (
-- One status row per stored snapshot: first copies of registered devices, fields renamed, defaults applied.
WITH snaps AS (
WITH decoded AS (
  WITH m AS (
  SELECT DISTINCT ON (message_id) message_id, attributes.device_id AS device_id, received_at, data FROM telemetry
  ORDER BY message_id
), b AS (
  SELECT *, CASE WHEN regexp_full_match(data, '[A-Za-z0-9+/]*={0,2}') AND length(data) % 4 = 0
                 THEN try(decode(from_base64(data))) END AS txt
  FROM m WHERE device_id IS NOT NULL AND data IS NOT NULL AND data <> ''
), j AS (
  SELECT * FROM b WHERE txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT'
), f AS (
  SELECT *, list_transform(['t', 'at', 'seq', 'per', 'cur', 'lst', 'use'],
                           lambda k: json_type(txt, '$.' || k) IN ('BIGINT', 'UBIGINT')
                                AND TRY_CAST(json_extract_string(txt, '$.' || k) AS BIGINT) IS NOT NULL) AS ok
  FROM j
)
SELECT message_id, device_id, received_at,
  CAST(json_extract_string(txt, '$.t') AS BIGINT) AS t, CAST(json_extract_string(txt, '$.at') AS BIGINT) AS at,
  CAST(json_extract_string(txt, '$.seq') AS BIGINT) AS seq, CAST(json_extract_string(txt, '$.per') AS BIGINT) AS per,
  CAST(json_extract_string(txt, '$.cur') AS BIGINT) AS cur, CAST(json_extract_string(txt, '$.lst') AS BIGINT) AS lst,
  CAST(json_extract_string(txt, '$.use') AS BIGINT) AS use,
  coalesce(TRY_CAST(json_extract(txt, '$.pts') AS BIGINT[]), []::BIGINT[]) AS pts,
  CASE WHEN json_type(txt, '$.sig') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(txt, '$.sig') AS DOUBLE) END AS sig,
  CASE WHEN json_type(txt, '$.snr') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(txt, '$.snr') AS DOUBLE) END AS snr,
  CASE WHEN json_type(txt, '$.sgp') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(txt, '$.sgp') AS DOUBLE) END AS sgp,
  CASE WHEN json_type(txt, '$.sqp') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(txt, '$.sqp') AS DOUBLE) END AS sqp,
  CASE WHEN json_type(txt, '$.btv') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(txt, '$.btv') AS DOUBLE) END AS btv,
  CASE WHEN json_type(txt, '$.btp') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(txt, '$.btp') AS DOUBLE) END AS btp,
  coalesce(CASE WHEN json_type(txt, '$.try') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(txt, '$.try') AS BIGINT)
                WHEN json_type(txt, '$.try') = 'DOUBLE' THEN TRY_CAST(trunc(CAST(json_extract(txt, '$.try') AS DOUBLE)) AS BIGINT) END, 0) AS "try",
  coalesce(CASE WHEN json_type(txt, '$.v') NOT IN ('NULL') THEN json_extract_string(txt, '$.v') END, 'unknown') AS v
FROM f WHERE list_bool_and(ok)
)
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY device_id, t, seq ORDER BY received_at, message_id) AS rn FROM decoded
) WHERE rn = 1
), sites AS (
  SELECT device_id, max((site_id, liters_per_meter_pulse)) AS best FROM meter_sites GROUP BY device_id
)
SELECT s.device_id || ':' || s.t || ':' || s.seq AS insertId, sites.best[1] AS site_id, s.device_id,
       to_timestamp(s.t) AS time_generated, to_timestamp(s."at") AS time_sent, date_trunc('second', s.received_at) AS time_received,
       s.seq AS sequence, s.cur AS meter_reading, s.btp AS battery_pct, s.btv AS battery_v, s.sgp AS wifi_strength_pct,
       s.sqp AS wifi_quality_pct, CAST(round(s.sig) AS BIGINT) AS wifi_signal_dbm, CAST(round(s.snr) AS BIGINT) AS wifi_snr_db,
       s."try" AS network_retry_count, s.v AS firmware_version
FROM snaps s JOIN sites ON sites.device_id = s.device_id
) status_rows
  WHERE time_generated >= TIMESTAMPTZ '2024-03-30 20:00:00+00:00' AND time_generated < TIMESTAMPTZ '2024-03-31 20:59:59+00:00'
)
SELECT * FROM report
