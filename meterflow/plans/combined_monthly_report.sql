-- Monthly usage report over stored usage rows, imported history and newly ingested messages, all kept (as_of 2024-03-31 20:20:00 UTC, US/Pacific).
WITH days AS (
  SELECT CAST(d AS DATE) AS day FROM range(TIMESTAMP '2021-01-01', TIMESTAMP '2025-01-01', INTERVAL 1 MONTH) t(d)
), periods AS (
  SELECT strftime(day, '%Y-%m') AS label,
         timezone('US/Pacific', CAST(day AS TIMESTAMP)) AS ps,
         timezone('US/Pacific', CAST(day + INTERVAL 1 MONTH AS TIMESTAMP)) AS pe
  FROM days
), ov AS (
  SELECT u.site_id, p.label, p.ps, p.pe, u.time_start AS s, u.time_end AS e, u.usage_liters AS liters,
         u.usage_meter_units AS units, u.meter_reading AS r
  FROM (
  SELECT * FROM usage_log
  UNION ALL (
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
  )
  UNION ALL (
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
), g AS (
  SELECT s.device_id, s.t, s.seq, s.cur, s.pts, sites.best[1] AS site_id, sites.best[2] AS f,
         s.t - s.per AS t0, CAST(len(s.pts) AS BIGINT) AS n,
         CASE WHEN s.lst > 0 THEN CASE WHEN s.use = s.cur - s.lst + 4294967296 THEN s.cur - s.lst ELSE s.use END ELSE 0 END AS g
  FROM snaps s JOIN sites ON sites.device_id = s.device_id
), residual AS (
  SELECT device_id || ':' || t || ':' || seq AS insertId, site_id, to_timestamp(t0) AS time_start,
         to_timestamp(CASE WHEN n > 0 THEN t0 + pts[1] ELSE t END) AS time_end, (g - n) * f AS usage_liters,
         g - n AS usage_meter_units, cur - n AS meter_reading
  FROM g WHERE g - n <> 0
), pulses AS (
  SELECT device_id || ':' || t || ':' || seq || ':' || i AS insertId, site_id,
         to_timestamp(t0 + list_sum(pts[1:i + 1])) AS time_start, to_timestamp(t0 + list_sum(pts[1:i + 1])) AS time_end,
         1 * f AS usage_liters, CAST(1 AS BIGINT) AS usage_meter_units, cur - n + i + 1 AS meter_reading
  FROM (SELECT *, unnest(range(n)) AS i FROM g WHERE n > 0)
)
SELECT * FROM residual UNION ALL SELECT * FROM pulses
  )
) u JOIN periods p ON u.time_end >= p.ps AND u.time_start < p.pe
), m AS (
  SELECT *,
    CASE WHEN s = e THEN 1.0
         ELSE CAST(epoch_us(least(e, pe)) - epoch_us(greatest(s, ps)) AS DOUBLE) / (epoch_us(e) - epoch_us(s)) END AS w,
    CASE WHEN e < pe THEN r
         WHEN e > s THEN CAST(round(r - units * (CAST(epoch_us(e) - epoch_us(pe) AS DOUBLE) / (epoch_us(e) - epoch_us(s)))) AS BIGINT)
    END AS cand
  FROM ov
)
SELECT site_id, label, ps AS period_start, pe AS period_end,
       round(sum(liters * w), 5) AS usage_liters,
       bool_and(s >= ps AND e <= pe) AS usage_exact,
       arg_max(cand, (epoch_us(e), epoch_us(s), cand)) FILTER (WHERE cand IS NOT NULL) AS meter_reading,
       bool_and(e < pe OR units IS NULL) AS meter_reading_exact
FROM m
GROUP BY site_id, label, ps, pe
