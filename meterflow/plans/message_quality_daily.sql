-- Daily ingest quality by UTC date of receipt: rows, distinct messages, rejects by kind, unknown devices, resent copies.
WITH raw AS (
  SELECT CAST(timezone('UTC', received_at) AS DATE) AS day, count(*) AS "rows", count(DISTINCT message_id) AS distinct_messages
  FROM telemetry GROUP BY 1
), rej AS (
WITH m AS (
  SELECT DISTINCT ON (message_id) message_id, attributes.device_id AS device_id, received_at, data FROM telemetry
  ORDER BY message_id
), b AS (
  SELECT *, coalesce(regexp_full_match(data, '[A-Za-z0-9+/]*={0,2}') AND length(data) % 4 = 0, false) AS b64_ok
  FROM m
), t AS (
  SELECT *, CASE WHEN b64_ok THEN try(decode(from_base64(data))) END AS txt FROM b
), c AS (
  SELECT *, coalesce(try(json_type(txt)) = 'OBJECT', false) AS is_object FROM t
), r AS (
  SELECT message_id, device_id, received_at,
    CASE WHEN device_id IS NULL THEN 'no_device'
         WHEN data IS NULL OR data = '' THEN 'no_body'
         WHEN NOT b64_ok THEN 'bad_base64'
         WHEN txt IS NULL THEN 'bad_utf8'
         WHEN NOT is_object THEN 'bad_json'
         WHEN NOT list_bool_and(list_transform(['t', 'at', 'seq', 'per', 'cur', 'lst', 'use'],
                   lambda k: coalesce(try(json_type(txt, '$.' || k)) IN ('BIGINT', 'UBIGINT')
                                      AND TRY_CAST(try(json_extract_string(txt, '$.' || k)) AS BIGINT) IS NOT NULL, false)))
              THEN 'missing_field' END AS reason
  FROM c
)
SELECT * FROM r WHERE reason IS NOT NULL
), unk AS (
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
SELECT message_id, device_id, t, seq, received_at FROM decoded d
WHERE NOT EXISTS (SELECT 1 FROM meter_sites s WHERE s.device_id = d.device_id)
), dec AS (
-- holding t, at, seq, per, cur, lst and use as JSON integers; pts defaults to [], try to 0 and v to 'unknown'.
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
), kept AS (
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
), r AS (
  SELECT CAST(timezone('UTC', received_at) AS DATE) AS day, count(*) AS rejected,
         count(*) FILTER (WHERE reason NOT IN ('no_device', 'missing_field')) AS bad_body,
         count(*) FILTER (WHERE reason = 'missing_field') AS missing_field
  FROM rej GROUP BY 1
), u AS (SELECT CAST(timezone('UTC', received_at) AS DATE) AS day, count(*) AS unknown FROM unk GROUP BY 1
), d AS (SELECT CAST(timezone('UTC', received_at) AS DATE) AS day, count(*) AS n FROM dec GROUP BY 1
), k AS (SELECT CAST(timezone('UTC', received_at) AS DATE) AS day, count(*) AS n FROM kept GROUP BY 1
)
SELECT raw.day, raw."rows", raw.distinct_messages, coalesce(r.rejected, 0) AS rejected, coalesce(r.bad_body, 0) AS bad_body,
       coalesce(r.missing_field, 0) AS missing_field, coalesce(u.unknown, 0) AS unknown,
       coalesce(d.n, 0) - coalesce(k.n, 0) AS resent
FROM raw LEFT JOIN r USING (day) LEFT JOIN u USING (day) LEFT JOIN d USING (day) LEFT JOIN k USING (day)
