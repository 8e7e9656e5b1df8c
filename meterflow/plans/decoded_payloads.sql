-- Typed payload of every valid message, one row per distinct message id: strict base64, UTF-8, a JSON object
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
