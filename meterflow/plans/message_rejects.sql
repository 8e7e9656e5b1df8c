-- One row per distinct rejected message id with its first failing check.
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
