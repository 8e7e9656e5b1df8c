-- Counter overwrite requests a device refuses: leading blanks, optional sign and digits are read, the rest ignored.
WITH p AS (
  SELECT *, regexp_extract(argument, '^\s*([+-]?)([0-9]*)', 1) AS sign,
         regexp_extract(argument, '^\s*([+-]?)([0-9]*)', 2) AS digits
  FROM counter_fixes
), m AS (
  SELECT *, ltrim(digits, '0') AS mag FROM p
)
SELECT device_id, called_at, argument,
  CASE WHEN argument IS NULL THEN 'null'
       WHEN digits = '' OR (mag = '' AND argument <> '0') THEN 'not_a_number'
       WHEN sign = '-' THEN 'negative'
       WHEN length(mag) > 10 OR (length(mag) = 10 AND mag > '2147483647') THEN 'too_large'
  END AS reason
FROM m
WHERE argument IS NULL OR digits = '' OR (mag = '' AND argument <> '0') OR sign = '-'
   OR length(mag) > 10 OR (length(mag) = 10 AND mag > '2147483647')
