-- The four usage reports together, with the instant of each label and gallons.
WITH minutely AS (
  WITH bounds AS (
    SELECT timezone('US/Pacific', TIMESTAMP '2024-03-30 13:00:00') AS lo, timezone('US/Pacific', TIMESTAMP '2024-03-30 13:00:00') + INTERVAL 1500 MINUTE AS hi
  ), periods AS (
    SELECT strftime(timezone('US/Pacific', ps), '%Y-%m-%d %H:%M:%S')
           || CASE WHEN off < 0 THEN '-' ELSE '+' END
           || lpad(CAST(abs(off) // 3600 AS VARCHAR), 2, '0') || ':' || lpad(CAST((abs(off) % 3600) // 60 AS VARCHAR), 2, '0') AS label,
           ps, ps + INTERVAL 1 MINUTE AS pe
    FROM (
      SELECT ps, CAST(epoch(timezone('US/Pacific', ps)) - epoch(ps) AS BIGINT) AS off
      FROM (SELECT unnest(generate_series(lo, hi - INTERVAL 1 MINUTE, INTERVAL 1 MINUTE)) AS ps FROM bounds)
    )
  ), ov AS (
    SELECT u.site_id, p.label, p.ps, p.pe, u.time_start AS s, u.time_end AS e, u.usage_liters AS liters,
           u.usage_meter_units AS units, u.meter_reading AS r
    FROM usage_log u JOIN periods p ON u.time_end >= p.ps AND u.time_start < p.pe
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
), hourly AS (
  WITH bounds AS (
    SELECT timezone('US/Pacific', TIMESTAMP '2024-03-24 00:00:00') AS lo, timezone('US/Pacific', TIMESTAMP '2024-04-01 00:00:00') AS hi
  ), periods AS (
    SELECT strftime(timezone('US/Pacific', ps), '%Y-%m-%d %H:%M:%S')
           || CASE WHEN off < 0 THEN '-' ELSE '+' END
           || lpad(CAST(abs(off) // 3600 AS VARCHAR), 2, '0') || ':' || lpad(CAST((abs(off) % 3600) // 60 AS VARCHAR), 2, '0') AS label,
           ps, ps + INTERVAL 1 HOUR AS pe
    FROM (
      SELECT ps, CAST(epoch(timezone('US/Pacific', ps)) - epoch(ps) AS BIGINT) AS off
      FROM (SELECT unnest(generate_series(lo, hi - INTERVAL 1 HOUR, INTERVAL 1 HOUR)) AS ps FROM bounds)
    )
  ), ov AS (
    SELECT u.site_id, p.label, p.ps, p.pe, u.time_start AS s, u.time_end AS e, u.usage_liters AS liters,
           u.usage_meter_units AS units, u.meter_reading AS r
    FROM usage_log u JOIN periods p ON u.time_end >= p.ps AND u.time_start < p.pe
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
), daily AS (
  WITH days AS (
    SELECT CAST(d AS DATE) AS day FROM range(TIMESTAMP '2023-01-01', TIMESTAMP '2025-01-01', INTERVAL 1 DAY) t(d)
  ), periods AS (
    SELECT strftime(day, '%Y-%m-%d') AS label,
           timezone('US/Pacific', CAST(day AS TIMESTAMP)) AS ps,
           timezone('US/Pacific', CAST(day + 1 AS TIMESTAMP)) AS pe
    FROM days
  ), ov AS (
    SELECT u.site_id, p.label, p.ps, p.pe, u.time_start AS s, u.time_end AS e, u.usage_liters AS liters,
           u.usage_meter_units AS units, u.meter_reading AS r
    FROM usage_log u JOIN periods p ON u.time_end >= p.ps AND u.time_start < p.pe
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
), monthly AS (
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
    FROM usage_log u JOIN periods p ON u.time_end >= p.ps AND u.time_start < p.pe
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
)
SELECT 'minutely' AS report_type, site_id, label, period_start AS time, period_start, period_end, usage_liters,
       usage_liters * 0.2641722 AS usage_gallons, usage_exact, meter_reading, meter_reading_exact FROM minutely
UNION ALL
SELECT 'hourly' AS report_type, site_id, label, period_start AS time, period_start, period_end, usage_liters,
       usage_liters * 0.2641722 AS usage_gallons, usage_exact, meter_reading, meter_reading_exact FROM hourly
UNION ALL
SELECT 'daily' AS report_type, site_id, label, period_start AS time, period_start, period_end, usage_liters,
       usage_liters * 0.2641722 AS usage_gallons, usage_exact, meter_reading, meter_reading_exact FROM daily
UNION ALL
SELECT 'monthly' AS report_type, site_id, label, period_start AS time, period_start, period_end, usage_liters,
       usage_liters * 0.2641722 AS usage_gallons, usage_exact, meter_reading, meter_reading_exact FROM monthly
