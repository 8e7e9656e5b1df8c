-- Usage report over each site's billing cycles, as a range join restricted to the cycle's own site.
WITH periods AS (
  SELECT site_id, cycle_id AS label, cycle_start AS ps, cycle_end AS pe FROM billing_cycles
), ov AS (
  SELECT u.site_id, p.label, p.ps, p.pe, u.time_start AS s, u.time_end AS e, u.usage_liters AS liters,
         u.usage_meter_units AS units, u.meter_reading AS r
  FROM usage_log u JOIN periods p ON u.site_id = p.site_id AND u.time_end >= p.ps AND u.time_start < p.pe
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
