-- Consecutive stored snapshots per device: sequence number, period, previous reading and use.
WITH snaps AS (
  SELECT insertId, arg_min_null(device_id, (time_received, time_sent)) AS device_id,
         arg_min_null(time_generated, (time_received, time_sent)) AS t,
         arg_min_null(sequence, (time_received, time_sent)) AS sequence,
         arg_min_null(meter_reading, (time_received, time_sent)) AS cur
  FROM status_log GROUP BY insertId
), ordered AS (
  SELECT *, row_number() OVER w - 1 AS seq, lag(t) OVER w AS prev_t, lag(cur) OVER w AS lst
  FROM snaps WINDOW w AS (PARTITION BY device_id ORDER BY t, sequence NULLS FIRST, insertId)
)
SELECT device_id, insertId, t, seq,
       CAST(floor(epoch(t)) AS BIGINT) - CAST(floor(epoch(prev_t)) AS BIGINT) AS per,
       cur, lst, cur - lst AS use
FROM ordered
