-- How late movements land after their hour, per day.
WITH ledger AS (SELECT DISTINCT * FROM movements WHERE step >= 1),
l AS (
  SELECT (step - 1) // 24 + 1 AS day,
         epoch_us(loaded_at) - (epoch_us(TIMESTAMPTZ '2026-03-01 00:00:00+00') + CAST(step AS BIGINT) * 3600000000) AS late
  FROM ledger
)
SELECT CAST(day AS INTEGER) AS day,
       count(*) FILTER (WHERE late <= 3600000000) AS within_1h,
       count(*) FILTER (WHERE late > 3600000000 AND late <= 86400000000) AS within_1d,
       count(*) FILTER (WHERE late > 86400000000 AND late <= 604800000000) AS within_7d,
       count(*) FILTER (WHERE late > 604800000000) AS later,
       max(late) / 3600000000.0 AS max_lateness_hours
FROM l GROUP BY day ORDER BY day
