-- What each movement's sender and receiver did in earlier hours.
WITH ledger AS (SELECT DISTINCT txn_id, step, nameOrig, nameDest, amount FROM movements),
timed AS (
  SELECT txn_id,
         count(*) OVER sent AS sent_before,
         sum(amount) OVER sent AS sent_amount_before,
         count(*) OVER (PARTITION BY nameOrig ORDER BY step RANGE BETWEEN 24 PRECEDING AND 1 PRECEDING) AS sent_last_24h,
         step - max(step) OVER sent AS hours_since_sent,
         CASE WHEN nameDest IS NULL THEN 0 ELSE count(*) OVER received END AS received_before,
         CASE WHEN nameDest IS NOT NULL THEN count(*) OVER pair = 0 END AS first_contact
  FROM ledger WHERE step IS NOT NULL
  WINDOW sent AS (PARTITION BY nameOrig ORDER BY step RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
         received AS (PARTITION BY nameDest ORDER BY step RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
         pair AS (PARTITION BY nameOrig, nameDest ORDER BY step RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT txn_id, coalesce(sent_before, 0) AS sent_before,
       CAST(coalesce(sent_amount_before, 0) AS DECIMAL(38,2)) AS sent_amount_before,
       coalesce(sent_last_24h, 0) AS sent_last_24h, hours_since_sent,
       coalesce(received_before, 0) AS received_before, first_contact
FROM ledger LEFT JOIN timed USING (txn_id)
