-- Every account touched by fraud: what it sent and received in fraud.
WITH ledger AS (SELECT DISTINCT * FROM movements WHERE isFraud = 1),
ends AS (
  SELECT nameOrig AS account, true AS sent, amount FROM ledger
  UNION ALL SELECT nameDest, false, amount FROM ledger
),
agg AS (
  SELECT account, count(*) FILTER (WHERE sent) AS sent_count,
         CAST(coalesce(sum(amount) FILTER (WHERE sent), 0) AS DECIMAL(38,2)) AS sent_value,
         count(*) FILTER (WHERE NOT sent) AS received_count,
         CAST(coalesce(sum(amount) FILTER (WHERE NOT sent), 0) AS DECIMAL(38,2)) AS received_value
  FROM ends WHERE account IS NOT NULL GROUP BY account
)
SELECT *, CASE WHEN sent_count > 0 AND received_count > 0 THEN 'both'
               WHEN sent_count > 0 THEN 'sender' ELSE 'receiver' END AS role
FROM agg ORDER BY account
