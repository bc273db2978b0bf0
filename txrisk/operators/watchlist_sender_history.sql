-- Whole-ledger activity of each sender on the watchlist.
WITH ledger AS (SELECT DISTINCT * FROM movements),
scored AS (
  SELECT *, CAST((CASE WHEN type IN ('TRANSFER', 'CASH_OUT') THEN 2 ELSE 0 END)
          + (CASE WHEN amount > 200000 THEN 2 ELSE 0 END)
          + (CASE WHEN oldbalanceOrg > 0 AND newbalanceOrig = 0 THEN 2 ELSE 0 END)
          + (CASE WHEN oldbalanceDest = 0 AND newbalanceDest = 0 AND amount > 0 THEN 1 ELSE 0 END)
          + (CASE WHEN oldbalanceOrg > 0 AND amount > 0.8 * oldbalanceOrg THEN 1 ELSE 0 END) AS INTEGER) AS risk_score
  FROM ledger
),
listed AS (
  SELECT nameOrig FROM scored WHERE risk_score >= 4
  ORDER BY risk_score DESC, amount DESC NULLS LAST, txn_id LIMIT 50
),
senders AS (SELECT nameOrig, count(*) AS listed FROM listed WHERE nameOrig IS NOT NULL GROUP BY nameOrig)
SELECT s.nameOrig AS sender_account, count(*) AS movements, CAST(sum(l.amount) AS DECIMAL(38,2)) AS total_sent,
       min(l.step) AS first_step, max(l.step) AS last_step, count(DISTINCT l.nameDest) AS distinct_receivers,
       min(s.listed) AS listed, count(*) FILTER (WHERE l.isFraud = 1) AS known_frauds
FROM senders s JOIN ledger l ON l.nameOrig = s.nameOrig
GROUP BY s.nameOrig ORDER BY sender_account
