-- Per sender of fraud: movements, frauds, first hour seen, first fraud hour and the lag between them.
WITH ledger AS (SELECT DISTINCT txn_id, nameOrig, step, isFraud FROM movements),
agg AS (SELECT nameOrig, count(*) AS movements, count(*) FILTER (WHERE isFraud = 1) AS frauds,
               min(step) AS first_seen, min(step) FILTER (WHERE isFraud = 1) AS first_fraud
        FROM ledger GROUP BY nameOrig)
SELECT nameOrig AS sender_account, movements, frauds AS fraud_transactions, first_seen AS first_seen_hour,
       first_fraud AS first_fraud_hour, first_fraud - first_seen AS hours_to_first_fraud
FROM agg WHERE frauds > 0
ORDER BY hours_to_first_fraud DESC NULLS LAST, sender_account NULLS LAST
