-- Movements whose decisions disagree.
SELECT txn_id, count(*) AS decisions, count(*) FILTER (WHERE is_fraud = 1) AS fraud_votes,
       count(*) FILTER (WHERE is_fraud = 0) AS not_fraud_votes,
       arg_max(is_fraud, (decided_at, update_id)) AS final_is_fraud
FROM label_updates GROUP BY txn_id
HAVING count(*) FILTER (WHERE is_fraud = 1) > 0 AND count(*) FILTER (WHERE is_fraud = 0) > 0
ORDER BY txn_id
