-- Every movement with its latest decided label.
WITH ledger AS (SELECT DISTINCT * FROM movements),
wins AS (
  SELECT txn_id, arg_max(is_fraud, (decided_at, update_id)) AS is_fraud,
         arg_max(source, (decided_at, update_id)) AS label_source, max(decided_at) AS label_decided_at
  FROM label_updates GROUP BY txn_id
)
SELECT l.txn_id, step, type, amount, nameOrig, oldbalanceOrg, newbalanceOrig, nameDest,
       oldbalanceDest, newbalanceDest,
       CAST(CASE WHEN w.txn_id IS NOT NULL THEN w.is_fraud ELSE l.isFraud END AS TINYINT) AS isFraud,
       isFlaggedFraud, loaded_at, w.label_source, w.label_decided_at
FROM ledger l LEFT JOIN wins w ON w.txn_id = l.txn_id ORDER BY l.txn_id
