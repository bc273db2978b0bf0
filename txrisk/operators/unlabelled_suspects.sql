-- Risky movements to a zero-balance receiver that are labelled legitimate.
SELECT DISTINCT txn_id, step, type, amount, nameOrig, nameDest
FROM movements
WHERE type IN ('TRANSFER', 'CASH_OUT') AND oldbalanceDest = 0 AND newbalanceDest = 0
  AND amount > 0 AND isFraud = 0
ORDER BY txn_id
