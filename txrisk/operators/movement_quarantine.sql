-- Movements failing validation, with the first failing rule.
WITH ledger AS (SELECT DISTINCT * FROM movements),
r AS (
  SELECT txn_id, type, step, amount,
         CASE WHEN step IS NULL OR step < 1 THEN 'bad_step'
              WHEN type IS NULL OR type NOT IN ('CASH_IN', 'CASH_OUT', 'DEBIT', 'PAYMENT', 'TRANSFER') THEN 'bad_type'
              WHEN amount IS NULL OR amount < 0 THEN 'bad_amount'
              WHEN nameDest IS NULL THEN 'missing_receiver' END AS reason
  FROM ledger
)
SELECT txn_id, reason, type, step, amount FROM r WHERE reason IS NOT NULL ORDER BY txn_id
