-- The curated ledger: every valid movement once.
SELECT DISTINCT * FROM movements
WHERE step >= 1 AND type IN ('CASH_IN', 'CASH_OUT', 'DEBIT', 'PAYMENT', 'TRANSFER')
  AND amount >= 0 AND nameDest IS NOT NULL
ORDER BY txn_id
