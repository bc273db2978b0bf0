-- Transfers into an account cashed out by it within one hour.
WITH ledger AS (SELECT DISTINCT * FROM movements)
SELECT t.txn_id AS transfer_txn_id, c.txn_id AS cashout_txn_id, t.nameDest AS account,
       t.step AS transfer_step, c.step AS cashout_step, t.amount AS transfer_amount,
       c.amount AS cashout_amount, t.isFraud AS transfer_is_fraud, c.isFraud AS cashout_is_fraud
FROM ledger t JOIN ledger c
  ON c.nameOrig = t.nameDest AND c.step BETWEEN t.step AND t.step + 1
WHERE t.type = 'TRANSFER' AND c.type = 'CASH_OUT'
ORDER BY transfer_txn_id, cashout_txn_id
