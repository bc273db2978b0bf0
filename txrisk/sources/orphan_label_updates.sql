-- Decisions naming a movement absent from the ledger.
SELECT * FROM label_updates u
WHERE NOT EXISTS (SELECT 1 FROM movements m WHERE m.txn_id = u.txn_id)
ORDER BY update_id
