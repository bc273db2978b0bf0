-- The ten movements with the smallest txn_id.
SELECT DISTINCT * FROM movements ORDER BY txn_id LIMIT 10
