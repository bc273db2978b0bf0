-- The existing flag's confusion cells per type.
WITH ledger AS (SELECT DISTINCT * FROM movements)
SELECT type,
       count(*) FILTER (WHERE isFraud = 1 AND isFlaggedFraud = 1) AS tp,
       count(*) FILTER (WHERE isFraud = 1 AND isFlaggedFraud = 0) AS fn,
       count(*) FILTER (WHERE isFraud = 0 AND isFlaggedFraud = 1) AS fp,
       count(*) FILTER (WHERE isFraud = 0 AND isFlaggedFraud = 0) AS tn,
       count(*) FILTER (WHERE isFraud IS NULL OR isFlaggedFraud IS NULL) AS unknown
FROM ledger GROUP BY type ORDER BY type NULLS LAST
