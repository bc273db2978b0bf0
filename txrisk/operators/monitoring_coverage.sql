-- Rows and types left unmonitored, and fraud still covered, watching risky types only.
WITH ledger AS (SELECT DISTINCT * FROM movements),
agg AS (
  SELECT count(*) FILTER (WHERE type IN ('TRANSFER', 'CASH_OUT')) AS m, count(*) AS a,
         count(DISTINCT type) FILTER (WHERE type NOT IN ('TRANSFER', 'CASH_OUT')) AS ot,
         count(DISTINCT type) AS all_types,
         count(*) FILTER (WHERE isFraud = 1 AND type IN ('TRANSFER', 'CASH_OUT')) AS cf,
         count(*) FILTER (WHERE isFraud = 1) AS af
  FROM ledger
)
SELECT m AS monitored_rows, a AS all_rows, CAST((20000 * CAST((a - m) AS HUGEINT) + a) // (2 * nullif(a, 0)) AS DOUBLE) / 100 AS unmonitored_rows_pct,
       CAST((20000 * CAST(ot AS HUGEINT) + all_types) // (2 * nullif(all_types, 0)) AS DOUBLE) / 100 AS unmonitored_types_pct, CAST((20000 * CAST(cf AS HUGEINT) + af) // (2 * nullif(af, 0)) AS DOUBLE) / 100 AS fraud_covered_pct
FROM agg
