-- Fraud measures per amount band from the amount_bands table.
WITH ledger AS (SELECT DISTINCT * FROM movements),
last_band AS (SELECT max(band_no) AS b FROM amount_bands),
banded AS (
  SELECT l.*, coalesce(
           (SELECT min(band_no) FROM amount_bands ab
             WHERE ab.upper_amount > l.amount AND ab.band_no < (SELECT b FROM last_band)),
           (SELECT b FROM last_band)) AS band_no
  FROM ledger l
),
agg AS (
  SELECT band_no, count(*) AS n, sum(isFraud) AS frauds,
         sum(CASE WHEN isFraud = 1 THEN amount ELSE 0 END) AS v
  FROM banded GROUP BY band_no
)
SELECT ab.label AS amount_band, n AS total_transactions, frauds AS fraud_cases,
       CAST((20000 * CAST(frauds AS HUGEINT) + n) // (2 * n) AS DOUBLE) / 100 AS fraud_rate_pct,
       CAST(coalesce(v, 0) AS DECIMAL(38,2)) AS fraud_value
FROM agg JOIN amount_bands ab USING (band_no) ORDER BY band_no
