"""The published counts of the 29,999-movement extract are reproduced."""

from ledgers import PUBLISHED_COUNTS, published_ledger
from txrisk.operators import evaluation, summaries


def test_overview_and_types(spark):
    tx = published_ledger(spark)
    row = summaries.fraud_overview(tx).collect()[0]
    assert (row["total_transactions"], row["total_fraud_cases"], row["fraud_rate_pct"]) == (29999, 84, 0.28)
    rates = {r["transaction_type"]: (r["total_transactions"], r["fraud_cases"], r["fraud_rate_pct"]) for r in summaries.fraud_by_type(tx).collect()}
    assert rates == {
        "CASH_OUT": (6528, 43, 0.66),
        "TRANSFER": (2874, 41, 1.43),
        "PAYMENT": (14537, 0, 0.0),
        "DEBIT": (530, 0, 0.0),
        "CASH_IN": (5530, 0, 0.0),
    }
    assert sum(n for n, _ in PUBLISHED_COUNTS.values()) == 29999


def test_confusion_and_coverage(spark):
    tx = published_ledger(spark)
    cells = {r["classification"]: r["transaction_count"] for r in evaluation.confusion_matrix(tx).collect()}
    assert cells == {
        "False Negative — Fraud MISSED by system": 84,
        "True Negative  — Correctly ignored": 29915,
    }
    cov = summaries.monitoring_coverage(tx).collect()[0]
    assert (cov["unmonitored_rows_pct"], cov["unmonitored_types_pct"], cov["fraud_covered_pct"]) == (68.66, 60.0, 100.0)
    comp = {r["detector"]: r for r in evaluation.detector_comparison(tx).collect()}
    assert (comp["existing_flag"]["tp"], comp["existing_flag"]["fn"], comp["existing_flag"]["miss_rate_pct"]) == (0, 84, 100.0)
