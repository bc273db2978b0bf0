"""Hand-made boundary rows: every score, band edge, period, NULLs and a tie."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgers import boundary_ledger
from txrisk.functions.measures import mean_money, pct
from txrisk.operators import balances, evaluation, summaries

# txn_id: (signals F1..F5, score, tier, band, period)
EXPECTED = {
    1: ((2, 2, 2, 1, 1), 8, "Critical", 6, 1),
    2: ((2, 2, 2, 0, 1), 7, "Critical", 4, 1),
    3: ((2, 0, 2, 1, 1), 6, "Critical", 4, 2),
    4: ((2, 2, 0, 1, 0), 5, "High", 5, 2),
    5: ((2, 2, 0, 0, 0), 4, "High", 5, 3),
    6: ((0, 0, 2, 0, 1), 3, "Medium", 2, 3),
    7: ((2, 0, 0, 0, 0), 2, "Medium", 4, 4),
    8: ((0, 0, 0, 0, 1), 1, "Low", 3, 4),
    9: ((0, 0, 0, 0, 0), 0, "Low", 1, 4),
    10: ((0, 0, 0, 0, 0), 0, "Low", 1, 4),
    11: ((0, 0, 0, 0, 0), 0, "Low", 6, 4),
    12: ((2, 2, 0, 0, 0), 4, "High", 5, 3),
}


@pytest.fixture(scope="module", params=[1, 3])
def ledger(spark, request):
    return boundary_ledger(spark, copies=request.param)


def test_overview(ledger):
    row = summaries.fraud_overview(ledger).collect()[0]
    assert tuple(row) == (
        12, 4, 33.33, Decimal("1410000.00"), Decimal("352500.00"), Decimal("380000.00"), Decimal("1000000.00")
    )


def test_confusion_matrix(ledger):
    got = {(r["isFraud"], r["isFlaggedFraud"]): r["transaction_count"] for r in evaluation.confusion_matrix(ledger).collect()}
    assert got == {(1, 1): 1, (1, 0): 3, (0, 1): 1, (0, 0): 6, (None, 0): 1}
    names = {(r["isFraud"], r["isFlaggedFraud"]): r["classification"] for r in evaluation.confusion_matrix(ledger).collect()}
    assert names[(None, 0)] is None
    assert names[(1, 0)] == "False Negative — Fraud MISSED by system"


def test_balance_drainage(ledger):
    got = {r["isFraud"]: (r["drained_to_zero_count"], r["transactions"], r["drained_to_zero_pct"]) for r in balances.balance_drainage(ledger).collect()}
    assert got == {1: (3, 3, 100.0), 0: (1, 4, 25.0)}


def test_destination_anomaly(ledger):
    got = {r["type"]: (r["suspicious_dest_balance"], r["total_transactions"], r["suspicious_pct"]) for r in balances.destination_anomaly(ledger).collect()}
    assert got == {"TRANSFER": (2, 4, 50.0), "CASH_OUT": (1, 3, 33.33)}


def test_exact_rounding(spark):
    row = spark.range(1).select(
        pct(F.lit(23), F.lit(160)).alias("a"),
        pct(F.lit(201), F.lit(20000)).alias("b"),
        mean_money(F.lit(Decimal("100.00")), F.lit(20001)).alias("c"),
        mean_money(F.lit(Decimal("-0.05")), F.lit(2)).alias("d"),
        pct(F.lit(1), F.lit(0)).alias("e"),
    ).collect()[0]
    assert (row["a"], row["b"], row["c"], row["d"], row["e"]) == (14.38, 1.01, Decimal("0.00"), Decimal("-0.03"), None)


def test_empty_ledger(spark, ledger):
    empty = ledger.where("false")
    row = summaries.fraud_overview(empty).collect()[0]
    assert tuple(row) == (0, None, None, Decimal("0.00"), None, None, None)
    assert summaries.review_threshold(empty).count() == 0
