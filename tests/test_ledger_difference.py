"""Differences between two ledger copies, on a made-up ledger and on whole ones."""

from datetime import UTC, datetime
from decimal import Decimal

import pytest
from ledgers import boundary_ledger
from pyspark.sql import functions as F

from txrisk.operators.ledger_difference import changed_groups, ledger_difference
from txrisk.plans import jobs
from txrisk.sources.tables import read_movements, read_table


def test_planted_changes(spark):
    first = boundary_ledger(spark)
    assert ledger_difference(first, first).isEmpty()
    second = first.where("txn_id != 3").withColumns({
        "amount": F.when(F.col("txn_id") == 5, Decimal("1.00")).otherwise(F.col("amount")).cast("decimal(18,2)"),
        # Two neighbouring columns swap a value and a NULL.
        "isFraud": F.when(F.col("txn_id") == 1, None).otherwise(F.col("isFraud")).cast("tinyint"),
        "type": F.when(F.col("txn_id") == 11, "DEBIT").otherwise(F.col("type")),
    })
    want = {
        1: ("changed", ["isFraud"], 1, None),
        3: ("removed", [], 1, None),
        5: ("changed", ["amount"], 0, 0),
        11: ("changed", ["type"], None, None),
    }
    assert {r[0]: tuple(r)[1:] for r in ledger_difference(first, second).collect()} == want
    assert changed_groups(first, second).count() == len(want)
    back = {r[0]: r["change"] for r in ledger_difference(second, first).collect()}
    assert back == {1: "changed", 3: "added", 5: "changed", 11: "changed"}
    nothing = first.where(F.lit(False))
    assert {r["change"] for r in ledger_difference(nothing, first).collect()} == {"added"}


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_changes_since_publication(spark, data_root, dataset):
    folder = str(data_root / dataset)
    published = int(datetime(2026, 4, 1, tzinfo=UTC).timestamp() * 1e6)
    decisions = {}
    updates = read_table(spark, folder, "label_updates").select(F.unix_micros("decided_at").alias("at"), "update_id", "txn_id", "is_fraud")
    for at, _, txn_id, label in sorted(tuple(r) for r in updates.collect()):
        decisions.setdefault(txn_id, []).append((at, label))
    want = {}
    rows = read_movements(spark, folder).select("txn_id", "isFraud", F.unix_micros("loaded_at").alias("at")).distinct()
    for txn_id, delivered, at in rows.collect():
        labels = decisions.get(txn_id, [])
        now = labels[-1][1] if labels else delivered
        then = ([delivered] + [label for decided, label in labels if decided <= published])[-1]
        if at > published:
            want[txn_id] = ("added", [], None, now)
        elif now != then:
            want[txn_id] = ("changed", ["isFraud"], then, now)
    assert want
    assert {r[0]: tuple(r)[1:] for r in jobs.ledger_difference(spark, folder).collect()} == want
