"""Freezing policies against a replay of every movement under each of them."""

from collections import defaultdict
from datetime import UTC, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from txrisk.operators.freezing import freeze_policy
from txrisk.sources.tables import read_movements

ORIGIN, HOUR = int(datetime(2026, 3, 1, tzinfo=UTC).timestamp() * 1e6), 3_600_000_000


def replayed(rows):
    known = defaultdict(list)
    for _, _, _, _, receiver, fraud, loaded in rows:
        if fraud == 1 and receiver is not None:
            known[receiver].append(loaded)
    for times in known.values():
        times.sort()
    result = []
    for n in range(1, max(map(len, known.values()), default=0) + 1):
        frozen = {account: times[n - 1] for account, times in known.items() if len(times) >= n}
        stopped = [
            r for r in rows
            if r[1] is not None and any(a in frozen and frozen[a] <= ORIGIN + (r[1] - 1) * HOUR for a in r[3:5])
        ]
        frauds = [r for r in stopped if r[5] == 1]
        value = sum((r[2] for r in frauds if r[2] is not None), Decimal(0))
        result.append((n, len(frozen), len(frauds), value, sum(r[5] == 0 for r in stopped)))
    return result


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_matches_a_replay(spark, data_root, dataset):
    tx = read_movements(spark, str(data_root / dataset))
    columns = ["txn_id", "step", "amount", "nameOrig", "nameDest", "isFraud"]
    # One account, made up for the test, takes part in a third of all movements and of all fraud.
    hot = tx.withColumn("nameDest", F.when(F.col("txn_id") % 3 == 0, F.lit("hot")).otherwise(F.col("nameDest")))
    for ledger in (tx, hot):
        rows = [tuple(r) for r in ledger.select(*columns, F.unix_micros("loaded_at")).distinct().collect()]
        want = replayed(rows)
        assert want and [tuple(r) for r in freeze_policy(ledger).collect()] == want


def test_no_fraud(spark, data_root):
    tx = read_movements(spark, str(data_root / "sf0.001"))
    assert freeze_policy(tx.where("isFraud = 0")).isEmpty()
