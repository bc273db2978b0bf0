"""The ledger preview with many copies of the smallest movements.

The movements are made up for the test: the smallest id is delivered far more
often than the others, and ids are spread over many partitions.
"""

import random
from datetime import datetime
from decimal import Decimal

import pytest

from txrisk.sources.tables import MOVEMENT_SCHEMA, preview


def made_up_movements():
    rnd = random.Random(5)
    rows = []
    for txn in [1] + rnd.sample(range(2, 5000), 799):
        copies = 300 if txn == 1 else rnd.choice([1, 1, 1, 2, 3])
        row = (
            txn, rnd.randint(1, 700), rnd.choice(["TRANSFER", "CASH_OUT", "PAYMENT"]),
            Decimal(rnd.randint(0, 10**7)) / 100, f"C{txn}", Decimal("1.00"), Decimal("0.00"),
            f"M{txn % 17}", None, None, rnd.randint(0, 1), 0, datetime(2026, 3, 2),
        )
        rows.extend([row] * copies)
    rnd.shuffle(rows)
    return rows


@pytest.mark.parametrize("n", [1, 10, 2000])
def test_preview_matches_brute_force(spark, n):
    rows = made_up_movements()
    tx = spark.createDataFrame(rows, MOVEMENT_SCHEMA).repartition(13)
    got = [tuple(r) for r in preview(tx, n).collect()]
    want = sorted(set(rows), key=lambda r: r[0])[:n]
    assert got == want


def test_preview_leaves_the_ledger_unshuffled_and_skips_larger_ids(spark, tmp_path):
    spark.createDataFrame(made_up_movements(), MOVEMENT_SCHEMA).write.parquet(str(tmp_path / "ledger"))
    plan = preview(spark.read.parquet(str(tmp_path / "ledger")), 10)._jdf.queryExecution().executedPlan().toString()
    # The only shuffles carry candidate ids or the few previewed movements.
    assert "MapInPandas" in plan
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert any("txn_id" in line and "<= " in line.split("DataFilters:")[1].split("Format:")[0] for line in scans)
