"""Label versions when one movement holds most of the decisions.

The decisions are made up for the test: one hot movement with long and short
runs of the same label (so runs cross several ranges, and some ranges hold a
single run), re-sent decisions at the same instant, many small movements,
and decisions for a movement the ledger does not hold.
"""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import types as T

from txrisk.sources import labels

UPDATE_SCHEMA = T.StructType([
    T.StructField("update_id", T.LongType()),
    T.StructField("txn_id", T.LongType()),
    T.StructField("is_fraud", T.ByteType()),
    T.StructField("decided_at", T.TimestampType()),
    T.StructField("source", T.StringType()),
])
START = datetime(2026, 3, 1)
HOT = 7


def made_up_decisions():
    rnd = random.Random(11)
    rows = []
    uid = 0

    def add(txn, label, at):
        nonlocal uid
        uid += 1
        rows.append((uid, txn, label, at, rnd.choice(["chargeback", "analyst", "partner"])))

    label, at = 0, START
    while uid < 3000:
        run = rnd.choice([1, 2, 5, 40, 400, 900])
        for _ in range(run):
            if rnd.random() < 0.3:
                at = at + timedelta(seconds=rnd.randint(1, 90))
            add(HOT, label, at)
        label = 1 - label
    for txn in range(100, 700):
        for _ in range(rnd.randint(1, 4)):
            add(txn, rnd.randint(0, 1), START + timedelta(minutes=rnd.randint(0, 30)))
    add(99999, 1, START)
    rnd.shuffle(rows)
    return rows


def brute_force(rows, known):
    by_txn = {}
    for r in rows:
        if r[1] in known:
            by_txn.setdefault(r[1], []).append(r)
    out = []
    for txn, decisions in by_txn.items():
        decisions.sort(key=lambda r: (r[3], r[0]))
        starts = [r for i, r in enumerate(decisions) if i == 0 or r[2] != decisions[i - 1][2]]
        for i, r in enumerate(starts):
            valid_to = starts[i + 1][3] if i + 1 < len(starts) else None
            out.append((txn, r[2], r[3], valid_to, r[0], r[4], valid_to is None))
    return sorted(out, key=lambda r: (r[0], r[2], r[4]))


@pytest.mark.parametrize("partitions", [8, 37])
def test_hot_movement_versions_match_brute_force(spark, partitions):
    rows = made_up_decisions()
    known = {HOT} | set(range(100, 700))
    # Repeated copies of the hot movement, as re-delivered by the feed.
    ids = [(t,) for t in sorted(known)] + [(HOT,)] * 50
    tx = spark.createDataFrame(ids, "txn_id long")
    updates = spark.createDataFrame(rows, UPDATE_SCHEMA)
    # Keep every range apart: merged small ranges would never test the edges.
    settings = {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    previous = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        df = labels.label_history(tx, updates)
        got = [tuple(r) for r in df.orderBy("txn_id", "valid_from", "update_id").collect()]
    finally:
        for k, v in previous.items():
            spark.conf.set(k, v)
    assert df.columns == ["txn_id", "is_fraud", "valid_from", "valid_to", "update_id", "source", "is_current"]
    assert got == brute_force(rows, known)

