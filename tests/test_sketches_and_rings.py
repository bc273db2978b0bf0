"""Approximate answers within their bounds; fraud rings against a union-find."""

import random

import pytest

from duck_compare import duck_rows
from pyspark.sql import functions as F

from txrisk.operators.components import component_labels
from txrisk.operators import weights
from txrisk.plans import jobs
from txrisk.sources.tables import conform

DATASETS = ["sf0.01", "odd"]


@pytest.mark.parametrize("dataset", DATASETS)
def test_distinct_accounts_within_five_percent(spark, data_root, dataset):
    d = data_root / dataset
    got = {r["type"]: r for r in jobs.approx_distinct_accounts(spark, str(d)).collect()}
    _, exact = duck_rows(d, """
        SELECT type, count(DISTINCT txn_id), count(DISTINCT nameOrig), count(DISTINCT nameDest)
        FROM movements GROUP BY type""")
    assert len(got) == len(exact)
    for kind, n, senders, receivers in exact:
        row = got[kind]
        assert row["transactions"] == n
        assert abs(row["senders"] - senders) <= 0.05 * senders
        assert abs(row["receivers"] - receivers) <= 0.05 * receivers


@pytest.mark.parametrize("dataset", DATASETS)
def test_quantile_ranks_within_one_percent(spark, data_root, dataset):
    d = data_root / dataset
    _, amounts = duck_rows(d, """
        SELECT type, isFraud, list(amount ORDER BY amount)
        FROM (SELECT DISTINCT * FROM movements WHERE amount IS NOT NULL) GROUP BY type, isFraud""")
    by_group = {(t, f): values for t, f, values in amounts}
    rows = jobs.amount_quantiles(spark, str(d)).collect()
    assert len(rows) == len(by_group)
    for r in rows:
        values = by_group[(r["type"], r["isFraud"])]
        n = len(values)
        assert r["n"] == n
        slack = max(1, 0.01 * n)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = r[col]
            lo = sum(1 for x in values if x < v) + 1
            hi = sum(1 for x in values if x <= v)
            target = q * n
            assert lo - slack <= target <= hi + slack, (r, col)


@pytest.mark.parametrize("dataset", DATASETS)
def test_top_receivers_bounds(spark, data_root, dataset):
    d = data_root / dataset
    _, counts = duck_rows(d, """
        SELECT nameDest, count(*) FROM (SELECT DISTINCT * FROM movements)
        WHERE nameDest IS NOT NULL GROUP BY nameDest""")
    (n,) = duck_rows(d, "SELECT count(DISTINCT txn_id) FROM movements")[1][0]
    true = dict(counts)
    got = {r["destination_account"]: r["est_count"] for r in jobs.approx_top_receivers(spark, str(d)).collect()}
    for account, c in true.items():
        if c >= 0.01 * n:
            assert account in got
    for account, est in got.items():
        assert true[account] >= 0.01 * n - 0.001 * n
        assert abs(est - true[account]) <= 0.001 * n


def _components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for x in list(parent):
        members.setdefault(find(x), []).append(x)
    return members


@pytest.mark.parametrize("dataset", DATASETS)
def test_fraud_rings_match_union_find(spark, data_root, dataset):
    d = data_root / dataset
    _, edges = duck_rows(d, """
        SELECT nameOrig, nameDest FROM (SELECT DISTINCT * FROM movements)
        WHERE isFraud = 1 AND nameOrig IS NOT NULL AND nameDest IS NOT NULL AND nameOrig <> nameDest""")
    members = _components(edges)
    root_of = {x: min(ms) for ms in members.values() for x in ms}
    edge_count = {}
    for a, _ in edges:
        edge_count[root_of[a]] = edge_count.get(root_of[a], 0) + 1
    want = sorted(
        (x, root_of[x], len(members[next(r for r in members if x in members[r])]), edge_count[root_of[x]])
        for x in root_of
    )
    got = sorted(tuple(r) for r in jobs.fraud_ring_components(spark, str(d)).collect())
    assert got == want


def test_weight_fit_shape(spark, data_root):
    rows = jobs.signal_weight_fit(spark, str(data_root / "sf0.01")).collect()
    assert [r["signal"] for r in rows] == [
        "signal_type", "signal_high_value", "signal_drained", "signal_dest_unchanged", "signal_large_relative"
    ]
    assert all(0 <= r["fitted_points"] <= 2 for r in rows)
    assert max(r["fitted_points"] for r in rows) == 2


def test_signals_beside_one_that_all_frauds_fire_earn_points(spark):
    # Made-up movements: all frauds are transfers, and most of them drain the sender.
    kinds = [("TRANSFER", 0, 1, 90), ("TRANSFER", 50, 1, 10), ("TRANSFER", 0, 0, 100), ("TRANSFER", 50, 0, 900), ("PAYMENT", 50, 0, 5000)]
    rows = [(kind, left, fraud) for kind, left, fraud, count in kinds for _ in range(count)]
    ledger = conform(spark.createDataFrame(rows, "type string, newbalanceOrig int, isFraud int").select(
        F.monotonically_increasing_id().alias("txn_id"), "*", F.lit(100).alias("oldbalanceOrg"), F.lit(50).alias("amount")
    ))
    fit = {row["signal"]: row for row in weights.signal_weight_fit(ledger).collect()}
    assert fit["signal_type"]["fitted_points"] >= 1 and fit["signal_drained"]["fitted_points"] >= 1
    assert fit["signal_type"]["weight"] < 10


def _shuffled_chain(prefix, size, seed):
    names = [f"{prefix}{i:05d}" for i in range(size)]
    random.Random(seed).shuffle(names)
    return names


def test_components_of_long_chains_a_star_and_a_pair(spark):
    # Made-up account graph: chains whose names lie in random order along them,
    # one chain with the smallest name beside the largest, a star, a lone pair.
    chains = [_shuffled_chain("A", 300, 1), _shuffled_chain("B", 5000, 2)]
    ordered = [f"C{i:05d}" for i in range(200)]
    chains.append(ordered[1:100] + [ordered[0], ordered[-1]] + ordered[100:-1])
    edges = [pair for chain in chains for pair in zip(chain, chain[1:], strict=False)]
    edges += [("S000", f"S{i:03d}") for i in range(1, 51)] + [("P2", "P1"), ("P1", "P1"), (None, "P1")]
    df = spark.createDataFrame(edges[::-1], "src string, dst string").repartition(7)
    got = {r["node"]: r["label"] for r in component_labels(df).collect()}
    want = {name: min(chain) for chain in chains for name in chain}
    want.update({f"S{i:03d}": "S000" for i in range(51)})
    want.update({"P1": "P1", "P2": "P1"})
    assert got == want
