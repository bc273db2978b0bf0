"""Mined fraud rules against a full search over all combinations of traits."""

import random
from collections import Counter
from decimal import Decimal
from fractions import Fraction
from itertools import combinations

import pytest
from ledgers import ledger
from pyspark.sql import functions as F

from txrisk.operators.rule_mining import MONEY_COLUMNS, TRAITS, fraud_rule_mining
from txrisk.plans import jobs
from txrisk.sources.tables import read_movements

EDGES = [(10_000, "1. Under 10K"), (50_000, "2. 10K-50K"), (100_000, "3. 50K-100K"), (500_000, "4. 100K-500K"), (1_000_000, "5. 500K-1M")]


def band(amount, labels):
    if amount is None or amount == 0:
        return None if amount is None else "zero"
    return labels[sum(amount >= edge for edge, _ in EDGES)]


def full_search(rows, labels, min_share):
    """``{rule: (movements, frauds)}`` for ``(type, step, five amounts, isFraud)`` rows."""
    movements, frauds = Counter(), Counter()
    for kind, step, *amounts, fraud in rows:
        traits = (kind, None if step is None else (step - 1) % 24, *[band(a, labels) for a in amounts])
        present = [i for i, value in enumerate(traits) if value is not None]
        for n in range(len(present) + 1):
            for chosen in combinations(present, n):
                rule = tuple(v if i in chosen else None for i, v in enumerate(traits))
                movements[rule] += 1
                frauds[rule] += fraud == 1
    nothing = (None,) * len(TRAITS)
    least = Fraction(str(min_share)) * frauds[nothing]

    def stands_out(rule):
        asked = [i for i, value in enumerate(rule) if value is not None]
        parts = [tuple(v if i in kept else None for i, v in enumerate(rule)) for n in range(len(asked)) for kept in combinations(asked, n)]
        return bool(asked) and all(frauds[rule] * movements[p] > frauds[p] * movements[rule] for p in parts)

    return {rule: (movements[rule], n) for rule, n in frauds.items() if n > 0 and n >= least and stands_out(rule)}


def found(result):
    return {tuple(r)[:7]: (r["movements"], r["frauds"]) for r in result}


@pytest.mark.parametrize("dataset, min_share", [("sf0.001", 0.05), ("odd", 0.2)])
def test_same_rules_as_a_full_search(spark, data_root, dataset, min_share):
    folder = str(data_root / dataset)
    tx, bands = read_movements(spark, folder), jobs._bands(spark, folder)
    rows = [tuple(r)[1:] for r in tx.select("txn_id", "type", "step", *MONEY_COLUMNS, "isFraud").distinct().collect()]
    labels = [b.label for b in sorted(bands, key=lambda b: b.band_no)]
    result = fraud_rule_mining(tx, bands, min_share).collect()
    want = full_search(rows, labels, min_share)
    assert want and found(result) == want
    rate = sum(r[-1] == 1 for r in rows) / len(rows)
    assert [r["lift"] for r in result] == pytest.approx([r["frauds"] / r["movements"] / rate for r in result])


def test_a_rule_needs_both_of_its_traits(spark):
    rng = random.Random(4)
    rows = []
    for i in range(400):
        kind, step = rng.choice(["TRANSFER", "PAYMENT"]), rng.choice([3, 27, 12])
        rows.append((i, step, kind, Decimal(5), "C1", "C2", int(kind == "TRANSFER" and step != 12)))
    result = fraud_rule_mining(ledger(spark, rows * 2)).collect()
    frauds = sum(r[6] for r in rows)
    assert found(result)[("TRANSFER", 2, *[None] * 5)] == (frauds, frauds)
    assert len(result) == 3  # the type alone, the hour alone, and both


def test_no_fraud_and_no_rows(spark):
    rows = [(1, 1, "TRANSFER", Decimal(5), "C1", "C2", 0)]
    assert fraud_rule_mining(ledger(spark, rows)).isEmpty()
    assert fraud_rule_mining(ledger(spark, rows).where(F.lit(False))).isEmpty()
