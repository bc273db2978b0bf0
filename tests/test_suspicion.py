"""Suspicion that spreads along the money, against exact solutions, on made-up ledgers."""

import random
from decimal import Decimal

import numpy as np
import pytest
from ledgers import ledger

from txrisk.operators.suspicion import account_suspicion_rank
from txrisk.plans import jobs
from txrisk.sources.tables import read_movements, read_table


def flows_of(rows):
    return [r for r in set(rows) if r[2] in ("TRANSFER", "CASH_OUT") and r[3] and r[3] > 0 and r[5] is not None and r[4] != r[5]]


def known_mules(flows):
    return {r[5] for r in flows if r[2] == "TRANSFER" and r[6] == 1}


def solved(rows, damping):
    """The solution of the linear equations, as one dense matrix."""
    flows = flows_of(rows)
    place = {name: i for i, name in enumerate(sorted({name for r in flows for name in r[4:6]}))}
    sent = np.zeros((len(place), len(place)))
    for r in flows:
        sent[place[r[5]], place[r[4]]] += float(r[3])
    shares = sent / np.maximum(sent.sum(axis=0), 1e-300)
    mules = known_mules(flows)
    start = np.array([float(name in mules) for name in place])
    return dict(zip(place, np.linalg.solve(np.eye(len(place)) - damping * shares, start), strict=True)), mules


@pytest.mark.parametrize("damping", [0.85, 0.5, 0.0])
def test_matches_the_equations(spark, damping):
    rng = random.Random(3)
    names = ["C0"] * 8 + [f"C{i}" for i in range(1, 25)]  # one account is in a third of all rows
    rows = [
        (
            i, None, rng.choice(["TRANSFER", "CASH_OUT", "PAYMENT"]), rng.choice([None, Decimal(0), *[Decimal(rng.randint(1, 9999))] * 9]),
            rng.choice(names), rng.choice([None, *names]), rng.choice([None, *[0] * 30, 1]),
        )
        for i in range(200)
    ]
    rows += [(300, 1, "TRANSFER", Decimal(5), "far", "away", 0), (301, 1, "TRANSFER", Decimal(5), "away", "far", 0)]
    result = account_suspicion_rank(ledger(spark, rows[::2] * 2), ledger(spark, rows[1::2]), damping).collect()
    want, mules = solved(rows, damping)
    assert {r["account"] for r in result if r["known_mule"]} == mules
    got = {r["account"]: r["suspicion"] for r in result}
    assert got == pytest.approx(want, rel=1e-4, abs=1e-12)
    assert got["far"] == got["away"] == 0
    assert list(got.values()) == sorted(got.values(), reverse=True)


def test_a_trail_over_twenty_accounts(spark):
    rows = [(i, 1, "TRANSFER", Decimal(7), f"C{i:02}", f"C{i + 1:02}", int(i == 1)) for i in range(1, 21)]
    result = account_suspicion_rank(ledger(spark, rows), ledger(spark, [])).collect()
    assert [r["account"] for r in result] == [f"C{i:02}" for i in range(2, 22)] + ["C01"]
    assert [r["suspicion"] for r in result] == pytest.approx([0.85**i for i in range(20)] + [0])


def test_without_fraud_or_rows(spark):
    rows = [(1, 1, "TRANSFER", Decimal(5), "C1", "C2", 0), (2, 2, "CASH_OUT", Decimal(5), "C2", "C3", 1)]
    assert [tuple(r) for r in account_suspicion_rank(ledger(spark, rows), ledger(spark, [])).collect()] == [
        ("C1", False, 0.0), ("C2", False, 0.0), ("C3", False, 0.0)
    ]
    assert account_suspicion_rank(ledger(spark, []), ledger(spark, [])).isEmpty()


def test_whole_ledger_keeps_to_the_equations(spark, data_root):
    folder = str(data_root / "sf0.01")
    columns = ["txn_id", "step", "type", "amount", "nameOrig", "nameDest", "isFraud"]
    tables = [read_movements(spark, folder), read_table(spark, folder, "partner_movements")]
    flows = flows_of([tuple(r) for table in tables for r in table.select(*columns).collect()])
    result = jobs.account_suspicion_rank(spark, folder).collect()
    got = {r["account"]: r["suspicion"] for r in result}
    sent = dict.fromkeys(got, 0.0)
    for r in flows:
        sent[r[4]] += float(r[3])
    mules = known_mules(flows)
    want = {name: float(name in mules) for name in got}
    for r in flows:
        want[r[5]] += 0.85 * got[r[4]] * float(r[3]) / sent[r[4]]
    assert got == pytest.approx(want, rel=1e-5, abs=0)
