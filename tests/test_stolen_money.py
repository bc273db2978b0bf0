"""Stolen money followed from account to account, on made-up ledgers."""

import random
from collections import defaultdict
from decimal import Decimal

import pytest
from ledgers import ledger

from txrisk.operators.money_trace import stolen_money_trace
from txrisk.plans import jobs
from txrisk.sources.tables import read_movements, read_table


def movement_by_movement(rows):
    """``{account: (received, passed_on, cashed_out, held)}``, one movement after the other."""
    held, totals = defaultdict(Decimal), defaultdict(lambda: [Decimal(0)] * 3)
    rows = [r for r in set(rows) if r[1] is not None and r[3] is not None and r[3] > 0]
    transfers = [r for r in rows if r[2] == "TRANSFER" and r[5] is not None and r[4] != r[5]]
    cash_outs = [r for r in rows if r[2] == "CASH_OUT"]
    for step in sorted({r[1] for r in rows}):
        arrived = defaultdict(Decimal)
        for r in sorted(r for r in transfers if r[1] == step):
            taken = min(r[3], held[r[4]])
            held[r[4]] -= taken
            totals[r[4]][1] += taken
            arrived[r[5]] += r[3] if r[6] == 1 else taken
        for account, amount in arrived.items():
            held[account] += amount
            totals[account][0] += amount
        for r in (r for r in cash_outs if r[1] == step):
            taken = min(r[3], held[r[4]])
            held[r[4]] -= taken
            totals[r[4]][2] += taken
    return {account: (*sums, held[account]) for account, sums in totals.items() if sums[0] > 0}


def traced(spark, own, partner):
    return {r["account"]: tuple(r)[1:] for r in stolen_money_trace(ledger(spark, own), ledger(spark, partner)).collect()}


def test_a_theft_split_over_two_accounts(spark):
    rows = [
        (1, 1, "TRANSFER", Decimal("100.00"), "victim", "mule", 1),
        (2, 1, "TRANSFER", Decimal("50.00"), "mule", "early", 0),  # the mule holds nothing yet
        (3, 2, "TRANSFER", Decimal("70.01"), "mule", "a", 0),
        (4, 2, "TRANSFER", Decimal("70.00"), "mule", "b", 0),  # only 29.99 are left
        (5, 2, "CASH_OUT", Decimal("20.00"), "b", "shop", 0),  # in the hour it arrives
        (6, 3, "CASH_OUT", Decimal("500.00"), "a", None, None),
    ]
    want = {
        "mule": (Decimal("100.00"), Decimal("100.00"), Decimal(0), Decimal(0)),
        "a": (Decimal("70.01"), Decimal(0), Decimal("70.01"), Decimal(0)),
        "b": (Decimal("29.99"), Decimal(0), Decimal("20.00"), Decimal("9.99")),
    }
    assert traced(spark, rows[:3] * 2, rows[3:]) == want


@pytest.mark.parametrize("seed", [1, 2])
def test_matches_following_each_movement(spark, seed):
    rng = random.Random(seed)
    names = ["C0"] * 8 + [f"C{i}" for i in range(1, 16)]  # one account is in a third of all rows
    rows = [
        (
            i, rng.choice([None, *range(1, 25)]), rng.choice(["TRANSFER", "TRANSFER", "CASH_OUT", "PAYMENT", "transfer"]),
            rng.choice([None, Decimal(0), Decimal(-5), *[Decimal(rng.randint(1, 99999)) / 100] * 9]),
            rng.choice(names), rng.choice([None, *names]), rng.choice([None, *[0] * 12, 1]),
        )
        for i in range(500)
    ]
    assert traced(spark, rows[::2] * 2, rows[1::2]) == movement_by_movement(rows)


def test_money_that_passes_thirty_accounts(spark):
    rows = [(i, i, "TRANSFER", Decimal(100 - i), f"C{i}", f"C{i + 1}", int(i == 1)) for i in range(1, 31)]
    got = traced(spark, rows, [])
    assert got == movement_by_movement(rows)
    assert got["C31"] == (Decimal(70), 0, 0, Decimal(70))


def test_nothing_stolen(spark):
    rows = [(1, 1, "TRANSFER", Decimal(5), "C1", "C2", 0), (2, 2, "CASH_OUT", Decimal(5), "C2", "C3", 1)]
    assert traced(spark, rows, []) == traced(spark, [], []) == {}


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_whole_ledger(spark, data_root, dataset):
    folder = str(data_root / dataset)
    columns = ["txn_id", "step", "type", "amount", "nameOrig", "nameDest", "isFraud"]
    tables = [read_movements(spark, folder), read_table(spark, folder, "partner_movements")]
    rows = [tuple(r) for table in tables for r in table.select(*columns).where("type in ('TRANSFER', 'CASH_OUT')").collect()]
    got = {r["account"]: tuple(r)[1:] for r in jobs.stolen_money_trace(spark, folder).collect()}
    assert got == movement_by_movement(rows)
    assert all(r[0] == sum(r[1:]) for r in got.values())
