"""Account histories and mule chains against brute force, on made-up ledgers with hot accounts and long chains."""

import random
from collections import defaultdict
from decimal import Decimal

import pytest
from ledgers import ledger

from txrisk.operators.history import movement_history
from txrisk.operators.mule_chains import mule_chain_depth


def test_history_with_one_account_in_a_third_of_all_rows(spark):
    rng = random.Random(1)
    names = ["C0"] * 10 + [f"C{i}" for i in range(1, 20)]
    rows = [
        (i, rng.choice([None, *range(1, 60)]), "PAYMENT", Decimal(rng.randint(1, 999)), rng.choice(names), rng.choice([None, *names]), 0)
        for i in range(600)
    ]
    got = {r["txn_id"]: tuple(r)[1:] for r in movement_history(ledger(spark, rows * 2)).collect()}
    assert len(got) == len(rows)
    for txn_id, step, _, _, sender, receiver, _ in rows:
        past = [r for r in rows if step is not None and r[1] is not None and r[1] < step]
        sent = [r for r in past if r[4] == sender]
        met = any(r[5] == receiver for r in sent)
        want = (
            len(sent), sum((r[3] for r in sent), Decimal(0)), sum(r[1] >= step - 24 for r in sent),
            step - max(r[1] for r in sent) if sent else None, sum(receiver is not None and r[5] == receiver for r in past),
            None if step is None or receiver is None else not met,
        )
        assert got[txn_id] == want


def test_history_of_rows_without_sender_receiver_or_hour(spark):
    rows = [
        (1, 5, "PAYMENT", Decimal(1), None, "C1", 0), (2, 9, "PAYMENT", Decimal(2), None, "C1", 0), (3, None, "PAYMENT", Decimal(4), None, "C1", 0),
        (4, 40, "PAYMENT", None, None, None, 0), (5, 41, "PAYMENT", Decimal(8), None, None, 0), (6, 41, "PAYMENT", Decimal(8), "C1", "C1", 0),
    ]
    assert {r["txn_id"]: tuple(r)[1:] for r in movement_history(ledger(spark, rows * 3)).collect()} == {
        1: (0, 0, 0, None, 0, True), 2: (1, 1, 1, 4, 1, False), 3: (0, 0, 0, None, 0, None),
        4: (2, 3, 0, 31, 0, None), 5: (3, 3, 1, 1, 0, None), 6: (0, 0, 0, None, 2, True),
    }
    assert movement_history(ledger(spark, rows).limit(0)).collect() == []


def shuffled_columns(node):
    """Names of the columns that each shuffle of a physical plan carries."""
    inner = [node.children().apply(i) for i in range(node.children().size())]
    own = [[node.output().apply(i).name() for i in range(node.output().size())]] if node.nodeName() == "Exchange" else []
    return own + [columns for child in inner for columns in shuffled_columns(child)]


def test_history_shuffles_keys_once_and_never_the_looked_up_sender_totals(spark):
    rows = [(1, 5, "PAYMENT", Decimal(1), "C1", "C2", 0)]
    shuffles = shuffled_columns(movement_history(ledger(spark, rows))._jdf.queryExecution().executedPlan().initialPlan())
    assert any("txn_id" in columns for columns in shuffles)
    for columns in shuffles:
        assert not {"txn_id", "sent_amount_before"} <= set(columns)
        assert not any({old, new} <= set(columns) for old, new in (("nameOrig", "sender"), ("nameDest", "receiver"), ("nameOrig", "from")))


def longest_chains(rows, window):
    """Rings and their longest chains by following every movement in order of time."""
    ring = {name: name for r in rows for name in r[4:6]}
    for _ in ring:
        for r in rows:
            ring[r[4]] = ring[r[5]] = min(ring[r[4]], ring[r[5]])
    depth, longest = defaultdict(int), defaultdict(int)
    for r in sorted((r for r in rows if r[1] is not None), key=lambda r: (r[2] == "CASH_OUT", r[1])):
        first = 0 if r[2] == "CASH_OUT" else 1
        before = max((depth[p[0]] for p in rows if p[2] == "TRANSFER" and p[1] is not None and p[5] == r[4] and first <= r[1] - p[1] <= window), default=0)
        if r[2] == "TRANSFER":
            depth[r[0]] = before + 1
        elif r[2] == "CASH_OUT" and before:
            longest[ring[r[4]]] = max(longest[ring[r[4]]], before + 1)
    return {name: longest[name] for name in ring.values()}


@pytest.mark.parametrize("ring_rows", [1000, 5])
def test_longest_chain_of_each_ring(spark, ring_rows):
    rng = random.Random(2)
    rows = []
    for i in range(150):
        sender, receiver = rng.sample(range(8), 2)
        group = rng.randint(0, 3)
        kind = rng.choice(["TRANSFER", "TRANSFER", "CASH_OUT", "PAYMENT"])
        rows.append((i, rng.choice([None, *range(1, 15)]), kind, Decimal(1), f"{group}-{sender}", f"{group}-{receiver}", 1))
    own, partner = ledger(spark, rows[:70] * 2), ledger(spark, rows[70:])
    for window in (1, 3):
        got = mule_chain_depth(own, partner, window, ring_rows).collect()
        assert {r["ring_id"]: r["hops"] for r in got} == longest_chains(rows, window)
        assert [(-r["hops"], r["ring_id"]) for r in got] == sorted((-r["hops"], r["ring_id"]) for r in got)


def test_chain_of_five_thousand_hops(spark):
    rows = [(i, i, "TRANSFER", Decimal(1), f"C{i:05}", f"C{i + 1:05}", 1) for i in range(1, 5000)]
    rows.append((5000, 4999, "CASH_OUT", Decimal(1), "C05000", "C05001", 1))
    got = mule_chain_depth(ledger(spark, rows[::2]), ledger(spark, rows[1::2])).collect()
    assert [tuple(r) for r in got] == [("C00001", 5001, 5000)]
