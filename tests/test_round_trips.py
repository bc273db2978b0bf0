"""Round trips of money against a search from every single transfer, on made-up ledgers."""

import random
from collections import defaultdict
from decimal import Decimal

import pytest
from ledgers import ledger

from txrisk.operators.round_trips import round_trip_flows
from txrisk.plans import jobs
from txrisk.plans.workspace import stored
from txrisk.sources.tables import read_movements, read_table


def transfers_of(rows):
    return {r[0]: r for r in rows if r[2] == "TRANSFER" and r[1] is not None and r[5] is not None and r[4] != r[5]}


def first_returns(transfers, window):
    """``{txn_id: (returned_step, hops)}``, following all ways of each transfer."""
    sent, found = defaultdict(list), {}
    for r in transfers.values():
        sent[r[4]].append((r[1], r[5]))
    for txn_id, first in transfers.items():
        places, hops, ends = {(first[1], first[5])}, 1, []
        while places:
            hops += 1
            places = {(step, to) for at, account in places for step, to in sent[account] if 1 <= step - at <= window}
            ends += [(step, hops) for step, account in places if account == first[4]]
        if ends:
            found[txn_id] = min(ends)
    return found


def check(result, transfers, window):
    assert {r["txn_id"]: (r["returned_step"], r["hops"]) for r in result} == first_returns(transfers, window)
    for r in result:
        trip = [transfers[i] for i in r["trip"]]
        assert (r["txn_id"], r["account"], r["left_step"]) == (trip[0][0], trip[0][4], trip[0][1])
        assert (len(trip), trip[-1][1], trip[-1][5]) == (r["hops"], r["returned_step"], r["account"])
        assert all(a[5] == b[4] and 1 <= b[1] - a[1] <= window for a, b in zip(trip, trip[1:]))


@pytest.mark.parametrize("window", [1, 5])
def test_matches_a_search_from_every_transfer(spark, window):
    rng = random.Random(window)
    names = ["C0"] * 12 + [f"C{i}" for i in range(1, 25)]  # one account is in a third of all rows
    rows = [
        (i, rng.choice([None, *range(1, 40)]), rng.choice(["TRANSFER"] * 4 + ["CASH_OUT"]), Decimal(1), rng.choice(names), rng.choice([None, *names]), None)
        for i in range(220)
    ]
    result = round_trip_flows(ledger(spark, rows[::2] * 2), ledger(spark, rows[1::2]), window).collect()
    assert result
    check(result, transfers_of(rows), window)


def test_a_circle_of_fifteen_accounts(spark):
    rows = [(i, 10 * i, "TRANSFER", Decimal(1), f"C{i}", f"C{(i + 1) % 15}", 0) for i in range(15)]
    result = round_trip_flows(ledger(spark, rows), ledger(spark, [])).collect()
    assert [tuple(r) for r in result] == [(0, "C0", 0, 140, 15, list(range(15)))]
    assert round_trip_flows(ledger(spark, rows), ledger(spark, []), window=9).isEmpty()


def test_estimated_sizes_do_not_multiply_over_rounds(spark, tmp_path):
    rows = spark.range(10)
    for hop in range(6):
        rows = stored(rows.join(rows.select("id"), "id"), str(tmp_path / str(hop)))
    assert rows.count() == 10
    assert rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 2**32


def test_no_transfers(spark):
    assert round_trip_flows(ledger(spark, []), ledger(spark, [])).isEmpty()


def test_whole_ledger(spark, data_root):
    folder = str(data_root / "sf0.01")
    columns = ["txn_id", "step", "type", "amount", "nameOrig", "nameDest", "isFraud"]
    tables = [read_movements(spark, folder), read_table(spark, folder, "partner_movements")]
    rows = [tuple(r) for table in tables for r in table.select(*columns).collect()]
    check(jobs.round_trip_flows(spark, folder).collect(), transfers_of(rows), 24)
