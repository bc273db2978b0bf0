"""Reports on mule accounts against the plain ledger, account by account."""

from collections import defaultdict
from decimal import Decimal

import pytest

from txrisk.plans import jobs
from txrisk.sources.labels import apply_label_updates
from txrisk.sources.tables import read_movements, read_table


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_reports_hold_every_movement_in_order(spark, data_root, dataset):
    folder = str(data_root / dataset)
    columns = ["txn_id", "step", "type", "amount", "nameOrig", "nameDest", "isFraud"]
    labelled = apply_label_updates(read_movements(spark, folder), read_table(spark, folder, "label_updates"))
    rows = [tuple(r) for t in (labelled, read_table(spark, folder, "partner_movements")) for r in t.select(*columns).collect()]
    of_account = defaultdict(list)
    for r in rows:
        for account in {r[4], r[5]} - {None}:
            of_account[account].append(r)
    want = set()
    for account, own in of_account.items():
        receipts = [r for r in own if r[2] == "TRANSFER" and r[6] == 1 and r[5] == account]
        if len(receipts) < 2:
            continue
        total = Decimal(0)
        for line_no, r in enumerate(sorted(own, key=lambda r: (r[1] is None, r[1] or 0, r[0])), 1):
            total += (r[3] or 0) if r in receipts else 0
            direction = "own" if r[4] == r[5] else "sent" if r[4] == account else "received"
            want.add((account, line_no, *r[:4], direction, r[4] if direction == "received" else r[5], r[6], total))
    got = [tuple(r) for r in jobs.mule_account_reports(spark, folder).collect()]
    assert want and len(got) == len(want) and set(got) == want
