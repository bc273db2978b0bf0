"""Merging decisions touches only the days that hold a changed label."""

from datetime import datetime

from txrisk.plans import label_table
from txrisk.sources.tables import LABEL_UPDATE_SCHEMA, conform


def test_only_days_with_changed_labels_get_new_files(spark, tmp_path):
    # Movements and decisions made up for the test: one movement a day.
    ledger = conform(spark.sql(
        "SELECT id AS txn_id, 0 AS isFraud, timestamp'2026-01-01 12:00:00' + make_dt_interval(CAST(id AS INT)) AS loaded_at FROM range(5)"
    ))
    table, folder = "ledger.merge_test", str(tmp_path)
    label_table.create_label_table(spark, ledger, table, folder)

    def decisions(*rows):
        values = [{"update_id": i, "txn_id": t, "is_fraud": f, "decided_at": datetime(2026, 2, day)} for i, t, f, day in rows]
        return spark.createDataFrame(values, LABEL_UPDATE_SCHEMA)

    before = set(spark.table(table).inputFiles())
    updates = decisions((1, 1, 1, 5), (2, 1, 0, 4), (3, 99, 1, 4))
    assert len(label_table.merge_decisions(spark, updates, table, folder)) == 1
    after = set(spark.table(table).inputFiles())
    assert len(before & after) == 4 and len(after) == 5
    assert label_table.merge_decisions(spark, updates, table, folder) == []
    assert label_table.merge_decisions(spark, decisions((9, 1, 0, 3)), table, folder) == []
    assert set(spark.table(table).inputFiles()) == after
    rows = label_table.labelled_ledger(spark, table).where("isFraud = 1").collect()
    assert [(row["txn_id"], row["label_decided_at"]) for row in rows] == [(1, datetime(2026, 2, 5))]
    assert [row["txn_id"] for row in label_table.unknown_decisions(spark, folder).collect()] == [99]
