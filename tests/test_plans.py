"""Physical plans: filters reach the scan, columns are pruned, no Python in the hot path."""

import pytest

from txrisk.plans import jobs


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def scan_lines(text: str) -> list[str]:
    return [line for line in text.splitlines() if "FileScan parquet" in line or "Scan parquet" in line]


BATCH = [
    "fraud_overview", "fraud_by_type", "confusion_matrix", "top_fraud_senders", "balance_drainage",
    "top_fraud_receivers", "fraud_by_hour", "fraud_by_amount_band", "destination_anomaly", "fraud_by_period",
    "risk_tier_summary", "watchlist", "tier_capture", "threshold_sweep", "signal_lift", "account_exposure",
    "transfer_cashout_chains", "feed_rejects", "label_conflicts", "amount_quantiles", "sender_bursts",
]


@pytest.mark.parametrize("name", BATCH)
def test_no_python_evaluation(spark, data_root, name):
    text = plan(getattr(jobs, name)(spark, str(data_root / "sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in text


def test_label_filter_pushed_to_scan(spark, data_root):
    text = plan(jobs.top_fraud_senders(spark, str(data_root / "sf0.001")))
    scans = scan_lines(text)
    assert any("PushedFilters: [IsNotNull(isFraud), EqualTo(isFraud,1)]" in s for s in scans)


def test_type_filter_pushed_to_scan(spark, data_root):
    text = plan(jobs.balance_drainage(spark, str(data_root / "sf0.001")))
    assert any("In(type" in s for s in scan_lines(text))


def test_columns_pruned(spark, data_root):
    text = plan(jobs.fraud_by_type(spark, str(data_root / "sf0.001")))
    (scan,) = scan_lines(text)
    assert "ReadSchema: struct<txn_id:bigint,type:string,amount:decimal(18,2),isFraud:tinyint>" in scan


def test_watchlist_is_top_k(spark, data_root):
    text = plan(jobs.watchlist(spark, str(data_root / "sf0.001")))
    assert "TakeOrderedAndProject" in text


def test_dedup_is_hash_aggregate(spark, data_root):
    text = plan(jobs.fraud_by_type(spark, str(data_root / "sf0.001")))
    assert "SortAggregate" not in text
    assert "HashAggregate" in text
