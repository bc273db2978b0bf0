"""Every query with reference SQL returns exactly what DuckDB returns for that SQL."""

import pytest

from duck_compare import duck_rows, normal_rows, sort_key
from txrisk.plans import jobs
from txrisk.reference_sql import reference_sql

SQL = reference_sql()
# Queries whose rows come in a defined order; the rest are compared as sets.
ORDERED = {
    "fraud_by_type", "fraud_by_hour", "fraud_by_amount_band", "fraud_by_period", "confusion_matrix",
    "risk_tier_summary", "watchlist", "top_fraud_senders", "top_fraud_receivers", "tier_capture",
    "threshold_sweep", "signal_lift", "score_distribution", "fraud_trend", "preview_ledger",
    "account_first_fraud_lag",
}
DATASETS = ["sf0.01", "odd"]


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, data_root, name, dataset):
    tables_dir = data_root / dataset
    df = getattr(jobs, name)(spark, str(tables_dir))
    got_cols = df.columns
    got = normal_rows([tuple(r) for r in df.collect()])
    cols, want = duck_rows(tables_dir, SQL[name])
    want = normal_rows(want)
    assert got_cols == cols
    if name in ORDERED:
        assert got == want
    else:
        assert sorted(got, key=sort_key) == sorted(want, key=sort_key)
