"""The whole case study end to end, as one set of report tables.

1. Curate the delivered movements once: copies removed, invalid movements
   quarantined, the curated ledger published bucketed by ``txn_id``.
2. Run the overview, profiling, signal and scoring analyses over the curated
   ledger. Because it is bucketed by ``txn_id``, removing copies needs no
   shuffle, and every analysis reads only the columns it uses.
3. Write each result as a Parquet table under one new run folder.

Returns an index of the written tables with their row counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txrisk.functions import scoring as scorecards
from txrisk.functions import segments as seg
from txrisk.operators import accounts, balances, evaluation, scoring, summaries
from txrisk.plans import workspace
from txrisk.plans.jobs import curate
from txrisk.sources.tables import read_movements, read_table


def report_tables(tx: DataFrame, bands, periods, card) -> dict[str, DataFrame]:
    """The report's analyses over a curated ledger, keyed by table name."""
    return {
        "fraud_overview": summaries.fraud_overview(tx),
        "fraud_by_type": summaries.fraud_by_type(tx),
        "confusion_matrix": evaluation.confusion_matrix(tx),
        "top_fraud_senders": accounts.top_fraud_senders(tx),
        "balance_drainage": balances.balance_drainage(tx),
        "top_fraud_receivers": accounts.top_fraud_receivers(tx),
        "fraud_by_hour": summaries.fraud_by_hour(tx),
        "fraud_by_amount_band": summaries.fraud_by_amount_band(tx, bands),
        "destination_anomaly": balances.destination_anomaly(tx),
        "fraud_by_period": summaries.fraud_by_period(tx, periods),
        "risk_tier_summary": scoring.risk_tier_summary(tx, card),
        "watchlist": scoring.watchlist(tx, card),
        "repeat_offenders": accounts.repeat_offenders(tx),
        "mule_candidates": accounts.mule_candidates(tx),
        "monitoring_coverage": summaries.monitoring_coverage(tx),
        "unlabelled_suspects": balances.unlabelled_suspects(tx),
        "fraud_trend": summaries.fraud_trend(tx),
        "review_threshold": summaries.review_threshold(tx, bands),
        "detector_comparison": evaluation.detector_comparison(tx, card),
        "watchlist_recall": evaluation.watchlist_recall(tx, card),
        "tier_capture": evaluation.tier_capture(tx, card),
        "threshold_sweep": evaluation.threshold_sweep(tx, card),
        "signal_lift": evaluation.signal_lift(tx, card),
    }


def investigation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    movements = read_movements(spark, tables_dir)
    bands = seg.bands_from_table(read_table(spark, tables_dir, "amount_bands"))
    periods = seg.periods_from_table(read_table(spark, tables_dir, "hour_periods"))
    card = scorecards.scorecard_from_tables(
        read_table(spark, tables_dir, "risk_rules"), read_table(spark, tables_dir, "risk_tiers")
    )
    # The settings tables carry no action for the lowest tier; reports keep the review labels.
    card = scorecards.Scorecard(card.rules, card.tiers, fallback_action=scorecards.ACTION_MEDIUM)
    curated, quarantine = curate(spark, movements)
    run = workspace.new_run_dir(spark, "investigation_report")
    index = []
    for name, df in report_tables(curated, bands, periods, card).items():
        path = f"{run}/{name}"
        workspace.write_parquet(df, path)
        index.append((name, path))
    index.append(("curated_movements", None))
    index.append(("movement_quarantine", None))
    counts = []
    for name, path in index:
        table = spark.read.parquet(path) if path else (curated if name == "curated_movements" else quarantine)
        counts.append((name, path or "catalog", table.count()))
    return spark.createDataFrame(counts, "report_table string, location string, rows long")
