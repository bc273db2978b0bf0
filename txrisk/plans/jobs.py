"""Runnable jobs: read the ledger tables from a folder, run one analysis, return its result.

Every job takes ``(spark, tables_dir)``, where ``tables_dir`` holds the tables
as ``<name>.parquet``. Analyses are lazy; jobs that publish tables write them
under the session's shared folder (see :mod:`txrisk.plans.workspace`) and
return the written table.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.functions import scoring as scorecards
from txrisk.functions import segments as seg
from txrisk.operators import (
    accounts,
    balances,
    chains,
    evaluation,
    fraud_model,
    freezing,
    history,
    label_maturity,
    lateness,
    ledger_difference as difference,
    money_trace,
    mule_chains,
    mule_reports,
    quality,
    rings,
    round_trips,
    rule_mining,
    scoring,
    sketches,
    summaries,
    suspicion,
    weights,
)
from txrisk.plans import label_table, workspace
from txrisk.sources import feed, labels, tables


def _movements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_movements(spark, tables_dir)


def _bands(spark: SparkSession, tables_dir: str) -> tuple[seg.Band, ...]:
    return seg.bands_from_table(tables.read_table(spark, tables_dir, "amount_bands"))


def _periods(spark: SparkSession, tables_dir: str) -> tuple[seg.Period, ...]:
    return seg.periods_from_table(tables.read_table(spark, tables_dir, "hour_periods"))


# Overview and segments


def fraud_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.fraud_overview(_movements(spark, tables_dir))


def fraud_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.fraud_by_type(_movements(spark, tables_dir))


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.confusion_matrix(_movements(spark, tables_dir))


def fraud_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.fraud_by_hour(_movements(spark, tables_dir))


def fraud_by_amount_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.fraud_by_amount_band(_movements(spark, tables_dir), _bands(spark, tables_dir))


def fraud_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.fraud_by_period(_movements(spark, tables_dir), _periods(spark, tables_dir))


def fraud_by_type_and_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.fraud_by_type_and_band(_movements(spark, tables_dir), _bands(spark, tables_dir))


def fraud_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.fraud_trend(_movements(spark, tables_dir))


def review_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.review_threshold(_movements(spark, tables_dir), _bands(spark, tables_dir))


def monitoring_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.monitoring_coverage(_movements(spark, tables_dir))


def ledger_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every movement with its amount band, block of hours and confusion cell."""
    bands, periods = _bands(spark, tables_dir), _periods(spark, tables_dir)
    rows = tables.once(_movements(spark, tables_dir), "amount", "step", "isFraud", "isFlaggedFraud")
    return rows.select(
        "txn_id",
        seg.amount_band(bands).alias("amount_band"),
        seg.time_period(periods).alias("time_period"),
        seg.outcome_label().alias("outcome"),
    )


# Accounts and balances


def top_fraud_senders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return accounts.top_fraud_senders(_movements(spark, tables_dir))


def account_first_fraud_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return accounts.first_fraud_lag(_movements(spark, tables_dir))


def top_fraud_receivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return accounts.top_fraud_receivers(_movements(spark, tables_dir))


def repeat_offenders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return accounts.repeat_offenders(_movements(spark, tables_dir))


def mule_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return accounts.mule_candidates(_movements(spark, tables_dir))


def account_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    return accounts.account_exposure(_movements(spark, tables_dir))


def sender_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return accounts.sender_bursts(_movements(spark, tables_dir))


def balance_drainage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return balances.balance_drainage(_movements(spark, tables_dir))


def destination_anomaly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return balances.destination_anomaly(_movements(spark, tables_dir))


def balance_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return balances.balance_errors(_movements(spark, tables_dir))


def fraud_by_hour_of_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.fraud_by_hour_of_day(_movements(spark, tables_dir))


def unlabelled_suspects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return balances.unlabelled_suspects(_movements(spark, tables_dir))


def transfer_cashout_chains(spark: SparkSession, tables_dir: str) -> DataFrame:
    return chains.transfer_cashout_chains(_movements(spark, tables_dir))


def fraud_ring_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rings.fraud_ring_components(_movements(spark, tables_dir))


# Scoring and evaluation


def scored_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every movement and publish the scores as a table."""
    scored = scoring.scored_ledger(_movements(spark, tables_dir))
    path = workspace.new_run_dir(spark, "scored_ledger")
    workspace.write_parquet(scored, path)
    return spark.read.parquet(path)


def scored_ledger_from_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    card = scorecards.scorecard_from_tables(
        tables.read_table(spark, tables_dir, "risk_rules"),
        tables.read_table(spark, tables_dir, "risk_tiers"),
    )
    return scoring.scored_ledger_from_rules(_movements(spark, tables_dir), card)


def risk_tier_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoring.risk_tier_summary(_movements(spark, tables_dir))


def watchlist(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoring.watchlist(_movements(spark, tables_dir))


def type_tier_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoring.type_tier_matrix(_movements(spark, tables_dir))


def score_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoring.score_distribution(_movements(spark, tables_dir))


def flag_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.flag_by_type(_movements(spark, tables_dir))


def detector_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.detector_comparison(_movements(spark, tables_dir))


def watchlist_recall(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.watchlist_recall(_movements(spark, tables_dir))


def tier_capture(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.tier_capture(_movements(spark, tables_dir))


def threshold_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.threshold_sweep(_movements(spark, tables_dir))


def signal_lift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.signal_lift(_movements(spark, tables_dir))


def signal_weight_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weights.signal_weight_fit(_movements(spark, tables_dir))


def watchlist_sender_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return accounts.watchlist_sender_history(_movements(spark, tables_dir))


# Sketches and lateness


def approx_distinct_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_distinct_accounts(_movements(spark, tables_dir))


def amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.amount_quantiles(_movements(spark, tables_dir))


def approx_top_receivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_top_receivers(_movements(spark, tables_dir))


def lateness_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lateness.lateness_profile(_movements(spark, tables_dir))


def hourly_counts_with_cutoff(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lateness.hourly_counts_with_cutoff(_movements(spark, tables_dir))


# Quality, curation and catalog


def preview_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.preview(_movements(spark, tables_dir))


def movement_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.movement_quarantine(_movements(spark, tables_dir))


def duplicate_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_deliveries(_movements(spark, tables_dir))


def curate(spark: SparkSession, movements: DataFrame, database: str = "ledger") -> tuple[DataFrame, DataFrame]:
    """Write the curated ledger and the quarantine as catalog tables; return both.

    Each movement is classified once; the classified rows are checkpointed
    into the shared folder so both tables are written from one pass over the
    source, and each movement lands in exactly one of them. The curated
    ledger is bucketed by ``txn_id``, so analyses over it de-duplicate and
    join on the id without a shuffle.
    """
    classified = quality.classified_movements(movements).checkpoint()
    run = workspace.new_run_dir(spark, "curate_movements")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    curated = workspace.publish_table(
        spark,
        classified.where(F.col("reason").isNull()).select(*tables.MOVEMENT_COLUMNS),
        f"{database}.curated_movements",
        f"{run}/curated_movements",
        bucket_by="txn_id",
    )
    quarantine = workspace.publish_table(
        spark,
        classified.where(F.col("reason").isNotNull()).select("txn_id", "reason", *[c for c in tables.MOVEMENT_COLUMNS if c != "txn_id"]),
        f"{database}.movement_quarantine",
        f"{run}/movement_quarantine",
    )
    return curated, quarantine


def curate_movements(spark: SparkSession, tables_dir: str) -> DataFrame:
    curated, _ = curate(spark, _movements(spark, tables_dir))
    return curated


def register_ledger(spark: SparkSession, tables_dir: str, database: str = "fraud_detection") -> DataFrame:
    """Publish the curated ledger as ``<database>.transactions`` and make the database current."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    curated = quality.valid_movements(_movements(spark, tables_dir))
    path = workspace.new_run_dir(spark, "register_ledger")
    table = workspace.publish_table(spark, curated, f"{database}.transactions", path, bucket_by="txn_id")
    spark.catalog.setCurrentDatabase(database)
    return table


# Accounts over time


def movement_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.movement_history(_movements(spark, tables_dir))


def _partner_movements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_table(spark, tables_dir, "partner_movements")


def mule_chain_depth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mule_chains.mule_chain_depth(_movements(spark, tables_dir), _partner_movements(spark, tables_dir))


def freeze_policy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return freezing.freeze_policy(_movements(spark, tables_dir))


def stolen_money_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    return money_trace.stolen_money_trace(_movements(spark, tables_dir), _partner_movements(spark, tables_dir))


def account_suspicion_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return suspicion.account_suspicion_rank(_movements(spark, tables_dir), _partner_movements(spark, tables_dir))


def round_trip_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return round_trips.round_trip_flows(_movements(spark, tables_dir), _partner_movements(spark, tables_dir))


#: Names keep their spaces, and an empty name stays apart from a missing one.
REPORT_FILES = {
    "header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "multiLine": True
}


def mule_account_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the reports as CSV files, each account's lines together and in order, and return what they hold."""
    reports = mule_reports.mule_account_reports(
        _movements(spark, tables_dir), _updates(spark, tables_dir), _partner_movements(spark, tables_dir)
    )
    folder = workspace.new_run_dir(spark, "mule_account_reports")
    in_order = reports.repartitionByRange("account", "line_no").sortWithinPartitions("account", "line_no")
    in_order.write.options(**REPORT_FILES).csv(folder)
    return spark.read.options(**REPORT_FILES).schema(reports.schema).csv(folder)


#: When the ledger's fraud figures were first published.
PUBLISHED_AT = datetime(2026, 4, 1, tzinfo=UTC)


def ledger_difference(spark: SparkSession, tables_dir: str, published_at: datetime = PUBLISHED_AT) -> DataFrame:
    """What has changed in the ledger since its figures were published. Both copies are stored and then compared."""
    folder = workspace.new_run_dir(spark, "ledger_difference")
    tx, updates = _movements(spark, tables_dir), _updates(spark, tables_dir)
    for name, moment in (("published", published_at), ("current", None)):
        workspace.write_parquet(difference.ledger_as_of(tx, updates, moment), f"{folder}/{name}")
    return difference.ledger_difference(spark.read.parquet(f"{folder}/published"), spark.read.parquet(f"{folder}/current"))


# Learnt rules and a learnt fraud model


def fraud_rule_mining(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rule_mining.fraud_rule_mining(_movements(spark, tables_dir), _bands(spark, tables_dir))


def backtest_fraud_model(
    spark: SparkSession, movements: DataFrame, folder: str, last_training_step: int = fraud_model.LAST_TRAINING_STEP
) -> tuple[DataFrame, DataFrame]:
    """Learn from early hours, score the later ones, and compare the ranking with the hand-set risk score's.

    Returns the scored movements and one row with both ranking qualities. Under
    ``folder`` lie the model (``model``, absent if nothing could be learnt), the
    scores and the qualities. New movements are scored with
    ``fraud_model.score(ledger, LogisticRegressionModel.load(f"{folder}/model"))``.
    """
    model = fraud_model.learn(movements, last_training_step)
    if model is not None:
        model.save(f"{folder}/model")
        model = LogisticRegressionModel.load(f"{folder}/model")
    later = movements.where(F.col("step") > last_training_step)
    workspace.write_parquet(fraud_model.score(later, model), f"{folder}/scores")
    scores = spark.read.parquet(f"{folder}/scores")
    quality = [(fraud_model.ranking_quality(scores, "fraud_probability"), fraud_model.ranking_quality(scores, "risk_score"))]
    workspace.write_parquet(spark.createDataFrame(quality, "model double, risk_score double"), f"{folder}/ranking_quality")
    return scores, spark.read.parquet(f"{folder}/ranking_quality")


def fraud_model_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = workspace.new_run_dir(spark, "fraud_model_backtest")
    scores, _ = backtest_fraud_model(spark, _movements(spark, tables_dir), folder)
    return scores.select("txn_id", "isFraud", "fraud_probability")


# Raw feed


def load_ledger_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse the raw feed; write typed rows and rejected lines as two tables."""
    judged = feed.judged_lines(tables.read_table(spark, tables_dir, "ledger_feed"))
    run = workspace.new_run_dir(spark, "load_ledger_feed")
    workspace.write_parquet(
        judged.where(F.col("outcome").isin(feed.OUTCOME_VALID, feed.OUTCOME_REJECTED)).select(
            *feed.TYPED_COLUMNS, "line", "reason", "outcome"
        ),
        f"{run}/judged",
        partition_by=["outcome"],
    )
    written = spark.read.parquet(f"{run}/judged")
    return feed.parsed_movements(written)


def feed_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.feed_rejects(tables.read_table(spark, tables_dir, "ledger_feed"))


def feed_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.feed_file_audit(tables.read_table(spark, tables_dir, "ledger_feed"))


# Label decisions


def _updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_table(spark, tables_dir, "label_updates")


def apply_label_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the ledger, merge the decisions into it, and set those for unknown movements aside."""
    folder = workspace.new_run_dir(spark, "apply_label_updates")
    table = "ledger.labelled_movements"
    label_table.create_label_table(spark, _movements(spark, tables_dir), table, folder)
    label_table.merge_decisions(spark, _updates(spark, tables_dir), table, folder)
    return label_table.labelled_ledger(spark, table)


def orphan_label_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return labels.orphan_label_updates(_movements(spark, tables_dir), _updates(spark, tables_dir))


def label_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return labels.label_conflicts(_updates(spark, tables_dir))


def label_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return labels.label_history(_movements(spark, tables_dir), _updates(spark, tables_dir))


def relabelled_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return labels.relabelled_overview(_movements(spark, tables_dir), _updates(spark, tables_dir))


def fraud_label_maturity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return label_maturity.fraud_label_maturity(_movements(spark, tables_dir), _updates(spark, tables_dir))
