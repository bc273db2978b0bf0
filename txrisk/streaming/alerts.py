"""Alerts raised from the de-duplicated ledger stream.

- Watchlist alerts: one alert per arriving movement whose risk score reaches
  the review cut-off. The input already holds each movement once, so the
  alert stream is a stateless filter written through the exactly-once file
  sink.
- Mule alerts: one alert per receiving account when its confirmed fraud
  receipts reach a threshold. Spark has no built-in "k-th row per key"
  state, so it is a custom stateful operator (``applyInPandasWithState``)
  keyed by the account. Its state is bounded: the receipt count and the
  ``min_receipts`` earliest receipts. The group's rows come in Arrow chunks
  and are folded into the state chunk by chunk, so an account receiving a
  large share of fraud never has its rows in memory at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from txrisk.functions.scoring import DEFAULT_CARD, Scorecard, recommended_action, risk_score, risk_tier
from txrisk.streaming.aggregates import append_batches, latest_rows, state_partitions

ALERT_COLUMNS = (
    "txn_id", "risk_score", "risk_tier", "recommended_action", "nameOrig", "nameDest", "amount", "loaded_at",
)


def start_watchlist_alerts(
    stream: DataFrame,
    sink: str,
    checkpoint: str,
    card: Scorecard = DEFAULT_CARD,
    min_score: int = 4,
    available_now: bool = True,
) -> StreamingQuery:
    """Append one alert per movement scoring at least ``min_score`` to the file sink at ``sink``."""
    scored = stream.withColumn("risk_score", risk_score(card)).where(F.col("risk_score") >= min_score)
    alerts = scored.select(
        "txn_id",
        "risk_score",
        risk_tier(F.col("risk_score"), card).alias("risk_tier"),
        recommended_action(F.col("risk_score"), card).alias("recommended_action"),
        "nameOrig",
        "nameDest",
        "amount",
        "loaded_at",
    )
    writer = alerts.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(sink)


def watchlist_alerts(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.parquet(sink).select(*ALERT_COLUMNS).orderBy("txn_id")


MULE_OUTPUT = (
    "destination_account string, alert_txn_id long, alert_loaded_at timestamp, "
    "receipts_total long, first_alert boolean"
)
#: As stored: with the micro-batch, and the folder's name in place of the truth value.
STORED_MULES = MULE_OUTPUT.replace("boolean", "string") + ", batch_id long"
MULE_STATE = "receipts long, earliest_at array<timestamp>, earliest_id array<long>, alerted boolean"


def _mule_state_fn(min_receipts: int):
    def update(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.exists:
            receipts, at, ids, alerted = state.get
            earliest = list(zip(list(at), list(ids)))
        else:
            receipts, earliest, alerted = 0, [], False
        for chunk in chunks:
            receipts += len(chunk)
            # Most accounts have few receipts, and sorting them below is much faster.
            head = chunk if len(chunk) <= min_receipts else chunk.nsmallest(min_receipts, ["loaded_at", "txn_id"])
            earliest = sorted(earliest + list(zip(head["loaded_at"], head["txn_id"])))[:min_receipts]
        first_alert = False
        if receipts >= min_receipts and not alerted:
            alerted, first_alert = True, True
        state.update(
            (int(receipts), [pd.Timestamp(a) for a, _ in earliest], [int(i) for _, i in earliest], alerted)
        )
        if alerted:
            at_k, id_k = earliest[min_receipts - 1]
            yield pd.DataFrame(
                {
                    "destination_account": [key[0]],
                    "alert_txn_id": [int(id_k)],
                    "alert_loaded_at": [pd.Timestamp(at_k)],
                    "receipts_total": [int(receipts)],
                    "first_alert": [first_alert],
                }
            )

    return update


def start_mule_alerts(
    stream: DataFrame,
    result: str,
    checkpoint: str,
    min_receipts: int = 2,
    available_now: bool = True,
    partitions: int = 24,
) -> StreamingQuery:
    """Alert once per receiver when its confirmed fraud receipts reach ``min_receipts``.

    The receipt that brings the count to the threshold is the
    ``min_receipts``-th in (loaded_at, txn_id) order. The alert is written once,
    apart from the running totals that later receipts bring. The accounts are
    kept in at most ``partitions`` partitions, a number that is fixed by the first start.
    """
    if min_receipts < 1:
        raise ValueError("min_receipts must be at least 1")
    frauds = stream.where((F.col("isFraud") == 1) & F.col("nameDest").isNotNull()).select(
        "nameDest", "txn_id", "loaded_at"
    )
    alerts = frauds.groupBy("nameDest").applyInPandasWithState(
        _mule_state_fn(min_receipts), MULE_OUTPUT, MULE_STATE, "update", GroupStateTimeout.NoTimeout
    )
    writer = alerts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
    writer = writer.foreachBatch(append_batches(result, "first_alert"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    with state_partitions(stream.sparkSession, partitions):
        return writer.start()


def raised_mule_alerts(spark: SparkSession, result: str) -> DataFrame:
    """The alerts as they were raised, one for each account."""
    stored = spark.read.schema(STORED_MULES).parquet(result)
    return stored.where(F.col("first_alert") == "true").drop("first_alert").distinct()


def mule_alerts(spark: SparkSession, result: str) -> DataFrame:
    """One row per alerted receiver: the alerting receipt and the running total."""
    rows = latest_rows(spark, result, ["destination_account"], STORED_MULES)
    return rows.select("destination_account", "alert_txn_id", "alert_loaded_at", "receipts_total").orderBy(
        "destination_account"
    )
