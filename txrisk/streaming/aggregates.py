"""Running measures over the de-duplicated ledger stream: per hour and per risk tier.

Each is a streaming aggregation whose running totals live in Spark's state
store (one row per hour or per tier) and are checkpointed, so a restart
resumes without counting anything twice. In update mode every micro-batch
emits the groups it changed; those rows are appended to a result table with
the micro-batch id. Reading the result keeps each group's row from the latest
micro-batch. A micro-batch replayed after a failure appends identical rows,
which the read removes, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txrisk.functions.measures import pct, round_money
from txrisk.functions.scoring import DEFAULT_CARD, Scorecard, risk_score, risk_tier, tier_rank
from txrisk.sources.tables import TOTAL


#: Partitions of the state of running measures, which is one row for each hour or tier.
MEASURE_PARTITIONS = 4


@contextmanager
def state_partitions(spark: SparkSession, count: int) -> Iterator[None]:
    """Streams started within keep their state in at most ``count`` partitions.

    Spark takes the session's shuffle partitions for that when a stream starts for
    the first time, and keeps to them after restarts. Each costs every micro-batch
    a task and files, even without rows.
    """
    option = "spark.sql.shuffle.partitions"
    before = spark.conf.get(option)
    spark.conf.set(option, min(count, int(before)))
    try:
        yield
    finally:
        spark.conf.set(option, before)


def append_batches(path: str, *partition_by: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` writer appending each micro-batch's rows with its id."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(path, partitionBy=partition_by)

    return write


def latest_rows(spark: SparkSession, path: str, keys: list[str], schema: str | None = None) -> DataFrame:
    """Each key's row from its latest micro-batch. With its ``schema`` a table without any row can be read too."""
    rows = (spark.read.schema(schema) if schema else spark.read).parquet(path)
    last = Window.partitionBy(*keys)
    rows = rows.withColumn("last_batch", F.max("batch_id").over(last))
    return rows.where(F.col("batch_id") == F.col("last_batch")).drop("last_batch", "batch_id").distinct()


def _start(agg: DataFrame, result: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
    writer = writer.foreachBatch(append_batches(result))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    with state_partitions(agg.sparkSession, MEASURE_PARTITIONS):
        return writer.start()


def start_fraud_by_hour(stream: DataFrame, result: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep fraud count and value per elapsed hour up to date as movements arrive.

    Late movements of any age still count: the state is keyed by the hour,
    not by a time window, so no watermark ever closes an hour.
    """
    agg = stream.groupBy(F.col("step").alias("hour")).agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.sum("isFraud").alias("fraud_cases"),
        F.sum(F.when(F.col("isFraud") == 1, F.col("amount")).otherwise(F.lit(0))).cast(TOTAL).alias("value"),
    )
    return _start(agg, result, checkpoint, available_now)


def fraud_by_hour_result(spark: SparkSession, result: str) -> DataFrame:
    rows = latest_rows(spark, result, ["hour"])
    return rows.select(
        "hour",
        "total_transactions",
        "fraud_cases",
        pct("fraud_cases", "total_transactions").alias("fraud_rate_pct"),
        round_money(F.coalesce(F.col("value"), F.lit(0))).alias("fraud_value"),
    ).orderBy(F.col("fraud_rate_pct").desc_nulls_last(), F.col("hour").asc_nulls_first())


def start_tier_counts(
    stream: DataFrame, result: str, checkpoint: str, card: Scorecard = DEFAULT_CARD, available_now: bool = True
) -> StreamingQuery:
    """Running movements, frauds and fraud value per risk tier."""
    tiered = stream.withColumn("risk_tier", risk_tier(risk_score(card), card))
    agg = tiered.groupBy("risk_tier").agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.sum("isFraud").alias("fraud_caught"),
        F.sum(F.when(F.col("isFraud") == 1, F.col("amount")).otherwise(F.lit(0))).cast(TOTAL).alias("value"),
    )
    return _start(agg, result, checkpoint, available_now)


def tier_counts_result(spark: SparkSession, result: str, card: Scorecard = DEFAULT_CARD) -> DataFrame:
    rows = latest_rows(spark, result, ["risk_tier"])
    return rows.select(
        "risk_tier",
        "total_transactions",
        "fraud_caught",
        round_money(F.coalesce(F.col("value"), F.lit(0))).alias("fraud_value_caught"),
    ).orderBy(tier_rank(F.col("risk_tier"), card))
