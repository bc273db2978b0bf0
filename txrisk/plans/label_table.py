"""A ledger table whose labels follow the fraud decisions.

The table is partitioned by the day its movements were loaded. Merging
decisions writes new files only for the days that hold a changed label, and
points those partitions of the catalog table at them. The other days keep
their files, and readers of the table see whole partitions only. Every
movement carries the decision it got its label from, so decisions may come in
any order and more than once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.sources.labels import winning_decisions
from txrisk.sources.tables import LABEL_UPDATE_SCHEMA, MOVEMENT_COLUMNS, loaded_day, once

LABEL_COLUMNS = ("label_source", "label_decided_at")


def _write(rows: DataFrame, folder: str) -> None:
    rows.hint("rebalance", "loaded_day").write.partitionBy("loaded_day").parquet(folder)


def create_label_table(spark: SparkSession, movements: DataFrame, table: str, folder: str) -> None:
    """Store every movement once as catalog table ``table``, with its label as delivered."""
    rows = once(movements, *[name for name in MOVEMENT_COLUMNS if name != "txn_id"]).select(
        *MOVEMENT_COLUMNS,
        F.lit(None).cast("string").alias("label_source"),
        F.lit(None).cast("timestamp").alias("label_decided_at"),
        F.lit(None).cast("long").alias("label_update_id"),
        loaded_day().alias("loaded_day"),
    )
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {table.split('.')[0]}")
    writer = rows.hint("rebalance", "loaded_day").write.partitionBy("loaded_day").option("path", f"{folder}/delivered")
    writer.mode("overwrite").saveAsTable(table)


def merge_decisions(spark: SparkSession, updates: DataFrame, table: str, folder: str) -> list[int]:
    """Merge ``updates`` into ``table`` and return the days that got new files, which lie in ``folder``.

    The latest decision wins, a tie going to the larger ``update_id``.
    Decisions for movements that the table doesn't hold are set aside, see
    :func:`unknown_decisions`.
    """
    stored = spark.table(table)
    wins = winning_decisions(updates).where(F.col("label_decided_at").isNotNull()).select(
        "txn_id", "is_fraud", *[F.col(name).alias(f"new_{name}") for name in (*LABEL_COLUMNS, "label_update_id")]
    )
    newer = F.col("new_label_decided_at").isNotNull() & (
        F.col("label_decided_at").isNull()
        | (F.col("new_label_decided_at") > F.col("label_decided_at"))
        | ((F.col("new_label_decided_at") == F.col("label_decided_at")) & (F.col("new_label_update_id") > F.col("label_update_id")))
    )
    days = [row["loaded_day"] for row in stored.join(wins, "txn_id").where(newer).select("loaded_day").distinct().collect()]
    unknown = updates.join(stored.select("txn_id"), "txn_id", "left_anti").select(*LABEL_UPDATE_SCHEMA.names)
    unknown.write.mode("append").parquet(f"{folder}/unknown")
    if not days:
        return days
    joined = stored.where(F.col("loaded_day").isin(days)).join(wins, "txn_id", "left").withColumn("newer", newer)
    changed = {"isFraud": F.col("is_fraud").cast("tinyint")} | {
        name: F.col(f"new_{name}") for name in (*LABEL_COLUMNS, "label_update_id")
    }
    merged = joined.select(
        *[F.when(F.col("newer"), changed[name]).otherwise(F.col(name)).alias(name) if name in changed else name for name in stored.columns]
    )
    version = f"{folder}/{uuid.uuid4().hex}"
    _write(merged, version)
    for day in days:
        spark.sql(f"ALTER TABLE {table} PARTITION (loaded_day = {day}) SET LOCATION '{version}/loaded_day={day}'")
    spark.catalog.refreshTable(table)
    return days


def unknown_decisions(spark: SparkSession, folder: str) -> DataFrame:
    """Decisions whose movement was unknown when they were merged, each once."""
    return spark.read.schema(LABEL_UPDATE_SCHEMA).parquet(f"{folder}/unknown").distinct()


def labelled_ledger(spark: SparkSession, table: str) -> DataFrame:
    return spark.table(table).select(*MOVEMENT_COLUMNS, *LABEL_COLUMNS)
