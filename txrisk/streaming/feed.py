"""Incremental load of the raw CSV feed, file by file, surviving stops and restarts.

Each delivered file lands in the landing folder as it arrives. Parsing is the
same per-line projection as the batch load (:mod:`txrisk.sources.feed`), so
the stream needs no state; the exactly-once file sink and the checkpoint
guarantee that no line is lost or written twice across restarts. Valid and
rejected lines go to one table partitioned by ``outcome``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txrisk.sources import feed
from txrisk.sources.tables import FEED_SCHEMA
from txrisk.streaming.ledger import file_stream


def feed_stream(
    spark: SparkSession, landing: str, files_per_trigger: int | None = None, bytes_per_trigger: int | None = None
) -> DataFrame:
    return file_stream(spark, FEED_SCHEMA, landing, files_per_trigger, bytes_per_trigger)


def start_feed_load(stream: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    judged = feed.judged_lines(stream).where(
        F.col("outcome").isin(feed.OUTCOME_VALID, feed.OUTCOME_REJECTED)
    )
    rows = judged.select(*feed.TYPED_COLUMNS, "line", "reason", "outcome")
    writer = (
        rows.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .partitionBy("outcome")
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(sink)


def loaded_feed_rows(spark: SparkSession, sink: str) -> DataFrame:
    """Typed rows of every valid line loaded so far."""
    rows = spark.read.parquet(sink)
    return feed.parsed_movements(rows)
