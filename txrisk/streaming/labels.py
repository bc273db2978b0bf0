"""Fraud decisions merged into the ledger table as they stream in.

Every micro-batch is merged into the table of :mod:`txrisk.plans.label_table`,
which knows the decision behind each label. A decision that arrives after a
later-decided one changes nothing, and neither does a micro-batch that is
replayed after a restart, so the stream itself keeps no state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from txrisk.plans.label_table import merge_decisions
from txrisk.sources.tables import LABEL_UPDATE_SCHEMA
from txrisk.streaming.ledger import file_stream


def label_stream(
    spark: SparkSession, landing: str, files_per_trigger: int | None = None, bytes_per_trigger: int | None = None
) -> DataFrame:
    return file_stream(spark, LABEL_UPDATE_SCHEMA, landing, files_per_trigger, bytes_per_trigger)


def start_label_merge(
    stream: DataFrame, table: str, folder: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start merging the decisions of ``stream`` into ``table``, whose new files go to ``folder``."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, _: merge_decisions(batch.sparkSession, batch, table, folder)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
