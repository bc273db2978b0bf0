"""Incremental ledger load: the movement feed as a stream, de-duplicated and curated.

This is the first stage of the streaming pipeline. Movements land as files
in a folder in the order they arrive (their ``loaded_at``). The stage keeps
each movement once and writes it, tagged curated or quarantined, to an
append-only Parquet table, and resumes from its checkpoint after a stop. The
later stages (hourly measures, tier counts, alerts) read that table as their
stream, so they never see a movement twice.

A re-delivered movement is an identical copy, ``loaded_at`` included. The
table is therefore partitioned by the day of ``loaded_at``, and each
micro-batch is checked only against the ids stored for its own days. No
arrival is ever too late: a first delivery counts and a copy is dropped
however long after its day it lands, and no state grows with the ledger. A
micro-batch that is replayed after a failure finds its own rows stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from txrisk.operators.quality import rejection_reason
from txrisk.sources.tables import MOVEMENT_COLUMNS, MOVEMENT_SCHEMA, loaded_day

CURATED = "curated"
QUARANTINED = "quarantined"

LEDGER_SINK_SCHEMA = T.StructType(
    MOVEMENT_SCHEMA.fields
    + [
        T.StructField("reason", T.StringType()),
        T.StructField("quality", T.StringType()),
        T.StructField("loaded_day", T.LongType()),
    ]
)


def file_stream(
    spark: SparkSession, schema: T.StructType | str, folder: str, files_per_trigger: int | None = None, bytes_per_trigger: int | None = None
) -> DataFrame:
    """Parquet files of ``folder`` as a stream, in the order they land.

    A micro-batch takes at most ``files_per_trigger`` files, or about
    ``bytes_per_trigger`` of them: then its memory is bounded
    however large the files, and many small files take few micro-batches.
    """
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", bytes_per_trigger)
    return reader.parquet(folder)


def movement_stream(
    spark: SparkSession, landing: str, files_per_trigger: int | None = None, bytes_per_trigger: int | None = None
) -> DataFrame:
    """Movement files landing in ``landing``, read as a stream with the ledger schema."""
    return file_stream(spark, MOVEMENT_SCHEMA, landing, files_per_trigger, bytes_per_trigger)


def append_new_movements(batch: DataFrame, sink: str) -> None:
    """Append to the table at ``sink`` the movements of ``batch`` that it doesn't hold yet, each once."""
    spark = batch.sparkSession
    reason = rejection_reason()
    rows = batch.select(
        *MOVEMENT_COLUMNS,
        reason.alias("reason"),
        F.when(reason.isNull(), F.lit(CURATED)).otherwise(F.lit(QUARANTINED)).alias("quality"),
        loaded_day().alias("loaded_day"),
    ).distinct()
    days = [row["loaded_day"] for row in batch.select(loaded_day().alias("loaded_day")).distinct().collect()]
    if not days:
        return
    stored = ledger_table(spark, sink).where(F.col("loaded_day").isin(days)).select(
        F.col("loaded_day").alias("stored_day"), F.col("txn_id").alias("stored_id")
    )
    known = (F.col("loaded_day") == F.col("stored_day")) & F.col("txn_id").eqNullSafe(F.col("stored_id"))
    # A day's rows go together, as otherwise each task would write a small file for every day.
    new = rows.join(stored, known, "left_anti").hint("rebalance", "quality", "loaded_day")
    new.write.mode("append").partitionBy("quality", "loaded_day").parquet(sink)


def start_ledger_load(stream: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start the de-duplicating load of ``stream`` into the ledger table at ``sink``.

    Valid movements are ``curated``, the rest ``quarantined`` with the first
    failing rule in ``reason``; each movement lands in exactly one of the two.
    """
    columns = [F.lit(None).cast(field.dataType).alias(field.name) for field in LEDGER_SINK_SCHEMA]
    empty = stream.sparkSession.range(0, 0, 1, 1).select(*columns)
    empty.write.mode("ignore").partitionBy("quality", "loaded_day").parquet(sink)
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, _: append_new_movements(batch, sink)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def ledger_table(spark: SparkSession, sink: str) -> DataFrame:
    """Every movement loaded so far, once, with ``reason`` and ``quality``."""
    return spark.read.schema(LEDGER_SINK_SCHEMA).parquet(sink)


def curated_ledger(spark: SparkSession, sink: str) -> DataFrame:
    return ledger_table(spark, sink).where(F.col("quality") == CURATED).select(*MOVEMENT_COLUMNS)


def ledger_stream(
    spark: SparkSession, sink: str, files_per_trigger: int | None = None, bytes_per_trigger: int | None = None
) -> DataFrame:
    """The de-duplicated ledger table read as a stream: input of the later stages.

    The table has at least one file for each day in a load, so ``bytes_per_trigger`` suits it better.
    """
    return file_stream(spark, LEDGER_SINK_SCHEMA, sink, files_per_trigger, bytes_per_trigger)


def drain(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
