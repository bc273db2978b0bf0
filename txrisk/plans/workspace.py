"""Where jobs write their tables.

Jobs write under the shared folder the cluster names in
``spark.checkpoint.dir`` (every executor can read it, and it outlives an
executor). Each run writes into a new folder of its own and never deletes or
overwrites earlier output; catalog tables are re-pointed to the new folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; raises if the session names none."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: jobs need a folder shared by all executors"
        )
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/txrisk/{job}/{uuid.uuid4().hex}"


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    writer = df.write.format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def stored(df: DataFrame, path: str) -> DataFrame:
    """``df`` written to ``path`` and read again, for searches that go on from their own results.

    A checkpoint keeps the size that was estimated for its rows. Estimates of joins
    multiply, so after some twenty rounds they are numbers of millions of digits
    that fill the driver's memory. Files have a known size.
    """
    write_parquet(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def publish_table(
    spark: SparkSession,
    df: DataFrame,
    table: str,
    path: str,
    bucket_by: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Write ``df`` to ``path`` as catalog table ``table``, replacing the table's metadata.

    With ``bucket_by`` the rows are first hash-partitioned on that column into
    ``buckets`` partitions, so each task writes one file per bucket; later
    joins and de-duplication on the column then need no shuffle.
    """
    writer = df
    if bucket_by:
        n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        writer = df.repartition(n, bucket_by)
        w = writer.write.format("parquet").option("path", path).bucketBy(n, bucket_by).sortBy(bucket_by)
    else:
        w = writer.write.format("parquet").option("path", path)
    w.mode("overwrite").saveAsTable(table)
    return spark.table(table)
