"""Schemas and readers for the ledger tables.

Every table is read with an explicit schema, never inferred. Money is
``DECIMAL(18,2)``: a bare ``DECIMAL`` would be ``(10,0)`` in Spark and drop the
cents. Timestamps are instants (UTC).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
TOTAL = T.DecimalType(38, 2)

MOVEMENT_SCHEMA = T.StructType(
    [
        T.StructField("txn_id", T.LongType()),
        T.StructField("step", T.IntegerType()),
        T.StructField("type", T.StringType()),
        T.StructField("amount", MONEY),
        T.StructField("nameOrig", T.StringType()),
        T.StructField("oldbalanceOrg", MONEY),
        T.StructField("newbalanceOrig", MONEY),
        T.StructField("nameDest", T.StringType()),
        T.StructField("oldbalanceDest", MONEY),
        T.StructField("newbalanceDest", MONEY),
        T.StructField("isFraud", T.ByteType()),
        T.StructField("isFlaggedFraud", T.ByteType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)
MOVEMENT_COLUMNS = [f.name for f in MOVEMENT_SCHEMA.fields]

FEED_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
        T.StructField("file_loaded_at", T.TimestampType()),
    ]
)

LABEL_UPDATE_SCHEMA = T.StructType(
    [
        T.StructField("update_id", T.LongType()),
        T.StructField("txn_id", T.LongType()),
        T.StructField("is_fraud", T.ByteType()),
        T.StructField("decided_at", T.TimestampType()),
        T.StructField("source", T.StringType()),
        T.StructField("analyst_note", T.StringType()),
    ]
)

PARTNER_MOVEMENT_SCHEMA = T.StructType(
    [
        *[f for f in MOVEMENT_SCHEMA.fields if f.name in ("txn_id", "step", "type", "amount", "nameOrig", "nameDest", "isFraud")],
        T.StructField("reported_at", T.TimestampType()),
    ]
)

RISK_RULES_SCHEMA = T.StructType(
    [
        T.StructField("rule_id", T.IntegerType()),
        T.StructField("rule_name", T.StringType()),
        T.StructField("points", T.IntegerType()),
        T.StructField("threshold", MONEY),
        T.StructField("types", T.ArrayType(T.StringType())),
        T.StructField("enabled", T.BooleanType()),
    ]
)

AMOUNT_BANDS_SCHEMA = T.StructType(
    [
        T.StructField("band_no", T.IntegerType()),
        T.StructField("label", T.StringType()),
        T.StructField("lower_amount", MONEY),
        T.StructField("upper_amount", MONEY),
    ]
)

HOUR_PERIODS_SCHEMA = T.StructType(
    [
        T.StructField("period_no", T.IntegerType()),
        T.StructField("label", T.StringType()),
        T.StructField("first_step", T.IntegerType()),
        T.StructField("last_step", T.IntegerType()),
    ]
)

RISK_TIERS_SCHEMA = T.StructType(
    [
        T.StructField("tier_rank", T.IntegerType()),
        T.StructField("tier", T.StringType()),
        T.StructField("min_score", T.IntegerType()),
        T.StructField("action", T.StringType()),
    ]
)

SCHEMAS = {
    "movements": MOVEMENT_SCHEMA,
    "ledger_feed": FEED_SCHEMA,
    "label_updates": LABEL_UPDATE_SCHEMA,
    "partner_movements": PARTNER_MOVEMENT_SCHEMA,
    "risk_rules": RISK_RULES_SCHEMA,
    "amount_bands": AMOUNT_BANDS_SCHEMA,
    "hour_periods": HOUR_PERIODS_SCHEMA,
    "risk_tiers": RISK_TIERS_SCHEMA,
}


#: Text that no field holds, so that quoted empty text isn't taken for NULL.
CSV_NULL = "\0"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the ledger tables from ``tables_dir`` with its explicit schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_movements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "movements")


def load_ledger(spark: SparkSession, source: str, fmt: str = "parquet") -> DataFrame:
    """Scan a ledger with the ledger types.

    ``fmt`` is ``parquet``, ``csv`` (with a header row), or ``table`` for a
    catalog table name. Columns are matched by name and cast to the ledger
    schema. In a CSV file an empty field is NULL and a quoted empty one is empty
    text. Quoted text may hold line breaks; only then one task reads a whole
    file. In a source without ``txn_id`` every row is a movement of its own, and
    rows are numbered, so that movements that look alike are all counted.
    """
    if fmt == "table":
        df = spark.table(source)
    elif fmt == "csv":
        df = spark.read.csv(source, header=True, multiLine=_has_quoted_breaks(spark, source), escape='"', nullValue=CSV_NULL)
    else:
        df = spark.read.parquet(source)
    if "txn_id" not in df.columns:
        df = df.withColumn("txn_id", F.monotonically_increasing_id())
    return conform(df)


def _has_quoted_breaks(spark: SparkSession, source: str) -> bool:
    """Whether quoted text may go on in the next line: a line with an odd number of quotes leaves one open."""
    quotes = F.length(F.regexp_replace("value", '[^"]', ""))
    return not spark.read.text(source).where(quotes % 2 == 1).isEmpty()


def conform(df: DataFrame) -> DataFrame:
    """Cast a frame to the ledger schema; ledger columns it lacks become NULL."""
    cols: list[Column] = []
    for field in MOVEMENT_SCHEMA.fields:
        if field.name in df.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def loaded_day() -> Column:
    """Days from 1970 to ``loaded_at`` in UTC, whatever the session's time zone; -1 when it is unknown."""
    return F.coalesce(F.floor(F.unix_seconds("loaded_at") / 86400), F.lit(-1)).cast("long")


def once(df: DataFrame, *cols: str | Column) -> DataFrame:
    """One row per movement, keeping ``txn_id`` and ``cols``.

    The feed re-delivers movements as copies identical in every column, so a
    distinct over a projection that includes ``txn_id`` keeps exactly one row
    per movement. Unlike ``dropDuplicates`` it plans as a hash aggregate with
    a map-side partial step (a hot group of copies collapses before the
    shuffle), and filters on the kept columns still reach the Parquet scan.
    On a table bucketed by ``txn_id`` it needs no shuffle at all.
    """
    return df.select("txn_id", *cols).distinct()


def preview(tx: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` movements with the smallest ``txn_id``, all columns as stored.

    No shuffle of the ledger: each partition keeps its own ``n`` smallest
    distinct ids (a movement among the ``n`` smallest overall is among the
    ``n`` smallest of every partition holding it, however many copies sit
    before it), the at most ``n`` per partition are reduced to the overall
    ``n``, and only those movements are read back and de-duplicated.
    """
    if n < 1:
        return tx.limit(0)
    candidates = tx.select("txn_id").where(F.col("txn_id").isNotNull()).mapInPandas(
        _smallest_distinct_ids(n), "txn_id long"
    )
    ids = candidates.distinct().orderBy("txn_id").limit(n)
    # A comparison with one number reaches the scan, which skips row groups of larger ids.
    rows = tx.where(F.col("txn_id") <= ids.agg(F.max("txn_id")).scalar())
    return once(rows, *[c for c in tx.columns if c != "txn_id"]).orderBy("txn_id")


def _smallest_distinct_ids(n: int):
    """Per partition: its ``n`` smallest distinct ``txn_id`` values, folded batch by batch."""

    def run(batches):
        import numpy as np
        import pandas as pd

        best = np.empty(0, dtype=np.int64)
        for batch in batches:
            ids = batch["txn_id"].to_numpy(dtype=np.int64)
            best = np.unique(np.concatenate([best, ids]))[:n]
        yield pd.DataFrame({"txn_id": best})

    return run
