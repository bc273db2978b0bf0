"""Small hand-made ledgers for tests."""

from datetime import datetime
from decimal import Decimal

from txrisk.sources.tables import MOVEMENT_SCHEMA, conform

LOADED = datetime(2026, 3, 2, 0, 0, 0)

# Made-up movements that sit on every rule, band and period boundary, with
# NULLs and a tie; columns as in the ledger schema, txn_id first.
BOUNDARY_CSV = """\
1,1,TRANSFER,1000000.00,C1,1000000.00,0,D1,0,0,1,1
2,2,CASH_OUT,200000.01,C1,200000.01,0,D1,10,200010.01,1,0
3,3,TRANSFER,200000.00,C2,200000.00,0,D2,0,0,1,0
4,4,CASH_OUT,500000.00,C3,0,0,D3,0,0,0,1
5,5,TRANSFER,999999.99,C4,2000000.00,1000000.01,D4,5,5,0,0
6,6,PAYMENT,10000.00,C5,10000.00,0,D5,1,10001.00,0,0
7,7,CASH_OUT,100000.00,C6,125000.00,25000.00,D6,0,100000.00,0,0
8,8,DEBIT,50000.00,C7,62499.99,12499.99,D7,0,50000.00,0,0
9,9,CASH_IN,9999.99,C8,50000.00,59999.99,D8,20000.00,10000.01,1,0
10,0,PAYMENT,0,C9,0,0,D9,0,0,0,0
11,,,,C10,,,D10,,,,0
12,5,TRANSFER,999999.99,C11,2000000.00,1000000.01,D4,5,5,0,0
"""


def _value(field, text):
    if text == "":
        return None
    name = field.name
    if name in ("txn_id", "step", "isFraud", "isFlaggedFraud"):
        return int(text)
    if name in ("type", "nameOrig", "nameDest"):
        return text
    return Decimal(text)


def boundary_rows():
    rows = []
    fields = [f for f in MOVEMENT_SCHEMA.fields if f.name != "loaded_at"]
    for line in BOUNDARY_CSV.strip().splitlines():
        parts = line.split(",")
        rows.append(tuple(_value(f, p) for f, p in zip(fields, parts)) + (LOADED,))
    return rows


def boundary_ledger(spark, copies: int = 1):
    """The boundary rows, each delivered ``copies`` times."""
    return spark.createDataFrame(boundary_rows() * copies, MOVEMENT_SCHEMA)


# Rows, frauds per type of the published 29,999-movement extract.
PUBLISHED_COUNTS = {
    "CASH_OUT": (6528, 43),
    "TRANSFER": (2874, 41),
    "PAYMENT": (14537, 0),
    "DEBIT": (530, 0),
    "CASH_IN": (5530, 0),
}


def published_ledger(spark):
    """One row per movement of the published counts; amounts and accounts are placeholders."""
    from pyspark.sql import functions as F

    parts = []
    offset = 0
    for kind, (n, frauds) in PUBLISHED_COUNTS.items():
        part = spark.range(offset, offset + n).select(
            F.col("id").alias("txn_id"),
            F.lit(1).alias("step"),
            F.lit(kind).alias("type"),
            F.lit(Decimal("100.00")).cast("decimal(18,2)").alias("amount"),
            F.concat(F.lit("C"), F.col("id").cast("string")).alias("nameOrig"),
            F.lit(Decimal("100.00")).cast("decimal(18,2)").alias("oldbalanceOrg"),
            F.lit(Decimal("0.00")).cast("decimal(18,2)").alias("newbalanceOrig"),
            F.lit("M1").alias("nameDest"),
            F.lit(Decimal("0.00")).cast("decimal(18,2)").alias("oldbalanceDest"),
            F.lit(Decimal("0.00")).cast("decimal(18,2)").alias("newbalanceDest"),
            F.when(F.col("id") < offset + frauds, 1).otherwise(0).cast("tinyint").alias("isFraud"),
            F.lit(0).cast("tinyint").alias("isFlaggedFraud"),
            F.lit(LOADED).cast("timestamp").alias("loaded_at"),
        )
        parts.append(part)
        offset += n
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def ledger(spark, rows):
    """A ledger of ``(txn_id, step, type, amount, nameOrig, nameDest, isFraud)``, without balances."""
    schema = "txn_id long, step int, type string, amount decimal(18,2), nameOrig string, nameDest string, isFraud tinyint"
    return conform(spark.createDataFrame(rows, schema))
