"""Fraud summaries: the whole ledger and its segments.

One shared segment summary (count, fraud cases, fraud rate, fraud value per
group) serves the breakdowns by type, hour, amount band, block of hours and
type within band. Each is a partial aggregate on the map side, one small
shuffle on the segment key and a final aggregate, so a hot segment (a type or
hour holding a large share of rows) costs no more than a cold one.

Every function takes a ledger that may still hold re-delivered copies of a
movement and counts each movement once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txrisk.functions.measures import (
    RISKY_TYPES,
    finish_fraud_measures,
    fraud_measures,
    mean_money,
    pct,
    round_money,
)
from txrisk.functions.segments import (
    DEFAULT_BANDS,
    DEFAULT_PERIODS,
    Band,
    Period,
    amount_band,
    amount_band_no,
    time_period,
    time_period_no,
)
from txrisk.sources.tables import MONEY, once


def segment_summary(
    tx: DataFrame,
    keys: dict[str, Column],
    rows: str = "total_transactions",
    cases: str = "fraud_cases",
    rate: str = "fraud_rate_pct",
    value: str = "fraud_value",
) -> DataFrame:
    """Count, fraud cases, fraud rate and fraud value per segment.

    ``keys`` maps output names to segment expressions over ledger columns.
    """
    base = once(tx, "isFraud", "amount", *[c.alias(k) for k, c in keys.items()])
    out = base.groupBy(*keys.keys()).agg(*fraud_measures(rows, cases, rate, value))
    out = out.withColumns(finish_fraud_measures(rows, cases, rate, value))
    return out.select(*keys.keys(), rows, cases, rate, value)


def fraud_overview(tx: DataFrame) -> DataFrame:
    """One row: volume, fraud count and rate, fraud value, typical sizes, largest fraud."""
    base = once(tx, "isFraud", "amount")
    fraud = F.col("isFraud") == 1
    legit = F.col("isFraud") == 0
    agg = base.agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.sum("isFraud").alias("total_fraud_cases"),
        F.sum(F.when(fraud, F.col("amount")).otherwise(F.lit(0))).alias("fraud_value"),
        F.sum(F.when(fraud, F.col("amount"))).alias("fraud_sum"),
        F.count(F.when(fraud, F.col("amount"))).alias("fraud_n"),
        F.sum(F.when(legit, F.col("amount"))).alias("legit_sum"),
        F.count(F.when(legit, F.col("amount"))).alias("legit_n"),
        F.max(F.when(fraud, F.col("amount"))).alias("largest_fraud_amount"),
    )
    return agg.select(
        "total_transactions",
        "total_fraud_cases",
        pct("total_fraud_cases", "total_transactions").alias("fraud_rate_pct"),
        round_money(F.coalesce(F.col("fraud_value"), F.lit(0))).alias("total_fraud_value"),
        mean_money("fraud_sum", "fraud_n").alias("avg_fraud_amount"),
        mean_money("legit_sum", "legit_n").alias("avg_legit_amount"),
        F.col("largest_fraud_amount").cast(MONEY).alias("largest_fraud_amount"),
    )


def fraud_by_type(tx: DataFrame) -> DataFrame:
    """Fraud count, rate and value per type as stored (variants and NULL are their own types)."""
    out = segment_summary(
        tx, {"transaction_type": F.col("type")}, value="total_fraud_value"
    )
    return out.orderBy(F.col("fraud_cases").desc_nulls_last(), F.col("transaction_type").asc_nulls_last())


def fraud_by_hour(tx: DataFrame) -> DataFrame:
    """Fraud measures for every elapsed hour (``step``), highest rate first."""
    out = segment_summary(tx, {"hour": F.col("step")})
    return out.orderBy(F.col("fraud_rate_pct").desc_nulls_last(), F.col("hour").asc_nulls_first())


def fraud_by_amount_band(tx: DataFrame, bands: tuple[Band, ...] = DEFAULT_BANDS) -> DataFrame:
    """Fraud measures per amount band, listed by band."""
    out = segment_summary(
        tx, {"band_no": amount_band_no(bands), "amount_band": amount_band(bands)}
    )
    return out.orderBy("band_no").drop("band_no")


def fraud_by_period(tx: DataFrame, periods: tuple[Period, ...] = DEFAULT_PERIODS) -> DataFrame:
    """Fraud measures per block of hours, listed by period."""
    out = segment_summary(
        tx, {"period_no": time_period_no(periods), "time_period": time_period(periods)}
    )
    return out.orderBy("period_no").drop("period_no")


def fraud_by_type_and_band(tx: DataFrame, bands: tuple[Band, ...] = DEFAULT_BANDS) -> DataFrame:
    """Fraud measures per (type as stored, amount band) cell that occurs."""
    out = segment_summary(
        tx,
        {"type": F.col("type"), "band_no": amount_band_no(bands), "amount_band": amount_band(bands)},
    )
    return out.orderBy(F.col("type").asc_nulls_last(), "band_no").drop("band_no")


def fraud_trend(tx: DataFrame, width: int = 2) -> DataFrame:
    """Fraud measures over equal blocks of ``width`` hours, with the rate change.

    Block ``p`` holds steps ``p*width+1`` to ``(p+1)*width``; rows without a
    step of at least 1 are left out. The change is taken from the previous
    block that has rows. The window runs over one row per block, never over
    the ledger.
    """
    if width < 1:
        raise ValueError("width must be at least 1")
    rows = tx.where(F.col("step") >= 1)
    block = F.floor((F.col("step") - 1) / F.lit(width)).cast("int")
    out = segment_summary(rows, {"block": block})
    hundredths = F.round(F.col("fraud_rate_pct") * 100).cast("long")
    w = Window.orderBy("block")
    change = hundredths - F.lag(hundredths).over(w)
    out = out.withColumn("change", change)
    return out.select(
        (F.col("block") * width + 1).cast("int").alias("period_start"),
        ((F.col("block") + 1) * width).cast("int").alias("period_end"),
        "total_transactions",
        "fraud_cases",
        "fraud_rate_pct",
        "fraud_value",
        (F.col("change").cast("double") / F.lit(100.0)).alias("rate_change"),
        F.when(F.col("change") > 0, "up")
        .when(F.col("change") < 0, "down")
        .when(F.col("change") == 0, "flat")
        .alias("direction"),
    ).orderBy("period_start")


def review_threshold(tx: DataFrame, bands: tuple[Band, ...] = DEFAULT_BANDS) -> DataFrame:
    """The amount band with the highest fraud rate, with its lower edge.

    A tie goes to the lower band; unknown labels add no fraud. No row for an empty ledger.
    """
    out = segment_summary(tx, {"band_no": amount_band_no(bands), "amount_band": amount_band(bands)})
    lower = None
    for band in sorted(bands, key=lambda b: b.band_no):
        cond = F.col("band_no") == band.band_no
        value = F.lit(band.lower_amount).cast(MONEY)
        lower = F.when(cond, value) if lower is None else lower.when(cond, value)
    cases = F.coalesce(F.col("fraud_cases"), F.lit(0))
    exact_rate = cases.cast("double") / F.col("total_transactions")
    best = out.orderBy(exact_rate.desc(), F.col("band_no").asc()).limit(1)
    return best.select("amount_band", lower.alias("lower_amount"), pct(cases, "total_transactions").alias("fraud_rate_pct"))


def monitoring_coverage(tx: DataFrame, types: tuple[str, ...] = RISKY_TYPES) -> DataFrame:
    """If only ``types`` were monitored: rows and types left out, fraud still covered.

    Aggregates per stored type first (a handful of rows), then once more over
    those groups, so distinct types need no separate pass.
    """
    per_type = once(tx, "type", "isFraud").groupBy("type").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("isFraud") == 1).alias("frauds"),
    )
    monitored = F.col("type").isin(list(types))
    agg = per_type.agg(
        F.sum(F.when(monitored, F.col("n")).otherwise(F.lit(0))).alias("monitored_rows"),
        F.sum("n").alias("all_rows"),
        F.count_if(F.col("type").isNotNull() & ~monitored).alias("other_types"),
        F.count_if(F.col("type").isNotNull()).alias("all_types"),
        F.sum(F.when(monitored, F.col("frauds")).otherwise(F.lit(0))).alias("covered"),
        F.sum("frauds").alias("frauds"),
    )
    all_rows = F.coalesce(F.col("all_rows"), F.lit(0)).cast("long")
    monitored_rows = F.coalesce(F.col("monitored_rows"), F.lit(0)).cast("long")
    return agg.select(
        monitored_rows.alias("monitored_rows"),
        all_rows.alias("all_rows"),
        pct(all_rows - monitored_rows, all_rows).alias("unmonitored_rows_pct"),
        pct("other_types", "all_types").alias("unmonitored_types_pct"),
        pct("covered", "frauds").alias("fraud_covered_pct"),
    )


def fraud_by_hour_of_day(tx: DataFrame) -> DataFrame:
    """Fraud measures per hour of the day (0-23), folding the elapsed hours onto one day.

    Step ``s`` covers the hour ``(s - 1) mod 24`` of its day; rows without a
    step of at least 1 are left out.
    """
    rows = tx.where(F.col("step") >= 1)
    out = segment_summary(rows, {"hour_of_day": F.pmod(F.col("step") - 1, F.lit(24)).cast("int")})
    return out.orderBy("hour_of_day")
