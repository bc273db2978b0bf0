"""Cheap approximate answers for very large ledgers.

Distinct accounts use HyperLogLog++ (``approx_count_distinct``), quantiles use
the Greenwald-Khanna sketch behind ``percentile_approx``; both are mergeable
aggregate buffers, so each task summarises its rows and only sketches cross
the network. Heavy receivers are counted exactly with a partially aggregated
group-by, which already meets the error bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.sources.tables import MONEY, once


def approx_distinct_accounts(tx: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per type as stored: exact movement count and estimated distinct senders and receivers.

    ``rsd`` is the relative standard deviation of the estimates. Copies share
    their account names, so the sketches read every row as delivered (their
    buffers are combined map-side, no account name is shuffled) and only the
    movement count removes copies, over (``txn_id``, ``type``) alone. The two
    aggregates hold one row per type each.
    """
    sketch = tx.groupBy("type").agg(
        F.approx_count_distinct("nameOrig", rsd).alias("senders"),
        F.approx_count_distinct("nameDest", rsd).alias("receivers"),
    )
    counts = once(tx, "type").groupBy(F.col("type").alias("t")).agg(
        F.count(F.lit(1)).alias("transactions")
    )
    agg = counts.join(sketch, counts["t"].eqNullSafe(sketch["type"])).select(
        "type", "transactions", "senders", "receivers"
    )
    return agg.orderBy(F.col("type").asc_nulls_last())


def amount_quantiles(
    tx: DataFrame, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99), accuracy: int = 10000
) -> DataFrame:
    """Per (type, label): amount count and approximate median, 90th and 99th percentile.

    With ``accuracy`` a, each returned amount's rank is within ``n / a`` of the
    exact rank, and it is always an amount from the group.
    """
    rows = once(tx.where(F.col("amount").isNotNull()), "type", "isFraud", "amount")
    agg = rows.groupBy("type", "isFraud").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("amount", list(quantiles), accuracy).alias("q"),
    )
    names = [f"p{int(round(q * 100))}" for q in quantiles]
    return agg.select(
        "type", "isFraud", "n",
        *[F.col("q")[i].cast(MONEY).alias(name) for i, name in enumerate(names)],
    ).orderBy(F.col("type").asc_nulls_last(), F.col("isFraud").asc_nulls_last())


def approx_top_receivers(tx: DataFrame, share: float = 0.01) -> DataFrame:
    """Receivers taking at least ``share`` of all movements, with their count.

    Counts are exact (partial aggregation combines a hot merchant on the map
    side); the ledger size is a scalar subquery.
    """
    rows = once(tx, "nameDest")
    total = rows.agg(F.count(F.lit(1))).scalar()
    counts = rows.where(F.col("nameDest").isNotNull()).groupBy("nameDest").agg(
        F.count(F.lit(1)).alias("est_count")
    )
    return counts.where(F.col("est_count") >= F.lit(share) * total).select(
        F.col("nameDest").alias("destination_account"), "est_count"
    ).orderBy(F.col("est_count").desc(), "destination_account")
