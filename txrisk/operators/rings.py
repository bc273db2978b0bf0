"""Fraud rings: accounts linked by confirmed fraud, as connected components.

The fraud graph holds only the fraud movements, a small share of the ledger;
``operators.components`` finds its components in a number of rounds that
follows the logarithm of a ring's length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.operators.components import component_labels
from txrisk.sources.tables import once


def fraud_edges(tx: DataFrame) -> DataFrame:
    """One row per fraud movement linking two different, known accounts."""
    rows = tx.where(
        (F.col("isFraud") == 1)
        & F.col("nameOrig").isNotNull()
        & F.col("nameDest").isNotNull()
        & (F.col("nameOrig") != F.col("nameDest"))
    )
    return once(rows, "nameOrig", "nameDest").select(
        "txn_id", F.col("nameOrig").alias("src"), F.col("nameDest").alias("dst")
    )


def fraud_ring_components(tx: DataFrame) -> DataFrame:
    """Every account in a fraud ring of two or more accounts, with its ring's size and edges.

    ``component_id`` is the smallest account name in the ring (code-point
    order); ``component_edges`` counts the fraud movements inside it.
    """
    edges = fraud_edges(tx).checkpoint()
    labels = component_labels(edges)
    sizes = labels.groupBy(F.col("label")).agg(F.count(F.lit(1)).alias("component_size"))
    edge_counts = (
        edges.join(labels, edges["src"] == labels["node"])
        .groupBy("label")
        .agg(F.count(F.lit(1)).alias("component_edges"))
    )
    rings = sizes.join(edge_counts, "label", "left").where(F.col("component_size") >= 2)
    return labels.join(rings, "label").select(
        F.col("node").alias("account"),
        F.col("label").alias("component_id"),
        "component_size",
        F.coalesce(F.col("component_edges"), F.lit(0)).cast("long").alias("component_edges"),
    )
