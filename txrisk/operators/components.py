"""Connected components of a graph held as a table of links.

Spark has no built-in connected components for DataFrames. Here every node
carries a label, the smallest node known to be in its component. In each round
every link whose ends differ offers its smaller label to both ends *and to the
node that the larger label names*, and then every node takes over the label of
its label. Offering to the labels merges whole trees at once, so the number of
rounds follows the logarithm of a component's length, not its length.

Links and labels stay distributed. Labels are checkpointed every round into the
session's checkpoint folder, so lineage stays short and a lost executor costs
one round. A hub with a large share of all links is combined on the map side of
the aggregates; the joins leave it to adaptive skew splitting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def component_labels(links: DataFrame) -> DataFrame:
    """``(node, label)``, ``label`` being the smallest node of the node's component.

    ``links`` has columns ``src`` and ``dst`` of one orderable type; direction,
    repeats and self-links do not matter, and links with a null end are ignored.
    Nodes without a link to another node are not returned.
    """
    pairs = (
        links.where(F.col("src") != F.col("dst"))
        .select(F.least("src", "dst").alias("low"), F.greatest("src", "dst").alias("high"))
        .distinct()
        .checkpoint()
    )
    labels = (
        pairs.select(F.explode(F.array("low", "high")).alias("node"), F.col("low").alias("label"))
        .groupBy("node")
        .agg(F.min("label").alias("label"))
        .checkpoint()
    )
    while True:
        of_low = labels.select(F.col("node").alias("low"), F.col("label").alias("low_label"))
        of_high = labels.select(F.col("node").alias("high"), F.col("label").alias("high_label"))
        offered = (
            pairs.join(of_low, "low")
            .join(of_high, "high")
            .where(F.col("low_label") != F.col("high_label"))
            .select(
                F.explode(F.array("low", "high", F.greatest("low_label", "high_label"))).alias("node"),
                F.least("low_label", "high_label").alias("label"),
            )
            .withColumn("own", F.lit(None).cast(labels.schema["label"].dataType))
        )
        # A node's previous label rides along as ``own``, so whether it moved
        # is known without joining new labels to old ones.
        spread = (
            offered.union(labels.select("node", "label", F.col("label").alias("own")))
            .groupBy("node")
            .agg(F.min("label").alias("label"), F.max("own").alias("own"))
        )
        parents = spread.select(F.col("node").alias("label"), F.col("label").alias("parent_label"))
        moved = (
            spread.join(parents, "label")
            .select("node", F.col("parent_label").alias("label"), (F.col("parent_label") != F.col("own")).alias("moved"))
            .checkpoint()
        )
        labels = moved.select("node", "label")
        if moved.where("moved").isEmpty():
            return labels
