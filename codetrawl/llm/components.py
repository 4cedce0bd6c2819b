"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codetrawl.llm.tables import keep


def components(links: DataFrame) -> DataFrame:
    """``node`` and its ``component`` (the smallest node of it) for every linked node.

    ``links`` has ``a`` and ``b``.  Each step gives a node the smallest label
    among its neighbours and then the label of that label, so long chains
    shorten exponentially; it ends when no label changes.
    """
    both = keep(links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct())
    labels = keep(both.groupBy(F.col("a").alias("node"))
                  .agg(F.least(F.min("b"), F.col("a")).alias("component"), F.lit(True).alias("moved")))
    while not labels.where("moved").isEmpty():
        near = (both.join(labels.select(F.col("node").alias("b"), "component"), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near")))
        stepped = labels.join(near, "node").select(
            "node", F.col("component").alias("was"), F.least("component", "near").alias("component"))
        jump = labels.select(F.col("node").alias("component"), F.col("component").alias("beyond"))
        stepped = stepped.join(jump, "component", "left")
        labels = keep(stepped.select("node", F.least("component", F.coalesce("beyond", "component")).alias("component"), "was")
                      .withColumn("moved", F.col("component") < F.col("was")).drop("was"))
    return labels.select("node", "component")
