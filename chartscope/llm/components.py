"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartscope.llm.corpus import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Per node of ``links`` (src, dst): node and label, the smallest node that links reach.

    Large-star and small-star steps take turns until every node hangs on its label: a node's
    larger neighbours, then its smaller ones, are tied to the smallest node around it.  The
    links never outgrow their first number, and long chains shrink by half in every round.
    Nodes are 64-bit integers; links from a node to itself say nothing.
    """
    links = stored(links.select(F.greatest("src", "dst").alias("node"), F.least("src", "dst").alias("label"))
                   .where("node > label").distinct(), "links")
    while True:
        both = links.unionByName(links.select(F.col("label").alias("node"), F.col("node").alias("label")))
        least = both.groupBy("node").agg(F.least(F.min("label"), F.first("node")).alias("least"))
        large = (both.join(least, "node").where("label > node")
                 .select(F.col("label").alias("node"), F.col("least").alias("label")).distinct())
        least = large.groupBy("node").agg(F.min("label").alias("least"))
        small = (large.join(least, "node").select(F.col("label").alias("node"), F.col("least").alias("label"))
                 .where("node != label").unionByName(least.select("node", F.col("least").alias("label"))).distinct())
        after = stored(small, "links")
        # Stars are what both steps leave as it is.
        measure = [F.count("*"), F.coalesce(F.sum(F.xxhash64("node", "label") % 1_000_000_007), F.lit(0))]
        if links.agg(*measure).first() == after.agg(*measure).first():
            break
        links = after
    return links.unionByName(links.select(F.col("label").alias("node"), "label").distinct())
