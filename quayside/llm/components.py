"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.storage import stored


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Each node's neighbours linked to the smallest node among them and itself.

    With `larger` only the larger neighbours move, without it the smaller ones
    and the node itself. The links must be given once, from larger to smaller.
    """
    turned = links.select(F.col("b").alias("a"), F.col("a").alias("b"))
    around = links.union(turned) if larger else links
    least = around.groupBy("a").agg(F.min("b").alias("m")).select(
        "a", F.least("a", "m").alias("m"))
    moved = around.join(least, "a")
    if larger:
        moved = moved.filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("m").alias("b")).union(
            least.select("a", F.col("m").alias("b")))
    return moved.filter("a != b").distinct()


def components(links: DataFrame) -> DataFrame:
    """Rows (node, component): the smallest node that each linked node can reach.

    `links` has the columns a and b. Large and small stars alternate until no
    link moves, which takes about as many turns as the logarithm of the longest
    chain; each turn is stored, so its lineage stays short. No node's links are
    ever gathered in one place.
    """
    links = links.filter("a != b").select(F.greatest("a", "b").alias("a"),
                                          F.least("a", "b").alias("b")).distinct()
    seen = None
    while True:
        links = stored(_star(_star(links, larger=True), larger=False), "components")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        seen = state
