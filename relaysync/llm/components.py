"""Connected components of a link table that fits no single machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import stored


def _stars(links: DataFrame, both: bool) -> DataFrame:
    """Link every node's neighbours to the smallest of them and itself.

    With ``both`` the larger neighbours of a node move, else the smaller ones
    and the node itself.
    """
    pairs = links.select("src", "dst")  # src is larger
    if both:
        pairs = pairs.union(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    least = pairs.groupBy("src").agg(F.min("dst").alias("least"))
    least = least.select("src", F.least("src", "least").alias("least"))
    joined = pairs.join(least, "src")
    moved = joined.where(F.col("dst") > F.col("src") if both else F.col("dst") != F.col("least"))
    moved = moved.select(F.col("dst").alias("src"), F.col("least").alias("dst"))
    if not both:
        moved = moved.union(least.select("src", F.col("least").alias("dst")))
    return moved.where("src != dst").distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every linked node; root is its component's smallest node.

    ``links`` has the long columns src and dst.  Links turn into stars around
    the smallest node in a number of steps that grows with the logarithm of the
    number of nodes; their number never grows, and each step is written down.
    """
    links = stored(
        links.where("src != dst").select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct(),
        "links",
    )
    before = None
    while True:
        # Stars are stable: each larger node has one link, to a node that has none.
        state = links.agg(F.count("*").alias("n"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)")).alias("sum")).first()
        if state == before or not state["n"]:
            return links.select(F.col("src").alias("node"), F.col("dst").alias("root"))
        before = state
        links = stored(_stars(_stars(links, True), False), "links")
