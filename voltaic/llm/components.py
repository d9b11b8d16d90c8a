"""Connected components of a graph held in a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltaic.llm.scratch import Scratch


def _large_star(links: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node on the smallest node next to it."""
    both = links.select("high", "low").union(links.select(F.col("low"), F.col("high"))).toDF("node", "near")
    least = both.groupBy("node").agg(F.least(F.min("near"), F.col("node")).alias("least"))
    return both.where("near > node").join(least, "node").select(F.col("near").alias("high"), F.col("least").alias("low"))


def _small_star(links: DataFrame) -> DataFrame:
    """Hang a node and its smaller neighbours on the smallest of them."""
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    moved = links.join(least, "high").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.where("high <> low").union(least)


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """(node, component) of every node that has a link; the component is its smallest node.

    ``links`` has two columns of whole numbers, in any order and with repeats;
    null or self links are ignored.  Large-star and small-star steps alternate
    until nothing moves, which takes about as many rounds as the logarithm of
    the longest path.  Every round is written to the shared folder and the one
    before it removed.
    """
    one, other = links.columns
    now = scratch.save(links.select(F.greatest(one, other).alias("high"), F.least(one, other).alias("low"))
                       .where(f"`{one}` <> `{other}`").distinct(), "links-0")
    mark, step = None, 0
    while True:
        seen = now.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if seen == mark or not seen[0]:
            return now.toDF("node", "component")
        mark, step = seen, step + 1
        now = scratch.save(_small_star(_large_star(now).distinct()).distinct(), f"links-{step}")
        scratch.drop(f"links-{step - 1}")
