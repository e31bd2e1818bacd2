"""Connected components of a graph given as a table of links.

Alternates the large-star and small-star steps of Kiveris et al., "Connected
Components in MapReduce and Beyond": every node links to the smallest node it
knows of, which ends in one star for each component after few rounds however
long the chains are.  Each round is written to the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node with a link.

    ``links`` has the columns ``a`` and ``b``; order, repeats and links of a
    node to itself don't matter.  Links with a null end are ignored.
    """
    stars = (
        links.where("a <> b")
        .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low"))
        .distinct()
        .checkpoint()
    )
    seen = _state(stars)
    while True:
        stars = _small_star(_large_star(stars)).checkpoint()
        state = _state(stars)
        if state == seen:
            break
        seen = state
    roots = stars.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return stars.select("node", F.col("low").alias("component")).unionByName(roots)


def _state(stars: DataFrame) -> tuple:
    """Changes whenever a round changes a link."""
    return tuple(
        stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first()
    )


def _large_star(stars: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node around it."""
    both = stars.unionByName(stars.select(F.col("low").alias("node"), F.col("node").alias("low")))
    lowest = both.groupBy("node").agg(F.least(F.min("low"), F.col("node")).alias("_lowest"))
    return (
        both.where("low > node")
        .join(lowest, "node")
        .select(F.col("low").alias("node"), F.col("_lowest").alias("low"))
        .distinct()
    )


def _small_star(stars: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    lowest = stars.groupBy("node").agg(F.min("low").alias("_lowest"))
    moved = stars.join(lowest, "node").select(F.col("low").alias("node"), F.col("_lowest").alias("low"))
    own = lowest.select("node", F.col("_lowest").alias("low"))
    return moved.unionByName(own).where("node > low").distinct()
