"""Significant moves by market, day and direction, with all subtotals."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewire.functions.time import utc_date

LEVELS = ["market_id", "day", "price_direction"]
ALL_LEVELS = [list(kept) for n in range(len(LEVELS) + 1) for kept in combinations(LEVELS, n)]
# Parts in which magnitudes are counted for each factor of two.
PARTS_PER_DOUBLING = 64


def _medians(counts: DataFrame) -> DataFrame:
    """The magnitude at rank ceil(n / 2) for every level of the report.

    ``counts`` has the moves ``_n`` of each group and magnitude.  Counting them by
    stretches of magnitude tells in which one the rank lies, and only that stretch is
    sorted, so that no task sorts all moves of the grand total.
    """
    stretch = F.floor(F.log2("abs_change_pct") * PARTS_PER_DOUBLING)
    sets = [[*kept, "_stretch", "abs_change_pct"] for kept in ALL_LEVELS]
    sizes = (
        counts.withColumn("_stretch", stretch)
        .groupingSets(sets, *LEVELS, "_stretch", "abs_change_pct")
        .agg(F.sum("_n").alias("_n"))
    )
    group = Window.partitionBy(*LEVELS)
    stretches = (
        sizes.groupBy(*LEVELS, "_stretch")
        .agg(F.sum("_n").alias("_held"))
        .withColumn("_upto", F.sum("_held").over(group.orderBy("_stretch")))
        .withColumn("_rank", F.ceil(F.sum("_held").over(group) / 2))
        .where("_upto - _held < _rank AND _rank <= _upto")
        .select(*[F.col(c).alias(f"_{c}") for c in LEVELS], F.col("_stretch").alias("_here"), (F.expr("_rank - _upto + _held")).alias("_rank"))
    )
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in LEVELS]
    upto = F.sum("_n").over(group.orderBy("abs_change_pct"))
    return (
        sizes.join(stretches, [*same, F.col("_stretch") == F.col("_here")])
        .withColumn("_upto", upto)
        .where("_upto >= _rank")
        .groupBy(*LEVELS)
        .agg(F.min("abs_change_pct").alias("median_change_pct"))
    )


def move_report(moves: DataFrame) -> DataFrame:
    """Moves, markets, days, and median and largest magnitude for each market, day and
    direction, and for every subtotal; null stands for all markets, days or directions.

    All levels come from the moves counted by group and magnitude, which is stored once.
    """
    counts = (
        moves.withColumn("day", utc_date(F.col("event_time")))
        .groupBy(*LEVELS, "abs_change_pct")
        .agg(F.count(F.lit(1)).alias("_n"))
        .checkpoint()
    )
    groups = counts.groupBy(*LEVELS).agg(F.sum("_n").alias("_n"), F.max("abs_change_pct").alias("_most"))
    totals = (
        groups.withColumns({"_market": F.col("market_id"), "_date": F.col("day")})
        .groupingSets(ALL_LEVELS, *LEVELS)
        .agg(
            F.sum("_n").alias("moves"),
            F.count_distinct("_market").alias("markets"),
            F.count_distinct("_date").alias("days"),
            F.max("_most").alias("max_change_pct"),
        )
        .where("moves IS NOT NULL")
    )
    medians = _medians(counts).select(*[F.col(c).alias(f"_{c}") for c in LEVELS], "median_change_pct")
    return totals.join(medians, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in LEVELS]).select(
        *LEVELS, "moves", "markets", "days", "median_change_pct", "max_change_pct"
    )
