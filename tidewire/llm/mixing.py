"""Mixing sources to target weights along a training curriculum.

A curriculum is a list of phases ``(end, weights)``: until training time
``end`` (the last one is 1.0) the sources, in code-point order with null last,
draw words at these weights, which repeat when there are more sources.  The
integral of a source's weight over training gives its share of all words; no
source is repeated more than ``max_repeats`` times, and what it can't give is
shared among the others by weight.  Documents stand in a fixed pseudo-random
order within their source, and the inverse of the source's cumulative demand
turns a place in that order into a training position.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from tidewire.llm.text import WORD, text_or_empty

Curriculum = Sequence[tuple[float, Sequence[float]]]

# Sources are cut into this many hash ranges, so that no task orders a whole source.
RANGES = 1024


def mix_sources(
    docs: DataFrame,
    curriculum: Curriculum,
    max_repeats: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Every document with what the mix takes of it.

    Adds ``size`` (words of the text), ``source_size``, ``target`` (words the
    mix wants of the source), ``copies`` (times the document is taken whole),
    ``taken`` (``copies`` x ``size``) and ``position`` (training time in [0, 1]
    of the first copy; null if none is taken).  Columns of these names are
    replaced.  A null or empty text has size 0; a null source is a source of
    its own; rows equal in id and text are interchangeable.  An empty table
    gives an empty table.
    """
    rows = docs.withColumns(
        {
            "_mix_source": F.when(F.col(source_col).isNull(), "1").otherwise(
                F.concat(F.lit("0"), F.col(source_col).cast("string"))
            ),
            "_mix_size": F.regexp_count(text_or_empty(text_col), F.lit(WORD)).cast("long"),
            "_mix_hash": F.xxhash64(F.col(id_col), text_or_empty(text_col)),
        }
    ).withColumn("_mix_range", F.pmod(F.col("_mix_hash"), F.lit(RANGES)))

    ranges = rows.groupBy("_mix_source", "_mix_range").agg(F.sum("_mix_size").alias("_mix_range_size"))
    targets = source_targets(
        ranges.groupBy("_mix_source").agg(F.sum("_mix_range_size").alias("source_size")),
        [sum(w * t for w, t in zip(ws, _durations(curriculum))) for ws in _by_rank(curriculum)],
        max_repeats,
    )
    before = Window.partitionBy("_mix_source").orderBy("_mix_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.withColumn(
        "_mix_start", F.coalesce(F.sum("_mix_range_size").over(before), F.lit(0))
    ).join(targets, "_mix_source")

    within = (
        Window.partitionBy("_mix_source", "_mix_range")
        .orderBy("_mix_hash", id_col, "_mix_size")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    placed = rows.drop("source_size", "target").join(starts, ["_mix_source", "_mix_range"]).withColumn(
        "_mix_middle",
        F.col("_mix_start") + F.coalesce(F.sum("_mix_size").over(within), F.lit(0)) + F.col("_mix_size") / 2,
    )
    rounds = F.coalesce(F.floor(F.try_divide(F.col("target"), F.col("source_size"))), F.lit(0))
    last_round = F.col("_mix_middle") < F.col("target") - rounds * F.col("source_size")
    taken = placed.withColumn("copies", (rounds + last_round.cast("int")).cast("int")).withColumns(
        {
            "size": F.col("_mix_size"),
            "taken": F.col("copies") * F.col("_mix_size"),
            "position": F.when(F.col("copies") > 0, training_time(F.col("_mix_middle"), curriculum)),
        }
    )
    return taken.select(
        *[c for c in docs.columns if c.lower() not in ADDED], *ADDED, "_mix_middle", "_mix_rank"
    )


ADDED = ("size", "source_size", "target", "copies", "taken", "position")


def training_order(mixed: DataFrame, curriculum: Curriculum) -> DataFrame:
    """One row for each copy that the mix takes, range-sorted by its position."""
    copy = F.explode(F.sequence(F.lit(0), F.col("copies") - 1))
    return (
        mixed.where("copies > 0")
        .withColumn("_mix_copy", copy)
        .withColumn(
            "position",
            training_time(F.col("_mix_middle") + F.col("_mix_copy") * F.col("source_size"), curriculum),
        )
        .orderBy("position")
        .drop("_mix_copy", "_mix_middle", "_mix_rank")
    )


def source_targets(sources: DataFrame, weights: Sequence[float], max_repeats: int) -> DataFrame:
    """Words wanted of each source: shares by weight, none above ``max_repeats`` times its size.

    ``sources`` has one row for each source.  With the sources in order of the
    level at which they run out, the level that spends all words exactly is the
    highest one that its own source can still supply.
    """
    everything = Window.partitionBy()
    by_level = Window.orderBy("_mix_level", "_mix_source")
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    ranked = (
        sources.withColumn("_mix_rank", F.row_number().over(Window.orderBy("_mix_source")) - 1)
        .withColumn("_mix_weight", F.element_at(cycle, (F.col("_mix_rank") % len(weights) + 1).cast("int")))
        .withColumn("_mix_limit", F.col("source_size") * F.lit(float(max_repeats)))
        .withColumn(
            "_mix_level", F.coalesce(F.try_divide("_mix_limit", "_mix_weight"), F.lit(float("inf")))
        )
    )
    spent = F.coalesce(
        F.sum("_mix_limit").over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)
    )
    open_weight = F.sum("_mix_weight").over(by_level.rowsBetween(0, Window.unboundedFollowing))
    levels = ranked.withColumn(
        "_mix_try", F.try_divide(F.sum("source_size").over(everything) - spent, open_weight)
    )
    level = F.max(F.when(F.col("_mix_try") <= F.col("_mix_level"), F.col("_mix_try"))).over(everything)
    return levels.select(
        "_mix_source",
        "_mix_rank",
        "source_size",
        F.least("_mix_limit", F.coalesce(level, F.lit(0.0)) * F.col("_mix_weight")).alias("target"),
    )


def training_time(words: Column, curriculum: Curriculum) -> Column:
    """When the source of the row has given ``words`` words.

    Cumulative demand is linear within a phase, so its inverse is a linear
    interpolation in the phase in which the demand reaches ``words``.
    """
    durations, choices = _durations(curriculum), []
    for weights in _by_rank(curriculum):
        total, done, start = sum(w * t for w, t in zip(weights, durations)), 0.0, 0.0
        share = F.least(F.try_divide(words, F.col("target")), F.lit(1.0)) * total
        when = F.lit(1.0)
        phases = []
        for weight, duration in zip(weights, durations):
            phases.append((done, start, weight, duration))
            done, start = done + weight * duration, start + duration
        for done, start, weight, duration in phases:
            if weight > 0:
                inside = (share >= done) & (share < done + weight * duration)
                when = F.when(inside, F.lit(start) + (share - done) / weight).otherwise(when)
        choices.append(when)
    place = (F.col("_mix_rank") % len(choices)).cast("int")
    picked = choices[-1]
    for k, choice in enumerate(choices[:-1]):
        picked = F.when(place == k, choice).otherwise(picked)
    return picked


def _durations(curriculum: Curriculum) -> list[float]:
    ends = [0.0, *[end for end, _ in curriculum]]
    return [b - a for a, b in zip(ends, ends[1:])]


def _by_rank(curriculum: Curriculum) -> list[tuple[float, ...]]:
    """For each place in the repeating weights, the weight in every phase."""
    return list(zip(*[weights for _, weights in curriculum], strict=True))
