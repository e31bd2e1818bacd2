"""Each market's prices seen over time: how long they stood, and what is usual."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewire.functions.time import DEFAULT_WINDOW_SECONDS, bucket_floor
from tidewire.operators.ordering import previous_in_order

DAY_SECONDS = 86_400
MICROS = 1_000_000


def standing_prices(silver_ticks: DataFrame, most_seconds: int, width: int) -> DataFrame:
    """One row per market and instant with a price: its value, the microseconds
    ``_from`` and ``_to`` between which it stands, and ``_ticks``, the rows it stands for.

    A price stands until the market's next later one, at most ``most_seconds``; the
    last one until its window ends.  Of rows at one instant the greatest ``seq`` counts.
    """
    latest = F.max_by("yes_price", F.struct(F.coalesce("seq", F.lit(-1)), "yes_price"))
    instants = silver_ticks.groupBy("market_id", "event_time").agg(latest.alias("yes_price"), F.count(F.lit(1)).alias("_ticks"))
    tick = F.struct("event_time", "yes_price", "_ticks")
    replaced = previous_in_order(
        instants.withColumn("_tick", tick), "market_id", "event_time", "yes_price", "_tick", "_old"
    ).where("_old IS NOT NULL")
    until_next = replaced.select("market_id", "_old.*", F.unix_micros("event_time").alias("_to"))
    window_end = (bucket_floor(F.col("event_time"), width) + width) * MICROS
    last = (
        instants.groupBy("market_id")
        .agg(F.max_by(tick, "event_time").alias("_last"))
        .select("market_id", "_last.*")
        .withColumn("_to", window_end)
    )
    start = F.unix_micros("event_time")
    return (
        until_next.unionByName(last)
        .withColumn("_from", start)
        .withColumn("_to", F.least("_to", F.col("_from") + most_seconds * MICROS))
    )


def time_weighted_prices(
    silver_ticks: DataFrame, most_seconds: int = DAY_SECONDS, width: int = DEFAULT_WINDOW_SECONDS
) -> DataFrame:
    """Mean price of every market and window, weighted by how long each price stood.

    A price reaches into the windows after its tick, so quiet windows have a row too
    (``tick_count`` 0); one that stood ``most_seconds`` is taken for stale.  Each price
    is laid out over the windows it touches, a bounded number, and added up there.
    """
    step = width * MICROS
    window_of = lambda micros: micros - F.pmod(micros, F.lit(step))
    touched = F.explode(F.sequence(window_of(F.col("_from")), window_of(F.col("_to") - 1), F.lit(step).cast("long")))
    parts = standing_prices(silver_ticks, most_seconds, width).withColumn("_window", touched)
    parts = parts.withColumn(
        "_stands", F.least("_to", F.col("_window") + step) - F.greatest("_from", "_window")
    )
    mean = F.sum(F.col("yes_price") * F.col("_stands")) / F.sum("_stands")
    return (
        parts.groupBy("_window", "market_id")
        .agg(
            F.greatest(F.min("yes_price"), F.least(F.max("yes_price"), mean)).alias("avg_price"),
            (F.sum("_stands") / MICROS).alias("standing_seconds"),
            F.sum(F.when(F.col("_from") >= F.col("_window"), F.col("_ticks")).otherwise(0)).alias("tick_count"),
        )
        .select((F.col("_window") / MICROS).cast("long").alias("window_ts"), "market_id", "avg_price", "standing_seconds", "tick_count")
    )


def move_surprise(silver_ticks: DataFrame, hours: int = 24) -> DataFrame:
    """Every price change against the mean size of the market's changes in the ``hours`` before it.

    A busy market's day never meets in one task.  The span before a row is made of
    whole hours, added up once for each market and hour; the earlier part of its own
    hour; and the end of the hour ``hours`` before.  A task therefore gets one hour of
    a market and, moved forward, that older hour.
    """
    micros, hour = F.unix_micros("event_time"), 3600 * MICROS
    rows = silver_ticks.select(
        "seq", "market_id", "event_time", "price_change", F.abs("price_change").alias("_size"), micros.alias("_at"), F.lit(True).alias("_own")
    )
    older = rows.withColumn("_at", F.col("_at") + hours * hour).withColumn("_own", F.lit(False))
    both = rows.unionByName(older).withColumn("_hour", F.floor((F.col("_at") - F.pmod("_at", F.lit(hour))) / hour))

    in_hour = Window.partitionBy("market_id", "_hour")
    before = in_hour.orderBy("_at").rangeBetween(Window.unboundedPreceding, -1)
    from_here = in_hour.orderBy(F.desc("_at")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    own, old = F.when(F.col("_own"), F.col("_size")), F.when(~F.col("_own"), F.col("_size"))
    edges = both.select(
        "*",
        F.count(own).over(before).alias("_n_own"), F.sum(own).over(before).alias("_sum_own"),
        F.count(old).over(from_here).alias("_n_old"), F.sum(old).over(from_here).alias("_sum_old"),
    ).where("_own")

    between = Window.partitionBy("market_id").orderBy("_hour").rangeBetween(1 - hours, -1)
    hourly = both.where("_own").groupBy("market_id", "_hour").agg(F.count("_size").alias("_n"), F.sum("_size").alias("_sum"))
    whole = hourly.select(
        "market_id", "_hour", F.sum("_n").over(between).alias("_n_whole"), F.sum("_sum").over(between).alias("_sum_whole")
    )
    total = lambda kind: sum((F.coalesce(f"_{kind}_{part}", F.lit(0)) for part in ("own", "old", "whole")), F.lit(0))
    usual = F.try_divide(F.col("_total"), F.col("changes_before"))
    return (
        edges.join(whole, ["market_id", "_hour"])
        .withColumn("changes_before", total("n"))
        .withColumn("_total", total("sum"))
        .withColumn("usual_change", usual)
        .select(
            "seq", "market_id", "event_time", "price_change", F.col("changes_before").cast("long").alias("changes_before"),
            "usual_change", F.try_divide("_size", "usual_change").alias("surprise"),
        )
    )
