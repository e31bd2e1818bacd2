"""One clean price series per market from the live feed and the archive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewire.functions.time import utc_hour_start


def with_clean_market(bronze_ticks: DataFrame) -> DataFrame:
    """Ticks with ``market_id`` in lower case and without spaces around it, and
    filled in where it is missing and the tick's token belongs to one market.

    Only ticks without a market meet the table of tokens, which has one row for
    each token, so a busy market's ticks stay where they are.
    """
    cleaned = bronze_ticks.withColumn("market_id", F.lower(F.trim("market_id")))
    named = cleaned.where(F.col("market_id").isNotNull())
    markets = (
        named.where(F.col("token_id").isNotNull())
        .groupBy("token_id")
        .agg(F.min("market_id").alias("market_id"), F.max("market_id").alias("_other"))
        .where(F.col("market_id") == F.col("_other"))
        .drop("_other")
    )
    nameless = cleaned.where(F.col("market_id").isNull()).drop("market_id")
    return named.unionByName(nameless.join(markets, "token_id"))


def reconcile_ticks(bronze_ticks: DataFrame) -> DataFrame:
    """Each market's distinct ticks, from the live feed where it has any in that hour.

    ``bronze_ticks`` holds live ticks (with a ``seq``) and archived ones (without).
    Archived ticks of a market hour that also has live ticks are left out; equal
    ticks become one row with their number as ``copies``.  Both steps share one
    shuffle by market and hour.
    """
    ticks = with_clean_market(bronze_ticks).dropna(subset=["market_id", "event_time", "yes_price"])
    live = F.col("seq").isNotNull()
    # Adaptive execution would size tasks by the packed rows, which take far more memory when grouped.
    tasks = int(bronze_ticks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hourly = ticks.withColumn("_hour", utc_hour_start(F.col("event_time"))).repartition(tasks, "market_id", "_hour")
    merged = hourly.groupBy("market_id", "_hour", "event_time", "yes_price").agg(
        F.count_if(live).alias("_live"), F.count_if(~live).alias("_archived")
    )
    in_hour = F.expr("max(_live) OVER (PARTITION BY market_id, _hour)")
    from_live = F.col("_live_in_hour") > 0
    return (
        merged.withColumn("_live_in_hour", in_hour)
        .where(~from_live | (F.col("_live") > 0))
        .select(
            "market_id",
            "event_time",
            "yes_price",
            F.when(from_live, "live").otherwise("archive").alias("source"),
            F.when(from_live, F.col("_live")).otherwise(F.col("_archived")).alias("copies"),
        )
    )
