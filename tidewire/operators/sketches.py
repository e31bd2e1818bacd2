"""Approximate aggregates for sizing thresholds and counting at scale.

Both use mergeable sketches (a quantile summary and HyperLogLog++), so each
partition builds a small sketch and only sketches cross the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewire.functions.time import utc_date

# Quantile accuracy: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def approx_move_quantiles(silver_ticks: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile of |percent change| per market."""
    v = F.abs(F.col("price_change_pct"))
    q = F.percentile_approx(v, [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        silver_ticks.filter(F.col("price_change_pct").isNotNull())
        .groupBy("market_id")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select(
            "market_id",
            "n",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p90"),
            F.col("_q")[2].alias("p99"),
        )
    )


def approx_distinct_markets_daily(bronze_ticks: DataFrame) -> DataFrame:
    """Exact ticks and approximate distinct markets per UTC day."""
    return (
        bronze_ticks.filter(F.col("market_id").isNotNull() & F.col("event_time").isNotNull())
        .withColumn("day", utc_date(F.col("event_time")))
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("ticks"),
            F.approx_count_distinct("market_id", DISTINCT_RSD).alias("approx_markets"),
        )
    )
