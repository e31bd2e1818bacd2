"""Regular 30-minute series: per-window means of ticks and observations.

Two alignments exist: ``"floor"`` puts an instant in the window that starts
at or before it (the gold tables), ``"nearest"`` in the window whose
boundary is nearest, exact halves to even (the SQL marts).  Aggregations are
hash aggregates with map-side partial results, so a hot key is pre-reduced
before the shuffle.  With ``rounding`` a measure's mean is the exact decimal
mean rounded once, half up, to the given places.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewire.functions.numeric import bounded_mean, exact_mean_rounded
from tidewire.functions.time import DEFAULT_WINDOW_SECONDS, bucket_floor, bucket_nearest

# Window means of the observation series: (output column, input column).
OBSERVATION_MEANS = [
    ("avg_wind_speed", "windSpeed"),
    ("avg_pressure", "pressureSeaLevel"),
    ("avg_humidity", "humidity"),
    ("avg_precip_prob", "precipitationProbability"),
]
# The serving table read by the dashboard carries temperature instead of
# precipitation probability.
SERVING_OBSERVATION_MEANS = [
    ("avg_pressure", "pressureSeaLevel"),
    ("avg_wind_speed", "windSpeed"),
    ("avg_humidity", "humidity"),
    ("avg_temperature", "temperature"),
]
# The same means over the snake-case staging columns.
STAGED_OBSERVATION_MEANS = [
    ("avg_wind_speed", "wind_speed"),
    ("avg_pressure", "pressure_sea_level"),
    ("avg_humidity", "humidity"),
    ("avg_precip_prob", "precip_probability"),
]


def window_ts(t: Column, align: str = "floor", width: int = DEFAULT_WINDOW_SECONDS) -> Column:
    """Window key (epoch seconds) of an instant under the given alignment."""
    if align == "floor":
        return bucket_floor(t, width)
    if align == "nearest":
        return bucket_nearest(t, width)
    raise ValueError(f"unknown window alignment: {align!r}")


def _mean(column: str, places: int | None) -> Column:
    if places is None:
        return bounded_mean(F.col(column))
    return exact_mean_rounded(F.col(column), places)


def tick_windows(
    ticks: DataFrame,
    align: str = "floor",
    width: int = DEFAULT_WINDOW_SECONDS,
    with_change_pct: bool = False,
    rounding: dict[str, int] | None = None,
) -> DataFrame:
    """Mean price and tick count per (window_ts, market_id)."""
    rounding = rounding or {}
    aggs = [_mean("yes_price", rounding.get("avg_yes_price")).alias("avg_yes_price")]
    if with_change_pct:
        aggs.append(F.avg("price_change_pct").alias("avg_price_change_pct"))
    aggs.append(F.count(F.lit(1)).alias("tick_count"))
    return (
        ticks.withColumn("window_ts", window_ts(F.col("event_time"), align, width))
        .groupBy("window_ts", "market_id")
        .agg(*aggs)
    )


def observation_windows(
    observations: DataFrame,
    align: str = "floor",
    width: int = DEFAULT_WINDOW_SECONDS,
    means: list[tuple[str, str]] | None = None,
    rounding: dict[str, int] | None = None,
) -> DataFrame:
    """Means of the weather measures per (window_ts, location_id).

    Rows without an event time are skipped; a null location forms its own
    group; a mean skips nulls and is null when a window has no value.
    """
    means = means or OBSERVATION_MEANS
    rounding = rounding or {}
    return (
        observations.filter(F.col("event_time").isNotNull())
        .withColumn("window_ts", window_ts(F.col("event_time"), align, width))
        .groupBy("window_ts", "location_id")
        .agg(*[_mean(src, rounding.get(out)).alias(out) for out, src in means])
    )


def serving_weather_windows(silver_obs: DataFrame) -> DataFrame:
    """Weather serving table: floor windows with temperature in place of
    precipitation probability."""
    return observation_windows(silver_obs, means=SERVING_OBSERVATION_MEANS)
