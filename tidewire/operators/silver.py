"""Silver: tick-to-tick price changes, enriched observations, staging views."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewire.functions.labels import pressure_anomaly, price_direction, wind_severity
from tidewire.functions.numeric import price_change, price_change_pct
from tidewire.operators.ordering import BLOCK_SECONDS, previous_in_order
from tidewire.schemas import SILVER_OBSERVATION_COLUMNS, SILVER_TICK_COLUMNS


def valid_ticks(bronze_ticks: DataFrame) -> DataFrame:
    """Ticks usable for price changes: key, event time and price all present."""
    return bronze_ticks.filter(
        F.col("market_id").isNotNull()
        & F.col("event_time").isNotNull()
        & F.col("yes_price").isNotNull()
    )


def apply_change_columns(with_prev: DataFrame, *keep: str) -> DataFrame:
    """From ``yes_price`` and ``prev_price``, derive the change columns.

    ``price_change`` is the double difference rounded (exact binary value,
    ties to even) to 4 places; ``price_change_pct`` divides the unrounded
    difference by the previous price, times 100, rounded likewise to 2
    places, null when the previous price is 0; the direction follows the sign
    of the rounded change.  ``keep`` names further columns to carry along.
    """
    price, previous = F.col("yes_price"), F.col("prev_price")
    return (
        with_prev.withColumn("price_change", price_change(price, previous))
        .withColumn("price_change_pct", price_change_pct(price, previous))
        .withColumn("price_direction", price_direction(F.col("price_change")))
        .select(*SILVER_TICK_COLUMNS, *keep)
    )


def price_changes(bronze_ticks: DataFrame, block_seconds: int = BLOCK_SECONDS) -> DataFrame:
    """Silver price changes: every valid tick but its market's first, compared
    with the tick just before it in (event_time, seq) order.  Archived ticks have no
    seq; they follow live ones of the same instant, by price."""
    ticks = valid_ticks(bronze_ticks).select("seq", "event_time", "market_id", "yes_price")
    ties = [F.col("seq").asc_nulls_last(), F.col("yes_price").asc()]
    with_prev = previous_in_order(
        ticks, "market_id", "event_time", ties, "yes_price", "prev_price", block_seconds
    )
    return apply_change_columns(with_prev.filter(F.col("prev_price").isNotNull()))


def latest_price(silver_ticks: DataFrame) -> DataFrame:
    """Latest silver row of every market: greatest event_time, then greatest seq.

    One aggregation with map-side partial results, no self-join.
    """
    latest = F.max_by(
        F.struct("event_time", "yes_price", "seq"),
        F.struct(F.col("event_time"), F.col("seq").isNotNull(), F.col("seq")),
    )
    return (
        silver_ticks.groupBy("market_id")
        .agg(latest.alias("_latest"))
        .select(
            "market_id",
            F.col("_latest.event_time").alias("event_time"),
            F.col("_latest.yes_price").alias("yes_price"),
            F.col("_latest.seq").alias("seq"),
        )
    )


def latest_price_from_ticks(bronze_ticks: DataFrame) -> DataFrame:
    """:func:`latest_price` of the silver price changes, straight from bronze.

    A market has silver rows exactly when it has two or more valid ticks,
    and then its latest silver row is its latest valid tick (the first tick,
    the only one left out, is never the latest).  One aggregation, no
    ordered pass.
    """
    latest = F.max_by(
        F.struct("event_time", "yes_price", "seq"),
        F.struct(F.col("event_time"), F.col("seq").isNotNull(), F.col("seq")),
    )
    return (
        valid_ticks(bronze_ticks)
        .groupBy("market_id")
        .agg(latest.alias("_latest"), F.count(F.lit(1)).alias("_ticks"))
        .filter(F.col("_ticks") >= 2)
        .select(
            "market_id",
            F.col("_latest.event_time").alias("event_time"),
            F.col("_latest.yes_price").alias("yes_price"),
            F.col("_latest.seq").alias("seq"),
        )
    )


def enrich_observations(bronze_obs: DataFrame) -> DataFrame:
    """Silver observations: bronze without ``ts`` plus the wind-severity class
    and the pressure anomaly; one row per bronze row.  Stateless, so it runs
    unchanged on a stream."""
    return (
        bronze_obs.withColumn("wind_severity", wind_severity(F.col("windSpeed")))
        .withColumn("pressure_anomaly", pressure_anomaly(F.col("pressureSeaLevel")))
        .select(*SILVER_OBSERVATION_COLUMNS)
    )


def stage_ticks(silver_ticks: DataFrame) -> DataFrame:
    """Typed staging view of the silver price changes (seven columns)."""
    return silver_ticks.select(
        "event_time",
        "market_id",
        "yes_price",
        "prev_price",
        "price_change",
        "price_change_pct",
        "price_direction",
    )


def stage_observations(silver_obs: DataFrame) -> DataFrame:
    """Typed staging view of the silver observations with snake-case names."""
    return silver_obs.select(
        "event_time",
        "location_id",
        "forecast_time",
        F.col("windSpeed").alias("wind_speed"),
        F.col("windGust").alias("wind_gust"),
        F.col("pressureSeaLevel").alias("pressure_sea_level"),
        "pressure_anomaly",
        "humidity",
        F.col("precipitationProbability").alias("precip_probability"),
        "temperature",
        "wind_severity",
    )
