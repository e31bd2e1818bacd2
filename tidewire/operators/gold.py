"""Gold tables and marts: significant moves, window joins, move summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewire.functions.labels import wind_severity
from tidewire.functions.numeric import exact_mean_rounded, magnitude, round_half_up
from tidewire.functions.time import DEFAULT_WINDOW_SECONDS, epoch_to_timestamp, utc_date
from tidewire.operators.stats import BLOCK, by_pair, join_windows
from tidewire.operators.windows import (
    STAGED_OBSERVATION_MEANS,
    observation_windows,
    tick_windows,
    window_ts,
)

DEFAULT_MOVE_THRESHOLD = 5.0

MOVE_COLUMNS = [
    "event_time",
    "market_id",
    "yes_price",
    "price_change",
    "price_change_pct",
    "abs_change_pct",
    "price_direction",
]

SIGNAL_COLUMNS = [
    "window_ts",
    "market_id",
    "avg_yes_price",
    "tick_count",
    "location_id",
    "avg_wind_speed",
    "avg_pressure",
    "avg_humidity",
    "avg_precip_prob",
]

# Places each gold signal mean is rounded to.
SIGNAL_ROUNDING = {
    "avg_yes_price": 4,
    "avg_wind_speed": 2,
    "avg_pressure": 2,
    "avg_humidity": 1,
    "avg_precip_prob": 1,
}


def is_significant(pct_col: str = "price_change_pct", threshold: float = DEFAULT_MOVE_THRESHOLD):
    """``|pct| > threshold``, written as two comparisons so scans can use it."""
    pct = F.col(pct_col)
    return (pct > F.lit(threshold)) | (pct < F.lit(-threshold))


def significant_moves(
    silver_ticks: DataFrame, threshold: float = DEFAULT_MOVE_THRESHOLD, sort: bool = True
) -> DataFrame:
    """Tick-to-tick moves beyond ``threshold`` percent (strict), with their
    magnitude at 2 places; sorted by event time when ``sort``."""
    moves = (
        silver_ticks.filter(is_significant(threshold=threshold))
        .withColumn("abs_change_pct", magnitude(F.col("price_change_pct"), 2))
        .select(*MOVE_COLUMNS)
    )
    return moves.orderBy("event_time") if sort else moves


def market_weather_signals(silver_ticks: DataFrame, silver_obs: DataFrame, first: int | None = None) -> DataFrame:
    """Gold signals: each market's window price beside every location's window
    weather in the same floor-aligned window, rounded once from exact means,
    sorted by window_ts then location_id; on request only those of the ``first``
    windows that have any."""
    ticks = tick_windows(silver_ticks, rounding=SIGNAL_ROUNDING)
    weather = observation_windows(silver_obs, rounding=SIGNAL_ROUNDING)
    return pair_in_order(ticks, weather, first).select(*SIGNAL_COLUMNS)


def pair_in_order(tick_win: DataFrame, obs_win: DataFrame, first: int | None = None) -> DataFrame:
    """The rows of :func:`pair_windows`, sorted by window_ts then location_id.

    There are far more pairs than windows, so the windows are sorted, each as one
    row with its markets and locations, and then laid out into pairs, which
    keeps the order and moves no pair.
    """
    markets = tick_win.groupBy("window_ts").agg(
        F.collect_list(F.struct(*[c for c in tick_win.columns if c != "window_ts"])).alias("_markets")
    )
    measures = [c for c in obs_win.columns if c not in ("window_ts", "location_id")]
    locations = obs_win.groupBy("window_ts").agg(
        F.sort_array(F.collect_list(F.struct("location_id", *measures))).alias("_locations")
    )
    windows = markets.join(locations, "window_ts")
    if first is None:
        # Adaptive execution would size tasks by the windows and not by their pairs.
        tasks = int(tick_win.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        windows = windows.repartitionByRange(tasks, "window_ts").sortWithinPartitions("window_ts")
    else:
        windows = preview(windows, "window_ts", n=first)
    return (
        windows.select("window_ts", "_markets", F.explode("_locations").alias("_location"))
        .select("window_ts", "_location", F.explode("_markets").alias("_market"))
        .select("window_ts", "_market.*", "_location.*")
    )


def pair_windows(tick_win: DataFrame, obs_win: DataFrame) -> DataFrame:
    """Inner join of tick and observation windows on the window alone: every
    market pairs with every location present in that window.

    Both sides are already aggregated to one row per window and key, so the
    join is between two tables far smaller than the raw streams.
    """
    return join_windows(tick_win, obs_win)


def tick_windows_nearest(staged_ticks: DataFrame) -> DataFrame:
    """Mart tick windows: nearest-boundary windows with mean percent change."""
    return tick_windows(staged_ticks, align="nearest", with_change_pct=True)


def observation_windows_nearest(staged_obs: DataFrame) -> DataFrame:
    """Mart observation windows over the staged (snake-case) columns."""
    return observation_windows(staged_obs, align="nearest", means=STAGED_OBSERVATION_MEANS)


def lead_lag_mart(staged_ticks: DataFrame, staged_obs: DataFrame) -> DataFrame:
    """The lead-lag mart: nearest-window price statistics beside every
    location's window weather, unrounded, with the window as an instant."""
    joined = pair_in_order(tick_windows_nearest(staged_ticks), observation_windows_nearest(staged_obs))
    return joined.select(
        "window_ts",
        epoch_to_timestamp(F.col("window_ts")).alias("window_start"),
        "market_id",
        "avg_yes_price",
        "avg_price_change_pct",
        "tick_count",
        "location_id",
        "avg_wind_speed",
        "avg_pressure",
        "avg_humidity",
        "avg_precip_prob",
    )


def move_summary(staged_ticks: DataFrame, threshold: float = DEFAULT_MOVE_THRESHOLD) -> DataFrame:
    """Per market and direction: count of significant moves, mean and largest
    magnitude (2 places) and the price range of those moves (4 places),
    sorted by count descending."""
    moves = staged_ticks.filter(is_significant(threshold=threshold)).withColumn(
        "_abs", F.abs(F.col("price_change_pct"))
    )
    return (
        moves.groupBy("market_id", "price_direction")
        .agg(
            F.count(F.lit(1)).alias("move_count"),
            exact_mean_rounded(F.col("_abs"), 2).alias("avg_abs_change_pct"),
            round_half_up(F.max("_abs"), 2).alias("max_abs_change_pct"),
            round_half_up(F.min("yes_price"), 4).alias("min_price_observed"),
            round_half_up(F.max("yes_price"), 4).alias("max_price_observed"),
        )
        .orderBy(F.col("move_count").desc(), "market_id", "price_direction")
    )


def preview(df: DataFrame, *order, n: int = 10) -> DataFrame:
    """First ``n`` rows of ``df`` in the given order (a top-n, not a full sort)."""
    return df.orderBy(*order).limit(n)


def daily_move_summary(moves: DataFrame) -> DataFrame:
    """Significant moves per market, UTC day and direction: count, largest
    magnitude and the price of the day's latest move (ties to higher price)."""
    return (
        moves.withColumn("day", utc_date(F.col("event_time")))
        .groupBy("market_id", "day", "price_direction")
        .agg(
            F.count(F.lit(1)).alias("move_count"),
            F.max("abs_change_pct").alias("max_abs_change_pct"),
            F.max_by("yes_price", F.struct("event_time", "yes_price")).alias("last_price"),
        )
    )


def daily_price_volatility(silver_ticks: DataFrame) -> DataFrame:
    """Per market and UTC day: tick-to-tick changes, the sample standard
    deviation and largest magnitude of their percent change, and the day's
    price range.  A realized-volatility view for choosing move thresholds."""
    pct = F.col("price_change_pct")
    return (
        silver_ticks.withColumn("day", utc_date(F.col("event_time")))
        .groupBy("market_id", "day")
        .agg(
            F.count(F.lit(1)).alias("changes"),
            F.stddev_samp(pct).alias("stddev_change_pct"),
            F.max(F.abs(pct)).alias("max_abs_change_pct"),
            F.min("yes_price").alias("min_price"),
            F.max("yes_price").alias("max_price"),
        )
    )


def moves_with_window_weather(moves: DataFrame, obs_windows: DataFrame) -> DataFrame:
    """Every significant move beside each location's weather in the move's
    floor-aligned window; moves in windows without weather drop out.

    Moves are raw rows (a burst can fill one window), so the join keeps the
    planner's own exchange, where adaptive skew-join splitting applies."""
    keyed = moves.withColumn("window_ts", window_ts(F.col("event_time"), "floor", DEFAULT_WINDOW_SECONDS))
    return keyed.join(obs_windows, "window_ts", "inner").select(
        "event_time",
        "market_id",
        "price_change_pct",
        "price_direction",
        "window_ts",
        "location_id",
        "avg_wind_speed",
        "avg_pressure",
        "avg_humidity",
        "avg_precip_prob",
    )


def severity_window_prices(tick_win: DataFrame, obs_win: DataFrame) -> DataFrame:
    """Mean window price per market, location and the wind-severity class of
    the location's window mean wind speed."""
    pairs = pair_windows(tick_win, obs_win).withColumn(
        "window_severity", wind_severity(F.col("avg_wind_speed"))
    )
    return by_pair(pairs, "window_severity").agg(
        F.count(F.lit(1)).alias("windows"),
        F.avg("avg_yes_price").alias("mean_price"),
        F.avg("avg_pressure").alias("mean_pressure"),
    ).drop(*BLOCK)


def wind_severity_daily_counts(silver_obs: DataFrame) -> DataFrame:
    """Observations per location, UTC day and wind-severity class, with the
    greatest wind speed."""
    return (
        silver_obs.filter(F.col("event_time").isNotNull())
        .withColumn("day", utc_date(F.col("event_time")))
        .groupBy("location_id", "day", "wind_severity")
        .agg(F.count(F.lit(1)).alias("observations"), F.max("windSpeed").alias("max_wind"))
    )
