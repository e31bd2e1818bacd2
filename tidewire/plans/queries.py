"""Batch queries over a folder of raw tables.

Each function takes ``(spark, data_dir)`` and returns a lazy DataFrame built
from the raw tables in ``data_dir`` (see :mod:`tidewire.plans.layers`).
Queries whose job writes a table have a writing counterpart in
:mod:`tidewire.plans.jobs`; the function here returns the rows that job
writes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewire.operators import decode, gold, move_report as reports, price_history, responses, revisions, silver, sketches, storms
from tidewire.plans import layers

# ---------------------------------------------------------------- bronze


def bronze_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live ticks and archived price history together, overlaps kept."""
    return decode.bronze_ticks(layers.bronze_ticks(spark, data_dir), layers.backfill_ticks(spark, data_dir))


def live_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every observation message decoded into a bronze observation."""
    return layers.live_observations(spark, data_dir)


def backfill_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archived observation lines decoded under the observation schema."""
    return layers.backfill_observations(spark, data_dir)


def bronze_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live and backfilled bronze observations together, overlaps kept."""
    return layers.bronze_observations(spark, data_dir)


# ---------------------------------------------------------------- quality


# ---------------------------------------------------------------- responses


def normalize_quote_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted price-endpoint responses as tick records."""
    return responses.normalize_quotes(layers.quote_responses(spark, data_dir))


def normalize_forecast_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted forecast responses as observation records."""
    return responses.normalize_forecasts(layers.forecast_responses(spark, data_dir))


def forecast_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each new forecast changed what the one before it said for the same minute."""
    return revisions.forecast_revisions(layers.forecast_responses(spark, data_dir))


def reject_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Responses that neither normalizer accepts, with a reason."""
    return responses.reject_responses(
        layers.quote_responses(spark, data_dir), layers.forecast_responses(spark, data_dir)
    )


def publish_tick_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalized tick records serialized as price-topic messages."""
    return responses.encode_ticks(normalize_quote_responses(spark, data_dir))


def publish_observation_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalized observation records serialized as observation-topic messages."""
    return responses.encode_observations(normalize_forecast_responses(spark, data_dir))


# ---------------------------------------------------------------- silver


def silver_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tick-to-tick price changes per market in event-time order."""
    return layers.silver_ticks(spark, data_dir)


def latest_price_per_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest silver price of every market."""
    return silver.latest_price_from_ticks(layers.bronze_ticks(spark, data_dir))


def silver_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze observations with wind severity and pressure anomaly."""
    return layers.silver_observations(spark, data_dir)


def staged_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The silver price changes as a typed view for SQL models."""
    return layers.staged_ticks(spark, data_dir)


def staged_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The silver observations as a snake-case typed view for SQL models."""
    return layers.staged_observations(spark, data_dir)


# ---------------------------------------------------------------- gold


def gold_significant_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tick-to-tick moves larger than 5 percent, sorted by event time."""
    return layers.significant_moves(spark, data_dir)


def tick_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean price and tick count per market in floor-aligned 30-minute windows."""
    return layers.tick_windows(spark, data_dir)


def observation_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather means per location in floor-aligned 30-minute windows."""
    return layers.observation_windows(spark, data_dir)


def gold_market_weather_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each market's window price beside every location's window weather."""
    return gold.market_weather_signals(
        layers.silver_ticks(spark, data_dir), layers.silver_observations(spark, data_dir)
    )


def tick_windows_nearest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mart tick windows aligned to the nearest boundary."""
    return gold.tick_windows_nearest(layers.staged_ticks(spark, data_dir))


def observation_windows_nearest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mart observation windows aligned to the nearest boundary."""
    return gold.observation_windows_nearest(layers.staged_observations(spark, data_dir))


def mart_lead_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lead-lag mart over the staging views."""
    return gold.lead_lag_mart(
        layers.staged_ticks(spark, data_dir), layers.staged_observations(spark, data_dir)
    )


def mart_signal_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Significant moves summarised per market and direction."""
    return gold.move_summary(layers.staged_ticks(spark, data_dir))


def moves_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten earliest significant moves."""
    return gold.preview(layers.significant_moves(spark, data_dir, sort=False), "event_time")


def signals_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first ten rows of the gold market-weather signals.  Every window among them
    has at least one row, so the first ten windows hold them all."""
    signals = gold.market_weather_signals(
        layers.silver_ticks(spark, data_dir), layers.silver_observations(spark, data_dir), first=10
    )
    return gold.preview(signals, "window_ts", "location_id")


def daily_move_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Significant moves per market, UTC day and direction."""
    return gold.daily_move_summary(layers.significant_moves(spark, data_dir, sort=False))


def daily_price_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per market and UTC day: spread and extremes of tick-to-tick changes."""
    return gold.daily_price_volatility(layers.silver_ticks(spark, data_dir))


def move_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Significant moves by market, UTC day and direction, with all subtotals."""
    return reports.move_report(layers.significant_moves(spark, data_dir, sort=False))


def move_surprise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every price change against what is usual for its market in the day before."""
    return price_history.move_surprise(layers.silver_ticks(spark, data_dir))


def time_weighted_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean price per market and half hour, weighted by how long each price stood."""
    return price_history.time_weighted_prices(layers.silver_ticks(spark, data_dir))


def moves_with_window_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every significant move with each location's weather in its window."""
    return gold.moves_with_window_weather(
        layers.significant_moves(spark, data_dir, sort=False), layers.observation_windows(spark, data_dir)
    )


def severity_window_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean window price by the wind-severity class of each location's window."""
    return gold.severity_window_prices(
        layers.tick_windows(spark, data_dir), layers.observation_windows(spark, data_dir)
    )


def wind_severity_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations per location, UTC day and wind-severity class."""
    return gold.wind_severity_daily_counts(layers.silver_observations(spark, data_dir))


def storm_onset_price_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean price of every market in the windows around each location's storm onsets."""
    return storms.storm_onset_price_path(layers.tick_windows(spark, data_dir), layers.observation_windows(spark, data_dir))


# ---------------------------------------------------------------- statistics


def serving_weather_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weather serving table read by the dashboard."""
    return layers.serving_weather_windows(spark, data_dir)


# ---------------------------------------------------------------- sketches


def approx_move_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles of |percent move| per market."""
    return sketches.approx_move_quantiles(layers.silver_ticks(spark, data_dir))


def approx_distinct_markets_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticks and approximate distinct markets per UTC day."""
    return sketches.approx_distinct_markets_daily(layers.bronze_ticks(spark, data_dir))

