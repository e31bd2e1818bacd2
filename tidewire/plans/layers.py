"""The layer tables, built from a folder of raw tables.

The raw folder holds one Parquet table per input: ``price_messages`` and
``weather_messages`` (topic logs), ``weather_backfill`` (archive lines),
``quote_responses`` and ``forecast_responses`` (stored endpoint responses).
Each function here is a lazy plan; nothing runs until a result is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewire.operators import decode, gold, silver, stats, windows
from tidewire.sources.backfill import read_line_table
from tidewire.sources.topics import read_topic


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def price_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_topic(spark, table_path(data_dir, "price_messages"))


def weather_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_topic(spark, table_path(data_dir, "weather_messages"))


def backfill_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_line_table(spark, table_path(data_dir, "weather_backfill"))


def quote_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "quote_responses"))


def forecast_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "forecast_responses"))


def bronze_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode.decode_ticks(price_topic(spark, data_dir))


def backfill_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archived price history as bronze ticks."""
    return decode.decode_tick_lines(spark.read.parquet(table_path(data_dir, "price_backfill")))


def live_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode.decode_observations(weather_topic(spark, data_dir))


def backfill_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode.decode_backfill(backfill_lines(spark, data_dir))


def bronze_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode.bronze_observations(
        live_observations(spark, data_dir), backfill_observations(spark, data_dir)
    )


def silver_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver.price_changes(bronze_ticks(spark, data_dir))


def silver_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver.enrich_observations(bronze_observations(spark, data_dir))


def staged_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver.stage_ticks(silver_ticks(spark, data_dir))


def staged_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver.stage_observations(silver_observations(spark, data_dir))


def significant_moves(spark: SparkSession, data_dir: str, sort: bool = True) -> DataFrame:
    return gold.significant_moves(silver_ticks(spark, data_dir), sort=sort)


def tick_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.tick_windows(silver_ticks(spark, data_dir))


def observation_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.observation_windows(silver_observations(spark, data_dir))


def serving_weather_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.serving_weather_windows(silver_observations(spark, data_dir))


def price_pressure_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.price_pressure_pairs(
        tick_windows(spark, data_dir), serving_weather_windows(spark, data_dir)
    )
