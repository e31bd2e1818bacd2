"""Batch jobs that write the layer tables.

Each job takes input DataFrames or table paths and output locations, writes
with the table helpers (which report the rows written), and returns what it
wrote.  The functions ending in ``_query`` run a job over a folder of raw
tables into a fresh run folder under ``spark.checkpoint.dir`` and return the
written table, so the write path itself is what gets checked.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewire.functions.time import utc_date
from tidewire.operators import decode, gold, quality, responses, silver, stats, windows
from tidewire.plans import layers, queries
from tidewire.session import new_run_dir
from tidewire.sources.tables import (
    append_table,
    compact_table,
    count_files,
    overwrite_table,
    publish_view,
    read_in_order,
    read_table,
)

LOG = logging.getLogger(__name__)

STAGED_TICKS_VIEW = "staged_ticks"
STAGED_OBSERVATIONS_VIEW = "staged_observations"
MART_LEAD_LAG_VIEW = "mart_lead_lag"
MART_SIGNAL_ACCURACY_VIEW = "mart_signal_accuracy"


# ------------------------------------------------------------------ bronze


def ingest_weather_backfill(lines: DataFrame, bronze_backfill_path: str) -> int:
    """Append archived observation lines, decoded, to the backfill folder of
    bronze observations; returns the rows appended.  Nothing is matched
    against earlier loads, so loading the same archive twice appends twice."""
    return append_table(decode.decode_backfill(lines), bronze_backfill_path)


def ingest_price_backfill(ticks: DataFrame, bronze_backfill_path: str) -> int:
    """Append archived price history, as bronze ticks, to the backfill folder of
    bronze ticks; returns the rows appended."""
    return append_table(ticks, bronze_backfill_path)


# ------------------------------------------------------------------ silver


EVENT_DATE = "event_date"


def with_event_date(df: DataFrame) -> DataFrame:
    """``df`` plus its UTC event date, the partition column of day-partitioned
    layer tables (readers filtering on it skip whole days)."""
    return df.withColumn(EVENT_DATE, utc_date(F.col("event_time")))


def build_silver_ticks(bronze_ticks: DataFrame, silver_path: str, by_day: bool = False) -> int:
    """Append the price changes of ``bronze_ticks`` to the silver table,
    optionally partitioned by UTC event date."""
    changes = silver.price_changes(bronze_ticks)
    if by_day:
        return append_table(with_event_date(changes), silver_path, partition_by=[EVENT_DATE])
    return append_table(changes, silver_path)


def build_silver_observations(bronze_obs: DataFrame, silver_path: str, by_day: bool = False) -> int:
    """Append the enriched observations to the silver observations table,
    optionally partitioned by UTC event date."""
    enriched = silver.enrich_observations(bronze_obs)
    if by_day:
        return append_table(with_event_date(enriched), silver_path, partition_by=[EVENT_DATE])
    return append_table(enriched, silver_path)


def register_staging_views(spark: SparkSession, silver_ticks_path: str, silver_obs_path: str) -> None:
    """Publish the two staging views over the silver tables.

    The tables are read through their own reader (which follows a streaming
    sink's commit log), so every committed data file is read exactly once.
    """
    publish_view(silver.stage_ticks(read_table(spark, silver_ticks_path)), STAGED_TICKS_VIEW)
    publish_view(silver.stage_observations(read_table(spark, silver_obs_path)), STAGED_OBSERVATIONS_VIEW)


# ------------------------------------------------------------------ gold


def build_gold(
    spark: SparkSession, silver_ticks_path: str, silver_obs_path: str, gold_dir: str
) -> dict[str, int]:
    """Replace both gold tables; returns the rows written to each."""
    ticks = read_table(spark, silver_ticks_path)
    obs = read_table(spark, silver_obs_path)
    return {
        "significant_moves": overwrite_table(
            gold.significant_moves(ticks), f"{gold_dir}/significant_moves"
        ),
        "market_weather_signals": overwrite_table(
            gold.market_weather_signals(ticks, obs), f"{gold_dir}/market_weather_signals"
        ),
    }


def build_marts(
    spark: SparkSession, silver_ticks_path: str, silver_obs_path: str, mart_dir: str
) -> dict[str, int]:
    """Replace both SQL marts from the staging views and publish them as views."""
    register_staging_views(spark, silver_ticks_path, silver_obs_path)
    staged_ticks = spark.table(STAGED_TICKS_VIEW)
    staged_obs = spark.table(STAGED_OBSERVATIONS_VIEW)
    counts = {
        MART_LEAD_LAG_VIEW: overwrite_table(
            gold.lead_lag_mart(staged_ticks, staged_obs), f"{mart_dir}/{MART_LEAD_LAG_VIEW}"
        ),
        MART_SIGNAL_ACCURACY_VIEW: overwrite_table(
            gold.move_summary(staged_ticks), f"{mart_dir}/{MART_SIGNAL_ACCURACY_VIEW}"
        ),
    }
    for name in counts:
        publish_view(read_table(spark, f"{mart_dir}/{name}"), name)
    return counts


def write_serving_tables(
    spark: SparkSession, silver_ticks_path: str, silver_obs_path: str, serving_dir: str
) -> dict[str, int]:
    """Write the price and weather window tables the dashboard reads."""
    return {
        "price_windows": overwrite_table(
            windows.tick_windows(read_table(spark, silver_ticks_path)), f"{serving_dir}/price_windows"
        ),
        "weather_windows": overwrite_table(
            windows.serving_weather_windows(read_table(spark, silver_obs_path)),
            f"{serving_dir}/weather_windows",
        ),
    }


def read_serving_tables(spark: SparkSession, serving_dir: str) -> tuple[DataFrame, DataFrame]:
    """The two serving tables, reading only the columns the dashboard uses,
    each with the window as a UTC instant (``window_time``)."""
    window_time = F.timestamp_seconds(F.col("window_ts")).alias("window_time")
    price = read_table(spark, f"{serving_dir}/price_windows").select(
        "window_ts", "market_id", "avg_yes_price", "tick_count", window_time
    )
    weather = read_table(spark, f"{serving_dir}/weather_windows").select(
        "window_ts", "location_id", "avg_pressure", "avg_wind_speed", "avg_humidity", "avg_temperature",
        window_time,
    )
    return price, weather


# ------------------------------------------------------------------ quality


def write_quarantine(price_topic: DataFrame, weather_topic: DataFrame, path: str) -> int:
    """Append the quarantined messages of both topics to their own table."""
    return append_table(quality.quarantine_messages(price_topic, weather_topic), path)


def write_rejected_responses(quotes: DataFrame, forecasts: DataFrame, path: str) -> int:
    """Append the rejected endpoint responses to their own table."""
    return append_table(responses.reject_responses(quotes, forecasts), path)


def publish_messages(messages: DataFrame, topic_path: str) -> int:
    """Append serialized messages to a topic's file stand-in (a Parquet folder
    with a ``value`` column); a Kafka sink takes the same ``value`` column."""
    return append_table(messages, topic_path)


# ------------------------------------------------------------------ maintenance


def compact_silver(spark: SparkSession, tables: dict[str, str], target_root: str) -> DataFrame:
    """Rewrite each silver table into a new location under ``target_root``
    as few large files; returns (table_name, row_count) of each copy.

    Raises if a copy's row count differs from its source's.
    """
    rows = []
    for name, source in tables.items():
        target = f"{target_root}/{name}"
        written = compact_table(spark, source, target)
        expected = read_table(spark, source).count()
        if written != expected:
            raise RuntimeError(f"compaction of {name} wrote {written} rows, source has {expected}")
        rows.append((name, written))
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


# ------------------------------------------------------------------ runs over raw tables


def ingest_weather_backfill_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the backfill load into a fresh bronze folder and return what it wrote."""
    path = f"{new_run_dir(spark, 'backfill')}/bronze_backfill"
    ingest_weather_backfill(layers.backfill_lines(spark, data_dir), path)
    return read_table(spark, path)


def ingest_price_backfill_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archived price history into a fresh bronze ticks backfill folder."""
    path = f"{new_run_dir(spark, 'price_backfill')}/bronze_backfill"
    ingest_price_backfill(layers.backfill_ticks(spark, data_dir), path)
    return read_table(spark, path)


def _stored(spark: SparkSession, rows: DataFrame, name: str, *order: str, in_order: bool = False) -> DataFrame:
    """Write ``rows`` as table ``name`` of a fresh run folder, report the row
    count, and return the written table, sorted if an order is named.  Rows that are
    sorted already keep their order with ``in_order``."""
    path = f"{new_run_dir(spark, name)}/{name}"
    LOG.info("%s: %d rows written to %s", name, overwrite_table(rows, path), path)
    if in_order:
        return read_in_order(spark, path)
    table = read_table(spark, path)
    return table.orderBy(*order) if order else table


def gold_significant_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gold table of price moves above 5 percent, written anew."""
    return _stored(spark, queries.gold_significant_moves(spark, data_dir), "significant_moves", "event_time")


def gold_market_weather_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gold table of window prices and weather, written anew."""
    signals = queries.gold_market_weather_signals(spark, data_dir)
    return _stored(spark, signals, "market_weather_signals", in_order=True)


def _silver_tables(spark: SparkSession, data_dir: str, run: str) -> tuple[str, str]:
    """Write both silver tables under ``run``; returns their paths."""
    ticks_path, obs_path = f"{run}/silver/price_changes", f"{run}/silver/observations"
    build_silver_ticks(layers.bronze_ticks(spark, data_dir), ticks_path)
    build_silver_observations(layers.bronze_observations(spark, data_dir), obs_path)
    return ticks_path, obs_path


def mart_lead_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lead-lag mart, written anew from the staging views of the silver
    tables and published by name."""
    register_staging_views(spark, *_silver_tables(spark, data_dir, new_run_dir(spark, "silver")))
    rows = gold.lead_lag_mart(spark.table(STAGED_TICKS_VIEW), spark.table(STAGED_OBSERVATIONS_VIEW))
    return publish_view(_stored(spark, rows, MART_LEAD_LAG_VIEW, in_order=True), MART_LEAD_LAG_VIEW)


def _serving_tables(spark: SparkSession, data_dir: str) -> str:
    """Write both serving tables into a fresh run folder; returns their folder."""
    run = new_run_dir(spark, "serving")
    counts = write_serving_tables(spark, *_silver_tables(spark, data_dir, run), f"{run}/serving")
    LOG.info("serving tables written to %s: %s", run, counts)
    return f"{run}/serving"


def serving_weather_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weather serving table, written anew together with the price one."""
    return read_table(spark, f"{_serving_tables(spark, data_dir)}/weather_windows")


def dashboard_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline dashboard metrics, computed from the two serving tables alone."""
    return stats.headline_metrics(*read_serving_tables(spark, _serving_tables(spark, data_dir)))


def dashboard_metric_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline dashboard metrics as display text, from the two serving tables."""
    return stats.dashboard_metric_text(dashboard_summary(spark, data_dir))


def mart_signal_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """The move-summary mart, written anew and published by name."""
    mart = _stored(spark, queries.mart_signal_accuracy(spark, data_dir), MART_SIGNAL_ACCURACY_VIEW)
    return publish_view(mart, MART_SIGNAL_ACCURACY_VIEW)


def silver_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The silver price changes as appended to their table."""
    return _stored(spark, queries.silver_price_changes(spark, data_dir), "silver_price_changes")


def silver_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The silver observations as appended to their table."""
    return _stored(spark, queries.silver_observations(spark, data_dir), "silver_observations")


def staged_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The view that SQL models read, over the stored silver price changes."""
    return publish_view(silver.stage_ticks(silver_price_changes(spark, data_dir)), STAGED_TICKS_VIEW)


def staged_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The view that SQL models read, over the stored silver observations."""
    return publish_view(silver.stage_observations(silver_observations(spark, data_dir)), STAGED_OBSERVATIONS_VIEW)


def quarantine_bad_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine table with the unusable messages of both topics."""
    return _stored(spark, queries.quarantine_bad_messages(spark, data_dir), "quarantine")


def reject_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table of rejected endpoint responses."""
    return _stored(spark, queries.reject_responses(spark, data_dir), "rejected_responses")


def publish_tick_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The price-topic messages that were appended to the topic."""
    return _stored(spark, queries.publish_tick_messages(spark, data_dir), "price_topic")


def publish_observation_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The observation-topic messages that were appended to the topic."""
    return _stored(spark, queries.publish_observation_messages(spark, data_dir), "weather_topic")


def compact_silver_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build both silver tables (one file per write task), compact them into
    a new location, and return the row count of each compacted copy."""
    run = new_run_dir(spark, "compact")
    ticks_path, obs_path = _silver_tables(spark, data_dir, run)
    result = compact_silver(
        spark, {"price_changes": ticks_path, "observations": obs_path}, f"{run}/compacted"
    )
    for name, path in (("price_changes", ticks_path), ("observations", obs_path)):
        before, after = count_files(spark, path), count_files(spark, f"{run}/compacted/{name}")
        if after > before:
            raise RuntimeError(f"compaction of {name} produced more files ({after} > {before})")
    return result
