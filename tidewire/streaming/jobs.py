"""Streaming jobs: each function wires a source to a sink and starts one query.

Appending jobs use Spark's file sink, which records the files of every
committed micro-batch in a metadata log next to the data; a batch replayed
after a failure is recognised and not written twice, and streams reading
that table follow the same log.  Every query has its own checkpoint.
``trigger`` takes the keyword arguments of ``DataStreamWriter.trigger``.
"""

from __future__ import annotations

import os
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewire.functions.numeric import exact_mean_rounded, round_half_up
from tidewire.functions.time import DEFAULT_WINDOW_SECONDS
from tidewire.operators import decode, gold, quality, silver
from tidewire.schemas import BRONZE_OBSERVATIONS, BRONZE_TICKS, SILVER_TICKS
from tidewire.sources.tables import read_table_stream
from tidewire.sources.topics import read_topic_stream
from tidewire.streaming.price_state import stream_price_changes
from tidewire.streaming.sinks import idempotent_batch_writer, replacing_writer

LATENESS_BOUND = "10 minutes"
# Event times further ahead of the broker's clock than this are taken for junk.
AHEAD_BOUND = "1 hour"
TICK_TRIGGER = {"processingTime": "30 seconds"}
OBSERVATION_TRIGGER = {"processingTime": "60 seconds"}


@contextmanager
def state_partitions(spark: SparkSession, partitions: int | None):
    """Start a query with ``partitions`` shuffle (and state-store) partitions.

    A streaming query copies the session settings when it starts and keeps
    the partition count of its stateful operators in its checkpoint, so the
    setting is changed only around ``start()`` and restored at once.
    """
    if not partitions:
        yield
        return
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(partitions))
    try:
        yield
    finally:
        spark.conf.set(key, previous)


def _start(writer, spark: SparkSession, partitions: int | None, path: str | None = None) -> StreamingQuery:
    with state_partitions(spark, partitions):
        return writer.start(path) if path else writer.start()


def _append(
    df: DataFrame,
    path: str,
    checkpoint: str,
    trigger: dict | None,
    name: str,
    partitions: int | None = None,
) -> StreamingQuery:
    writer = (
        df.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .queryName(name)
    )
    if trigger:
        writer = writer.trigger(**trigger)
    return _start(writer, df.sparkSession, partitions, path)


def _path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return bool(hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath))


# ------------------------------------------------------------------ bronze


def decoded_topic_stream(
    spark: SparkSession,
    source: str,
    kind: str,
    fmt: str = "parquet",
    topic: str | None = None,
    max_files_per_trigger: int | None = None,
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """A topic stream decoded into bronze rows with a declared lateness bound.

    The watermark feeds no stateful operator here, so it drops no row; it
    lets downstream windowed aggregations bound their state.  The per-trigger
    limits bound each micro-batch, and with it the rows one market brings to
    the stateful price step, when a backlog is replayed.
    """
    raw = read_topic_stream(spark, source, fmt, topic, max_files_per_trigger, max_offsets_per_trigger)
    decoded = decode.decode_ticks(raw) if kind == "price" else decode.decode_observations(raw)
    return decoded.withWatermark("event_time", LATENESS_BOUND)


def windowed_topic_stream(
    spark: SparkSession, source: str, kind: str, fmt: str = "parquet", topic: str | None = None
) -> DataFrame:
    """:func:`decoded_topic_stream` for event-time windows.

    A single event time in the far future would push the watermark past all
    later rows, which would then be left out as late.  Rows dated more than
    ``AHEAD_BOUND`` after the broker stored them are therefore left out here;
    bronze keeps them.
    """
    decoder = decode.decode_ticks if kind == "price" else decode.decode_observations
    decoded = decoder(read_topic_stream(spark, source, fmt, topic), "broker_time")
    timely = F.col("event_time") <= F.col("broker_time") + F.expr(f"interval {AHEAD_BOUND}")
    return decoded.filter(timely).drop("broker_time").withWatermark("event_time", LATENESS_BOUND)


def start_topic_ingest(
    spark: SparkSession,
    source: str,
    kind: str,
    bronze_path: str,
    checkpoint: str,
    fmt: str = "parquet",
    topic: str | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Topic ('price' or 'weather') to its bronze table, from the earliest message."""
    stream = decoded_topic_stream(spark, source, kind, fmt, topic)
    return _append(stream, bronze_path, checkpoint, trigger, f"ingest_{kind}")


def start_ingest(
    spark: SparkSession,
    sources: dict[str, str],
    bronze_root: str,
    checkpoint_root: str,
    fmt: str = "parquet",
    topics: dict[str, str] | None = None,
    trigger: dict | None = None,
) -> list[StreamingQuery]:
    """Start the two independent ingest queries ('price' and 'weather'), each
    with its own checkpoint; wait on them with ``spark.streams.awaitAnyTermination()``."""
    return [
        start_topic_ingest(
            spark,
            sources[kind],
            kind,
            f"{bronze_root}/{kind}",
            f"{checkpoint_root}/ingest_{kind}",
            fmt,
            (topics or {}).get(kind),
            trigger,
        )
        for kind in ("price", "weather")
    ]


# ------------------------------------------------------------------ silver


def frozen_seed(spark: SparkSession, silver_path: str, checkpoint: str) -> DataFrame | None:
    """Latest price of every market in an existing silver table, saved once
    next to the checkpoint at the first start; None without a silver table.

    Only a missing table means "no seed"; any other read error is raised.
    """
    seed_path = f"{checkpoint.rstrip('/')}/seed"
    if _path_exists(spark, seed_path):
        return spark.read.parquet(seed_path)
    if not _path_exists(spark, silver_path):
        return None
    existing = spark.read.schema(SILVER_TICKS).parquet(silver_path)
    silver.latest_price(existing).select("market_id", "yes_price").write.parquet(seed_path)
    return spark.read.parquet(seed_path)


def start_price_changes(
    spark: SparkSession,
    bronze_ticks: DataFrame,
    silver_path: str,
    checkpoint: str,
    trigger: dict | None = None,
    seed_from: str | None = None,
    partitions: int | None = None,
) -> StreamingQuery:
    """Keep the silver price-changes table at ``silver_path`` current from a
    bronze tick stream.

    On a first start (no checkpoint yet) each market's previous price is
    seeded from the latest row of the existing silver table ``seed_from``
    (default: ``silver_path``).  A file-sink folder belongs to one query:
    starting a new checkpoint on a folder another query already writes is
    refused, because its commit log would skip the new query's batches;
    write to a new folder and seed from the old one instead.
    """
    query_checkpoint = f"{checkpoint.rstrip('/')}/query"
    if not _path_exists(spark, query_checkpoint) and _path_exists(spark, f"{silver_path}/_spark_metadata"):
        raise RuntimeError(
            f"{silver_path} is written by another streaming query; start this one on a new "
            "folder and pass the old table as seed_from"
        )
    seed = frozen_seed(spark, seed_from or silver_path, checkpoint)
    changes = stream_price_changes(bronze_ticks, seed)
    return _append(
        changes, silver_path, query_checkpoint, trigger or TICK_TRIGGER, "silver_price_changes", partitions
    )


def start_enrich_observations(
    spark: SparkSession,
    bronze_obs: DataFrame,
    silver_path: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep the silver observations table current, without state."""
    enriched = silver.enrich_observations(bronze_obs)
    return _append(enriched, silver_path, checkpoint, trigger or OBSERVATION_TRIGGER, "silver_observations")


def bronze_observation_stream(spark: SparkSession, live_path: str, backfill_path: str) -> DataFrame:
    """Both bronze observation folders (live and backfilled) as one stream.

    They are sibling folders: batch appends are never mixed into a folder
    that a streaming sink owns.
    """
    live = read_table_stream(spark, live_path, BRONZE_OBSERVATIONS)
    backfill = read_table_stream(spark, backfill_path, BRONZE_OBSERVATIONS)
    return live.unionByName(backfill)


def silver_tick_stream(spark: SparkSession, silver_path: str) -> DataFrame:
    return read_table_stream(spark, silver_path, SILVER_TICKS)


def bronze_tick_stream(spark: SparkSession, bronze_path: str) -> DataFrame:
    return read_table_stream(spark, bronze_path, BRONZE_TICKS)


# ------------------------------------------------------------------ gold


def start_significant_moves(
    silver_ticks: DataFrame, gold_path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Append significant moves to a gold table as silver rows stream in."""
    moves = gold.significant_moves(silver_ticks, sort=False)
    return _append(moves, gold_path, checkpoint, trigger, "gold_significant_moves")


def latest_price_updates(silver_ticks: DataFrame) -> DataFrame:
    """Streaming aggregation: each market's latest row by (event_time, seq)."""
    latest = F.max_by(
        F.struct("event_time", "yes_price", "price_direction", "seq"),
        F.struct("event_time", "seq"),
    )
    return silver_ticks.groupBy("market_id").agg(latest.alias("_l")).select(
        "market_id",
        F.col("_l.event_time").alias("event_time"),
        F.col("_l.yes_price").alias("yes_price"),
        F.col("_l.price_direction").alias("price_direction"),
        F.col("_l.seq").alias("seq"),
    )


def start_latest_price(
    silver_ticks: DataFrame,
    updates_path: str,
    checkpoint: str,
    trigger: dict | None = None,
    partitions: int | None = None,
) -> StreamingQuery:
    """Emit the markets whose latest price changed after each micro-batch."""
    writer = (
        latest_price_updates(silver_ticks)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(idempotent_batch_writer(updates_path))
        .queryName("latest_price")
    )
    if trigger:
        writer = writer.trigger(**trigger)
    return _start(writer, silver_ticks.sparkSession, partitions)


def running_move_summary(silver_ticks: DataFrame) -> DataFrame:
    """Streaming aggregation with the columns and rounding of the move summary."""
    moves = silver_ticks.filter(gold.is_significant()).withColumn(
        "_abs", F.abs(F.col("price_change_pct"))
    )
    return moves.groupBy("market_id", "price_direction").agg(
        F.count(F.lit(1)).alias("move_count"),
        exact_mean_rounded(F.col("_abs"), 2).alias("avg_abs_change_pct"),
        round_half_up(F.max("_abs"), 2).alias("max_abs_change_pct"),
        round_half_up(F.min("yes_price"), 4).alias("min_price_observed"),
        round_half_up(F.max("yes_price"), 4).alias("max_price_observed"),
    )


def start_move_summary(
    silver_ticks: DataFrame,
    summary_path: str,
    checkpoint: str,
    trigger: dict | None = None,
    partitions: int | None = None,
) -> StreamingQuery:
    """Replace the move-summary table with the complete summary after each batch."""
    writer = (
        running_move_summary(silver_ticks)
        .writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(replacing_writer(summary_path))
        .queryName("move_summary")
    )
    if trigger:
        writer = writer.trigger(**trigger)
    return _start(writer, silver_ticks.sparkSession, partitions)


def start_quarantine(
    price_topic: DataFrame,
    weather_topic: DataFrame,
    quarantine_path: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Divert undecodable, keyless, untimed or priceless messages of both
    topics to a quarantine table (bronze still keeps every message)."""
    rows = quality.quarantine_messages(price_topic, weather_topic)
    return _append(rows, quarantine_path, checkpoint, trigger, "quarantine")


# ------------------------------------------------------------------ windows


def _event_windows(stream: DataFrame, key: str, aggs: list, width: int) -> DataFrame:
    span = f"{width} seconds"
    return (
        stream.filter(F.col("event_time").isNotNull())
        .groupBy(F.window("event_time", span), F.col(key))
        .agg(*aggs)
        .select(F.unix_seconds(F.col("window.start")).alias("window_ts"), "*")
    )


def tick_window_stream(bronze_ticks: DataFrame, width: int = DEFAULT_WINDOW_SECONDS) -> DataFrame:
    """Bronze ticks aggregated into event-time windows per market.

    The input carries the 10-minute watermark of :func:`windowed_topic_stream`:
    a window is emitted once the watermark passes its end and its state is
    dropped, and ticks arriving later than that are left out of it."""
    ticks = silver.valid_ticks(bronze_ticks)
    return _event_windows(
        ticks,
        "market_id",
        [F.avg("yes_price").alias("avg_yes_price"), F.count(F.lit(1)).alias("tick_count")],
        width,
    )


def observation_window_stream(bronze_obs: DataFrame, width: int = DEFAULT_WINDOW_SECONDS) -> DataFrame:
    """Bronze observations aggregated into event-time windows per location."""
    return _event_windows(
        bronze_obs,
        "location_id",
        [
            F.avg("windSpeed").alias("avg_wind_speed"),
            F.avg("pressureSeaLevel").alias("avg_pressure"),
            F.avg("humidity").alias("avg_humidity"),
            F.avg("precipitationProbability").alias("avg_precip_prob"),
        ],
        width,
    )


def start_window_stream(
    windows: DataFrame,
    path: str,
    checkpoint: str,
    name: str,
    trigger: dict | None = None,
    partitions: int | None = None,
) -> StreamingQuery:
    return _append(windows.drop("window"), path, checkpoint, trigger, name, partitions)


def _whole_windows(windows: DataFrame, rows: str) -> DataFrame:
    """One row per window, with its series as the array ``rows``."""
    columns = [c for c in windows.columns if c not in ("window", "window_ts")]
    return windows.groupBy("window").agg(F.collect_list(F.struct(*columns)).alias(rows))


def window_join_stream(ticks: DataFrame, observations: DataFrame) -> DataFrame:
    """Windowed price and weather streams joined on the window: the streaming
    gold signals.  Both sides carry the watermark, so joined windows are
    emitted once final and their state is dropped.

    There are far more pairs than series, so each side joins as one row per window,
    which is then laid out into pairs."""
    left = _whole_windows(tick_window_stream(ticks), "_markets").withColumnRenamed("window", "price_window")
    right = _whole_windows(observation_window_stream(observations), "_locations")
    return (
        left.join(right, F.col("price_window") == F.col("window"))
        .select(F.unix_seconds("window.start").alias("window_ts"), "_markets", F.explode("_locations").alias("_location"))
        .select("window_ts", "_location", F.explode("_markets").alias("_market"))
        .select("window_ts", "_market.*", "_location.*")
    )


def checkpoint_path(run_dir: str, name: str) -> str:
    return os.path.join(run_dir, "checkpoints", name)
