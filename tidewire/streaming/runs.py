"""Run the streaming jobs over a folder of topic logs until it is drained.

Each function takes ``(spark, data_dir)``, starts the jobs of
:mod:`tidewire.streaming.jobs` with an ``availableNow`` trigger in a fresh
run folder under ``spark.checkpoint.dir``, waits for them, and returns the
table the jobs wrote.  The same jobs with a processing-time trigger keep the
tables current in production; the result does not depend on the trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidewire.operators import decode
from tidewire.plans.layers import backfill_lines, table_path
from tidewire.schemas import (
    BRONZE_OBSERVATIONS,
    BRONZE_TICKS,
    GOLD_MOVES,
    SILVER_OBSERVATIONS,
    SILVER_TICKS,
)
from tidewire.session import new_run_dir
from tidewire.sources.tables import append_table
from tidewire.sources.topics import read_topic_stream
from tidewire.streaming import bursts, gales, jobs
from tidewire.streaming.sinks import read_latest

DRAIN = {"availableNow": True}


def cores(spark: SparkSession) -> int:
    """State-store partitions for a drained run: one per core of the cluster."""
    return spark.sparkContext.defaultParallelism

LATEST_PRICE = T.StructType(
    [
        T.StructField("market_id", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("yes_price", T.DoubleType()),
        T.StructField("price_direction", T.StringType()),
        T.StructField("seq", T.LongType()),
    ]
)
MOVE_SUMMARY = T.StructType(
    [
        T.StructField("market_id", T.StringType()),
        T.StructField("price_direction", T.StringType()),
        T.StructField("move_count", T.LongType()),
        T.StructField("avg_abs_change_pct", T.DoubleType()),
        T.StructField("max_abs_change_pct", T.DoubleType()),
        T.StructField("min_price_observed", T.DoubleType()),
        T.StructField("max_price_observed", T.DoubleType()),
    ]
)
QUARANTINE = T.StructType(
    [
        T.StructField("topic", T.StringType(), False),
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("reason", T.StringType()),
    ]
)


def run_to_completion(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query and raise its error, if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query {query.name} failed: {error}")


def _read_sink(spark: SparkSession, path: str, schema) -> DataFrame:
    if jobs._path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def _ingest(spark: SparkSession, data_dir: str, kind: str, run: str) -> str:
    name = "price_messages" if kind == "price" else "weather_messages"
    bronze = f"{run}/bronze_{kind}"
    run_to_completion(
        jobs.start_topic_ingest(
            spark,
            table_path(data_dir, name),
            kind,
            bronze,
            jobs.checkpoint_path(run, f"ingest_{kind}"),
            trigger=DRAIN,
        )
    )
    return bronze


def ingest_price_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bronze ticks table written by the price-topic ingest stream."""
    run = new_run_dir(spark, "ingest_price")
    return _read_sink(spark, _ingest(spark, data_dir, "price", run), BRONZE_TICKS)


def ingest_weather_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bronze observations written by the observation-topic ingest stream."""
    run = new_run_dir(spark, "ingest_weather")
    return _read_sink(spark, _ingest(spark, data_dir, "weather", run), BRONZE_OBSERVATIONS)


def _silver_ticks(spark: SparkSession, data_dir: str, run: str) -> str:
    silver = f"{run}/silver_ticks"
    bronze = jobs.decoded_topic_stream(spark, table_path(data_dir, "price_messages"), "price")
    run_to_completion(
        jobs.start_price_changes(
            spark, bronze, silver, jobs.checkpoint_path(run, "silver_ticks"), trigger=DRAIN,
            partitions=cores(spark),
        )
    )
    return silver


def stream_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver price changes kept by the stateful stream (arrival order)."""
    run = new_run_dir(spark, "stream_price_changes")
    return _read_sink(spark, _silver_ticks(spark, data_dir, run), SILVER_TICKS)


def stored_price_changes(spark: SparkSession, data_dir: str, run: str) -> tuple[DataFrame, DataFrame]:
    """Bronze ticks and the price changes that the stream derives from them, both stored under ``run``."""
    bronze, silver = _ingest(spark, data_dir, "price", run), f"{run}/silver_ticks"
    ticks = jobs.bronze_tick_stream(spark, bronze)
    run_to_completion(
        jobs.start_price_changes(
            spark, ticks, silver, jobs.checkpoint_path(run, "silver_ticks"), trigger=DRAIN, partitions=cores(spark)
        )
    )
    return _read_sink(spark, bronze, BRONZE_TICKS), _read_sink(spark, silver, SILVER_TICKS)


def stream_enrich_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver observations kept by the stateless enrichment stream over both
    bronze observation folders (live ingest and backfill)."""
    run = new_run_dir(spark, "stream_enrich")
    live = _ingest(spark, data_dir, "weather", run)
    backfill = f"{run}/bronze_backfill"
    append_table(decode.decode_backfill(backfill_lines(spark, data_dir)), backfill)
    silver = f"{run}/silver_observations"
    stream = jobs.bronze_observation_stream(spark, live, backfill)
    run_to_completion(
        jobs.start_enrich_observations(
            spark, stream, silver, jobs.checkpoint_path(run, "silver_obs"), trigger=DRAIN
        )
    )
    return _read_sink(spark, silver, SILVER_OBSERVATIONS)


def stream_significant_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold moves appended by the stream that follows silver price changes."""
    run = new_run_dir(spark, "stream_moves")
    silver = _silver_ticks(spark, data_dir, run)
    moves = f"{run}/gold_moves"
    query = jobs.start_significant_moves(
        jobs.silver_tick_stream(spark, silver), moves, jobs.checkpoint_path(run, "moves"), DRAIN
    )
    run_to_completion(query)
    return _read_sink(spark, moves, GOLD_MOVES)


def stream_latest_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each market's latest price as maintained by the streaming aggregation:
    per market, the update of the latest micro-batch that changed it."""
    run = new_run_dir(spark, "stream_latest")
    silver = _silver_ticks(spark, data_dir, run)
    updates = f"{run}/latest_updates"
    run_to_completion(
        jobs.start_latest_price(
            jobs.silver_tick_stream(spark, silver), updates, jobs.checkpoint_path(run, "latest"), DRAIN,
            cores(spark),
        )
    )
    if not jobs._path_exists(spark, updates):
        return spark.createDataFrame([], LATEST_PRICE)
    rows = spark.read.parquet(updates)
    row = F.struct("event_time", "yes_price", "price_direction", "seq")
    return (
        rows.groupBy("market_id")
        .agg(F.max_by(row, F.col("batch_id")).alias("_r"))
        .select("market_id", "_r.event_time", "_r.yes_price", "_r.price_direction", "_r.seq")
    )


def stream_move_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The move summary table as replaced after the last micro-batch."""
    run = new_run_dir(spark, "stream_summary")
    silver = _silver_ticks(spark, data_dir, run)
    summary = f"{run}/move_summary"
    run_to_completion(
        jobs.start_move_summary(
            jobs.silver_tick_stream(spark, silver), summary, jobs.checkpoint_path(run, "summary"), DRAIN,
            cores(spark),
        )
    )
    if not jobs._path_exists(spark, f"{summary}/_latest"):
        return spark.createDataFrame([], MOVE_SUMMARY)
    return read_latest(spark, summary)


def stream_quarantine_bad_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine table appended while both topics stream in."""
    run = new_run_dir(spark, "stream_quarantine")
    price = read_topic_stream(spark, table_path(data_dir, "price_messages"))
    weather = read_topic_stream(spark, table_path(data_dir, "weather_messages"))
    out = f"{run}/quarantine"
    run_to_completion(
        jobs.start_quarantine(price, weather, out, jobs.checkpoint_path(run, "quarantine"), DRAIN)
    )
    return _read_sink(spark, out, QUARANTINE)


def stream_tick_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event-time 30-minute windows of bronze ticks emitted by the stream."""
    run = new_run_dir(spark, "stream_tick_windows")
    ticks = jobs.windowed_topic_stream(spark, table_path(data_dir, "price_messages"), "price")
    out = f"{run}/tick_windows"
    windows = jobs.tick_window_stream(ticks).drop("window")
    run_to_completion(
        jobs.start_window_stream(windows, out, jobs.checkpoint_path(run, "w"), "tick_windows", DRAIN, cores(spark))
    )
    return _read_sink(spark, out, windows.schema)


def stream_observation_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event-time 30-minute windows of bronze observations emitted by the stream."""
    run = new_run_dir(spark, "stream_obs_windows")
    obs = jobs.windowed_topic_stream(spark, table_path(data_dir, "weather_messages"), "weather")
    out = f"{run}/observation_windows"
    windows = jobs.observation_window_stream(obs).drop("window")
    run_to_completion(
        jobs.start_window_stream(windows, out, jobs.checkpoint_path(run, "w"), "obs_windows", DRAIN, cores(spark))
    )
    return _read_sink(spark, out, windows.schema)


def stream_window_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windowed price and weather streams joined on the window."""
    run = new_run_dir(spark, "stream_window_join")
    ticks = jobs.windowed_topic_stream(spark, table_path(data_dir, "price_messages"), "price")
    obs = jobs.windowed_topic_stream(spark, table_path(data_dir, "weather_messages"), "weather")
    out = f"{run}/signals"
    joined = jobs.window_join_stream(ticks, obs)
    run_to_completion(
        jobs._append(joined, out, jobs.checkpoint_path(run, "j"), DRAIN, "window_join", cores(spark))
    )
    return _read_sink(spark, out, joined.schema)


def stream_trading_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bursts of price changes per market, those still open at the end included."""
    run = new_run_dir(spark, "trading_bursts")
    topic = read_topic_stream(spark, table_path(data_dir, "price_messages"))
    query = bursts.start_trading_bursts(topic, f"{run}/bursts", jobs.checkpoint_path(run, "bursts"), DRAIN, cores(spark))
    run_to_completion(query)
    return bursts.read_bursts(spark, f"{run}/bursts")


def stream_moves_before_gales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Significant moves with the gales that began in the six hours after them, or none."""
    run = new_run_dir(spark, "moves_before_gales")
    topics = [read_topic_stream(spark, table_path(data_dir, name)) for name in ("price_messages", "weather_messages")]
    checkpoint = jobs.checkpoint_path(run, "gales")
    run_to_completion(gales.start_moves_before_gales(*topics, f"{run}/gales", checkpoint, DRAIN, cores(spark)))
    return gales.read_matches(spark, f"{run}/gales")
