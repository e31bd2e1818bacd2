"""Significant price moves matched with the gales that begin in the hours after them.

Both topics stream in together.  A move waits until no timely observation can change
which gales follow it; then it is written with them, or alone if there are none.  What
waits, and the observations it may need, is stored with every micro-batch in a folder of
its own, so that a replayed batch replaces its folder and a restart goes on from the last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewire.functions.labels import GALE_WIND
from tidewire.functions.time import seconds_between
from tidewire.operators.decode import decode_observations, decode_ticks
from tidewire.operators.gold import is_significant
from tidewire.operators.ordering import previous_in_order
from tidewire.operators.quality import LATENESS_BOUND_SECONDS
from tidewire.streaming import jobs
from tidewire.streaming.price_state import stream_price_changes
from tidewire.streaming.sinks import batch_folder, idempotent_batch_writer

MOST_SECONDS = 6 * 3600
MICROS = 1_000_000
PRICE, WEATHER = "price", "weather"
# `value` is the percent change of a price row and the wind speed of a weather row.
# A row without a time holds the latest broker time of its topic.
WAITING = "topic string, seq long, series_key string, event_time timestamp, value double, broker_time timestamp"
MATCHES = (
    "seq long, market_id string, event_time timestamp, price_change_pct double, "
    "onset_seq long, location_id string, onset_time timestamp, lead_seconds double"
)


def gale_onsets(observations: DataFrame) -> DataFrame:
    """Observations of gale force whose location's previous one, by time and ``seq``,
    was below it or without a wind speed.  A location's first observation is none."""
    wind = observations.withColumn("_wind", F.struct("value"))
    before = previous_in_order(wind, "series_key", "event_time", "seq", "_wind", "_before")
    begins = (F.col("value") >= GALE_WIND) & F.col("_before").isNotNull() & (F.coalesce("_before.value", F.lit(0.0)) < GALE_WIND)
    return before.where(begins).select(
        F.col("seq").alias("onset_seq"), F.col("series_key").alias("location_id"), F.col("event_time").alias("onset_time")
    )


def match_gales(rows: DataFrame, moves: DataFrame, most_seconds: int = MOST_SECONDS) -> DataFrame:
    """The moves with every gale that begins after them by at most ``most_seconds``;
    one row with nulls for a move without any.

    Onsets, which are few, are laid out over the hours they can be matched from, and
    moves meet them by their own hour.
    """
    hour = lambda seconds: F.floor(seconds / 3600)
    began = F.unix_seconds("onset_time")
    onsets = gale_onsets(rows.where(F.col("topic") == WEATHER)).withColumn(
        "_hour", F.explode(F.sequence(hour(began - most_seconds), hour(began)))
    )
    lead = seconds_between(F.col("onset_time"), F.col("event_time"))
    near = (hour(F.unix_seconds("event_time")) == F.col("_hour")) & (lead > 0) & (lead <= most_seconds)
    return moves.join(onsets, near, "left").select(
        "seq", F.col("series_key").alias("market_id"), "event_time", F.col("value").alias("price_change_pct"),
        "onset_seq", "location_id", "onset_time", lead.alias("lead_seconds"),
    )


def _usable(batch: DataFrame) -> DataFrame:
    """Timely rows with a time and a key; of the price changes, only significant moves."""
    timely = seconds_between(F.col("broker_time"), F.col("event_time")) <= LATENESS_BOUND_SECONDS
    return batch.where(timely & F.col("series_key").isNotNull() & ((F.col("topic") == WEATHER) | is_significant("value")))


def _still_needed(observations: DataFrame, since: int | None) -> DataFrame:
    """Observations from ``since`` (epoch microseconds) on, and each location's last one before."""
    if since is None:
        return observations
    latest = F.max_by(F.struct(*observations.columns), F.struct("event_time", "seq")).alias("_row")
    older = observations.where(F.unix_micros("event_time") < since).groupBy("series_key").agg(latest).select("_row.*")
    return observations.where(F.unix_micros("event_time") >= since).unionByName(older)


def gale_writer(path: str, most_seconds: int = MOST_SECONDS):
    """A ``foreachBatch`` function that writes settled moves to ``path``/matches and
    what still waits to ``path``/waiting."""
    store_matches, store_waiting = idempotent_batch_writer(f"{path}/matches"), idempotent_batch_writer(f"{path}/waiting")
    bound, at = LATENESS_BOUND_SECONDS * MICROS, F.unix_micros("event_time")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.persist()
        try:
            every, rows = batch, _usable(batch)
            if batch_id > 0:
                before = spark.read.schema(WAITING).parquet(batch_folder(f"{path}/waiting", batch_id - 1))
                every, rows = every.unionByName(before), rows.unionByName(before.where("event_time IS NOT NULL"))
            clocks = every.groupBy("topic").agg(F.max("broker_time").alias("broker_time"))
            clock = dict(clocks.select("topic", F.unix_micros("broker_time")).collect())  # one row for each topic
            moves = rows.where(F.col("topic") == PRICE)
            settled = F.lit(False)
            if WEATHER in clock:
                settled = at < clock[WEATHER] - bound - most_seconds * MICROS
            store_matches(match_gales(rows, moves.where(settled), most_seconds), batch_id)

            since = None
            if len(clock) == 2:
                first = moves.where(~settled).agg(F.min(at)).first()[0]
                since = min(t for t in (first, *(c - bound for c in clock.values())) if t is not None)
            needed = _still_needed(rows.where(F.col("topic") == WEATHER), since)
            waiting = moves.where(~settled).unionByName(needed).unionByName(clocks, allowMissingColumns=True)
            store_waiting(waiting, batch_id)
        finally:
            batch.unpersist()

    return write


def start_moves_before_gales(
    price_topic: DataFrame, weather_topic: DataFrame, path: str, checkpoint: str,
    trigger: dict | None = None, partitions: int | None = None,
) -> StreamingQuery:
    """Keep the matches under ``path`` current from streams of both topics."""
    changes = stream_price_changes(decode_ticks(price_topic, "broker_time"), keep=("broker_time",))
    row = lambda topic, key, value: [
        F.lit(topic).alias("topic"), "seq", F.col(key).alias("series_key"), "event_time", F.col(value).alias("value"), "broker_time"
    ]
    both = changes.select(*row(PRICE, "market_id", "price_change_pct")).unionByName(
        decode_observations(weather_topic, "broker_time").select(*row(WEATHER, "location_id", "windSpeed"))
    )
    writer = both.writeStream.option("checkpointLocation", checkpoint).foreachBatch(gale_writer(path)).queryName("moves_before_gales")
    if trigger:
        writer = writer.trigger(**trigger)
    return jobs._start(writer, price_topic.sparkSession, partitions)


def read_matches(spark: SparkSession, path: str, with_waiting: bool = True) -> DataFrame:
    """The settled moves and, if asked for, those still waiting, with the gales known so far."""
    if not jobs._path_exists(spark, f"{path}/matches"):
        return spark.createDataFrame([], MATCHES)
    settled = spark.read.schema(MATCHES).parquet(f"{path}/matches").drop("batch_id")
    if not with_waiting:
        return settled
    stored = spark.read.schema(f"{WAITING}, batch_id long").parquet(f"{path}/waiting")
    last = stored.agg(F.max("batch_id")).first()[0]
    rows = stored.where((F.col("batch_id") == last) & F.col("event_time").isNotNull()).drop("batch_id")
    return settled.unionByName(match_gales(rows, rows.where(F.col("topic") == PRICE)))
