"""Bronze: topic messages and archive lines decoded into typed rows.

Decoding is a projection (no shuffle) and keeps every message: a message
that cannot be decoded becomes a row of nulls, so bronze has exactly one row
per message and later layers decide what to skip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewire.functions.json import parse_object, payload_text
from tidewire.functions.time import parse_event_time
from tidewire.schemas import OBSERVATION_PAYLOAD, TICK_PAYLOAD

PAYLOAD = "_payload"


def with_parsed(df: DataFrame, text: F.Column, schema: T.StructType) -> DataFrame:
    """``df`` plus ``text`` parsed under ``schema`` as column ``_payload``
    (null when the text is not a JSON object), parsed once per row.

    The struct comes out of a one-element ``explode``.  The optimizer cannot
    push a filter on the decoded fields below a generator, so later filters
    read the parsed column instead of repeating the JSON parse once per
    field they mention.
    """
    texts = df.withColumn("_text", text)
    return texts.select(
        "*", F.explode(F.array(parse_object(F.col("_text"), schema))).alias(PAYLOAD)
    ).drop("_text")


def with_payload(topic: DataFrame, schema: T.StructType) -> DataFrame:
    """Topic rows plus the parsed payload struct (null when unusable)."""
    return with_parsed(topic, payload_text(F.col("value")), schema)


def _flatten(df: DataFrame, schema: T.StructType, seq: F.Column, *keep: str) -> DataFrame:
    """The payload's fields and the event time, which is fenced like the payload."""
    fields = [F.col(f"{PAYLOAD}.{f.name}").alias(f.name) for f in schema.fields]
    return df.select(
        *keep,
        seq.cast("long").alias("seq"),
        *fields,
        F.explode(F.array(parse_event_time(F.col(f"{PAYLOAD}.ts")))).alias("event_time"),
    )


def decode_ticks(topic: DataFrame, *keep: str) -> DataFrame:
    """Price topic rows to bronze ticks: seq, ts, market_id, token_id,
    yes_price, event_time.  ``seq`` is the topic offset; ``keep`` names topic
    columns to carry along."""
    return _flatten(with_payload(topic, TICK_PAYLOAD), TICK_PAYLOAD, F.col("kafka_offset"), *keep)


def decode_observations(topic: DataFrame, *keep: str) -> DataFrame:
    """Observation topic rows to bronze observations (11 fields, seq,
    event_time), and the topic columns that ``keep`` names."""
    return _flatten(
        with_payload(topic, OBSERVATION_PAYLOAD), OBSERVATION_PAYLOAD, F.col("kafka_offset"), *keep
    )


def decode_backfill(lines: DataFrame) -> DataFrame:
    """Archive lines to bronze observations with a null ``seq``.

    Empty and white-space-only lines are skipped; any other line gives one
    row, all-null when it is not a JSON object.  Repeated lines stay repeated.
    """
    kept = lines.filter(~F.col("line").rlike(r"^\s*$"))
    parsed = with_parsed(kept, F.col("line"), OBSERVATION_PAYLOAD)
    return _flatten(parsed, OBSERVATION_PAYLOAD, F.lit(None))


def decode_tick_lines(lines: DataFrame) -> DataFrame:
    """Archived price-history lines (one tick JSON object per line) to bronze
    ticks with a null ``seq``, by the same rules as :func:`decode_backfill`."""
    kept = lines.filter(~F.col("line").rlike(r"^\s*$"))
    parsed = with_parsed(kept, F.col("line"), TICK_PAYLOAD)
    return _flatten(parsed, TICK_PAYLOAD, F.lit(None))


def ticks_from_records(records: DataFrame) -> DataFrame:
    """Tick records (ts, market_id, token_id, yes_price) from a price-history
    source to bronze ticks with a null ``seq`` and a parsed event time."""
    return records.select(
        F.lit(None).cast("long").alias("seq"),
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in TICK_PAYLOAD.fields],
    ).withColumn("event_time", parse_event_time(F.col("ts")))


def bronze_ticks(live: DataFrame, backfill: DataFrame) -> DataFrame:
    """Live and backfilled bronze ticks as one bag."""
    return live.unionByName(backfill)


def bronze_observations(live: DataFrame, backfill: DataFrame) -> DataFrame:
    """Live and backfilled bronze observations as one bag (overlaps kept)."""
    return live.unionByName(backfill)
