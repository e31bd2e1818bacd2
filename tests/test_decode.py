"""Decoding topic messages and archive lines, quarantine reasons, round trips."""

from __future__ import annotations

import datetime as dt
import json
import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidewire.operators import decode, responses
from tidewire.schemas import TOPIC_LOG

UTC = dt.timezone.utc
BROKER = dt.datetime(2030, 6, 1, 1, 0, tzinfo=UTC)


def topic(spark, payloads):
    rows = [
        (i, 0, BROKER, None if p is None else (p if isinstance(p, bytes) else p.encode("utf-8")))
        for i, p in enumerate(payloads)
    ]
    return spark.createDataFrame(rows, TOPIC_LOG)


def test_tick_payload_rules(spark):
    payloads = [
        '{"ts": "2030-06-01T00:00:00Z", "market_id": "m", "token_id": "1", "yes_price": 0.21}',
        '{"ts": "2030-06-01T00:00:00Z", "market_id": "m", "yes_price": "0.21"}',
        '{"ts": "2030-06-01T00:00:00Z", "market_id": "m", "yes_price": 0}',
        '{"ts": "2030-06-01T00:00:00Z", "market_id": 17, "yes_price": 0.5, "note": "x"}',
        '{"ts": "2030-06-01T00:00:00Z", "market_id": " M ", "yes_price": 0.5}',
        "junk",
        "[]",
        "",
        None,
        b"\xff\xfe\x00price",
        '{"ts": "2030-',
    ]
    rows = decode.decode_ticks(topic(spark, payloads)).orderBy("seq").collect()
    assert len(rows) == len(payloads)
    assert rows[0].yes_price == 0.21 and rows[0].token_id == "1" and rows[0].event_time is not None
    assert rows[1].yes_price is None and rows[1].market_id == "m"
    assert rows[2].yes_price == 0.0
    assert rows[3].market_id == "17"
    assert rows[4].market_id == " M "
    for r in rows[5:]:
        assert (r.ts, r.market_id, r.token_id, r.yes_price, r.event_time) == (None,) * 5


def test_observation_number_rules(spark):
    payloads = [
        json.dumps({"ts": "2030-06-01T00:00:00Z", "location_id": "a", "humidity": 72.5, "windSpeed": 7}),
        json.dumps({"ts": "2030-06-01T00:00:00Z", "location_id": "a", "humidity": 72.0}),
        json.dumps({"ts": "junk", "location_id": "a", "pressureSeaLevel": "1013.2", "humidity": 70}),
        "<html>502 Bad Gateway</html>",
    ]
    rows = decode.decode_observations(topic(spark, payloads)).orderBy("seq").collect()
    assert rows[0].humidity is None and rows[0].windSpeed == 7.0
    assert rows[1].humidity is None
    assert rows[2].humidity == 70 and rows[2].pressureSeaLevel is None and rows[2].event_time is None
    assert rows[3].location_id is None and rows[3].event_time is None


def test_backfill_lines(spark):
    lines = [
        '{"ts": "2030-06-01T00:00:00Z", "location_id": "a", "windSpeed": 3.5}   ',
        '{"windSpeed": 3.5, "location_id": "a", "ts": "2030-06-01T00:00:00Z"}',
        "",
        "   ",
        "# comment",
        "null",
        '{"ts": "2030-06-01T00:00:00Z", "location_id": "a", "windSpeed": 3.5}   ',
    ]
    df = spark.createDataFrame([("f.jsonl", ln) for ln in lines], "source_file string, line string")
    rows = decode.decode_backfill(df).collect()
    assert len(rows) == 5
    assert all(r.seq is None for r in rows)
    assert sum(1 for r in rows if r.location_id == "a" and r.windSpeed == 3.5) == 3
    assert sum(1 for r in rows if r.location_id is None and r.ts is None) == 2


finite = st.floats(allow_nan=False, allow_infinity=False, width=64)
text = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=12)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.none() | text, st.none() | text, st.none() | text, st.none() | finite), min_size=1, max_size=8))
def test_tick_messages_round_trip(spark, records):
    rows = [(i, *r) for i, r in enumerate(records)]
    df = spark.createDataFrame(rows, "response_id long, ts string, market_id string, token_id string, yes_price double")
    encoded = responses.encode_ticks(df).withColumnRenamed("response_id", "kafka_offset")
    msgs = encoded.select("kafka_offset", F.lit(0).alias("kafka_partition"), F.lit(None).cast("timestamp").alias("broker_time"), "value")
    back = {r.seq: (r.ts, r.market_id, r.token_id, r.yes_price) for r in decode.decode_ticks(msgs).collect()}
    for i, ts, market, token, price in rows:
        got = back[i]
        assert got[:3] == (ts, market, token)
        assert (got[3] is None and price is None) or math.isclose(got[3], price, rel_tol=0, abs_tol=0) or got[3] == price


def test_observation_messages_round_trip(spark, medium_dir):
    from tidewire.plans import queries

    records = queries.normalize_forecast_responses(spark, medium_dir)
    encoded = responses.encode_observations(records)
    msgs = encoded.select(
        F.col("response_id").alias("kafka_offset"),
        F.lit(0).alias("kafka_partition"),
        F.lit(None).cast("timestamp").alias("broker_time"),
        "value",
    )
    back = decode.decode_observations(msgs).drop("event_time").withColumnRenamed("seq", "response_id")
    assert back.exceptAll(records).count() == 0 and records.exceptAll(back).count() == 0
    raw = [json.loads(bytes(r.value)) for r in encoded.limit(5).collect()]
    assert all(set(o) == {"ts", "location_id", "forecast_time", "windSpeed", "windGust", "windDirection",
                          "pressureSeaLevel", "humidity", "precipitationProbability", "temperature",
                          "weatherCode"} for o in raw)
