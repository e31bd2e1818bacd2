"""Streaming jobs: restarts, late ticks, replays, seeding and later appends."""

from __future__ import annotations

import datetime as dt
import json
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tidewire.operators import decode
from tidewire.schemas import SILVER_TICKS, TOPIC_LOG
from tidewire.streaming import jobs, runs
from tidewire.streaming.runs import run_to_completion

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 6, 1, tzinfo=UTC)
DRAIN = {"availableNow": True}


def tick(seq, minutes, market, price):
    ts = (T0 + dt.timedelta(minutes=minutes)).isoformat()
    body = json.dumps({"ts": ts, "market_id": market, "token_id": "1", "yes_price": price})
    return (seq, 0, T0 + dt.timedelta(minutes=minutes + 1), body.encode("utf-8"))


def append_topic_file(spark, folder, rows):
    spark.createDataFrame(rows, TOPIC_LOG).coalesce(1).write.mode("append").parquet(folder)


def run_price_changes(spark, topic_dir, silver, checkpoint, seed_from=None):
    bronze = jobs.decoded_topic_stream(spark, topic_dir, "price")
    run_to_completion(
        jobs.start_price_changes(spark, bronze, silver, checkpoint, trigger=DRAIN, seed_from=seed_from)
    )
    return spark.read.schema(SILVER_TICKS).parquet(silver)


def arrival_order_changes(rows):
    """Brute force: each valid tick against the market's previous arrival."""
    last, out = {}, {}
    for seq, _, _, body in sorted(rows):
        msg = json.loads(body)
        market, price = msg.get("market_id"), msg.get("yes_price")
        if market is None or not isinstance(price, (int, float)):
            continue
        if market in last:
            out[seq] = last[market]
        last[market] = price
    return out


def test_stream_restart_equals_one_run(spark, scratch, small_dir):
    raw = [tuple(r) for r in spark.read.parquet(f"{small_dir}/price_messages.parquet").collect()]
    raw.sort()
    thirds = [raw[: len(raw) // 3], raw[len(raw) // 3 : 2 * len(raw) // 3], raw[2 * len(raw) // 3 :]]
    topic_dir, silver, ckpt = f"{scratch}/topic", f"{scratch}/silver", f"{scratch}/ckpt"
    append_topic_file(spark, topic_dir, thirds[0])
    append_topic_file(spark, topic_dir, thirds[1])
    run_price_changes(spark, topic_dir, silver, ckpt)
    append_topic_file(spark, topic_dir, thirds[2])
    out = run_price_changes(spark, topic_dir, silver, ckpt)

    once = run_price_changes(spark, topic_dir, f"{scratch}/silver_once", f"{scratch}/ckpt_once")
    assert out.count() == once.count()
    assert out.exceptAll(once).count() == 0

    valid = [r for r in raw if r[3] is not None]
    want = arrival_order_changes([r for r in valid if _is_object_with_time(r[3])])
    got = {r.seq: r.prev_price for r in out.collect()}
    assert got == want


def _is_object_with_time(body):
    try:
        msg = json.loads(body.decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return False
    if not isinstance(msg, dict) or not isinstance(msg.get("ts"), str):
        return False
    try:
        pd.Timestamp(msg["ts"])
    except ValueError:
        return False
    return True


def test_late_tick_compares_with_last_arrival(spark, scratch):
    topic_dir, silver, ckpt = f"{scratch}/topic", f"{scratch}/silver", f"{scratch}/ckpt"
    append_topic_file(spark, topic_dir, [tick(1, 0, "m", 0.2), tick(2, 20, "m", 0.3)])
    run_price_changes(spark, topic_dir, silver, ckpt)
    append_topic_file(spark, topic_dir, [tick(3, 10, "m", 0.25)])
    got = {r.seq: r.prev_price for r in run_price_changes(spark, topic_dir, silver, ckpt).collect()}
    assert got == {2: 0.2, 3: 0.3}

    from tidewire.operators import silver as batch

    bronze = decode.decode_ticks(spark.read.parquet(topic_dir))
    assert {r.seq: r.prev_price for r in batch.price_changes(bronze).collect()} == {3: 0.2, 2: 0.25}


def test_single_tick_market_survives_restart(spark, scratch):
    topic_dir, silver, ckpt = f"{scratch}/topic", f"{scratch}/silver", f"{scratch}/ckpt"
    append_topic_file(spark, topic_dir, [tick(1, 0, "solo", 0.4)])
    assert run_price_changes(spark, topic_dir, silver, ckpt).count() == 0
    append_topic_file(spark, topic_dir, [tick(2, 5, "solo", 0.5)])
    rows = run_price_changes(spark, topic_dir, silver, ckpt).collect()
    assert [(r.seq, r.prev_price, r.price_direction) for r in rows] == [(2, 0.4, "UP")]


BUSY_TICKS = 20


def busy_price(n):
    return (n * 7 % 20 + 1) / 100


def test_replayed_batch_adds_no_rows(spark, scratch):
    topic_dir, silver, ckpt = f"{scratch}/topic", f"{scratch}/silver", f"{scratch}/ckpt"
    append_topic_file(spark, topic_dir, [tick(1, 0, "m", 0.2), tick(2, 1, "m", 0.3), tick(3, 2, "m", 0.1)])
    first = run_price_changes(spark, topic_dir, silver, ckpt).count()
    # Forget that the last batch was committed, as after a crash between the
    # sink write and the commit: the batch runs again on restart.
    commits = f"{ckpt}/query/commits"
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    os.remove(f"{commits}/{last}")
    if os.path.exists(f"{commits}/.{last}.crc"):
        os.remove(f"{commits}/.{last}.crc")
    again = run_price_changes(spark, topic_dir, silver, ckpt)
    assert first == 2 and again.count() == 2


def test_first_start_seeds_from_existing_silver(spark, scratch):
    topic_dir, silver = f"{scratch}/topic", f"{scratch}/silver"
    append_topic_file(spark, topic_dir, [tick(1, 0, "m", 0.2), tick(2, 1, "m", 0.3)])
    run_price_changes(spark, topic_dir, silver, f"{scratch}/ckpt_a")
    later = f"{scratch}/topic_later"
    append_topic_file(spark, later, [tick(3, 5, "m", 0.6), tick(4, 6, "new", 0.1)])
    with pytest.raises(RuntimeError, match="another streaming query"):
        run_price_changes(spark, later, silver, f"{scratch}/ckpt_b")
    rows = run_price_changes(spark, later, f"{scratch}/silver_b", f"{scratch}/ckpt_c", seed_from=silver).collect()
    assert [(r.seq, r.prev_price) for r in rows] == [(3, 0.3)]


def test_enrichment_picks_up_later_backfill(spark, scratch, small_dir):
    live_topic = f"{small_dir}/weather_messages.parquet"
    live, backfill, out = f"{scratch}/bronze_live", f"{scratch}/bronze_backfill", f"{scratch}/silver_obs"
    run_to_completion(jobs.start_topic_ingest(spark, live_topic, "weather", live, f"{scratch}/c1", trigger=DRAIN))
    lines = spark.read.parquet(f"{small_dir}/weather_backfill.parquet")
    decode.decode_backfill(lines.limit(0)).write.parquet(backfill)
    stream = jobs.bronze_observation_stream(spark, live, backfill)
    run_to_completion(jobs.start_enrich_observations(spark, stream, out, f"{scratch}/c2", trigger=DRAIN))
    before = spark.read.parquet(out).count()
    decode.decode_backfill(lines).write.mode("append").parquet(backfill)
    stream = jobs.bronze_observation_stream(spark, live, backfill)
    run_to_completion(jobs.start_enrich_observations(spark, stream, out, f"{scratch}/c2", trigger=DRAIN))
    after = spark.read.parquet(out)
    assert before == spark.read.parquet(live).count()
    assert after.count() == before + decode.decode_backfill(lines).count()
    assert after.filter("seq is null").count() == decode.decode_backfill(lines).count()


def same_bag(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def rounded(df):
    """Means depend on the order of their sum in the last bits."""
    return df.select([F.round(c, 6).alias(c) if t == "double" else c for c, t in df.dtypes])


def until_watermark(windows, *streams):
    """Windows that ended ten minutes before the latest event of every stream."""
    latest = min(s.agg(F.unix_seconds(F.max("event_time"))).first()[0] for s in streams)
    return windows.where(F.col("window_ts") + 1800 <= latest - 600)


def test_window_streams_emit_every_closed_window(spark, small_dir):
    from tidewire.operators import silver, windows
    from tidewire.plans import layers

    ticks, obs = layers.bronze_ticks(spark, small_dir), layers.live_observations(spark, small_dir)
    prices, weather = windows.tick_windows(silver.valid_ticks(ticks)), windows.observation_windows(obs)
    got = runs.stream_tick_windows(spark, small_dir)
    assert got.count() > 0 and same_bag(rounded(got), rounded(until_watermark(prices, ticks).select(got.columns)))
    got = runs.stream_observation_windows(spark, small_dir)
    assert got.count() > 0 and same_bag(rounded(got), rounded(until_watermark(weather, obs).select(got.columns)))
    got = runs.stream_window_join(spark, small_dir)
    both = until_watermark(prices.join(weather, "window_ts"), ticks, obs)
    assert got.count() > 0 and same_bag(rounded(got), rounded(both.select(got.columns)))


def test_window_join_keeps_one_row_per_window(spark, scratch):
    windows, markets, locations = range(6), "abcde", "wxyz"
    append_topic_file(spark, f"{scratch}/price", [tick(10 * w + i, 30 * w, m, 0.5) for w in windows for i, m in enumerate(markets)])
    observed = []
    for w in windows:
        time = T0 + dt.timedelta(minutes=30 * w)
        for i, location in enumerate(locations):
            body = json.dumps({"ts": time.isoformat(), "location_id": location, "windSpeed": 5.0})
            observed.append((10 * w + i, 0, time, body.encode()))
    append_topic_file(spark, f"{scratch}/weather", observed)
    streams = [jobs.windowed_topic_stream(spark, f"{scratch}/{kind}", kind) for kind in ("price", "weather")]
    query = jobs._append(jobs.window_join_stream(*streams), f"{scratch}/out", f"{scratch}/ckpt", DRAIN, "joined_windows")
    run_to_completion(query)
    operators = [o for progress in query.recentProgress for o in json.loads(progress.json)["stateOperators"]]
    met = sum(o["numRowsUpdated"] for o in operators if o["operatorName"] == "symmetricHashJoin")
    closed = spark.read.parquet(f"{scratch}/out").groupBy("window_ts").count().collect()
    assert len(closed) >= 4 and {r["count"] for r in closed} == {len(markets) * len(locations)}
    assert met <= 2 * len(windows)


def test_far_future_tick_does_not_stop_windows(spark, scratch):
    topic_dir, out, ckpt = f"{scratch}/topic", f"{scratch}/windows", f"{scratch}/ckpt"
    junk = json.dumps({"ts": "2099-01-01T00:00:00Z", "market_id": "m", "token_id": "1", "yes_price": 0.9})
    batches = [
        [tick(1, 0, "m", 0.2), (2, 0, T0, junk.encode())],
        [tick(3, 10, "m", 0.4), tick(4, 40, "m", 0.5)],
        [tick(5, 200, "m", 0.6)],
    ]
    for rows in batches:
        append_topic_file(spark, topic_dir, rows)
        stream = jobs.tick_window_stream(jobs.windowed_topic_stream(spark, topic_dir, "price"))
        run_to_completion(jobs.start_window_stream(stream, out, ckpt, "future_tick", DRAIN))
    found = {(r.window_ts, round(r.avg_yes_price, 9), r.tick_count) for r in spark.read.parquet(out).collect()}
    start = int(T0.timestamp())
    assert found == {(start, 0.3, 2), (start + 1800, 0.5, 1)}
