"""Silver price changes, observations and the move summary on built rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tidewire.operators import gold, silver
from tidewire.schemas import BRONZE_TICKS

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 6, 1, tzinfo=UTC)


def ticks(spark, rows):
    """Bronze ticks from (seq, minutes after T0 or a datetime, market, price)."""
    data = []
    for seq, when, market, price in rows:
        t = when if isinstance(when, dt.datetime) else T0 + dt.timedelta(minutes=when)
        data.append((seq, None, market, "1", price, t))
    return spark.createDataFrame(data, BRONZE_TICKS)


def test_change_columns_and_rounding_rules(spark):
    prices = [0.2, 0.21, 0.21, 0.168, 0.0, 0.0005, 0.00054]
    df = ticks(spark, [(i, 10 * i, "m1", p) for i, p in enumerate(prices)])
    got = silver.price_changes(df).orderBy("seq").collect()
    assert [(r.price_change, r.price_change_pct, r.price_direction) for r in got] == [
        (0.01, 5.0, "UP"),
        (0.0, 0.0, "FLAT"),
        (-0.042, -20.0, "DOWN"),
        (-0.168, -100.0, "DOWN"),
        (0.0005, None, "UP"),
        (0.0, 8.0, "FLAT"),
    ]
    assert [r.prev_price for r in got] == prices[:-1]

    moves = gold.significant_moves(silver.price_changes(df)).collect()
    assert [r.price_change_pct for r in moves] == [-20.0, -100.0, 8.0]

    summary = {r.price_direction: r for r in gold.move_summary(silver.price_changes(df)).collect()}
    down, flat = summary["DOWN"], summary["FLAT"]
    assert (down.move_count, down.avg_abs_change_pct, down.max_abs_change_pct) == (2, 60.0, 100.0)
    assert (down.min_price_observed, down.max_price_observed) == (0.0, 0.168)
    assert (flat.move_count, flat.avg_abs_change_pct, flat.min_price_observed) == (1, 8.0, 0.0005)
    assert set(summary) == {"DOWN", "FLAT"}


def test_null_price_is_skipped_not_fatal(spark):
    df = ticks(spark, [(1, 0, "m", 0.2), (2, 1, "m", None), (3, 2, "m", 0.22)])
    rows = silver.price_changes(df).collect()
    assert [(r.seq, r.prev_price) for r in rows] == [(3, 0.2)]


def test_keys_are_compared_exactly(spark):
    df = ticks(spark, [(1, 0, "m", 0.2), (2, 1, "M", 0.3), (3, 2, "m ", 0.4), (4, 3, "m", 0.5)])
    rows = silver.price_changes(df).collect()
    assert [(r.market_id, r.prev_price) for r in rows] == [("m", 0.2)]


def brute_force_changes(rows):
    """Per market, in (event_time, seq) order, every tick but the first."""
    out = {}
    by_market = {}
    for seq, t, market, price in rows:
        if market is None or t is None or price is None:
            continue
        by_market.setdefault(market, []).append((t, seq, price))
    for market, items in by_market.items():
        items.sort()
        for (t0, s0, p0), (t1, s1, p1) in zip(items, items[1:]):
            out[s1] = p0
    return out


@pytest.mark.parametrize("block_seconds", [1, 3600, 10**9])
def test_blocked_lag_equals_plain_lag(spark, block_seconds):
    rng = random.Random(block_seconds)
    rows = []
    seq = 0
    for market, n in [("hot", 600), ("b", 40), ("c", 3), ("solo", 1)]:
        for _ in range(n):
            seq += 1
            # Gaps of up to two days, repeated times and some missing values.
            minute = rng.choice([rng.randint(0, 300), rng.randint(0, 3000), 4000 + rng.randint(0, 30)])
            t = T0 + dt.timedelta(minutes=minute, seconds=rng.choice([0, 0, 30]))
            price = None if rng.random() < 0.03 else round(rng.random(), 3)
            rows.append((seq, t, None if rng.random() < 0.01 else market, price))
    df = ticks(spark, rows)
    got = {r.seq: r.prev_price for r in silver.price_changes(df, block_seconds=block_seconds).collect()}
    assert got == brute_force_changes(rows)

    w = Window.partitionBy("market_id").orderBy("event_time", "seq")
    plain = silver.valid_ticks(df).withColumn("p", F.lag("yes_price").over(w)).filter("p is not null")
    assert got == {r.seq: r.p for r in plain.collect()}


def test_latest_price_prefers_greater_seq_on_equal_time(spark):
    df = ticks(spark, [(1, 0, "m", 0.2), (5, 10, "m", 0.3), (4, 10, "m", 0.4), (2, 5, "n", 0.1), (3, 6, "n", 0.2)])
    got = {r.market_id: (r.yes_price, r.seq) for r in silver.latest_price(silver.price_changes(df)).collect()}
    assert got == {"m": (0.3, 5), "n": (0.2, 3)}


def test_enrich_keeps_every_row(spark):
    from tidewire.schemas import BRONZE_OBSERVATIONS

    row = [None, "2030-06-01T00:00:00Z", "miami", "x"] + [None] * 8 + [None]
    df = spark.createDataFrame([tuple(row), tuple(row)], BRONZE_OBSERVATIONS)
    out = silver.enrich_observations(df).collect()
    assert len(out) == 2 and all(r.wind_severity == "CALM" and r.pressure_anomaly is None for r in out)


def test_backfilled_ticks_lose_only_the_first(spark):
    """Ticks without an offset, some at the same time, still lose one row per market."""
    rows = [(None, 0, "m", 0.1), (None, 0, "m", 0.1), (None, 180, "m", 0.4)]
    assert silver.price_changes(ticks(spark, rows)).count() == 2


def test_latest_price_from_ticks_equals_latest_silver_row(spark, odd_dir):
    from tidewire.plans import layers

    bronze = layers.bronze_ticks(spark, odd_dir)
    direct = silver.latest_price_from_ticks(bronze)
    via_silver = silver.latest_price(silver.price_changes(bronze))
    assert direct.exceptAll(via_silver).count() == 0 and via_silver.exceptAll(direct).count() == 0
