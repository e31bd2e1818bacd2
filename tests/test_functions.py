"""Scalar helpers: rounding, buckets, event-time parsing, labels, exact means."""

from __future__ import annotations

import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from tidewire.functions.json import decimal_text_to_double
from tidewire.functions.labels import location_label, pressure_anomaly, wind_severity
from tidewire.functions.numeric import exact_mean_rounded, round_half_even_exact
from tidewire.functions.time import bucket_floor, bucket_nearest, parse_event_time, utc_date

UTC = dt.timezone.utc


def one_column(spark, values, ddl):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_wind_severity_bounds(spark):
    df = one_column(spark, [6.99, 7.0, 16.99, 17.0, 32.99, 33.0, None], "x double")
    got = [r[0] for r in df.select(wind_severity(F.col("x"))).collect()]
    assert got == ["CALM", "MODERATE", "MODERATE", "GALE", "GALE", "HURRICANE", "CALM"]


def test_pressure_anomaly(spark):
    df = one_column(spark, [1009.5, 1013.25, None], "x double")
    assert [r[0] for r in df.select(pressure_anomaly(F.col("x"))).collect()] == [-3.75, 0.0, None]


def test_round_half_even_exact_matches_python(spark):
    values = [0.125, 1.005, 2.665, 2.675, -2.675, 0.0005, -0.00001, 179900.125]
    rng = random.Random(7)
    values += [rng.uniform(-2, 2) for _ in range(300)]
    values += [round(rng.uniform(-1, 1), 3) - round(rng.uniform(-1, 1), 3) for _ in range(300)]
    df = one_column(spark, values, "x double")
    got = df.select(round_half_even_exact(F.col("x"), 2).alias("r")).collect()
    for v, r in zip(values, got):
        want = round(v, 2) + 0.0
        assert r.r == want, (v, r.r, want)


def test_negative_zero_is_written_as_zero(spark):
    df = one_column(spark, [-0.00001], "x double")
    value = df.select(round_half_even_exact(F.col("x"), 2)).first()[0]
    assert value == 0.0 and str(value) == "0.0"


def test_window_buckets(spark):
    base = dt.datetime(2030, 6, 1, 12, 0, tzinfo=UTC)
    times = [
        base + dt.timedelta(minutes=15),
        base + dt.timedelta(minutes=15, microseconds=500000),
        base + dt.timedelta(minutes=44, seconds=59),
        base + dt.timedelta(minutes=45),
        base + dt.timedelta(minutes=20),
    ]
    df = one_column(spark, times, "t timestamp")
    rows = df.select(bucket_floor(F.col("t")).alias("f"), bucket_nearest(F.col("t")).alias("n")).collect()
    epoch = int(base.timestamp())
    assert [r.n - epoch for r in rows] == [0, 1800, 1800, 3600, 1800]
    assert [r.f - epoch for r in rows] == [0, 0, 1800, 1800, 0]


def test_nearest_bucket_halves_go_to_even(spark):
    # 00:45 is the exact half between 00:30 and 01:00 (odd and even multiples).
    base = dt.datetime(1970, 1, 1, tzinfo=UTC)
    times = [base + dt.timedelta(minutes=15), base + dt.timedelta(minutes=45)]
    rows = one_column(spark, times, "t timestamp").select(bucket_nearest(F.col("t"))).collect()
    assert [r[0] for r in rows] == [0, 3600]


def test_parse_event_time_spellings(spark):
    texts = [
        "2030-09-10T08:32:00.191000-05:00",
        "2030-09-10T08:32:00+05",
        "2030-09-25T19:20:00Z",
        "2030-07-13T16:13:00.170Z",
        "2030-08-26T00:48:30.137000+00:00",
        "2030-09-25T19:20:00",
        "junk",
        "2030-06-01",
        "2030-13-01T00:00:00Z",
        " 2030-09-25T19:20:00Z",
        None,
    ]
    df = one_column(spark, texts, "ts string")
    got = [r[0] for r in df.select(F.unix_micros(parse_event_time(F.col("ts")))).collect()]

    def micros(text):
        t = dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
        if t.tzinfo is None:
            t = t.replace(tzinfo=UTC)
        return int(t.timestamp()) * 1_000_000 + t.microsecond

    assert got[:6] == [micros(t) for t in texts[:6]]
    assert got[6:] == [None, None, None, None, None]


def test_event_time_does_not_depend_on_session_zone(spark):
    df = one_column(spark, ["2030-09-25T19:20:00"], "ts string")
    before = df.select(F.unix_micros(parse_event_time(F.col("ts")))).first()[0]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        after = df.select(F.unix_micros(parse_event_time(F.col("ts")))).first()[0]
        day = df.select(utc_date(parse_event_time(F.col("ts")))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after
    assert day == dt.date(2030, 9, 25)


def test_location_label(spark):
    ids = ["port_velmora", "new_orleans", "coast_station_00001", "o'hara_bay", "abc1def", "MIAMI", None]
    got = [r[0] for r in one_column(spark, ids, "s string").select(location_label(F.col("s"))).collect()]
    assert got == [None if s is None else s.replace("_", " ").title() for s in ids]


def test_decimal_text(spark):
    texts = ["0.21", " 0.3 ", "-1e-3", "+.5", "n/a", "", "NaN", "1.", None, "0x10"]
    got = [r[0] for r in one_column(spark, texts, "s string").select(decimal_text_to_double(F.col("s"))).collect()]
    assert got == [0.21, 0.3, -0.001, 0.5, None, None, None, 1.0, None, None]


@pytest.mark.parametrize("places", [1, 2, 4])
def test_exact_mean_matches_decimal_arithmetic(spark, places):
    rng = random.Random(places)
    rows = []
    for group in range(40):
        for _ in range(rng.randint(1, 12)):
            v = None if rng.random() < 0.1 else round(rng.uniform(-50, 1050), rng.choice([0, 1, 2, 3, 4]))
            rows.append((group, v))
    # Ties on purpose: means that land exactly on a half.
    rows += [(100, 0.125), (100, 0.125), (101, 0.00005), (101, 0.00015), (102, None)]
    df = spark.createDataFrame(rows, "g int, x double")
    got = {r.g: r.m for r in df.groupBy("g").agg(exact_mean_rounded(F.col("x"), places).alias("m")).collect()}
    for g in {r[0] for r in rows}:
        values = [Decimal(repr(v)) for k, v in rows if k == g and v is not None]
        if not values:
            assert got[g] is None
            continue
        mean = sum(values) / Decimal(len(values))
        sign = -1 if mean < 0 else 1
        want = float(sign * abs(mean).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP))
        assert got[g] == want, (g, got[g], want)


def test_exact_mean_leaves_out_non_finite_values(spark):
    rows = [(1, 1.0), (1, float("inf")), (2, float("nan")), (3, 2.5), (3, None), (4, 1e300), (4, 3.0)]
    df = spark.createDataFrame(rows, "g int, x double")
    got = {r.g: r.m for r in df.groupBy("g").agg(exact_mean_rounded(F.col("x"), 2).alias("m")).collect()}
    assert got == {1: 1.0, 2: None, 3: 2.5, 4: 5e299}
