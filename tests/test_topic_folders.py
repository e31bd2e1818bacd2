"""Topic logs in many files, strict JSON, and means of equal values."""

from __future__ import annotations

import pytest
from frames import diff_bags, spark_rows
from pyspark.sql import functions as F

from tidewire.functions.json import parse_object
from tidewire.functions.numeric import bounded_mean, exact_mean_rounded
from tidewire.plans import jobs, queries
from tidewire.schemas import TICK_PAYLOAD
from tidewire.streaming import runs


def test_streams_read_a_topic_stored_as_many_files(spark, small_dir, scratch):
    log = spark.read.parquet(f"{small_dir}/price_messages.parquet")
    log.repartition(40, F.col("kafka_offset") % 40).write.parquet(f"{scratch}/price_messages.parquet")
    for query in (runs.ingest_price_stream, runs.stream_price_changes):
        one, many = spark_rows(query(spark, small_dir)), spark_rows(query(spark, scratch))
        assert one and not diff_bags(one, many)


@pytest.mark.parametrize(
    "text, price",
    [
        ('{"yes_price": 0.5}', 0.5),
        (' {"yes_price": 0.5, "x": [1, {"y": 2}]} \n', 0.5),
        ('{"yes_price": "NaN", "ts": "t"}', None),
        ("{'yes_price': 0.5}", "bad"),
        ('{"yes_price": 0.5} x', "bad"),
        ('{"yes_price": 0.5}, {"yes_price": 0.6}', "bad"),
        ('{"yes_price": 0.5}{"yes_price": 0.6}', "bad"),
        ('[{"yes_price": 0.5}]', "bad"),
        ('{"yes_price": 0.5}],[{"yes_price": 0.6}', "bad"),
        ('{"yes_price": 0.5}}', "bad"),
        ('{"yes_price": 0.5, "list": [1]}\r\n\t ', 0.5),
        ('{"yes_price": 0.5', "bad"),
        ("null", "bad"),
        ("", "bad"),
    ],
)
def test_only_one_whole_object_is_json(spark, text, price):
    parsed = spark.createDataFrame([(text,)], "t string").select(parse_object(F.col("t"), TICK_PAYLOAD).alias("p")).first().p
    assert parsed is None if price == "bad" else parsed is not None and parsed.yes_price == price


def test_means_keep_all_digits_and_equal_values(spark):
    values = spark.createDataFrame([(0.12344999999999, 0.1)] * 7, "x double, y double")
    row = values.agg(exact_mean_rounded(F.col("x"), 4), bounded_mean(F.col("y"))).first()
    assert tuple(row) == (0.1234, 0.1)


def test_means_take_in_large_values_and_leave_out_infinite_ones(spark):
    values = spark.createDataFrame([(1e12, 1.0), (1.0, float("inf")), (None, 2.0)], "x double, y double")
    row = values.agg(exact_mean_rounded(F.col("x"), 2), exact_mean_rounded(F.col("y"), 2)).first()
    assert tuple(row) == (500000000000.5, 1.5)


@pytest.mark.parametrize(
    "name",
    ["gold_significant_moves", "mart_signal_accuracy", "silver_observations", "reject_responses", "publish_tick_messages"],
)
def test_jobs_return_the_table_that_they_wrote(spark, small_dir, name):
    written = getattr(jobs, name)(spark, small_dir)
    assert written.inputFiles() and "/tidewire/" in written.inputFiles()[0]
    assert not diff_bags(spark_rows(written), spark_rows(getattr(queries, name)(spark, small_dir)))
