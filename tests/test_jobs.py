"""Batch jobs that write tables: silver, gold, marts, serving, compaction."""

from __future__ import annotations

from tidewire.plans import jobs, layers, queries
from tidewire.sources import tables
from tidewire.sources.tables import count_files, read_table


def test_layer_jobs_write_what_the_queries_return(spark, scratch, small_dir):
    ticks_path, obs_path = f"{scratch}/silver/ticks", f"{scratch}/silver/obs"
    n_ticks = jobs.build_silver_ticks(layers.bronze_ticks(spark, small_dir), ticks_path)
    n_obs = jobs.build_silver_observations(layers.bronze_observations(spark, small_dir), obs_path)
    assert n_ticks == queries.silver_price_changes(spark, small_dir).count()
    assert n_obs == queries.silver_observations(spark, small_dir).count()

    counts = jobs.build_gold(spark, ticks_path, obs_path, f"{scratch}/gold")
    signals = read_table(spark, f"{scratch}/gold/market_weather_signals")
    assert counts["market_weather_signals"] == signals.count()
    assert signals.exceptAll(queries.gold_market_weather_signals(spark, small_dir)).count() == 0
    assert counts["significant_moves"] == queries.gold_significant_moves(spark, small_dir).count()

    marts = jobs.build_marts(spark, ticks_path, obs_path, f"{scratch}/marts")
    lead_lag = spark.table("mart_lead_lag")
    assert marts["mart_lead_lag"] == lead_lag.count()
    assert lead_lag.exceptAll(queries.mart_lead_lag(spark, small_dir)).count() == 0
    assert spark.sql("select sum(move_count) from mart_signal_accuracy").first()[0] == counts["significant_moves"]
    assert spark.table("staged_ticks").count() == n_ticks

    jobs.write_serving_tables(spark, ticks_path, obs_path, f"{scratch}/serving")
    price, weather = jobs.read_serving_tables(spark, f"{scratch}/serving")
    assert price.filter("window_time != timestamp_seconds(window_ts)").count() == 0
    price, weather = price.drop("window_time"), weather.drop("window_time")
    assert price.exceptAll(queries.tick_windows(spark, small_dir)).count() == 0
    assert weather.exceptAll(queries.serving_weather_windows(spark, small_dir)).count() == 0


def test_backfill_load_appends_every_time(spark, scratch, small_dir):
    lines = layers.backfill_lines(spark, small_dir)
    path = f"{scratch}/bronze_backfill"
    first = jobs.ingest_weather_backfill(lines, path)
    second = jobs.ingest_weather_backfill(lines, path)
    assert first == second and read_table(spark, path).count() == 2 * first


def test_compaction_keeps_rows_and_cuts_files(spark, scratch, small_dir):
    source = f"{scratch}/silver_many"
    silver = queries.silver_price_changes(spark, small_dir)
    silver.repartition(40).write.parquet(source)
    result = jobs.compact_silver(spark, {"price_changes": source}, f"{scratch}/compacted")
    row = result.first()
    compacted = read_table(spark, f"{scratch}/compacted/price_changes")
    assert row.row_count == silver.count() == compacted.count()
    assert compacted.exceptAll(silver).count() == 0 and silver.exceptAll(compacted).count() == 0
    assert count_files(spark, f"{scratch}/compacted/price_changes") < count_files(spark, source)


def test_compaction_moves_no_rows(spark, scratch, monkeypatch):
    plans, write = [], tables._write

    def written(df, *args):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return write(df, *args)

    monkeypatch.setattr(tables, "_write", written)
    spark.range(1000).repartition(20).write.parquet(f"{scratch}/many")
    assert tables.compact_table(spark, f"{scratch}/many", f"{scratch}/few") == 1000
    assert "Exchange" not in plans[0] and count_files(spark, f"{scratch}/few") == 1


def test_day_partitioned_silver_prunes_days(spark, scratch, small_dir):
    path = f"{scratch}/silver_by_day"
    written = jobs.build_silver_ticks(layers.bronze_ticks(spark, small_dir), path, by_day=True)
    table = read_table(spark, path)
    assert table.count() == written == queries.silver_price_changes(spark, small_dir).count()
    day = table.select("event_date").first()[0]
    one_day = table.filter(table.event_date == day)
    plan = one_day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "event_date" in plan
    assert one_day.count() == table.filter(f"to_date(event_time) = '{day}'").count()
