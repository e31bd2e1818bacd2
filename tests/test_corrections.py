"""Late ticks: the corrected tables equal those built in event-time order."""

from __future__ import annotations

from frames import diff_bags, spark_rows
from tidewire.operators import gold, silver, windows
from tidewire.plans import corrections, layers
from tidewire.sources.tables import current_version, read_table, version_path
from tidewire.streaming import runs


def test_corrected_tables_equal_a_rebuild_and_stay(spark, small_dir, scratch):
    arrived = {r.seq: r.prev_price for r in runs.stream_price_changes(spark, small_dir).collect()}
    rebuilt = silver.price_changes(layers.bronze_ticks(spark, small_dir))
    ordered = {r.seq: r.prev_price for r in rebuilt.collect()}
    found = corrections.correct_late_ticks(spark, small_dir, scratch)
    wanted = {s: (arrived.get(s), ordered.get(s)) for s in arrived.keys() | ordered.keys() if arrived.get(s) != ordered.get(s)}
    rows = found.collect()
    assert wanted and {r.seq: (r.old_prev_price, r.new_prev_price) for r in rows} == wanted and len(rows) == len(wanted)
    for r in rows:
        assert r.action == ("insert" if r.seq not in arrived else "delete" if r.seq not in ordered else "update")
    tables = {
        corrections.SILVER: rebuilt,
        corrections.MOVES: gold.significant_moves(rebuilt),
        corrections.WINDOWS: windows.tick_windows(rebuilt),
    }
    assert current_version(spark, scratch) == 2
    for name, table in tables.items():
        stored = read_table(spark, version_path(scratch, 2, name)).select(table.columns)
        assert not diff_bags(spark_rows(stored), spark_rows(table))
    assert corrections.correct_tables(spark, layers.bronze_ticks(spark, small_dir), scratch).isEmpty()
    assert current_version(spark, scratch) == 2


def test_a_market_whose_first_tick_came_late(spark, scratch):
    ticks = spark.createDataFrame(
        [(1, 100, "m", 0.3), (2, 50, "m", 0.2), (3, 7200, "m", 0.5), (4, 10, "calm", 0.1), (5, 20, "calm", 0.2)],
        "seq long, at long, market_id string, yes_price double",
    ).selectExpr("seq", "timestamp_seconds(at) AS event_time", "market_id", "yes_price")
    stored = silver.apply_change_columns(
        ticks.join(spark.createDataFrame([(2, 0.3), (3, 0.2), (5, 0.1)], "seq long, prev_price double"), "seq")
    )
    corrections.store_changes(spark, stored, scratch)
    found = corrections.correct_tables(spark, ticks, scratch).orderBy("seq").collect()
    assert [(r.seq, r.action, r.old_prev_price, r.new_prev_price) for r in found] == [
        (1, "insert", None, 0.2), (2, "delete", 0.3, None), (3, "update", 0.2, 0.3)
    ]
