"""Correcting the stored price changes for ticks that arrived late.

The stream compares ticks in the order in which they arrive.  This job compares the
stored rows with the order of event time, and writes what differs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewire.operators import gold, silver, windows
from tidewire.session import new_run_dir
from tidewire.sources.tables import current_version, new_version, overwrite_table, read_table, switch_version, version_path
from tidewire.streaming import runs

SILVER, MOVES, WINDOWS, CORRECTIONS = "silver_price_changes", "gold_significant_moves", "tick_windows", "tick_corrections"


def find_corrections(bronze_ticks: DataFrame, stored: DataFrame) -> DataFrame:
    """Every tick whose stored price change isn't the one in event-time order: the late
    tick and the one after it, and a market's first tick, which has no change."""
    found = stored.select("seq", "market_id", "event_time", "yes_price", F.col("prev_price").alias("old_prev_price"))
    right = silver.price_changes(bronze_ticks).select(
        "seq", "market_id", "event_time", "yes_price", F.col("prev_price").alias("new_prev_price")
    )
    action = F.when(F.col("old_prev_price").isNull(), "insert").when(F.col("new_prev_price").isNull(), "delete").otherwise("update")
    return (
        found.join(right, ["seq", "market_id", "event_time", "yes_price"], "full")
        .where(~F.col("old_prev_price").eqNullSafe(F.col("new_prev_price")))
        .select("seq", "market_id", "event_time", "yes_price", action.alias("action"), "old_prev_price", "new_prev_price")
    )


def corrected_changes(stored: DataFrame, corrections: DataFrame) -> DataFrame:
    """The stored price changes with the corrections applied; other rows stay as they are."""
    anew = corrections.where("action <> 'delete'").withColumnRenamed("new_prev_price", "prev_price")
    return stored.join(corrections.select("seq"), "seq", "left_anti").unionByName(silver.apply_change_columns(anew))


def corrected_windows(stored: DataFrame, changes: DataFrame, corrections: DataFrame) -> DataFrame:
    """The stored tick windows with those computed anew that gained or lost a row."""
    key = ["window_ts", "market_id"]
    window = windows.window_ts(F.col("event_time"))
    touched = corrections.where("action <> 'update'").select(window.alias("window_ts"), "market_id").distinct()
    anew = windows.tick_windows(changes.withColumn("window_ts", window).join(touched, key, "left_semi"))
    return stored.join(touched, key, "left_anti").unionByName(anew)


def store_changes(spark: SparkSession, changes: DataFrame, root: str) -> None:
    """Start the corrected tables under ``root`` from price changes in order of arrival."""
    version = new_version(spark, root)
    overwrite_table(changes, version_path(root, version, SILVER))
    stored = read_table(spark, version_path(root, version, SILVER))
    overwrite_table(gold.significant_moves(stored, sort=False), version_path(root, version, MOVES))
    overwrite_table(windows.tick_windows(stored), version_path(root, version, WINDOWS))
    switch_version(spark, root, version)


def correct_tables(spark: SparkSession, bronze_ticks: DataFrame, root: str) -> DataFrame:
    """Correct the price changes, significant moves and tick windows under ``root``, and
    return the corrections.

    The corrected tables are a new version, which readers get once all are written.
    Without corrections the current version stays, so a second run changes nothing.
    """
    current, version = current_version(spark, root), new_version(spark, root)
    old = {name: read_table(spark, version_path(root, current, name)) for name in (SILVER, WINDOWS)}
    path = version_path(root, version, CORRECTIONS)
    found = overwrite_table(find_corrections(bronze_ticks, old[SILVER]), path)
    corrections = read_table(spark, path)
    if found:
        overwrite_table(corrected_changes(old[SILVER], corrections), version_path(root, version, SILVER))
        changes = read_table(spark, version_path(root, version, SILVER))
        overwrite_table(gold.significant_moves(changes, sort=False), version_path(root, version, MOVES))
        overwrite_table(corrected_windows(old[WINDOWS], changes, corrections), version_path(root, version, WINDOWS))
        switch_version(spark, root, version)
    return corrections.drop("yes_price")


def correct_late_ticks(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Stream the price topic into silver, correct the tables for late ticks, and return
    the corrections.  Without a ``root``, the tables go into a fresh run folder."""
    run = new_run_dir(spark, "corrections")
    root = root or f"{run}/tables"
    bronze, changes = runs.stored_price_changes(spark, data_dir, run)
    store_changes(spark, changes, root)
    return correct_tables(spark, bronze, root)
