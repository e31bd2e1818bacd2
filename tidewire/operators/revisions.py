"""How each new forecast changed what the one before it said for the same minute."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewire.functions.json import finite
from tidewire.functions.time import parse_event_time, seconds_between
from tidewire.operators.responses import assess_forecasts, forecast_entries, forecast_entry


def forecast_points(responses: DataFrame) -> DataFrame:
    """All entries of the accepted forecast responses whose poll and target times
    can be read: (response_id, location_id, poll_time, target_time, wind, pressure).
    If a response has several entries for one target time, the first one counts."""
    polled = (
        assess_forecasts(responses)
        .where("accepted")
        .withColumn("poll_time", parse_event_time(F.col("ts")))
        .where(F.col("poll_time").isNotNull())
    )
    entries = polled.select(
        "response_id", "location_id", "poll_time", F.posexplode(forecast_entries(F.col("body"))).alias("_place", "_text")
    )
    read = entries.select("*", F.explode(F.array(forecast_entry(F.col("_text")))).alias("_entry")).select(
        "response_id",
        "location_id",
        "poll_time",
        parse_event_time(F.col("_entry.time")).alias("target_time"),
        "_place",
        F.col("_entry.values").alias("_values"),
    )
    return (
        read.where(F.col("target_time").isNotNull() & F.col("_values").isNotNull())
        .groupBy("response_id", "location_id", "poll_time", "target_time")
        .agg(F.min_by("_values", "_place").alias("_values"))
        .select(
            "response_id",
            "location_id",
            "poll_time",
            "target_time",
            finite(F.col("_values.windSpeed")).alias("wind"),
            finite(F.col("_values.pressureSeaLevel")).alias("pressure"),
        )
    )


def forecast_revisions(responses: DataFrame) -> DataFrame:
    """Each forecast but the first for a location and target time, beside the one
    before it by poll time and then response_id.

    A window holds the forecasts for one location and minute, whose number the
    forecast horizon bounds.
    """
    chain = Window.partitionBy("location_id", "target_time").orderBy("poll_time", "response_id")
    points = forecast_points(responses)
    before = {f"_{c}": F.lag(c).over(chain) for c in ("response_id", "wind", "pressure")}
    return (
        points.withColumns(before)
        .where(F.col("_response_id").isNotNull())
        .select(
            "response_id",
            "target_time",
            "location_id",
            "poll_time",
            F.col("_response_id").alias("prev_response_id"),
            seconds_between(F.col("target_time"), F.col("poll_time")).alias("lead_seconds"),
            (F.col("wind") - F.col("_wind")).alias("wind_revision"),
            (F.col("pressure") - F.col("_pressure")).alias("pressure_revision"),
        )
    )
