"""What is asked of every market and location moves series and results, never single pairs."""

from __future__ import annotations

from pyspark.sql import functions as F

from tidewire.operators import gold, storms
from tidewire.plans import jobs

MARKETS, LOCATIONS, WINDOWS = 6, 5, 400


def price_windows(spark):
    rows = spark.range(MARKETS * WINDOWS)
    price = F.pmod(F.hash("id"), F.lit(997)) / 997.0
    return rows.select(
        (F.floor(F.col("id") / MARKETS) * 1800).alias("window_ts"),
        F.concat(F.lit("m"), F.col("id") % MARKETS).alias("market_id"),
        price.alias("avg_yes_price"),
        F.lit(1).cast("long").alias("tick_count"),
    )


def weather_windows(spark):
    rows = spark.range(LOCATIONS * WINDOWS)
    noise = F.pmod(F.hash("id"), F.lit(31))
    return rows.select(
        (F.floor(F.col("id") / LOCATIONS) * 1800).alias("window_ts"),
        F.concat(F.lit("l"), F.col("id") % LOCATIONS).alias("location_id"),
        (noise + 990.0).alias("avg_pressure"),
        noise.cast("double").alias("avg_wind_speed"),
    )


def rows_moved(df) -> int:
    """Most rows that one shuffle of ``df`` wrote, from the metrics of its executed plan."""
    df.collect()
    plans, most = [df._jdf.queryExecution().executedPlan()], 0
    while plans:
        plan = plans.pop()
        name = plan.nodeName()
        if name == "AdaptiveSparkPlan":
            plans.append(plan.executedPlan())
        elif name.endswith("QueryStage"):
            plans.append(plan.plan())
        if name == "Exchange":
            most = max(most, plan.metrics().apply("shuffleRecordsWritten").value())
        plans += [plan.children().apply(i) for i in range(plan.children().size())]
    return most


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def shuffles_of_results(df) -> int:
    """Shuffles between the point where series are laid out into pairs and the rows of ``df``."""
    plans = [(df._jdf.queryExecution().executedPlan(), 0)]
    while plans:
        plan, shuffles = plans.pop()
        if plan.nodeName() == "AdaptiveSparkPlan":
            plan = plan.executedPlan()
        if plan.nodeName() == "Generate" and "explode(_p" in plan.verboseString(1000):
            return shuffles
        shuffles += plan.nodeName() == "Exchange"
        plans += [(plan.children().apply(i), shuffles) for i in range(plan.children().size())]
    raise AssertionError("no series are laid out into pairs")


def test_prices_by_severity_move_no_windows(spark):
    found = gold.severity_window_prices(price_windows(spark), weather_windows(spark))
    assert rows_moved(found) < MARKETS * WINDOWS
    assert found.agg(F.sum("windows")).first()[0] == MARKETS * LOCATIONS * WINDOWS


def test_prices_by_severity_stay_where_their_series_met(spark):
    assert shuffles_of_results(gold.severity_window_prices(price_windows(spark), weather_windows(spark))) == 0


def silver_rows(spark):
    """Price changes and observations, one for every window."""
    time = F.timestamp_seconds("window_ts").alias("event_time")
    ticks = price_windows(spark).select(time, "market_id", F.col("avg_yes_price").alias("yes_price"), F.lit(1.0).alias("price_change_pct"))
    wind, pressure = F.col("avg_wind_speed"), F.col("avg_pressure")
    return ticks, weather_windows(spark).select(
        time, "location_id", wind.alias("windSpeed"), pressure.alias("pressureSeaLevel"), wind.alias("humidity"),
        wind.alias("precipitationProbability"), wind.alias("wind_speed"), pressure.alias("pressure_sea_level"),
        wind.alias("precip_probability"),
    )


def in_order(df) -> bool:
    rows = [(r.window_ts, r.location_id) for r in df.collect()]
    return len(rows) == MARKETS * LOCATIONS * WINDOWS and rows == sorted(rows)


def test_signals_are_sorted_before_they_are_paired(spark):
    signals = gold.market_weather_signals(*silver_rows(spark))
    assert in_order(signals) and in_order(jobs._stored(spark, signals, "signals", in_order=True))
    assert rows_moved(signals) < MARKETS * LOCATIONS * WINDOWS / 2


def test_mart_is_sorted_before_it_is_paired(spark):
    mart = gold.lead_lag_mart(*silver_rows(spark))
    assert in_order(mart) and in_order(jobs._stored(spark, mart, "mart", in_order=True))
    assert rows_moved(mart) < MARKETS * LOCATIONS * WINDOWS / 2


def test_storm_paths_move_no_pairs(spark):
    found = storms.storm_onset_price_path(price_windows(spark), weather_windows(spark))
    onsets = storms.storm_onsets(weather_windows(spark)).count()
    assert found.where("offset = 0").agg(F.sum("onsets")).first()[0] == MARKETS * onsets
    assert rows_moved(found) < MARKETS * WINDOWS


def test_preview_pairs_only_the_first_windows(spark):
    ticks, observations = silver_rows(spark)
    signals = gold.market_weather_signals(ticks, observations, first=10)
    assert signals.count() == 10 * MARKETS * LOCATIONS
    everything = gold.preview(gold.market_weather_signals(ticks, observations), "window_ts", "location_id", "market_id")
    assert gold.preview(signals, "window_ts", "location_id", "market_id").collect() == everything.collect()
