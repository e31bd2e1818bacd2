"""Prices before and after a location's winds reach gale force."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewire.functions.labels import GALE_WIND
from tidewire.functions.time import DEFAULT_WINDOW_SECONDS
from tidewire.operators import series_blocks

MAX_OFFSET = 12


def storm_onsets(obs_windows: DataFrame, gale: float = GALE_WIND) -> DataFrame:
    """Windows (location_id, window_ts) whose mean wind is of gale force while the
    location's window before, however far back, was not.  A location's first window
    is none.  A missing mean counts as calm."""
    series = Window.partitionBy("location_id").orderBy("window_ts")
    stormy = F.coalesce(F.col("avg_wind_speed") >= gale, F.lit(False))
    marked = obs_windows.where(F.col("location_id").isNotNull()).select("location_id", "window_ts", stormy.alias("_stormy"))
    return marked.withColumn("_before", F.lag("_stormy").over(series)).where("_stormy AND NOT _before").select("location_id", "window_ts")


def _price_paths(max_offset: int, width: int):
    """For blocks of price series and storm onsets: the sums behind every path."""

    def paths(markets: pa.Table, locations: pa.Table) -> pa.Table:
        windows, ends = series_blocks.flat(markets, "times")
        prices, _ = series_blocks.flat(markets, "avg_yes_price")
        onsets, onset_ends = series_blocks.flat(locations, "times")
        grid, place = np.unique(windows, return_inverse=True)
        offsets = np.arange(-max_offset, max_offset + 1)
        wanted = onsets[:, None] + offsets * width
        at = np.searchsorted(grid, wanted)
        # A place behind the grid, where no market has a price, stands for absent windows.
        at = np.where(np.isin(wanted, grid), at, len(grid))
        found = [[np.empty(0, dtype="int64")] * 4 + [np.empty(0)] * 2]
        for market in range(markets.num_rows) if len(onsets) else ():
            of = slice(ends[market], ends[market + 1])
            there, price = np.zeros(len(grid) + 1, dtype=bool), np.zeros(len(grid) + 1)
            there[place[of]], price[place[of]] = True, prices[of]
            own = at[:, max_offset, None]
            both = there[at] & there[own]
            n, here, onset = (
                np.add.reduceat(part, onset_ends[:-1], axis=0)
                for part in (both.astype("int64"), np.where(both, price[at], 0.0), np.where(both, price[own], 0.0))
            )
            location, offset = np.nonzero(n)
            n = n[location, offset]
            means = here[location, offset] / n, onset[location, offset] / n
            found.append([np.full(len(n), market), location, offsets[offset], n, *means])
        market, location, offset, n, here, onset = map(np.concatenate, zip(*found))
        return pa.table({
            "market_id": markets["key"].combine_chunks().take(pa.array(market)),
            "location_id": locations["key"].combine_chunks().take(pa.array(location)),
            "offset": offset.astype("int32"),
            "onsets": n,
            "mean_price": here,
            "mean_onset_price": onset,
        })

    return paths


def storm_onset_price_path(
    tick_windows: DataFrame, obs_windows: DataFrame, max_offset: int = MAX_OFFSET, width: int = DEFAULT_WINDOW_SECONDS
) -> DataFrame:
    """Mean price of every market at each number of windows from a location's storm
    onsets, and the mean in the onset windows of the same onsets.

    Price series meet the onsets of whole locations in blocks, so that only finished
    paths are written, and no single price beside an onset.
    """
    prices = series_blocks.as_series(tick_windows, "market_id", "window_ts", "avg_yes_price")
    onsets = series_blocks.as_series(storm_onsets(obs_windows), "location_id", "window_ts")
    schema = "market_id string, location_id string, offset int, onsets long, mean_price double, mean_onset_price double"
    return series_blocks.meet(prices, onsets, _price_paths(max_offset, width), schema)
