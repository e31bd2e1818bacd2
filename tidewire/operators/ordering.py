"""Previous value in order within a key, without one task per key.

A plain ``lag`` over ``Window.partitionBy(key)`` sends every row of a key
to one task, so a hot key (one market can carry a large share of all ticks,
or most of them in one burst) becomes a single giant sort.  Here the time is
cut into blocks of fixed width, and a task gets one key's rows of one block.
``lag`` runs within (key, block), and the first row of a key in each block takes
the last value of the key's previous non-empty block from a small per-block
summary.  A row's block depends on the row alone, so the result is the same
however often and wherever Spark computes it.
The result equals the plain ``lag`` exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = "_block"
BLOCK_SECONDS = 3600


def previous_in_order(
    df: DataFrame,
    key: str,
    time_col: str,
    tiebreak: str | list[Column],
    value: str,
    out: str,
    block_seconds: int = BLOCK_SECONDS,
) -> DataFrame:
    """Add ``out``: the ``value`` of the row just before, per ``key``, in
    (``time_col``, ``tiebreak`` nulls last) order; null for a key's first row.
    ``tiebreak`` may also be a list of sort orders.

    ``time_col`` must not be null.  Rows move once; only the summary (at most one
    row per key and block) moves again.
    """
    ties = [F.col(tiebreak).asc_nulls_last()] if isinstance(tiebreak, str) else tiebreak
    order = [F.col(time_col).asc(), *ties]
    blocked = df.withColumn(BLOCK, F.floor(F.unix_seconds(time_col) / block_seconds))

    in_block = Window.partitionBy(key, BLOCK).orderBy(*order)
    whole_block = in_block.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    windowed = (
        blocked.withColumn("_prev_in_block", F.lag(value).over(in_block))
        .withColumn("_first_in_block", F.row_number().over(in_block) == 1)
        .withColumn("_block_last", F.last(value).over(whole_block))
    )

    by_block = Window.partitionBy(key).orderBy(BLOCK)
    carry = windowed.filter(F.col("_first_in_block")).select(
        key, BLOCK, F.lag("_block_last").over(by_block).alias("_carry")
    )

    joined = windowed.join(carry, [key, BLOCK], "left")
    prev = F.when(F.col("_first_in_block"), F.col("_carry")).otherwise(F.col("_prev_in_block"))
    return joined.withColumn(out, prev).drop(
        BLOCK, "_prev_in_block", "_first_in_block", "_block_last", "_carry"
    )
