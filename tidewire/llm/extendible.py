"""The directory of an extendible hash table, computed as a DataFrame.

The directory is indexed by the leading bits of a hash.  A bucket starts with
no bits and is split on the next bit only while it holds more than its limit,
so that crowded parts of the hash space get deep buckets and sparse parts stay
shallow.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, functions as F

SPARE_BITS = 6  # levels below an even split
MOST_BITS = 30
HASH_BITS = 64


def directory_bits(total: int, limit: int) -> int:
    """Index bits of a directory over ``total`` units with ``limit`` in a bucket."""
    even = math.ceil(math.log2(max(1.0, total / limit)))
    return min(MOST_BITS, even + SPARE_BITS)


def slot(hashed: Column, bits: int) -> Column:
    """The directory entry of a 64-bit hash: its leading bits."""
    return F.shiftrightunsigned(hashed, HASH_BITS - bits)


def directory(slots: DataFrame, bits: int, limit: int, start: int = 0) -> DataFrame:
    """For every used entry of the directory, the bucket it points to.

    ``slots`` has the columns ``slot`` and ``held`` (units in that entry).
    Buckets have at least ``start`` bits.  One above the limit has a single entry;
    if that holds several hashes, a directory with more bits divides it.
    Returns ``slot``, ``bucket`` (its bits, written as text), ``depth`` and
    ``bucket_held``.
    """
    levels = slots.withColumn("depth", F.explode(F.sequence(F.lit(start), F.lit(bits)))).withColumn(
        "_prefix", F.expr(f"shiftrightunsigned(slot, {bits} - depth)")
    )
    held = levels.groupBy("depth", "_prefix").agg(F.sum("held").alias("bucket_held"), F.count("*").alias("_entries"))
    fits = held.where((F.col("bucket_held") <= limit) | (F.col("_entries") == 1))
    leaf = (
        levels.select("slot", "depth", "_prefix")
        .join(fits, ["depth", "_prefix"])
        .groupBy("slot")
        .agg(F.min(F.struct("depth", "_prefix", "bucket_held")).alias("_leaf"))
    )
    depth = F.col("_leaf.depth")
    name = F.when(depth == 0, "").otherwise(F.lpad(F.bin("_leaf._prefix"), depth, F.lit("0")))
    return leaf.select("slot", name.alias("bucket"), depth.alias("depth"), F.col("_leaf.bucket_held").alias("bucket_held"))
