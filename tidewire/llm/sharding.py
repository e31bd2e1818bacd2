"""Sharding documents by extendible hashing.

Rows are placed by a hash of their id and text.  Only shards above the byte
limit are split, each on its own next bit, so shards stay as few and as large
as the limit allows, and a growing corpus splits single shards instead of
moving every row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tidewire.llm.extendible import HASH_BITS, directory, directory_bits, slot
from tidewire.llm.text import text_or_empty


def assign_shards(
    docs: DataFrame, shard_bytes: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Every document with its shard.

    Adds ``n_bytes`` (UTF-8 bytes of the text, 0 if null), ``shard`` (the hash
    bits that its rows share; empty if one shard holds everything) and
    ``shard_size`` (bytes in it).  Columns of these names are replaced.  Only a
    shard whose rows are all equal in id and text, or a single longer text, can
    exceed ``shard_bytes``: no hash bit divides it.  An empty table gives an
    empty table.
    """
    rows = docs.withColumns(
        {
            "n_bytes": F.octet_length(text_or_empty(text_col)).cast("long"),
            "_shard_hash": F.xxhash64(F.col(id_col), text_or_empty(text_col)),
        }
    )
    total = rows.agg(F.coalesce(F.sum("n_bytes"), F.lit(0))).first()[0]
    bits = directory_bits(total, shard_bytes)
    rows = rows.withColumn("_shard_slot", slot(F.col("_shard_hash"), bits))
    shards = directory(
        rows.groupBy(F.col("_shard_slot").alias("slot")).agg(F.sum("n_bytes").alias("held")), bits, shard_bytes
    ).select(
        F.col("slot").alias("_shard_slot"), F.col("bucket").alias("shard"), F.col("bucket_held").alias("shard_size")
    )
    placed = rows.drop("shard", "shard_size").join(shards, "_shard_slot").drop("_shard_slot")
    # Large texts can fill a single entry; the rest of the hash tells them apart.
    full = placed.where(F.col("shard_size") > shard_bytes)
    if full.isEmpty():
        return placed.drop("_shard_hash")
    split = directory(
        full.groupBy(F.col("_shard_hash").alias("slot")).agg(F.sum("n_bytes").alias("held")), HASH_BITS, shard_bytes, bits
    ).select(F.col("slot").alias("_shard_hash"), F.col("bucket").alias("_shard"), F.col("bucket_held").alias("_size"))
    return (
        placed.join(split, "_shard_hash", "left")
        .withColumns({"shard": F.coalesce("_shard", "shard"), "shard_size": F.coalesce("_size", "shard_size")})
        .drop("_shard_hash", "_shard", "_size")
    )
