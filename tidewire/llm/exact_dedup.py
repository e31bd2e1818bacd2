"""Exact duplicates through an extendible-hash index on shared files.

A directory leads from the leading bits of a text's hash to a bucket; buckets above
their capacity split on further bits.  Every text is routed to its bucket, where equal
texts become one entry: its hash, its digest, how many documents hold it and the
smallest id among them.  Texts of one hash are chained: they are told apart by their
bytes, never by the hash alone.  Documents find their entry through the same directory.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, functions as F

from tidewire.llm.extendible import directory, directory_bits, slot
from tidewire.llm.text import SPACES, text_or_empty
from tidewire.session import new_run_dir

BUCKET_ENTRIES = 100_000


class TextIndex(NamedTuple):
    """``slots`` leads from the first ``bits`` of a hash to a bucket of ``entries``."""

    bits: int
    slots: DataFrame
    entries: DataFrame


def normalised(text: str | Column) -> Column:
    """The text with every run of white space as one space; null as empty."""
    return F.regexp_replace(text_or_empty(text), SPACES, " ")


def routed(hashed: DataFrame, bits: int, slots: DataFrame) -> DataFrame:
    """Rows with a ``text_hash`` and the ``bucket`` that the directory names for it."""
    return hashed.withColumn("slot", slot(F.col("text_hash"), bits)).join(slots, "slot").drop("slot")


def build_index(
    docs: DataFrame,
    index_dir: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    bucket_entries: int = BUCKET_ENTRIES,
) -> TextIndex:
    """Write the index of all texts to ``index_dir``.

    Its entries have the columns ``bucket``, ``text_hash``, ``text_sha256``,
    ``keep_id`` and ``group_size``.  Copies are merged before the shuffle, so a text
    that fills a third of the table costs one entry for each task, and files hold
    disjoint ranges of buckets and hashes.
    """
    spark = docs.sparkSession
    hashed = docs.select(F.col(id_col).alias("_id"), normalised(text_col).alias("_body")).withColumn(
        "text_hash", F.xxhash64("_body")
    )
    bits = directory_bits(docs.count(), bucket_entries)
    held = hashed.select("text_hash").distinct().groupBy(slot(F.col("text_hash"), bits).alias("slot")).agg(
        F.count(F.lit(1)).alias("held")
    )
    directory(held.checkpoint(), bits, bucket_entries).select("slot", "bucket").write.parquet(f"{index_dir}/directory")
    slots = spark.read.parquet(f"{index_dir}/directory")  # a file's size tells Spark whether to broadcast it
    (
        routed(hashed, bits, slots)
        .groupBy("bucket", "text_hash", "_body")
        .agg(F.min("_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .select("bucket", "text_hash", F.sha2("_body", 256).alias("text_sha256"), "keep_id", "group_size")
        .write.parquet(f"{index_dir}/chains")
    )
    (
        spark.read.parquet(f"{index_dir}/chains")
        .repartitionByRange("bucket", "text_hash")
        .sortWithinPartitions("bucket", "text_hash")
        .write.parquet(f"{index_dir}/buckets")
    )
    return TextIndex(bits, slots, spark.read.parquet(f"{index_dir}/buckets"))


def mark_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    index_dir: str | None = None,
    bucket_entries: int = BUCKET_ENTRIES,
) -> DataFrame:
    """Every document with the group of equal texts it belongs to.

    Adds ``text_sha256``, ``keep_id`` (smallest id of the group, ignoring
    nulls), ``group_size`` and ``kept``; columns of these names are replaced.
    Null and empty texts are equal.  Rows that repeat the kept id and text are
    all marked as kept, and so are all rows of a group without any id.  An
    empty table gives an empty table.
    """
    index_dir = index_dir or new_run_dir(docs.sparkSession, "dedup-index")
    index = build_index(docs, index_dir, id_col, text_col, bucket_entries)
    body, key = normalised(text_col), ["_bucket", "_text_hash", "text_sha256"]
    keyed = docs.drop("keep_id", "group_size", "kept").withColumns(
        {"text_sha256": F.sha2(body, 256), "_text_hash": F.xxhash64(body)}
    )
    placed = keyed.withColumn("_slot", slot(F.col("_text_hash"), index.bits)).join(
        index.slots.toDF("_slot", "_bucket"), "_slot"
    )
    return (
        placed.join(index.entries.toDF(*key, "keep_id", "group_size"), key)
        .drop("_slot", "_bucket", "_text_hash")
        .withColumn("kept", F.col(id_col).eqNullSafe(F.col("keep_id")))
    )
