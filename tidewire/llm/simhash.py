"""Near duplicates by SimHash fingerprints and multi-index hashing.

Texts whose 64-bit fingerprints differ in few bits are linked, and linked texts
form a group.  The fingerprint is cut into segments.  For every segment, the
values within one bit of its own (a small Hamming ball) are enumerated and
looked up together with the unchanged rest, so that a table entry is shared by
65 fingerprints at most, however many near copies a text has.  Two fingerprints
at a distance of two bits meet in the entry between them.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, functions as F

from tidewire.llm.components import connected_components
from tidewire.llm.text import text_or_empty

HASH_SEED = 42
SEGMENTS = 4
SEGMENT_BITS = 64 // SEGMENTS
HASHES_AT_ONCE = 1 << 16


def fingerprint(text: str, shingle_words: int) -> int:
    """SimHash of the word shingles, as a signed 64-bit number; 0 without words."""
    words = text.encode().lower().split()  # of bytes: only A-Z change, only ASCII white space parts
    if not words:
        return 0
    ends = np.cumsum([len(w) + 1 for w in words]).tolist()
    joined, width = b" ".join(words), min(shingle_words, len(words))
    starts = [0, *ends[: len(words) - width]]
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[a : b - 1], HASH_SEED) for a, b in zip(starts, ends[width - 1 :])]
    ones = np.zeros(64, dtype=np.int64)
    for k in range(0, len(hashes), HASHES_AT_ONCE):
        part = np.array(hashes[k : k + HASHES_AT_ONCE], dtype="<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    bits = (2 * ones > len(hashes)).astype(np.uint8)
    return int(np.packbits(bits, bitorder="little").view("<i8")[0])


def add_fingerprints(
    docs: DataFrame, shingle_words: int, text_col: str = "text", to: str = "simhash"
) -> DataFrame:
    """The documents with the SimHash of their whole text in column ``to``."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return docs.withColumn(to, simhash(text_or_empty(text_col)))


def fingerprint_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a``, ``b`` that join all fingerprints at most ``max_bits`` (0 to 2) apart.

    ``prints`` has each fingerprint once, in column ``simhash``.  Each table
    entry yields a star around its smallest member instead of all pairs.
    """
    if max_bits not in (0, 1, 2):
        raise ValueError("max_bits must be 0, 1 or 2")
    if max_bits == 0:
        return prints.select(F.col("simhash").alias("a"), F.col("simhash").alias("b")).limit(0)
    # Bit -1 stands for the fingerprint itself, which is in every segment's ball.
    balls = [F.sequence(F.lit(s * SEGMENT_BITS), F.lit((s + 1) * SEGMENT_BITS - 1)) for s in range(SEGMENTS)]
    probes = prints.select("simhash", F.explode(F.concat(F.array(F.lit(-1)), *balls)).alias("bit"))
    flip = "if(bit < 0, 0L, shiftleft(1L, bit))"
    entries = (
        probes.select(F.expr(f"simhash ^ {flip}").alias("entry"), F.expr(flip).alias("flip"))
        .groupBy("entry")
        .agg(F.bit_or("flip").alias("flips"), F.max(F.col("flip") == 0).alias("own"))
        .where("bit_count(flips) + int(own) > 1")
    )
    members = entries.withColumn(
        "_members",
        F.expr(
            "concat(if(own, array(entry), array()), transform("
            "filter(sequence(0, 63), i -> (shiftright(flips, i) & 1L) = 1L), i -> entry ^ shiftleft(1L, i)))"
        ),
    )
    center = F.array_min("_members") if max_bits == 2 else F.when(F.col("own"), F.col("entry"))
    return (
        members.select(center.alias("a"), F.explode("_members").alias("b"))
        .where("a <> b")
        .where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
        .distinct()
    )


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_bits: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Every document with its group of near duplicates.

    Adds ``simhash`` (signed 64-bit) and ``component_id`` (smallest id that is
    reachable over links; null only if no document of the group has an id).
    Columns of these names are replaced.  Texts without words, null included,
    have fingerprint 0.  An empty table gives an empty table.
    """
    marked = add_fingerprints(docs.drop("simhash", "component_id"), shingle_words, text_col)
    prints = (
        marked.groupBy("simhash").agg(F.min(id_col).alias("_first_id")).checkpoint()
    )
    nodes = connected_components(fingerprint_links(prints.select("simhash"), max_bits))
    roots = (
        prints.join(nodes, prints.simhash == nodes.node, "left")
        .select("simhash", "_first_id", F.coalesce("component", "simhash").alias("_root"))
    )
    firsts = roots.groupBy("_root").agg(F.min("_first_id").alias("component_id"))
    groups = roots.select("simhash", "_root").join(firsts, "_root").drop("_root")
    return marked.join(groups, "simhash")
