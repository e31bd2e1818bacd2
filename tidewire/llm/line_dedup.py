"""Dropping lines that many documents share.

Lines are compared without white space at their ends and with A-Z in lower
case.  A line that enough documents hold stays only in the document with the
largest id.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, functions as F

from tidewire.llm.text import text_or_empty


def line_keys(text: str, min_chars: int) -> Iterator[tuple[int, bytes]]:
    """Position and 128-bit key of every line that is long enough to count."""
    for position, line in enumerate(text.encode().split(b"\n")):
        key = line.strip().lower()  # of bytes: only ASCII white space and A-Z
        if len(key) >= min_chars and len(key.decode()) >= min_chars:
            yield position, hashlib.md5(key).digest()


def drop_shared_lines(
    docs: DataFrame,
    min_chars: int = 20,
    min_docs: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Every document without the lines that ``min_docs`` or more documents share.

    Adds ``kept_text``, ``n_lines`` (before dropping) and ``n_dropped``; columns
    of these names are replaced.  A null or empty text is one empty line.  Rows
    without an id neither count as documents nor lose lines; rows that repeat an
    id are one document.  An empty table gives an empty table.
    """

    def keys_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [
                (doc, row, position, key)
                for doc, row, text in zip(batch["_id"], batch["_row_key"], batch["_text"])
                for position, key in line_keys(text, min_chars)
            ]
            yield pd.DataFrame(rows, columns=["_id", "_row_key", "position", "line_key"])

    @F.pandas_udf("string")
    def without(texts: pd.Series, dropped: pd.Series) -> pd.Series:
        return pd.Series([_without(t, d) for t, d in zip(texts, dropped)], dtype=object)

    text = text_or_empty(text_col)
    rows = docs.withColumn("_row_key", F.unhex(F.md5(text)))
    kind = docs.schema[id_col].dataType.simpleString()
    lines = (
        rows.where(F.col(id_col).isNotNull())
        .select(F.col(id_col).alias("_id"), "_row_key", text.alias("_text"))
        .mapInPandas(keys_of, f"_id {kind}, _row_key binary, position int, line_key binary")
    )
    shared = (
        lines.select("line_key", "_id")
        .distinct()
        .groupBy("line_key")
        .agg(F.count(F.lit(1)).alias("_docs"), F.max("_id").alias("_last"))
        .where(F.col("_docs") >= min_docs)
    )
    dropped = (
        lines.join(shared.select("line_key", "_last"), "line_key")
        .where(F.col("_id") != F.col("_last"))
        .groupBy("_id", "_row_key")
        .agg(F.collect_set("position").alias("_dropped"))
        .withColumnRenamed("_id", id_col)
    )
    return (
        rows.drop("kept_text", "n_lines", "n_dropped")
        .join(dropped, [id_col, "_row_key"], "left")
        .withColumns(
            {
                "n_lines": (F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit(""))) + 1).cast("long"),
                "n_dropped": F.coalesce(F.size("_dropped"), F.lit(0)).cast("long"),
                "kept_text": F.when(F.col("_dropped").isNull(), text).otherwise(without(text, F.col("_dropped"))),
            }
        )
        .drop("_row_key", "_dropped")
    )


def _without(text: str, dropped) -> str:
    """The lines of the text but for those at the given positions."""
    if dropped is None:
        return text
    gone = set(dropped)
    return "\n".join(line for k, line in enumerate(text.split("\n")) if k not in gone)
