"""Archived observation history stored as JSON Lines.

Archives are read as raw lines so that every line, good or bad, becomes a
row that the decoder examines; the file name travels with each line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_jsonl_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the ``.jsonl`` archives under ``path``: (source_file, line)."""
    return (
        spark.read.option("pathGlobFilter", "*.jsonl")
        .option("recursiveFileLookup", "true")
        .text(path)
        .select(F.col("_metadata.file_name").alias("source_file"), F.col("value").alias("line"))
    )


def read_line_table(spark: SparkSession, path: str) -> DataFrame:
    """Archive lines already gathered into a (source_file, line) Parquet table."""
    return spark.read.parquet(path).select("source_file", "line")
