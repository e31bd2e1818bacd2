"""From raw documents to training samples.

Each stage works on all documents that the stage before it kept; its result is
written as Parquet and read again, which also cuts the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidewire.llm.exact_dedup import mark_duplicates
from tidewire.llm.mixing import mix_sources, training_order
from tidewire.llm.pieces import encode_samples, load_vocabulary
from tidewire.llm.queries import CURRICULUM, piece_model, toxicity_classifier
from tidewire.llm.simhash import near_duplicates
from tidewire.llm.text import read
from tidewire.llm.toxicity import score_toxicity
from tidewire.session import new_run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity classifier doesn't reject."""
    scored = score_toxicity(docs, toxicity_classifier(docs, read(spark, sf_dir, "labels")))
    return scored.where("predicted = 0").select(docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return mark_duplicates(docs).where("kept").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    groups = near_duplicates(docs, shingle_words=3, max_bits=2)
    return groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as the training mix takes them: repeated, left out, and in training order."""
    return training_order(mix_sources(docs, CURRICULUM), CURRICULUM).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Distinct segmentations of every document into pieces.

    Sorting by ``order_file`` and ``order_row``, where the document stood in the
    stored mix, gives the training order: Spark reads files in another one.
    """
    docs = docs.select(
        "*", F.col("_metadata.file_name").alias("order_file"), F.col("_metadata.row_index").alias("order_row")
    )
    return encode_samples(docs, load_vocabulary(piece_model()))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("simhash near-dedup", drop_near_copies),
    ("mixing", mix),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs, folder = read(spark, sf_dir, "documents"), new_run_dir(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
