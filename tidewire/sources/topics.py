"""Topic logs: the two message topics, as a batch or as a stream.

A topic is read either from Kafka (``format="kafka"``, subscribing from the
earliest offset and keeping only the value and its position) or from a
folder of Parquet files holding the same columns (``kafka_offset``,
``kafka_partition``, ``broker_time``, ``value``), which is how archived or
mirrored topic logs are stored.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewire.schemas import TOPIC_LOG


def _split_file(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """A folder and an optional file-name filter for a file or folder path."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return os.path.dirname(path) or ".", os.path.basename(path)
    return path, None


def _from_kafka(reader, servers: str, topic: str, max_offsets_per_trigger: int | None = None):
    reader = (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return (
        reader.load()
        .select(
            F.col("offset").alias("kafka_offset"),
            F.col("partition").alias("kafka_partition"),
            F.col("timestamp").alias("broker_time"),
            F.col("value"),
        )
    )


def read_topic(
    spark: SparkSession, path: str, fmt: str = "parquet", topic: str | None = None
) -> DataFrame:
    """Batch read of a whole topic log.

    ``path`` is a Parquet file or folder; with ``fmt="kafka"`` it is the
    bootstrap server list and ``topic`` the topic name.
    """
    if fmt == "kafka":
        return _from_kafka(spark.read, path, topic)
    return spark.read.schema(TOPIC_LOG).parquet(path)


def read_topic_stream(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    topic: str | None = None,
    max_files_per_trigger: int | None = None,
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming read of a topic log from its earliest message.

    A Parquet topic log is a folder that receives new files; a single file
    path is followed by watching its folder for that file name.  The
    per-trigger limits bound the size of a micro-batch (and with it the rows
    one market contributes to a stateful step) when a backlog is replayed.
    """
    if fmt == "kafka":
        return _from_kafka(spark.readStream, path, topic, max_offsets_per_trigger)
    folder, name = _split_file(spark, path)
    reader = spark.readStream.schema(TOPIC_LOG)
    if name:
        reader = reader.option("pathGlobFilter", name)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)
