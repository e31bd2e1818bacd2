"""Layer tables: batch and streaming reads, appends, overwrites, compaction.

The table format is a parameter (Parquet by default; ``delta`` where the
Delta Lake package is installed).  Writes report the number of rows they
wrote through an :class:`~pyspark.sql.Observation`, which is filled by the
write itself instead of running the plan a second time.
"""

from __future__ import annotations

from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Batch scan of a layer table."""
    return spark.read.format(fmt).load(path)


def read_in_order(spark: SparkSession, path: str) -> DataFrame:
    """Batch scan of a Parquet table that was written sorted, in that order.

    A plain scan takes the largest files first.  Here each file is a scan of its own,
    in the order of the tasks that wrote them, so nothing is sorted again.
    """
    table = read_table(spark, path)
    files = sorted(table.inputFiles(), key=lambda file: file.rsplit("/", 1)[-1])
    scans = [spark.read.schema(table.schema).parquet(unquote(file)) for file in files]
    return reduce(DataFrame.union, scans) if scans else table


def read_table_stream(
    spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet"
) -> DataFrame:
    """Stream of a layer table: its existing rows, then each new append."""
    reader = spark.readStream.format(fmt)
    if fmt != "delta":
        reader = reader.schema(schema)
    return reader.load(path)


def read_parquet_tree(spark: SparkSession, path: str) -> DataFrame:
    """Every Parquet data file under ``path``, at any depth, read once."""
    return (
        spark.read.option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.parquet")
        .parquet(path)
    )


def _write(df: DataFrame, path: str, mode: str, fmt: str, partition_by=None, options: dict | None = None) -> int:
    obs = Observation("rows_written")
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    writer = observed.write.format(fmt).mode(mode).options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return int(obs.get["rows"])


def append_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by=None) -> int:
    """Append ``df`` to the table at ``path``; returns the rows appended.

    There is no duplicate check: appending the same rows twice keeps both.
    """
    return _write(df, path, "append", fmt, partition_by)


def overwrite_table(
    df: DataFrame, path: str, fmt: str = "parquet", partition_by=None, options: dict | None = None
) -> int:
    """Replace the whole table at ``path`` with ``df``; returns the rows written.
    ``options`` go to the writer, such as the ``compression`` of the files."""
    return _write(df, path, "overwrite", fmt, partition_by, options)


def new_version(spark: SparkSession, root: str) -> int:
    """Number of the next version of the tables under ``root``."""
    current = current_version(spark, root)
    return 1 if current is None else current + 1


def switch_version(spark: SparkSession, root: str, version: int) -> None:
    """Make ``version`` the one that readers of ``root`` use.

    The switch appends one row to a log, so readers find either the old version or
    the new one, and a version that was only written in part is never current.
    """
    append_table(spark.createDataFrame([(version,)], "version long").coalesce(1), f"{root}/versions")


def current_version(spark: SparkSession, root: str) -> int | None:
    """The version that was switched to last, or None if there is none."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root}/versions")
    if not path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
        return None
    return spark.read.schema("version long").parquet(f"{root}/versions").agg(F.max("version")).first()[0]


def version_path(root: str, version: int, name: str) -> str:
    """Where a version of a table is stored.  Each attempt replaces what an
    interrupted one left there, since no reader uses it yet."""
    return f"{root}/version={version}/{name}"


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Register ``df`` under ``name`` so SQL users can query it."""
    df.createOrReplaceTempView(name)
    return df


def count_files(spark: SparkSession, path: str) -> int:
    """Number of data files a scan of ``path`` reads."""
    return len(spark.read.parquet(path).inputFiles())


def compact_table(
    spark: SparkSession,
    source: str,
    target: str,
    target_file_bytes: int = 256 * 1024 * 1024,
    fmt: str = "parquet",
) -> int:
    """Rewrite the table at ``source`` into a new location ``target`` as few
    large files with exactly the same rows; returns the rows written.

    The copy goes to a new location, so a reader never sees the old and new
    files together.  The file count follows the table's size on storage, and each
    task reads the stored files that go into its own, so no row is shuffled.
    Never point this at a location a running stream is still appending to.
    """
    df = read_table(spark, source, fmt)
    size = _table_bytes(spark, source)
    files = max(1, -(-size // target_file_bytes))
    return _write(df.coalesce(files), target, "errorifexists", fmt)


def _table_bytes(spark: SparkSession, path: str) -> int:
    """Total size of the files under ``path`` (Hadoop file system API)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(hpath).getLength())
