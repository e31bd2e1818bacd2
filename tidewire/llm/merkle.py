"""A Merkle manifest of a dataset, with a proof for every row.

Every row is a leaf; two neighbouring digests make the next one, up to a
subroot for each group of rows, and the subroots make the root.  Anyone who
holds the root can check a single row against it with that row's proof.

The tree is kept as records from a digest to its children.  A record spans up
to ``SEGMENT_BITS`` levels, so even a tree of a million million rows is four
records high and no task holds more than one record.  Proofs come from a
descent that begins at the root: the digits of a row's rank choose the child,
the children that were not chosen are collected, and the pieces of the way are
reversed at the end.  Rows that share the upper part of their way share its cost.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from tidewire.session import new_run_dir

SEGMENT_BITS = 10
SIBLINGS = "array<struct<left: string, right: string>>"
SIBLINGS_TYPE = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))
TREE, AT, RANK, SIZE = "_tree", "_at", "_rank", "_size"


def row_digest(*values: Column) -> Column:
    """SHA-256 over the values: ``-`` for null, else the byte count, a colon and the value."""
    texts = [v.cast("string") for v in values]
    return F.sha2(
        F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256
    )


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    around = lambda at, s: F.concat(F.coalesce(s["left"], F.lit("")), at, F.coalesce(s["right"], F.lit("")))
    return F.aggregate(proof, leaf, lambda at, s: F.sha2(around(at, s), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 over the digests of a proof, from the leaf to the root."""
    texts = F.transform(proof, lambda s: F.concat(F.coalesce(s["left"], F.lit("")), F.coalesce(s["right"], F.lit(""))))
    return F.sha2(F.array_join(texts, ""), 256)


@dataclass
class Manifest:
    """Where the tables of a manifest are stored.

    ``rows`` has every leaf with its tree, rank and size of the tree; ``records``
    has, for each height, the digests with their children.
    """

    folder: str
    heights: int
    group_heights: int


def levels_of(nodes: list[str], levels: int) -> list[list[str]]:
    """The nodes and the given number of levels above them; each node is made of two below it, or of a last one."""
    found = [nodes]
    for _ in range(levels):
        below = found[-1]
        found.append([hashlib.sha256("".join(below[k : k + 2]).encode()).hexdigest() for k in range(0, len(below), 2)])
    return found


def siblings(levels: list[list[str]], at: int) -> list[dict]:
    """What stands beside the way from node ``at`` of the lowest level to the highest."""
    way = []
    for nodes in levels[:-1]:
        way.append({"left": nodes[at - 1] if at % 2 else None, "right": nodes[at + 1] if at % 2 == 0 and at + 1 < len(nodes) else None})
        at //= 2
    return way


def _ranked(nodes: DataFrame, folder: str, *order: str) -> DataFrame:
    """The nodes with their rank in their tree (from 0) and the tree's size.

    Rows are dealt by ranges of the order, so that one large tree fills many
    tasks; only the row counts of the ranges are added up.
    """
    spark = nodes.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = nodes.repartitionByRange(parts, TREE, *order).sortWithinPartitions(TREE, *order)
    dealt.withColumn(AT, F.monotonically_increasing_id()).write.parquet(folder)
    rows = spark.read.parquet(folder).withColumn("_part", F.shiftright(AT, 33))
    before = Window.partitionBy(TREE).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    counts = (
        rows.groupBy(TREE, "_part")
        .agg(F.min(AT).alias("_first"), F.count(F.lit(1)).alias("_n"))
        .withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
        .withColumn(SIZE, F.sum("_n").over(Window.partitionBy(TREE)))
    )
    ranked = rows.join(counts, [TREE, "_part"]).withColumn(RANK, F.col(AT) - F.col("_first") + F.col("_before"))
    return ranked.drop(AT, "_part", "_first", "_n", "_before")


def _levels(size: Column) -> Column:
    """Levels that a record spans in a tree with ``size`` nodes at the record's foot."""
    return F.when(size <= 1, 0).otherwise(F.least(F.lit(SEGMENT_BITS), F.length(F.bin(size - 1))))


def _build(nodes: DataFrame, folder: str) -> int:
    """Write the records of all trees over the ranked nodes, height by height; returns the number of heights."""
    spark, height = nodes.sparkSession, 0

    @F.pandas_udf("string")
    def top(children: pd.Series, levels: pd.Series) -> pd.Series:
        return pd.Series([levels_of(list(c), n)[-1][0] for c, n in zip(children, levels)], dtype=object)

    while True:
        ordered = F.array_sort(F.collect_list(F.struct(RANK, "digest")))
        (
            nodes.groupBy(TREE, SIZE, F.shiftright(RANK, SEGMENT_BITS).alias("_record"))
            .agg(F.transform(ordered, lambda x: x["digest"]).alias("children"))
            .withColumn("levels", _levels(F.col(SIZE)))
            .withColumn("digest", top("children", "levels"))
            .write.parquet(f"{folder}/{height}")
        )
        records = spark.read.parquet(f"{folder}/{height}")
        height += 1
        nodes = records.where(F.col(SIZE) > 1 << SEGMENT_BITS).select(
            TREE, "digest", F.col("_record").alias(RANK), F.shiftright(F.col(SIZE) + (1 << SEGMENT_BITS) - 1, SEGMENT_BITS).alias(SIZE)
        )
        if nodes.isEmpty():
            return height


def build_manifest(leaves: DataFrame, group: str, *order: str) -> Manifest:
    """Store the manifest of all leaves (column ``leaf``) in a fresh run folder.

    Leaves of one ``group`` (null is a group) make a tree, in the given order and
    then by digest; the trees' roots make the root, null first, then by the bytes
    of the group.  All columns of ``leaves`` are kept.
    """
    spark = leaves.sparkSession
    folder = new_run_dir(spark, "merkle")
    # Null sorts before every text and, unlike null, equals itself in joins.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves.withColumn(TREE, tree).write.parquet(f"{folder}/leaves")
    _ranked(spark.read.parquet(f"{folder}/leaves"), f"{folder}/sorted", *order, "leaf").write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    heights = _build(rows.select(TREE, RANK, SIZE, F.col("leaf").alias("digest")), f"{folder}/records")
    roots = reduce(DataFrame.unionByName, [_tops(spark, f"{folder}/records", h) for h in range(heights)])
    groups = roots.select(F.lit("").alias(TREE), "digest", F.col(TREE).alias("_group"))
    _ranked(groups, f"{folder}/sorted_groups", "_group").write.parquet(f"{folder}/groups")
    groups = spark.read.parquet(f"{folder}/groups")
    return Manifest(folder, heights, _build(groups.select(TREE, RANK, SIZE, "digest"), f"{folder}/group_records"))


def _tops(spark: SparkSession, records: str, height: int) -> DataFrame:
    """The trees whose highest record has this height, with that record's digest."""
    return spark.read.parquet(f"{records}/{height}").where(F.col(SIZE) <= 1 << SEGMENT_BITS).select(TREE, "digest")


def _descend(tops: DataFrame, records: str, heights: int, requests: DataFrame) -> DataFrame:
    """Follow the rank digits of all requests from the top digests of their trees.

    ``tops`` has a row for each tree: its top digest, the siblings ``above`` that,
    and what all its requests get as ``subroot`` and ``root``.  Adds these two and
    the ``proof`` of each request, from the leaf to the root.
    """
    spark, asked = tops.sparkSession, [c for c in requests.columns if c not in (TREE, RANK, SIZE)]
    shared, kinds = ["above", "subroot", "root"], {f.name: f.dataType.simpleString() for f in requests.schema}

    def children_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                levels, first = levels_of(row["children"], row["levels"]), row["_record"] << SEGMENT_BITS
                ways = [siblings(levels, k) + row["above"] for k in range(len(levels[0]))]
                same = [[row[c]] * len(ways) for c in (TREE, "subroot", "root")]
                yield pa.RecordBatch.from_arrays(
                    [
                        *(pa.array(x, pa.string()) for x in (*same, levels[0])),
                        pa.array(range(first, first + len(ways)), pa.int64()),
                        pa.array(ways, SIBLINGS_TYPE),
                    ],
                    [TREE, "subroot", "root", "digest", "_record", "above"],
                )

    def proofs_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, row in enumerate(batch.select(["children", "levels", *shared]).to_pylist()):
                levels, wanted = levels_of(row["children"], row["levels"]), batch["wanted"][k].values
                ranks = wanted.field(RANK).to_pylist()
                ways = [siblings(levels, r % (1 << SEGMENT_BITS)) + row["above"] for r in ranks]
                same = [pa.array([row[c]] * len(ranks), pa.string()) for c in ("subroot", "root")]
                yield pa.RecordBatch.from_arrays(
                    [*(wanted.field(c) for c in asked), *same, pa.array(ways, SIBLINGS_TYPE)], [*asked, "subroot", "root", "proof"]
                )

    frontier = None
    for height in reversed(range(heights)):
        starting = _tops(spark, records, height).join(tops, [TREE, "digest"]).withColumn("_record", F.lit(0).cast("long"))
        frontier = starting if frontier is None else starting.unionByName(frontier)
        # Equal parts of the data have equal digests, and one record serves them all.
        stored = spark.read.parquet(f"{records}/{height}").select("digest", "children", "levels").dropDuplicates(["digest"])
        here = frontier.join(stored, "digest")
        if height:
            frontier = here.select(TREE, "_record", "children", "levels", *shared).mapInArrow(
                children_of, f"{TREE} string, subroot string, root string, digest string, _record long, above {SIBLINGS}"
            )
    wanted = requests.groupBy(TREE, F.shiftright(RANK, SEGMENT_BITS).alias("_record")).agg(
        F.collect_list(F.struct(RANK, *asked)).alias("wanted")
    )
    fields = [*(f"`{c}` {kinds[c]}" for c in asked), "subroot string", "root string", f"proof {SIBLINGS}"]
    return (
        here.join(wanted, [TREE, "_record"])
        .select("children", "levels", *shared, "wanted")
        .mapInArrow(proofs_of, ", ".join(fields))
    )


def prove(manifest: Manifest, rows: DataFrame) -> DataFrame:
    """The rows of a manifest's row table with their ``subroot``, ``root`` and ``proof``.

    ``rows`` is any choice of the stored rows.  The proof has one entry for each
    level, from the leaf to the root: what stands to the left and to the right,
    null where nothing does.  An empty table gives an empty table.
    """
    spark, folder = rows.sparkSession, manifest.folder
    top = reduce(DataFrame.unionByName, [_tops(spark, f"{folder}/group_records", h) for h in range(manifest.group_heights)])
    top = top.select(
        TREE, "digest", F.array().cast(SIBLINGS).alias("above"), F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root")
    )
    groups = spark.read.parquet(f"{folder}/groups").select(TREE, RANK, SIZE, "_group", "digest")
    subroots = _descend(top, f"{folder}/group_records", manifest.group_heights, groups).select(
        F.col("_group").alias(TREE), "digest", F.col("proof").alias("above"), F.col("digest").alias("subroot"), "root"
    )
    return _descend(subroots, f"{folder}/records", manifest.heights, rows)


def stored_rows(spark: SparkSession, manifest: Manifest) -> DataFrame:
    """All rows of a manifest."""
    return spark.read.parquet(f"{manifest.folder}/rows")
