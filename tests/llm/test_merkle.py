"""The Merkle manifest against a tree built by hand."""

from __future__ import annotations

import hashlib

import pytest
from corpora import SCHEMA, documents
from pyspark.sql import functions as F

from tidewire.llm import merkle


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(*values) -> str:
    texts = [None if v is None else str(v) for v in values]
    return sha(*["-" if t is None else f"{len(t.encode())}:{t}" for t in texts])


def root_and_ways(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The root of the nodes, and for each node what stands beside its way."""
    ways, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for k, place in enumerate(at):
            ways[k] += [nodes[x] for x in (place ^ 1,) if x < len(nodes)]
            at[k] = place // 2
        nodes = [sha(*nodes[k : k + 2]) for k in range(0, len(nodes), 2)]
    return nodes[0], ways


@pytest.mark.parametrize("bits, repeats", [(10, 0), (2, 0), (1, 40)])
def test_proofs_equal_a_tree_built_by_hand(spark, monkeypatch, bits, repeats):
    monkeypatch.setattr(merkle, "SEGMENT_BITS", bits)
    rows = documents(150) + [(5000, "again", "fr", None, "", 1, "")] * repeats + [(None, None, None, None, None, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    leaves = docs.select("doc_id", "lang", "slot", merkle.row_digest(F.col("doc_id"), F.col("lang"), F.col("text")).alias("leaf"))
    manifest = merkle.build_manifest(leaves, "lang", "doc_id")
    found = merkle.prove(manifest, merkle.stored_rows(spark, manifest))
    found = found.withColumns(
        {"again": merkle.folded(F.col("leaf"), F.col("proof")), "digest": merkle.proof_digest(F.col("proof"))}
    ).collect()

    groups = {}
    for r in sorted(rows, key=lambda r: -1 if r[0] is None else r[0]):
        groups.setdefault(r[2], []).append((r[0], leaf_of(r[0], r[2], r[1])))
    langs = sorted(groups, key=lambda x: (x is not None, (x or "").encode()))
    below = {lang: root_and_ways([leaf for _, leaf in groups[lang]]) for lang in langs}
    root, above = root_and_ways([below[lang][0] for lang in langs])
    wanted = [
        (str(doc), leaf, below[lang][0], sha(*way, *above[k]))
        for k, lang in enumerate(langs)
        for (doc, leaf), way in zip(groups[lang], below[lang][1])
    ]
    assert sorted((str(r.doc_id), r.leaf, r.subroot, r.digest) for r in found) == sorted(wanted)
    assert all(r.root == r.again == root for r in found)


def test_a_changed_row_does_not_fit_its_proof_and_chosen_rows_suffice(spark):
    leaves = spark.createDataFrame(documents(40), SCHEMA).select("doc_id", "lang", merkle.row_digest(F.col("text")).alias("leaf"))
    manifest = merkle.build_manifest(leaves, "lang", "doc_id")
    few = merkle.prove(manifest, merkle.stored_rows(spark, manifest).where("doc_id % 10 = 3"))
    other = merkle.folded(merkle.row_digest(F.lit("other")), F.col("proof"))
    assert [r[0] for r in few.select(other == F.col("root")).collect()] == [False] * 4


def test_a_single_row_and_an_empty_table(spark):
    one = spark.createDataFrame([(1, None, "ab")], "doc_id long, lang string, leaf string")
    manifest = merkle.build_manifest(one, "lang", "doc_id")
    row = merkle.prove(manifest, merkle.stored_rows(spark, manifest)).first()
    assert (row.leaf, row.subroot, row.root, row.proof) == ("ab", "ab", "ab", [])
    manifest = merkle.build_manifest(one.limit(0), "lang", "doc_id")
    assert merkle.prove(manifest, merkle.stored_rows(spark, manifest)).collect() == []
