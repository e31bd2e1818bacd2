"""Shards stay under their limit, are as large as splitting allows, and lose no row."""

from __future__ import annotations

from collections import defaultdict

from corpora import SCHEMA, documents

from tidewire.llm.sharding import assign_shards


def test_shards_fit_and_split_only_when_too_large(spark):
    rows = documents(400)
    limit = 150_000
    placed = assign_shards(spark.createDataFrame(rows, SCHEMA), limit).collect()
    assert sorted(r.doc_id for r in placed) == sorted(r[0] for r in rows)
    held, members = defaultdict(int), defaultdict(int)
    texts = {r[0]: r[1] or "" for r in rows}
    for r in placed:
        assert r.n_bytes == len(texts[r.doc_id].encode())
        held[r.shard] += r.n_bytes
        members[r.shard] += 1
    assert len(held) > 1
    for r in placed:
        assert r.shard_size == held[r.shard]
    for shard, size in held.items():
        assert size <= limit or members[shard] == 1
        if shard:  # its parent had to be split
            assert sum(v for k, v in held.items() if k.startswith(shard[:-1])) > limit


def test_large_texts_in_one_entry_are_told_apart(spark):
    rows = [(k, "x" * 600, None, None, "clash", k, "clash") for k in range(600)]
    placed = assign_shards(spark.createDataFrame(rows, SCHEMA), 1000).collect()
    assert len({r.shard for r in placed}) == len(placed) == 600
    assert {r.shard_size for r in placed} == {600}


def test_one_shard_holds_everything_small(spark):
    assert {r.shard for r in assign_shards(spark.createDataFrame(documents(), SCHEMA), 1 << 30).collect()} == {""}


def test_repeated_rows_and_empty_table(spark):
    rows = [documents()[0]] * 50
    placed = assign_shards(spark.createDataFrame(rows, SCHEMA), 10).collect()
    assert len(placed) == 50 and len({r.shard for r in placed}) == 1
    assert assign_shards(spark.createDataFrame([], SCHEMA), 10).collect() == []
