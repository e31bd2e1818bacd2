"""The training mix against a direct computation on made-up documents."""

from __future__ import annotations

import re

import pytest
from corpora import SCHEMA, documents

from tidewire.llm.mixing import mix_sources, training_order

STEADY = ((1.0, (1, 2, 3)),)
SHIFTING = ((0.5, (1.5, 2, 2.5)), (1.0, (0.5, 2, 3.5)))


def targets_by_hand(sizes: dict) -> dict:
    """Shares by weight; what a source can't give goes to the others, again and again."""
    weight = {s: k % 3 + 1 for k, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    total, full = sum(sizes.values()), {}
    while True:
        rest = {s: w for s, w in weight.items() if s not in full}
        left = total - sum(full.values())
        share = {s: left * w / sum(rest.values()) for s, w in rest.items()}
        over = {s: 3.0 * sizes[s] for s in share if share[s] > 3 * sizes[s]}
        if not over:
            return full | share
        full |= over


@pytest.mark.parametrize("curriculum", [STEADY, SHIFTING])
def test_targets_and_taken_words(spark, curriculum):
    rows = documents()
    mixed = mix_sources(spark.createDataFrame(rows, SCHEMA), curriculum).collect()
    size = {r[0]: len(re.findall(r"[^\x20\x09-\x0D]+", r[1] or "")) for r in rows}
    sizes = {}
    for r in rows:
        sizes[r[3]] = sizes.get(r[3], 0) + size[r[0]]
    wanted, taken, longest = targets_by_hand(sizes), {}, {}
    assert sorted(r.doc_id for r in mixed) == sorted(size)
    for r in mixed:
        assert r.size == size[r.doc_id] and r.source_size == sizes[r.source]
        assert r.target == pytest.approx(wanted[r.source])
        assert r.taken == r.copies * r.size <= 3 * r.size
        assert (r.position is None) == (r.copies == 0) and (r.position is None or 0 <= r.position <= 1)
        taken[r.source] = taken.get(r.source, 0) + r.taken
        longest[r.source] = max(longest.get(r.source, 0), r.size)
    for source in sizes:
        assert abs(taken[source] - wanted[source]) <= longest[source] / 2 + 1


def test_same_mix_however_the_rows_are_split(spark):
    docs = spark.createDataFrame(documents(), SCHEMA)
    key = lambda rows: sorted((r.doc_id, r.copies, r.position or -1) for r in rows)
    assert key(mix_sources(docs.repartition(7), SHIFTING).collect()) == key(mix_sources(docs.coalesce(1), SHIFTING).collect())


def test_a_falling_weight_moves_a_source_forward(spark):
    rows = [(k, "a b c d", None, "ab"[k % 2]) for k in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    curriculum = ((0.5, (3, 1)), (1.0, (1, 3)))
    order = training_order(mix_sources(docs, curriculum), curriculum).collect()
    assert [r.position for r in order] == sorted(r.position for r in order)
    early = [r for r in order if r.position < 0.5]
    assert sum(r.source == "a" for r in early) == pytest.approx(0.75 * len(early), abs=2)
    assert len(order) == 400


def test_empty_table(spark):
    assert mix_sources(spark.createDataFrame([], SCHEMA), STEADY).collect() == []
