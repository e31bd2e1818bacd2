"""Sampled segmentations: exact round trips, and frequencies as the lattice gives them."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from corpora import SCHEMA, documents

from tidewire.llm.pieces import Lattices, decode_pieces, encode_samples, load_vocabulary, sample_texts
from tidewire.llm.queries import piece_model


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary(piece_model())


def all_segmentations(vocabulary, word: str) -> dict[tuple, float]:
    """Every way through the lattice of one word with its probability."""
    lattice, found = Lattices(vocabulary, [word]), {}

    def follow(node: int, ids: tuple, p: float) -> None:
        if node < 0:
            found[ids] = p
            return
        for arc in range(*lattice.first_arc[node : node + 2]):
            follow(lattice.after[arc], (*ids, int(lattice.piece[arc])), p * math.exp(lattice.log_p[arc]))

    follow(0, (), 1.0)
    return found


def test_round_trip_of_distinct_samples(spark, vocabulary):
    rows = documents() + [(900, "▁ spaces  and\n\n signs ▁▁ 漢字 \U0001f600\x00 é", None, None, "", 0, "")]
    samples = decode_pieces(encode_samples(spark.createDataFrame(rows, SCHEMA), vocabulary, k=3), vocabulary).collect()
    texts, drawn = {r[0]: r[1] or "" for r in rows}, {}
    for r in samples:
        assert r.decoded == texts[r.doc_id]
        assert r.log_prob <= 1e-9 and r.log_inclusion <= 1e-9
        drawn.setdefault(r.doc_id, []).append((r.sample, tuple(r.piece_ids)))
    assert set(drawn) == set(texts)
    for d, found in drawn.items():
        assert sorted(n for n, _ in found) == list(range(1, len(found) + 1))
        assert len({ids for _, ids in found}) == len(found) == (3 if len(texts[d]) > 3 else len(found))


def test_frequencies_of_first_and_second_sample(vocabulary):
    exact, n = all_segmentations(vocabulary, " abs"), 20_000
    keys = np.random.default_rng(1).integers(0, 2**63, n).astype(np.uint64)
    drawn = sample_texts(vocabulary, ["abs"] * n, keys, 2)
    assert sum(exact.values()) == pytest.approx(1)
    for place in (0, 1):
        seen = Counter(tuple(x[place][0].tolist()) for x in drawn)
        for ids, p in exact.items():
            wanted = p if place == 0 else sum(q * p / (1 - q) for other, q in exact.items() if other != ids)
            assert seen[ids] / n == pytest.approx(wanted, abs=0.015)
    # Weighting by inclusion makes the sample represent all segmentations.
    assert np.mean([sum(math.exp(p - q) for _, p, q in x) for x in drawn]) == pytest.approx(1, abs=0.02)


def test_pieces_of_several_spaces_are_used(vocabulary):
    spaces = {i for i, x in enumerate(vocabulary.encoded) if len(x) > 1 and not x.strip(b" ")}
    ids = {i for found in all_segmentations(vocabulary, "    x") for i in found}
    assert spaces & ids and sum(all_segmentations(vocabulary, "    x").values()) == pytest.approx(1)


def test_samples_depend_on_the_key_alone(vocabulary):
    texts, keys = ["one two three", "four", "five six"], np.array([5, 6, 7], dtype=np.uint64)
    together = sample_texts(vocabulary, texts, keys, 2)
    for k in range(3):
        alone = sample_texts(vocabulary, texts[k : k + 1], keys[k : k + 1], 2)[0]
        assert [x[0].tolist() for x in alone] == [x[0].tolist() for x in together[k]]


def test_empty_table(spark, vocabulary):
    assert encode_samples(spark.createDataFrame([], SCHEMA), vocabulary).collect() == []
