"""Aligned tokens against whole texts encoded and compared byte by byte."""

from __future__ import annotations

import hashlib
from collections import Counter

import numpy as np
import pytest
from corpora import SCHEMA, documents
from tokenizers import Tokenizer

from tidewire.llm import alignment
from tidewire.llm.alignment import PairCounts, align_tokens, load_tokenizers
from tidewire.llm.queries import byte_bpe, piece_model

ODD = ["tail ", " lead", "  ", "\n", "a\n b  c \nd", "x　 y  z", "no▁way", "<s> <|endoftext|> <0x41>", "I'll\x00 don't\x1c e", "é\U0001f600 漢字"]


@pytest.fixture(scope="module")
def tokenizers():
    return load_tokenizers(byte_bpe(), piece_model())


@pytest.fixture(scope="module")
def encode_a():
    tokenizer = Tokenizer.from_file(byte_bpe())
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def links_by_hand(t, encode_a, text: str | None) -> tuple[list, list, list, str] | None:
    """Tokens of the whole text, a pair for every overlap found byte by byte, and the groups."""
    if not text:
        return None
    a, b, spelled = encode_a(" " + text), t.b.encode(text), (" " + text).encode()
    if b"".join(t.bytes_b[i] for i in b) != spelled:
        return None
    of_a = [k for k, i in enumerate(a) for _ in range(t.size_a[i])]
    of_b = [k for k, i in enumerate(b) for _ in t.bytes_b[i]]
    links = sorted(set(zip(of_a, of_b)))
    groups, start = [], 0
    for k in range(1, len(spelled) + 1):
        if k == len(spelled) or of_a[k] != of_a[k - 1] and of_b[k] != of_b[k - 1]:
            part = [sorted(set(x[start:k])) for x in (of_a, of_b)]
            groups.append("|".join(",".join(str(ids[i]) for i in p) for ids, p in zip((a, b), part)))
            start = k
    return a, b, [(a[i], b[k]) for i, k in links], ";".join(groups)


@pytest.mark.parametrize("part_chars, most_pairs", [(1 << 21, 1 << 23), (50, 40)])
def test_figures_equal_a_comparison_byte_by_byte(spark, monkeypatch, tokenizers, encode_a, part_chars, most_pairs):
    monkeypatch.setattr(alignment, "PART_CHARS", part_chars)
    short = [r for r in documents(60) if len(r[1] or "") < 5000]
    rows = short + [(1000 + k, t, None, None, "", 0, "") for k, t in enumerate(ODD)] + [short[0]] * 2 + [(None, "no id", *[None] * 5)]
    found = {r[1]: links_by_hand(tokenizers, encode_a, r[1]) for r in rows}
    numbers = Counter(x for r in rows if found[r[1]] for x in found[r[1]][2])
    most = Counter()
    for (_, b), n in numbers.items():
        most[b] = max(most[b], n)
    wanted = []
    for doc, text, *_ in rows:
        if found[text] is None:
            wanted.append((doc, 0, 0, 0, 0, 0, 0, ""))
            continue
        a, b, links, groups = found[text]
        counts = [numbers[x] for x in links]
        best = sum(n == most[x[1]] for x, n in zip(links, counts))
        wanted.append((doc, len(a), len(b), groups.count(";") + 1, len(links), best, sum(counts), hashlib.sha256(groups.encode()).hexdigest()))
    result = align_tokens(spark.createDataFrame(rows, SCHEMA), tokenizers, most_pairs=most_pairs).collect()
    order = lambda r: (str(r[0]), r[1:])
    assert sorted(map(tuple, result), key=order) == sorted(wanted, key=order)


def test_perfect_hash_has_a_place_for_each_pair_and_knows_strangers():
    pairs = np.unique(np.random.default_rng(3).integers(0, 2**47, 50_000))
    table = PairCounts.of(pairs[::2])
    places, there = table.find(pairs)
    assert sorted(places[::2]) == list(range(len(pairs[::2]))) and there[::2].all() and not there[1::2].any()


@pytest.mark.parametrize("word", [" " * 1_000_000 + "x", " " + "ab1" * 20_000, " x" + "\n\t " * 5000])
def test_very_long_words_have_the_same_tokens(tokenizers, encode_a, word):
    assert tokenizers.encode([word])[0] == [encode_a(word)]


def test_empty_table(spark, tokenizers):
    assert align_tokens(spark.createDataFrame([], SCHEMA), tokenizers).collect() == []
