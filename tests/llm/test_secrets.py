"""Secret scans: rules against plain searches, and the network on forms that no rule knows.

All keys, tokens and passwords here are made up for the tests.
"""

from __future__ import annotations

import random
import re

import pytest
from corpora import SCHEMA, documents

from tidewire.llm.secrets import LEARNED, WIDTH, Candidate, candidates, find_secrets, learn, windows


def made_up_secrets(n: int = 400) -> list[tuple]:
    rng, rows = random.Random(5), []
    words = "internationalisation counterrevolutionary mail3.example.com 4111111111111111 plain words between".split()
    key = lambda: "".join(rng.choices("0123456789abcdef", k=40))
    for k in range(n):
        parts = rng.choices(words, k=12)
        if k % 4 == 0:
            parts[6] = rng.choice([f'token = "{key()}"', key(), f"PASSWORD: {key().upper()}"])
        if k % 100 == 1:
            parts[6] = key().upper()
        text = " ".join(parts)
        rows.append((k, text, None, None, None, None, None))
    return rows


def by_hand(text: str) -> list[tuple]:
    found = []
    assign = """(password|passwd|secret|token|api_?key)["']?\\x20*[:=]\\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    for order, (kind, pattern, flags) in enumerate(
        [("assign", assign, re.I | re.A), ("access", "AKIA[A-Z0-9]+", 0), ("hex", "[0-9a-f]+", 0)]
    ):
        for m in re.finditer(pattern, text, flags):
            size = len(m[2]) if kind == "assign" else len(m[0])
            if size >= {"assign": 6, "access": 20, "hex": 24}[kind]:
                found.append((m.start(), order, kind, m.end()))
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


@pytest.mark.parametrize(
    "text",
    [
        "secret=token:abcdefgh",  # the first match takes the second keyword with it
        "Api_Key: 'abc' apikey = \"abcdef\" TOKEN=12345",
        "é AKIA" + "A1" * 7 + " AKIA" + "A1" * 8 + "x",
        "token = '" + "0123456789abcdef" * 2 + "' " + "f" * 23 + " " + "f" * 24,
        "password:  \n abcdefg paſſword=abcdefgh pass toKen=abcdefgh",
        "",
    ],
)
def test_rules_equal_plain_searches(text):
    assert [(c.kind, c.start, c.end) for c in candidates(text) if c.kind != LEARNED] == by_hand(text)


def test_windows_cover_a_long_secret_and_what_surrounds_it():
    text = "ab " + "x" * 300 + "yz"
    parts = windows(text, Candidate(LEARNED, 3, 305, 3, 305))
    assert {len(p) for p in parts} == {WIDTH}
    assert parts[0].startswith(" " * 13 + "ab x") and parts[-1].rstrip().endswith("yz")


def test_network_adds_most_keys_in_capitals_and_no_words(spark):
    rows = made_up_secrets() + [(1000, None, *[None] * 5), (1001, "", *[None] * 5)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = {r.doc_id: r.findings for r in find_secrets(docs, learn(docs)).collect()}
    assert len(found) == len(rows)
    for doc, text, *_ in rows:
        assert [(f.kind, f.start, f.end) for f in found[doc] if f.kind != LEARNED] == by_hand(text or "")
    added = {doc: (text or "")[f.start : f.end] for doc, text, *_ in rows for f in found[doc] if f.kind == LEARNED}
    assert len(added) >= 3 and set(added) <= {1, 101, 201, 301} and all(re.fullmatch("[0-9A-F]{40}", x) for x in added.values())


def test_without_labelled_findings_nothing_is_added(spark):
    docs = spark.createDataFrame(documents(30), SCHEMA)
    assert all(r.findings == [] for r in find_secrets(docs, learn(docs)).collect())
    empty = docs.limit(0)
    assert find_secrets(empty, learn(empty)).collect() == []
