"""Exact, near and line duplicates against brute force on made-up documents."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import pytest
import xxhash
from corpora import SCHEMA, documents

from tidewire.llm.components import connected_components
from tidewire.llm.exact_dedup import build_index, mark_duplicates
from tidewire.llm.line_dedup import drop_shared_lines
from tidewire.llm.simhash import fingerprint, fingerprint_links, near_duplicates

SPACE = "[\x20\x09-\x0d]"


@pytest.mark.parametrize("bucket_entries", [7, 100_000])
def test_exact_duplicates(spark, bucket_entries):
    rows = documents(300)
    groups = defaultdict(list)
    for r in rows:
        groups[re.sub(f"{SPACE}+", " ", r[1] or "")].append(r[0])
    wanted = {
        d: (min(ids), len(ids), d == min(ids), hashlib.sha256(text.encode()).hexdigest())
        for text, ids in groups.items()
        for d in ids
    }
    found = mark_duplicates(spark.createDataFrame(rows, SCHEMA), bucket_entries=bucket_entries).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in found} == wanted


def test_overfull_buckets_split(spark, tmp_path):
    index = build_index(spark.createDataFrame(documents(300), SCHEMA), str(tmp_path / "index"), bucket_entries=7)
    sizes = {r.bucket: r["count"] for r in index.entries.groupBy("bucket").count().collect()}
    assert len(sizes) > 10 and max(sizes.values()) <= 7
    assert not any(a != b and b.startswith(a) for a in sizes for b in sizes)
    assert {r.bucket for r in index.slots.collect()} == set(sizes)


def test_shared_lines(spark):
    rows = documents(300)
    texts = {r[0]: r[1] or "" for r in rows}
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    key = lambda line: line.strip(" \t\n\x0b\f\r").translate(lower)
    holders = defaultdict(set)
    for d, t in texts.items():
        for line in t.split("\n"):
            holders[key(line)].add(d)
    gone = lambda d, line: len(key(line)) >= 20 and len(holders[key(line)]) >= 3 and max(holders[key(line)]) != d
    found = drop_shared_lines(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == len(rows) and sum(r.n_dropped for r in found) > 20
    for r in found:
        lines = texts[r.doc_id].split("\n")
        kept = [x for x in lines if not gone(r.doc_id, x)]
        assert (r.n_lines, r.n_dropped, r.kept_text) == (len(lines), len(lines) - len(kept), "\n".join(kept))


def fingerprint_by_hand(text: str, width: int) -> int:
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = re.findall("[^\x20\x09-\x0d]+", (text or "").translate(lower))
    shingles = [" ".join(words[k : k + width]) for k in range(max(1, len(words) - width + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def reach(ids: list, linked) -> dict:
    """The smallest member of everything reachable, by plain search."""
    found = {}
    for start in sorted(ids):
        if start in found:
            continue
        todo = [start]
        while todo:
            x = todo.pop()
            if x not in found:
                found[x] = start
                todo += [y for y in ids if y not in found and linked(x, y)]
    return found


def test_near_duplicates(spark):
    rows = documents(240)
    prints = {r[0]: fingerprint_by_hand(r[1], 3) for r in rows}
    wanted = reach(list(prints), lambda x, y: (prints[x] ^ prints[y]).bit_count() <= 2)
    found = near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: (r.simhash % 2**64, r.component_id) for r in found} == {d: (prints[d], wanted[d]) for d in prints}
    assert fingerprint("one two", 3) % 2**64 == fingerprint_by_hand("one two", 3)


@pytest.mark.parametrize("max_bits", [0, 1, 2])
def test_links_reach_every_close_fingerprint(spark, max_bits):
    base = 0x8123456789ABCDEF
    prints = {base, base ^ 1, base ^ 3, base ^ 7, base ^ (1 << 63), base ^ (1 << 63) ^ (1 << 20), 0, 1 << 40, (1 << 40) | 5}
    signed = [p - 2**64 if p >> 63 else p for p in prints]
    close = lambda x, y: ((x ^ y) % 2**64).bit_count() <= max_bits
    links = fingerprint_links(spark.createDataFrame([(p,) for p in signed], "simhash long"), max_bits).collect()
    assert all(close(a, b) for a, b in links)
    pairs = {(a, b) for a, b in links} | {(b, a) for a, b in links}
    assert reach(signed, lambda x, y: (x, y) in pairs) == reach(signed, close)


def test_components_of_a_long_chain_and_a_large_star(spark):
    links = [(k, k + 1) for k in range(1000, 1200)] + [(5, k) for k in range(10, 300)] + [(7, 7), (None, 3), (8, 9), (9, 8)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == (
        {k: 1000 for k in range(1000, 1201)} | {k: 5 for k in (5, *range(10, 300))} | {8: 8, 9: 8}
    )


@pytest.mark.parametrize("operator", [mark_duplicates, drop_shared_lines, near_duplicates])
def test_repeated_rows_without_ids_and_empty_tables(spark, operator):
    rows = [(None, "the same words here", None, None, None, None, None)] * 5 + [(3, None, None, None, None, None, None)] * 2
    assert operator(spark.createDataFrame(rows, SCHEMA)).count() == 7
    assert operator(spark.createDataFrame([], SCHEMA)).count() == 0
