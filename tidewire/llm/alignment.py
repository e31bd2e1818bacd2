"""Which tokens of two tokenizers cover the same text, and how often in the corpus.

A byte-level BPE vocabulary (A) and a SentencePiece model (B) cut the same text
at different bytes.  Where tokens of both end, a group ends; two tokens are linked
where their bytes overlap.  How often each pair of tokens is linked tells which
token of A stands for a token of B.

The first pass over the corpus finds the linked pairs.  A minimal perfect hash
gives each distinct pair a place in a dense vector of counts; tasks fill such
vectors, which are added up in a tree.  The second pass aligns the documents
again and looks the counts up, after comparing the pair stored at its place.

Neither tokenizer has a token that reaches across the end of a word before a
space, so both work on the different words of a batch, however often they occur.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, functions as F

from tidewire.llm.text import text_or_empty
from tidewire.session import new_run_dir

# What A merges within, as the byte-level BPE of this kind of file defines it.
A_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The tokenizer's own search overflows its stack on very long white space.
LONG_WORD = 10_000
WORD_END = re.compile(r"(?<=\S)(?= )")
# Texts are aligned in parts of about this many characters, which bounds the memory of a task.
PART_CHARS = 1 << 21
# A table of counts takes 17 bytes a pair in every Python worker; more pairs are looked up in several rounds.
MOST_PAIRS = 1 << 23
BLOCK = 1 << 14
FAN_IN = 16
STATS = ["n_a", "n_b", "n_groups", "n_links"]
SUMS = ["n_best", "count_sum"]


@dataclass
class Tokenizers:
    """Both tokenizers: A's tokens as bytes with their ids, which are also their
    ranks, and the contents of B's model file."""

    ranks: dict[bytes, int]
    pieces: bytes

    def __post_init__(self) -> None:
        self.a = tiktoken.Encoding("a", pat_str=A_WORDS, mergeable_ranks=self.ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=self.pieces)
        self.size_a = np.zeros(max(self.ranks.values()) + 1, dtype=np.int64)
        for token, i in self.ranks.items():
            self.size_a[i] = len(token)
        names = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.bytes_b = [
            bytes([int(n[3:5], 16)]) if self.b.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)
        ]
        self.size_b = np.array([len(x) for x in self.bytes_b])
        self.space = self.b.piece_to_id("▁")
        # The ids as texts: those within a group, then those that end A's or B's part of it.
        self.texts_a, self.texts_b = (
            np.array([f"{i}{end}" for end in (",", last) for i in range(n)], dtype=object)
            for last, n in (("|", len(self.size_a)), (";", len(names)))
        )

    def __reduce__(self):
        return Tokenizers, (self.ranks, self.pieces)

    def encode(self, words: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """The tokens of words that begin with a space; none where B's don't spell the word."""
        a = [self.a.encode_ordinary(w) if len(w) < LONG_WORD else self._encode_long(w) for w in words]
        # B puts a space before each text but the empty one.
        b = [ids or [self.space] for ids in self.b.encode([w[1:] for w in words], num_threads=1)]
        if b"".join([self.bytes_b[i] for ids in b for i in ids]) != "".join(words).encode():
            for k, word in enumerate(words):
                if b"".join([self.bytes_b[i] for i in b[k]]) != word.encode():
                    a[k], b[k] = [], []
        return a, b

    def _encode_long(self, word: str) -> list[int]:
        return [i for part in regex.findall(A_WORDS, word) for i in self.a._encode_single_piece(part.encode())]


def load_tokenizers(byte_bpe_file: str, piece_file: str) -> Tokenizers:
    """Read a byte-level BPE tokenizer (JSON, its merges in the order of its ids) and a SentencePiece model."""
    with open(byte_bpe_file, encoding="utf-8") as a, open(piece_file, "rb") as b:
        content, pieces = json.load(a), b.read()
    # Bytes that are no printable Latin-1 character are written as the characters from 256 on.
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [x for x in range(256) if x not in plain]
    byte_of = {chr(x): x for x in plain} | {chr(256 + k): x for k, x in enumerate(rest)}
    special = {x["content"] for x in content["added_tokens"]}
    vocabulary = content["model"]["vocab"].items()
    return Tokenizers({bytes([byte_of[c] for c in token]): i for token, i in vocabulary if token not in special}, pieces)


def sums_between(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Exact sums of consecutive runs of the values."""
    total, ends = np.concatenate([[0], np.cumsum(values, dtype=np.int64)]), np.cumsum(sizes)
    return total[ends] - total[ends - sizes]


class Alignment:
    """Texts that begin with a space, aligned word by word.

    ``pairs`` holds A's id in the upper and B's in the lower 32 bits for every link
    of every different word, in order; ``links`` counts those of each word.
    """

    def __init__(self, tokenizers: Tokenizers, texts: list[str]) -> None:
        cut = [WORD_END.split(t) for t in texts]
        self.sizes = np.array([len(c) for c in cut], dtype=np.int64)
        self.places, words = pd.factorize(np.array([w for c in cut for w in c], dtype=object))
        a, b = tokenizers.encode(words.tolist())
        self.tokenizers, self.n_a, self.n_b = tokenizers, np.array([len(x) for x in a]), np.array([len(x) for x in b])
        self.a, self.b = (np.fromiter((i for ids in x for i in ids), dtype=np.int64) for x in (a, b))
        ends_a, ends_b = np.cumsum(tokenizers.size_a[self.a]), np.cumsum(tokenizers.size_b[self.b])
        cut_a, cut_b = np.zeros((2, 1 + int(ends_a[-1]) if len(ends_a) else 1), dtype=bool)
        cut_a[ends_a], cut_b[ends_b] = True, True
        cuts = np.flatnonzero(cut_a | cut_b)  # between two cuts, one token of A overlaps one of B
        self.pairs = self.a[np.searchsorted(ends_a, cuts)] << 32 | self.b[np.searchsorted(ends_b, cuts)]
        word_ends = np.append(0, ends_a)[np.cumsum(self.n_a)]
        self.links = np.diff(np.searchsorted(cuts, word_ends, side="right"), prepend=0)
        both = np.flatnonzero(cut_a & cut_b)
        self.n_groups = np.diff(np.searchsorted(both, word_ends, side="right"), prepend=0)
        self.group_a, self.group_b = np.searchsorted(both, ends_a), np.searchsorted(both, ends_b)
        self.whole = sums_between(self.n_a[self.places] == 0, self.sizes) == 0

    def per_text(self, of_words: np.ndarray) -> np.ndarray:
        return sums_between(of_words[self.places], self.sizes)

    def counts(self) -> tuple[np.ndarray, np.ndarray]:
        """The distinct pairs of all texts that both tokenizers spell, and their number of links."""
        times = np.bincount(self.places[np.repeat(self.whole, self.sizes)], minlength=len(self.links))
        pairs, at = np.unique(self.pairs, return_inverse=True)
        numbers = np.zeros(len(pairs), dtype=np.int64)
        np.add.at(numbers, at, np.repeat(times, self.links))
        return pairs[numbers > 0], numbers[numbers > 0]

    def groups(self) -> Iterator[str]:
        """The groups of each text, a semicolon after each."""
        t, last_a, last_b = self.tokenizers, np.diff(self.group_a, append=-1) != 0, np.diff(self.group_b, append=-1) != 0
        ids = [t.texts_a[self.a + last_a * len(t.size_a)], t.texts_b[self.b + last_b * len(t.size_b)]]
        order = np.argsort(np.concatenate([2 * self.group_a, 2 * self.group_b + 1]), kind="stable")
        ids, ends = np.concatenate(ids)[order].tolist(), np.cumsum(self.n_a + self.n_b).tolist()
        spelled = ["".join(ids[i:k]) for i, k in zip([0, *ends], ends)]
        end = 0
        for size in self.sizes.tolist():
            yield "".join([spelled[p] for p in self.places[end : end + size].tolist()])
            end += size


def in_parts(texts: list[str]) -> Iterator[tuple[list[int], list[list[str]]]]:
    """Row numbers with their texts, a space before each: many short ones, or one long one in pieces."""
    rows, size = [], 0
    for row, text in enumerate(texts):
        if len(text) > PART_CHARS:
            yield [row], _pieces(" " + text)
        elif text:
            if size + len(text) > PART_CHARS:
                yield rows, [[" " + texts[r] for r in rows]]
                rows, size = [], 0
            rows.append(row)
            size += len(text)
    if rows:
        yield rows, [[" " + texts[r] for r in rows]]


def _pieces(text: str) -> Iterator[list[str]]:
    start = 0
    while start < len(text):
        end = WORD_END.search(text, start + PART_CHARS)
        end = end.start() if end else len(text)
        yield [text[start:end]]
        start = end


@dataclass
class PairCounts:
    """Counts of pairs in the order of a minimal perfect hash.

    Each level is a set of bits.  A pair belongs to the first level where its bit
    is set, which no other pair of that level shares, and its place is the number
    of bits set before.
    """

    levels: list[tuple[np.ndarray, np.ndarray]]
    pairs: np.ndarray
    numbers: np.ndarray | None = None
    best: np.ndarray | None = None

    @classmethod
    def of(cls, pairs: np.ndarray) -> PairCounts:
        """The hash of distinct pairs."""
        levels, left, used = [], pairs, 0
        while len(left):
            bits = _bits(left, len(levels), size := 64 * (1 + len(left) // 32))
            alone = np.bincount(bits, minlength=size) == 1
            words = np.packbits(alone, bitorder="little").view(np.uint64)
            before = used + np.cumsum(np.bitwise_count(words), dtype=np.int64) - np.bitwise_count(words)
            levels.append((words, before))
            used, left = used + int(alone.sum()), left[~alone[bits]]
        table = cls(levels, pairs)
        stored = np.empty_like(pairs)
        stored[table._places(pairs)] = pairs
        table.pairs = stored
        return table

    def _places(self, pairs: np.ndarray) -> np.ndarray:
        places, left = np.zeros(len(pairs), dtype=np.int64), np.arange(len(pairs))
        for level, (words, before) in enumerate(self.levels):
            bits = _bits(pairs[left], level, 64 * len(words))
            word, bit = words[bits >> 6], (bits & 63).astype(np.uint64)
            there = (word >> bit & np.uint64(1)).astype(bool)
            rank = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            places[left[there]] = (before[bits >> 6] + rank)[there]
            left = left[~there]
        return places

    def find(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The place of each pair, and whether that pair is stored there."""
        if not len(self.pairs):
            return np.zeros(len(pairs), dtype=np.int64), np.zeros(len(pairs), dtype=bool)
        places = self._places(pairs)
        return places, self.pairs[places] == pairs


def _bits(pairs: np.ndarray, level: int, size: int) -> np.ndarray:
    """A number below ``size`` for each pair, different on each level (splitmix64)."""
    with np.errstate(over="ignore"):
        x = pairs.astype(np.uint64) + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % 2**64)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return ((x ^ (x >> np.uint64(31))) % np.uint64(size)).astype(np.int64)


def linked_pairs(docs: DataFrame, tokenizers: Tokenizers, text_col: str = "text") -> DataFrame:
    """Linked pairs and their numbers, a row for each part of the corpus that holds the pair."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, parts in in_parts(batch[0].to_pylist()):
                aligned = [(a.whole.all(), len(a.sizes), a.counts()) for a in (Alignment(tokenizers, p) for p in parts)]
                # A long text in several parts counts only if all of them are spelled.
                if len(aligned) == 1 or all(whole for whole, _, _ in aligned):
                    for _, _, (pairs, numbers) in aligned:
                        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(numbers)], ["pair", "number"])

    return docs.select(text_or_empty(text_col).alias("text")).mapInArrow(found, "pair long, number long")


def count_pairs(linked: DataFrame) -> PairCounts:
    """The total of every pair, and whether no other token of A has more links with its token of B."""
    spark = linked.sparkSession
    table = PairCounts.of(np.sort(linked.select("pair").distinct().toPandas()["pair"].to_numpy(np.int64)))
    shared, size = spark.sparkContext.broadcast(table), len(table.pairs)

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, dtype=np.int64)
        for batch in batches:
            places, _ = shared.value.find(batch["pair"].to_numpy())
            np.add.at(total, places, batch["number"].to_numpy())
        for start in range(0, size, BLOCK):
            part = total[start : start + BLOCK]
            if part.any():
                yield pa.RecordBatch.from_arrays([pa.array([start // BLOCK]), pa.array([part])], ["block", "numbers"])

    def added(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"block": [key[0]], "numbers": [np.sum(np.stack(rows["numbers"].to_list()), axis=0)]})

    kind = "block long, numbers array<long>"
    dense = linked.select("pair", "number").mapInArrow(vectors, kind).withColumn("_branch", F.floor(F.spark_partition_id() / FAN_IN))
    summed = dense.groupBy("block", "_branch").applyInPandas(added, kind).groupBy("block").applyInPandas(added, kind).toPandas()
    table.numbers = np.zeros(size, dtype=np.int64)
    for block, numbers in zip(summed["block"], summed["numbers"]):
        table.numbers[block * BLOCK : block * BLOCK + len(numbers)] = numbers
    b, most = table.pairs & 0xFFFFFFFF, np.zeros(1 + int((table.pairs & 0xFFFFFFFF).max(initial=0)), dtype=np.int64)
    np.maximum.at(most, b, table.numbers)
    table.best = table.numbers == most[b]
    return table


def look_up(docs: DataFrame, tokenizers: Tokenizers, table: PairCounts, id_col: str, text_col: str) -> DataFrame:
    """The figures of :func:`align_tokens`, with the sums over the links that are in the table."""
    shared = docs.sparkSession.sparkContext.broadcast(table)

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table, texts = shared.value, batch[1].to_pylist()
            figures, digests = np.zeros((len(STATS + SUMS), len(texts)), dtype=np.int64), [""] * len(texts)
            for rows, parts in in_parts(texts):
                whole, sums, hashes = np.ones(len(rows), dtype=bool), 0, [hashlib.sha256() for _ in rows]
                between = ""
                for part in parts:
                    a = Alignment(tokenizers, part)
                    places, there = table.find(a.pairs)
                    found = [np.where(there, x[places] if len(x) else 0, 0) for x in (table.best, table.numbers)]
                    of_words = [a.n_a, a.n_b, a.n_groups, a.links, *(sums_between(x, a.links) for x in found)]
                    sums, whole = sums + np.stack([a.per_text(x) for x in of_words]), whole & a.whole
                    for digest, groups in zip(hashes, a.groups()):
                        digest.update((between + groups[:-1]).encode())
                    between = ";"
                figures[:, rows] = sums * whole
                for row, good, digest in zip(rows, whole, hashes):
                    digests[row] = digest.hexdigest() if good else ""
            yield pa.RecordBatch.from_arrays(
                [batch[0], *(pa.array(x) for x in figures), pa.array(digests, pa.string())],
                [id_col, *STATS, *SUMS, "groups_sha256"],
            )

    kind = docs.schema[id_col].dataType.simpleString()
    fields = [f"`{id_col}` {kind}", *(f"{c} long" for c in STATS + SUMS), "groups_sha256 string"]
    return docs.select(id_col, text_or_empty(text_col).alias("_text")).mapInArrow(measured, ", ".join(fields))


def align_tokens(
    docs: DataFrame, tokenizers: Tokenizers, id_col: str = "doc_id", text_col: str = "text", most_pairs: int = MOST_PAIRS
) -> DataFrame:
    """How the tokens of every whole text correspond, a row for each row of ``docs``.

    Returns the id with ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``n_links``,
    ``n_best`` (links whose pair is the most frequent of its token of B; ties
    count), ``count_sum`` (the corpus-wide numbers of all links, added up) and
    ``groups_sha256`` (of the groups' ids as ``a1,a2|b1;a3|b2``).  Null and empty
    texts, and texts that a tokenizer doesn't give back exactly, have no tokens:
    zeros and no digest.  They don't count in the corpus.  Repeated rows count each
    time.  An empty table gives an empty table.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "token-pairs")
    linked_pairs(docs, tokenizers, text_col).write.parquet(folder)
    linked = spark.read.parquet(folder)
    rounds = max(1, -(-linked.select("pair").distinct().count() // most_pairs))
    if rounds == 1:
        return look_up(docs, tokenizers, count_pairs(linked), id_col, text_col)
    # Each round knows the pairs of some tokens of B; its sums are added to those of the others.
    of_round = F.col("pair").bitwiseAND(0xFFFFFFFF) % rounds
    for k in range(rounds):
        table = count_pairs(linked.where(of_round == k))
        look_up(docs, tokenizers, table, id_col, text_col).write.parquet(f"{folder}-rounds/{k}")
    parts = spark.read.parquet(*[f"{folder}-rounds/{k}" for k in range(rounds)])
    same = parts.groupBy(id_col, *STATS, "groups_sha256").agg(
        F.count(F.lit(1)).alias("_rows"), *[F.sum(c).alias(c) for c in SUMS]
    )
    copies = F.col("_rows") / rounds  # rows that are equal in id and text
    return same.select(
        id_col, *STATS, *[(F.col(c) / copies).cast("long").alias(c) for c in SUMS], "groups_sha256",
        F.explode(F.sequence(F.lit(1), copies.cast("int"))).alias("_copy"),
    ).drop("_copy")
