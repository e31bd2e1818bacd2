"""Sampled segmentations of texts into the pieces of a SentencePiece model.

A text has very many segmentations; training on several of them makes a model
robust.  This module draws distinct ones without replacement by the Gumbel
top-k trick: every segmentation's log probability is perturbed by Gumbel noise,
and a best-first (A*) search over the lattice of pieces emits segmentations in
descending order of the perturbed value.  The mass behind every lattice node is
exact, so it bounds everything that goes through the node, and the search opens
only what it emits.  The noise depends on the row's key alone.

Pieces never reach from a word across the spaces or the line break behind it, so
the lattice of a text is a chain of small lattices, one for each word with the
spaces before it, and those of repeated words are built once for many texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, functions as F, types as T

from tidewire.llm.text import text_or_empty

SPACE_SIGN = "▁"
WORD = re.compile("(?: +|\n)[^ \n]*")
CHAR_BITS = 21
# Texts are searched in parts of about this size, which bounds the memory of a Python worker.
CHARS_AT_ONCE = 1 << 19


@dataclass
class Vocabulary:
    """The pieces of a model as a tree of characters, in which a space stands for the space sign.

    ``steps`` is a hash table of codes of (state, next character), -1 where it is
    free, and ``states`` has the states they lead to.  A state has a piece (or -1)
    and the piece's log weight.
    """

    steps: np.ndarray
    states: np.ndarray
    piece: np.ndarray
    weight: np.ndarray
    byte_ids: np.ndarray
    byte_weight: float
    encoded: list[bytes]

    def follow(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The states that the codes lead to, and whether there is one."""
        at = slots(codes, len(self.steps))
        other = np.flatnonzero((self.steps[at] != codes) & (self.steps[at] >= 0))
        while len(other):
            at[other] = (at[other] + 1) % len(self.steps)
            there = self.steps[at[other]]
            other = other[(there != codes[other]) & (there >= 0)]
        return self.states[at], self.steps[at] == codes


def slots(codes: np.ndarray, size: int) -> np.ndarray:
    """Where a hash table, whose size is a power of two, begins to look for each code."""
    with np.errstate(over="ignore"):
        mixed = codes.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed >> np.uint64(65 - size.bit_length())).astype(np.int64)


def hash_table(steps: dict[int, int]) -> tuple[np.ndarray, np.ndarray]:
    """The codes and their states by slot; a code whose slot is taken goes to the next free one."""
    codes, states = np.array(list(steps), dtype=np.int64), np.array(list(steps.values()), dtype=np.int32)
    size = 2 << len(codes).bit_length()
    table, values, at, left = np.full(size, -1), np.zeros(size, dtype=np.int32), slots(codes, size), np.arange(len(codes))
    while len(left):
        free = left[table[at[left]] < 0]
        place, first = np.unique(at[free], return_index=True)
        table[place], values[place] = codes[free[first]], states[free[first]]
        left = left[table[at[left]] != codes[left]]
        at[left] = (at[left] + 1) % size
    return table, values


def load_vocabulary(model_file: str, sharpness: float = 0.3) -> Vocabulary:
    """Read a SentencePiece model.

    Unigram models store log probabilities.  BPE models store ranks as negative
    whole numbers; by Zipf's law, the probability of a piece is taken as
    inversely proportional to its rank.  ``sharpness`` is the power that flattens
    the probabilities (1: as they are; near 0: all segmentations alike).  The
    model needs pieces for all bytes, which encode characters without a piece.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ids = range(model.get_piece_size())
    names, scores = [model.id_to_piece(i) for i in ids], np.array([model.get_score(i) for i in ids])
    byte_ids = [i for i in ids if model.is_byte(i)]
    if len(byte_ids) != 256:
        raise ValueError(f"{model_file} has no byte pieces")
    special = [i for i in ids if model.is_control(i) or model.is_unknown(i) or model.is_unused(i)]
    usable = sorted(set(ids) - set(special) - set(byte_ids))
    usable = [i for i in usable if SPACE_SIGN not in names[i].lstrip(SPACE_SIGN) and "\n" not in names[i]]
    logs = -np.log(2 - scores[usable]) if (scores == np.round(scores)).all() else scores[usable]
    logs = sharpness * (logs - np.logaddexp.reduce(logs))

    steps, piece, weight = {}, [-1], [0.0]
    for i, log in zip(usable, logs):
        state = 0
        for char in names[i].replace(SPACE_SIGN, " "):
            step = state << CHAR_BITS | ord(char)
            if step not in steps:
                steps[step] = len(piece)
                piece.append(-1)
                weight.append(0.0)
            state = steps[step]
        piece[state], weight[state] = i, float(log)
    encoded = [n.replace(SPACE_SIGN, " ").encode() for n in names]
    for value, i in enumerate(byte_ids):
        encoded[i] = bytes([value])
    for i in special:
        encoded[i] = b""
    return Vocabulary(
        *hash_table(steps), np.array(piece, dtype=np.int32), np.array(weight),
        np.array(byte_ids, dtype=np.int32), float(logs.min()), encoded,
    )


@dataclass
class Lattices:
    """The lattices of many words, as flat arrays of arcs.

    Every character is a node; the arcs that leave it are the pieces that begin
    there.  Arcs are sorted by node; those of node ``n`` begin at ``first_arc[n]``.
    ``reached`` is the cumulative probability of a node's arcs, above 1 for its
    last, so that a random number chooses an arc within a few steps.  ``after`` is
    -1 at the end of a word.  A negative ``piece`` is a character that its bytes
    spell.
    """

    vocabulary: Vocabulary
    words: list[str]

    def __post_init__(self) -> None:
        sizes = np.array([len(w) for w in self.words], dtype=np.int64)
        self.first = np.cumsum(sizes) - sizes
        chars = np.frombuffer("".join(self.words).encode("utf-32-le"), dtype=np.uint32).astype(np.int64)
        ends = np.repeat(self.first + sizes, sizes)
        node, after, piece, weight = self._arcs(chars, ends)
        behind = self._mass_behind(node, after, weight, ends)
        self.log_p = weight + behind[np.where(after == ends[node], len(chars), after)] - behind[node]
        reached = np.cumsum(np.exp(self.log_p))
        last = np.flatnonzero(np.diff(node, append=len(chars)))
        self.node, self.first_arc = node, np.concatenate([[0], last + 1])
        self.reached = reached - np.concatenate([[0.0], reached[last]])[node]
        self.reached[last] = 2.0
        self.after, self.piece = np.where(after == ends[node], -1, after), piece

    def _arcs(self, chars: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
        """All pieces found in the words: where they begin and end, their ids and log weights."""
        v, found = self.vocabulary, []
        start = np.arange(len(chars))
        at, state = start, np.zeros(len(chars), dtype=np.int64)
        single = np.zeros(len(chars), dtype=bool)
        while len(start):
            state, hit = v.follow(state.astype(np.int64) << CHAR_BITS | chars[at])
            start, at, state = start[hit], at[hit] + 1, state[hit]
            whole = v.piece[state] >= 0
            found.append((start[whole], at[whole], v.piece[state[whole]], v.weight[state[whole]]))
            if len(found) == 1:
                single[start[whole]] = True
            more = at < ends[start]
            start, at, state = start[more], at[more], state[more]
        spelled = np.flatnonzero(~single)
        code = chars[spelled]
        n_bytes = 1 + (code > 0x7F) + (code > 0x7FF) + (code > 0xFFFF)
        ids = np.where(code < 128, v.byte_ids[np.minimum(code, 127)], -code).astype(np.int32)
        found.append((spelled, spelled + 1, ids, n_bytes * v.byte_weight))
        node, after, piece, weight = (np.concatenate(x) for x in zip(*found))
        order = np.argsort(node, kind="stable")
        return node[order], after[order], piece[order], weight[order]

    def _mass_behind(self, node: np.ndarray, after: np.ndarray, weight: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Log mass of all ways from each node to the end of its word, for all words at once."""
        behind = np.zeros(len(ends) + 1)
        left = ends[node] - node
        order = np.argsort(left, kind="stable")
        after = np.where(after == ends[node], len(ends), after)  # the mass behind an end is 1
        bounds = np.flatnonzero(np.diff(left[order], prepend=-1, append=-1))
        for a, b in zip(bounds, bounds[1:]):
            arcs = order[a:b]
            nodes, total = node[arcs], weight[arcs] + behind[after[arcs]]
            first = np.flatnonzero(np.diff(nodes, prepend=-1))
            top = np.maximum.reduceat(total, first)
            width = np.diff(first, append=len(arcs))
            behind[nodes[first]] = top + np.log(np.add.reduceat(np.exp(total - np.repeat(top, width)), first))
        return behind

    def walk(self, nodes: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Draw a way from each node to the end of its word: all arcs in order, and how many each took."""
        counts, steps = np.zeros(len(nodes), dtype=np.int64), []
        at = np.flatnonzero(nodes >= 0)
        here = nodes[at]
        while len(at):
            arcs, chance = self.first_arc[here], uniform(keys[at], len(steps))
            beyond = np.flatnonzero(self.reached[arcs] <= chance)
            while len(beyond):
                arcs[beyond] += 1
                beyond = beyond[self.reached[arcs[beyond]] <= chance[beyond]]
            steps.append((at, arcs))
            counts[at] += 1
            here = self.after[arcs]
            at, here = at[here >= 0], here[here >= 0]
        first = np.cumsum(counts) - counts
        way = np.empty(counts.sum(), dtype=np.int64)
        for step, (at, arcs) in enumerate(steps):
            way[first[at] + step] = arcs
        return way, counts


@dataclass
class Segmentation:
    """A drawn path, and the best perturbed value of what branches off at each of its steps."""

    arcs: np.ndarray
    ends: np.ndarray  # steps up to the end of each word
    value: float
    branches: np.ndarray
    left: dict[int, list[int]] = field(default_factory=dict)  # arcs that were taken at a branch already


@dataclass
class Search:
    """Best-first search for the segmentations of one text."""

    lattices: Lattices
    key: np.uint64
    starts: np.ndarray
    found: list[Segmentation] = field(default_factory=list)

    def emit(self, arcs: np.ndarray, ends: np.ndarray, value: float, since: int) -> None:
        """Take in a path that is new from step ``since`` on, and bound what branches off it."""
        log_p = self.lattices.log_p[arcs]
        before = np.cumsum(log_p) - log_p
        with np.errstate(divide="ignore"):
            mass = before + np.log(np.maximum(0.0, -np.expm1(log_p)))
        noise = uniform(self.key + np.arange(len(arcs), dtype=np.uint64), 1000 + len(self.found))
        branches = below(mass, value, noise)
        branches[:since] = -np.inf
        self.found.append(Segmentation(arcs, ends, value, branches))

    def best(self) -> tuple[float, int, int]:
        """Value, path and step of the best branch that is left; -inf if there is none."""
        options = [(float(s.branches.max()), k, int(s.branches.argmax())) for k, s in enumerate(self.found) if len(s.arcs)]
        return max(options, default=(-np.inf, 0, 0))

    def branch(self) -> tuple[float, int, int, int] | None:
        """Choose the next path's first own arc: its value, the path and step it leaves, and the arc."""
        value, k, step = self.best()
        if value == -np.inf:
            return None
        source, lattices = self.found[k], self.lattices
        taken = source.left.setdefault(step, [int(source.arcs[step])])
        node = lattices.node[taken[0]]
        rest = np.array([a for a in range(*lattices.first_arc[node : node + 2]) if a not in taken])
        p = np.exp(lattices.log_p[rest])
        salt = 2000 + 100 * len(self.found) + len(taken)
        arc = int(rest[min(len(rest) - 1, np.searchsorted(np.cumsum(p) / p.sum(), uniform(self.key, salt), side="right"))])
        taken.append(arc)
        others = p[rest != arc].sum()
        before = lattices.log_p[source.arcs[:step]].sum()
        source.branches[step] = (
            below(np.array([before + np.log(others)]), value, uniform(self.key, salt + 50))[0] if others > 0 else -np.inf
        )
        return value, k, step, arc


def uniform(keys: np.ndarray, salt: int) -> np.ndarray:
    """Numbers in (0, 1) that depend on the keys and the salt alone (splitmix64)."""
    with np.errstate(over="ignore"):
        x = keys + np.uint64((salt + 1) * 0x9E3779B97F4A7C15 % 2**64)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return ((x ^ (x >> np.uint64(31))) >> np.uint64(12)) * 2.0**-52 + 2.0**-53


def below(mass: np.ndarray, limit: float, noise: np.ndarray) -> np.ndarray:
    """Gumbel values around the log masses, given that none exceeds the limit."""
    with np.errstate(over="ignore", divide="ignore"):
        return np.where(mass > -np.inf, np.minimum(limit, mass - np.log(np.exp(mass - limit) - np.log(noise))), -np.inf)


def sample_texts(vocabulary: Vocabulary, texts: list[str], keys: np.ndarray, k: int) -> list[list[tuple]]:
    """For each text up to ``k`` distinct (piece ids, log probability, log inclusion probability)."""
    words, sizes = [], []
    for text in texts:
        before = len(words)
        words += WORD.findall(" " + text) if text else []
        sizes.append(len(words) - before)
    places, different = pd.factorize(np.array(words, dtype=object))
    lattices, sizes = Lattices(vocabulary, different.tolist()), np.array(sizes)
    starts = lattices.first[places]
    with np.errstate(over="ignore"):
        place = np.arange(len(starts), dtype=np.uint64) - np.repeat(np.cumsum(sizes) - sizes, sizes).astype(np.uint64)
        word_keys = np.repeat(keys, sizes) ^ (place * np.uint64(0xD6E8FEB86659FD93))
    word_keys, searches = np.split(word_keys, np.cumsum(sizes)[:-1]), []
    for key, part in zip(keys, np.split(starts, np.cumsum(sizes)[:-1])):
        searches.append(Search(lattices, key, part))
    # The first path of each text may go anywhere; later ones leave an earlier path at one arc.
    nexts = [(float(-np.log(-np.log(uniform(s.key, 999)))), None, 0, None) for s in searches]
    for turn in range(k):
        nodes, seeds, heads = [], [], []
        for s, own, chosen in zip(searches, word_keys, nexts):
            if chosen is None:
                heads.append(None)
                continue
            value, source, step, arc = chosen
            if source is None:
                head, ends, word = np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64), 0
                todo, seed = s.starts, own
            else:
                old = s.found[source]
                word = int(np.searchsorted(old.ends, step, side="right"))
                head, ends = np.append(old.arcs[:step], arc), old.ends[:word]
                todo, seed = np.append(lattices.after[arc], s.starts[word + 1 :]), own[word:]
            heads.append((value, head, ends, step if source is None else step + 1, len(todo)))
            nodes.append(todo)
            seeds.append(seed + np.uint64(turn << 32))
        if not nodes:
            break
        way, counts = lattices.walk(np.concatenate(nodes), np.concatenate(seeds))
        at = word = 0
        for s, head in zip(searches, heads):
            if head is None:
                continue
            value, old, ends, since, n = head
            steps = np.cumsum(counts[word : word + n])
            size = int(steps[-1]) if n else 0
            s.emit(np.concatenate([old, way[at : at + size]]), np.concatenate([ends, len(old) + steps]), value, since)
            at, word = at + size, word + n
        nexts = [s.branch() if turn + 1 < k and head is not None else None for s, head in zip(searches, heads)]
    return [[_result(s, path, s.best()[0]) for path in s.found] for s in searches]


def _result(search: Search, path: Segmentation, threshold: float) -> tuple:
    log_p = float(search.lattices.log_p[path.arcs].sum())
    over = log_p - threshold
    included = 0.0 if over > 30 else over if over < -30 else float(np.log(-np.expm1(-np.exp(over))))
    return _spelled(search.lattices.piece[path.arcs], search.lattices.vocabulary), log_p, included


def _spelled(pieces: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    """The pieces with the bytes of characters that have no piece."""
    if len(pieces) == 0 or pieces.min() >= 0:
        return pieces
    parts = [[i] if i >= 0 else vocabulary.byte_ids[list(chr(-i).encode())] for i in pieces.tolist()]
    return np.concatenate(parts).astype(np.int32)


def encode_samples(
    docs: DataFrame, vocabulary: Vocabulary, k: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Up to ``k`` distinct segmentations of every whole text, a row for each.

    Adds ``sample`` (from 1, in the order drawn), ``piece_ids``, ``log_prob`` and
    ``log_inclusion`` (log probability that a draw of this size contains the
    segmentation, given the others); columns of these names are replaced.  The text
    itself is left out, since its pieces spell it.  A null or empty text has one
    segmentation without pieces.  Rows that repeat an id and text get the same
    segmentations.  An empty table gives an empty table.

    Results leave the Python worker part by part, each of about ``CHARS_AT_ONCE``
    characters; a longer text is a part of its own.
    """
    rows = docs.drop("sample", "piece_ids", "log_prob", "log_inclusion")
    carried = [c for c in rows.columns if c != text_col]

    def parts(texts: list[str]) -> Iterator[tuple[int, int]]:
        start = size = 0
        for end, text in enumerate(texts):
            if end > start and size + len(text) > CHARS_AT_ONCE:
                yield start, end
                start, size = end, 0
            size += len(text)
        if start < len(texts):
            yield start, len(texts)

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, keys = batch["_text"].to_pylist(), batch["_key"].to_numpy().view(np.uint64)
            for start, end in parts(texts):
                found = sample_texts(vocabulary, texts[start:end], keys[start:end], k)
                flat = [x for samples in found for x in samples]
                ids = pa.ListArray.from_arrays(
                    np.cumsum([0, *[len(x[0]) for x in flat]]).astype(np.int32),
                    np.concatenate([np.empty(0, dtype=np.int32), *[x[0] for x in flat]]),
                )
                of_row = pa.array(np.repeat(np.arange(start, end), [len(x) for x in found]))
                number = pa.array([n for samples in found for n in range(1, len(samples) + 1)], pa.int32())
                scores = [pa.array([x[i] for x in flat], pa.float64()) for i in (1, 2)]
                yield pa.RecordBatch.from_arrays(
                    [*(batch[c].take(of_row) for c in carried), number, ids, *scores],
                    [*carried, "sample", "piece_ids", "log_prob", "log_inclusion"],
                )

    schema = T.StructType(
        [rows.schema[c] for c in carried]
        + [
            T.StructField("sample", T.IntegerType()),
            T.StructField("piece_ids", T.ArrayType(T.IntegerType())),
            T.StructField("log_prob", T.DoubleType()),
            T.StructField("log_inclusion", T.DoubleType()),
        ]
    )
    key = F.xxhash64(F.col(id_col), F.lit(k)).alias("_key")
    return rows.select(*carried, text_or_empty(text_col).alias("_text"), key).mapInArrow(sample, schema)


def decode_pieces(samples: DataFrame, vocabulary: Vocabulary, to: str = "decoded", ids_col: str = "piece_ids") -> DataFrame:
    """The text that every list of piece ids spells, in column ``to``.

    Undoes the encoding exactly.  Ids that spell no valid UTF-8, which no
    encoding yields, give replacement characters; null gives null.
    """
    encoded = vocabulary.encoded

    @F.pandas_udf("string")
    def decode(lists: pd.Series) -> pd.Series:
        spelled = [None if ids is None else b"".join([encoded[i] for i in ids.tolist()]) for ids in lists]
        return pd.Series([s if s is None else s.decode(errors="replace")[1:] for s in spelled], dtype=object)

    return samples.withColumn(to, decode(ids_col))
