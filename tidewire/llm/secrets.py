"""Finding passwords, keys and tokens that were left in texts.

Rules find what is written as an assignment, as an access key or as a long
hexadecimal number.  What they find in a sample of the corpus labels the training
data of a small convolutional network over characters.  The network then looks at
every long run of key characters and what stands around it, and adds those that
look like the rules' findings but aren't written in their form.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tidewire.llm.text import hash_share, text_or_empty

# A rule: its kind, its pattern, the group that holds the secret, and the least length of that group.
RULES = [
    (
        "assign",
        re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A),
        2,
        6,
    ),
    ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile("[0-9a-f]{24,}"), 0, 24),
]
KEYWORDS = "password", "passwd", "secret", "token", "apikey", "api_key"  # one begins every assignment
LEARNED = "learned"
RUN = re.compile("[A-Za-z0-9+/_.=-]{16,}")

# What the network sees at once: characters, of which the first few stand before the secret.
WIDTH, BEFORE, AFTER, STRIDE = 64, 16, 8, 32
REACH, FILTERS, SIGNS = 5, 32, 129
FINDING = "struct<kind: string, start: int, end: int, score: double>"


@dataclass(frozen=True)
class Candidate:
    kind: str
    start: int
    end: int
    secret: int  # where the secret itself begins
    last: int  # and ends


def candidates(text: str) -> list[Candidate]:
    """What the rules find, and all other long runs of key characters, by their start."""
    lower = text.lower()
    rules = RULES if any(word in lower for word in KEYWORDS) else RULES[1:]
    found = [
        Candidate(kind, *m.span(), *m.span(group))
        for kind, pattern, group, least in rules
        for m in pattern.finditer(text)
        if m.end(group) - m.start(group) >= least
    ]
    found.sort(key=lambda c: c.start)  # stable: rules keep their order
    starts, ends = [c.start for c in found], list(accumulate((c.end for c in found), max))
    for m in RUN.finditer(text):
        before = bisect_left(starts, m.end())
        if not before or ends[before - 1] <= m.start():
            found.append(Candidate(LEARNED, *m.span(), *m.span()))
    return sorted(found, key=lambda c: c.start)


def windows(text: str, candidate: Candidate) -> list[str]:
    """The whole secret with what stands around it, in overlapping parts of equal width."""
    first, end = candidate.secret - BEFORE, candidate.last + AFTER
    more = max(0, -(-(candidate.last - first - WIDTH) // STRIDE))
    parts = [(at, text[max(0, at) : min(end, at + WIDTH)]) for at in range(first, first + more * STRIDE + 1, STRIDE)]
    return [(" " * -at + part).ljust(WIDTH) for at, part in parts]


def codes(parts: list[str]) -> np.ndarray:
    """The characters as numbers below ``SIGNS``; all beyond ASCII are alike."""
    flat = np.frombuffer("".join(parts).encode("utf-32-le"), dtype=np.uint32)
    return np.minimum(flat, SIGNS - 1).astype(np.int64).reshape(-1, WIDTH)


@dataclass
class Network:
    """One convolution over characters, the strongest response of each filter, and a logistic unit.

    ``slope`` and ``shift`` turn its output into a probability; candidates of at
    least ``threshold`` are findings.
    """

    filters: np.ndarray  # place x character x filter
    bias: np.ndarray
    weights: np.ndarray
    offset: float
    slope: float = 1.0
    shift: float = 0.0
    threshold: float = np.inf

    def respond(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The strongest response of every filter and where it is."""
        n = WIDTH - REACH + 1
        all_places = sum(self.filters[k][x[:, k : k + n]] for k in range(REACH))
        at = all_places.argmax(axis=1)
        return np.take_along_axis(all_places, at[:, None], 1)[:, 0] + self.bias, at

    def output(self, x: np.ndarray) -> np.ndarray:
        parts = [np.maximum(self.respond(x[k : k + 512])[0], 0) @ self.weights for k in range(0, len(x), 512)]
        return np.concatenate([np.empty(0), *parts]) + self.offset

    def score(self, x: np.ndarray) -> np.ndarray:
        """Calibrated probabilities."""
        return 1 / (1 + np.exp(-np.clip(self.slope * self.output(x) + self.shift, -500, 500)))


def train(x: np.ndarray, y: np.ndarray, recall: float = 0.95, alarms: float = 0.02, epochs: int = 12, decay: float = 3.0, seed: int = 1) -> Network:
    """Fit a network, calibrate it and choose its threshold.

    A quarter of the examples is held out.  On these a logistic curve calibrates the
    output.  The threshold is one half, raised until at most ``alarms`` of the other
    candidates pass (secrets that no rule knows are among them), but never so far
    that less than ``recall`` of the labelled findings would pass.  With fewer than
    8 findings, nothing is ever added.
    """
    rng = np.random.default_rng(seed)
    net = Network(rng.normal(0, 0.1, (REACH, SIGNS, FILTERS)), np.zeros(FILTERS), rng.normal(0, 0.3, FILTERS), 0.0)
    if y.sum() < 8 or y.all():
        return net
    order = rng.permutation(len(y))
    held, fit = order[: len(y) // 4], order[len(y) // 4 :]
    weight = np.where(y > 0, 0.5 / y[fit].mean(), 0.5 / (1 - y[fit].mean()))
    values = [net.filters, net.bias, net.weights, np.zeros(1)]
    steps = [(np.zeros_like(v), np.zeros_like(v)) for v in values]
    batches = [b for _ in range(epochs) for b in np.array_split(rng.permutation(fit), max(1, len(fit) // 128))]
    for turn, batch in enumerate(batches, 1):
        strongest, at = net.respond(x[batch])
        active = np.maximum(strongest, 0)
        p = 1 / (1 + np.exp(-np.clip(active @ net.weights + values[3][0], -50, 50)))
        error = (p - y[batch]) * weight[batch] / len(batch)
        back = error[:, None] * net.weights * (strongest > 0)
        grads = [np.zeros_like(net.filters), back.sum(0), active.T @ error, error.sum(keepdims=True)]
        for k in range(REACH):
            np.add.at(grads[0][k], (np.take_along_axis(x[batch], at + k, 1), np.arange(FILTERS)), back)
        for value, grad, (mean, square) in zip(values, grads, steps):  # Adam
            mean += 0.1 * (grad - mean)
            square += 0.001 * (grad**2 - square)
            value -= 0.01 * ((mean / (1 - 0.9**turn)) / (np.sqrt(square / (1 - 0.999**turn)) + 1e-8) + decay * value)
    net.offset = float(values[3][0])
    net.slope, net.shift = _calibration(net.output(x[held]), y[held])
    scores = net.score(x[held])
    found, others = np.sort(scores[y[held] > 0]), np.sort(scores[y[held] == 0])
    if len(found) and len(others):
        wanted = max(0.5, others[-1 - int(alarms * len(others))])
        net.threshold = float(min(wanted, found[int((1 - recall) * len(found))]))
    return net


def _calibration(output: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve that fits the labels best, by Newton's method with a weak pull to 1 and 0."""
    at = np.array([1.0, 0.0])
    design = np.stack([output, np.ones_like(output)], axis=1)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(design @ at, -50, 50)))
        slope = design.T @ (p - y) + 0.1 * (at - [1.0, 0.0])
        curve = (design * (p * (1 - p))[:, None]).T @ design + 0.1 * np.eye(2)
        at = at - np.clip(np.linalg.solve(curve, slope), -1, 1)
    return float(at[0]), float(at[1])


def learn(docs: DataFrame, sample_docs: int = 40_000, id_col: str = "doc_id", text_col: str = "text") -> Network:
    """Train on the candidates of about ``sample_docs`` whole documents, drawn by hash.

    The rules' findings are the positive examples, all other candidates the negative
    ones.  Each example is also shown in capitals and without its surroundings,
    so that neither case nor a word like "password" decides alone.
    """
    share = min(1.0, sample_docs / max(1, docs.count()))

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(w, c.kind != LEARNED) for t in batch[0].to_pylist() for c in candidates(t) for w in windows(t, c)[:1]]
            yield pa.RecordBatch.from_arrays(
                [pa.array([w for w, _ in rows], pa.string()), pa.array([y for _, y in rows], pa.bool_())], ["seen", "secret"]
            )

    text = text_or_empty(text_col)
    rows = docs.where(hash_share(F.col(id_col), text) < share).select(text).mapInArrow(examples, "seen string, secret boolean")
    rows = rows.toPandas().sort_values(["seen", "secret"])
    seen = [w for s in rows["seen"] for w in (s, s.upper() if len(s.upper()) == WIDTH else s, " " * BEFORE + s[BEFORE:])]
    return train(codes(seen), np.repeat(rows["secret"].to_numpy(float), 3))


def find_secrets(docs: DataFrame, network: Network, text_col: str = "text") -> DataFrame:
    """Every document with its ``findings``: kind, start, end and probability, by start.

    Positions count characters from 0; the end is exclusive.  The kinds are those of
    ``RULES``, which stay whatever the network says, and ``learned`` for runs that
    only the network finds.  Of findings with equal start, rules come first, in
    their order.  Null is the empty text, which has no findings; long texts are
    searched whole.  A column named ``findings`` is replaced.  An empty table gives
    an empty table.
    """

    @F.pandas_udf(f"array<{FINDING}>")
    def search(texts: pd.Series) -> pd.Series:
        return pd.Series([_search(text, network) for text in texts], dtype=object)

    return docs.withColumn("findings", search(text_or_empty(text_col)))


def _search(text: str, network: Network) -> list[dict]:
    found, kept = candidates(text), []
    for start in range(0, len(found), 1000):
        some = found[start : start + 1000]
        parts = [windows(text, c) for c in some]
        scores = network.score(codes([w for p in parts for w in p]))
        firsts = np.cumsum([0, *[len(p) for p in parts[:-1]]])
        kept += [
            {"kind": c.kind, "start": c.start, "end": c.end, "score": float(score)}
            for c, score in zip(some, np.maximum.reduceat(scores, firsts))
            if c.kind != LEARNED or score >= network.threshold
        ]
    return kept
