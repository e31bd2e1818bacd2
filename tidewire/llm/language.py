"""Language identification by prediction by partial matching.

For each language a variable-order model of bytes is counted once and then
frozen: a byte is coded in the longest context that has been seen before it,
and each context in which it is new costs an escape (method C, without
exclusion).  The language that codes a text in the fewest bits is its
prediction.  Counting and scoring run on Spark; the driver holds the counts of
a bounded sample only.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from tidewire.llm.text import hash_share, text_or_empty

ORDER = 3
START = b"\n" * ORDER  # context of a text's first bytes
# Evidence is scaled to that of this many bytes, so that long texts differ in score too.
SCORED_BYTES = 32
BYTES_AT_ONCE = 1 << 20
PIECE = 4096  # characters of a text that are drawn together for training


@dataclass
class Codes:
    """Bits that each language spends, by order of the context (0 to ORDER).

    ``grams[k]`` are the sorted numbers of seen sequences of k + 1 bytes, with
    the bits of the last byte after the others in ``bits[k]`` (a column for each
    language); ``contexts[k]`` and ``escapes[k]`` hold the cost of an escape.
    """

    languages: list[str]
    grams: list[np.ndarray]
    bits: list[np.ndarray]
    contexts: list[np.ndarray]
    escapes: list[np.ndarray]


def learn(docs: DataFrame, sample_bytes: int, id_col: str, text_col: str, lang_col: str) -> Codes:
    """Count the models on about ``sample_bytes`` of each language.

    Texts are drawn in pieces, so a few long ones give a sample as well as many
    short ones do; the first piece by hash is always in it.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                for part in _parts(texts):
                    grams, n = np.unique(np.concatenate([_grams(t) for t in part]), return_counts=True)
                    yield pd.DataFrame({"lang": lang, "gram": grams.astype("int64"), "n": n})

    known = docs.where(F.col(lang_col).isNotNull()).select(
        F.col(id_col).alias("id"), text_or_empty(text_col).alias("text"), F.col(lang_col).alias("lang")
    )
    last = F.floor((F.length("text") - 1) / PIECE).cast("int")
    known = known.where("text != ''").withColumn(
        "shares", F.transform(F.sequence(F.lit(0), last), lambda k: hash_share(F.col("id"), k))
    )
    sizes = known.groupBy("lang").agg(
        F.sum(F.octet_length("text")).alias("held"), F.min(F.array_min("shares")).alias("first")
    )
    # Only drawn pieces are cut out, before a row is made of each.
    places = F.filter(
        F.transform("shares", lambda share, k: F.when((share * F.col("held") < sample_bytes) | (share == F.col("first")), k)),
        lambda k: k.isNotNull(),
    )
    pieces = F.transform(places, lambda k: F.substring("text", k * PIECE + 1, F.lit(PIECE)))
    # One row for each language, as in the counts collected below; the texts stay where they are.
    counts = (
        known.join(F.broadcast(sizes), "lang")
        .select("lang", F.explode(pieces).alias("text"))
        .mapInPandas(count, "lang string, gram long, n long")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    return codes_of(counts)


def codes_of(counts: pd.DataFrame) -> Codes:
    """The frozen code lengths from the counts of ORDER + 1 byte sequences."""
    languages = sorted(counts["lang"].unique())
    column = counts["lang"].map({x: k for k, x in enumerate(languages)}).to_numpy(dtype=int)
    full, number = counts["gram"].to_numpy(dtype="int64"), counts["n"].to_numpy(dtype=float)
    codes = Codes(languages, [], [], [], [])
    for order in range(ORDER + 1):
        grams, row = np.unique(full & (256 ** (order + 1) - 1), return_inverse=True)
        seen = np.zeros((len(grams), len(languages)))
        np.add.at(seen, (row, column), number)
        contexts, at = np.unique(grams >> 8, return_inverse=True)
        total, different = np.zeros((2, len(contexts), len(languages)))
        np.add.at(total, at, seen)
        np.add.at(different, at, seen > 0)
        with np.errstate(divide="ignore", invalid="ignore"):
            escape = np.where(total > 0, np.log2((total + different) / different), 0.0)
            coded = np.log2((total + different)[at] / seen)
        if order:
            shorter = codes.bits[-1][np.searchsorted(codes.grams[-1], grams & (256**order - 1))]
        else:
            shorter = 8.0
        codes.grams.append(grams.astype(np.uint32))
        codes.bits.append(np.where(seen > 0, coded, escape[at] + shorter).astype(np.float32))
        codes.contexts.append(contexts.astype(np.uint32))
        codes.escapes.append(escape.astype(np.float32))
    return codes


def code_lengths(texts: list[str], codes: Codes) -> np.ndarray:
    """Bits for each whole text (row) in each language (column)."""
    parts = [_grams(t) for t in texts]
    ends = np.cumsum([len(p) for p in parts])
    grams = np.concatenate(parts)
    spent = np.zeros((len(grams), len(codes.languages)), dtype=np.float32)
    open_ = np.arange(len(grams))
    for order in range(ORDER, -1, -1):
        if not len(open_):
            break
        wanted = grams[open_] & np.uint32(256 ** (order + 1) - 1)
        row, hit = _find(codes.grams[order], wanted)
        spent[open_[hit]] += codes.bits[order][row[hit]]
        open_, wanted = open_[~hit], wanted[~hit]
        row, hit = _find(codes.contexts[order], wanted >> np.uint32(8))
        spent[open_[hit]] += codes.escapes[order][row[hit]]
    spent[open_] += 8.0
    sums = np.zeros((len(texts), len(codes.languages)))
    used = np.flatnonzero(np.diff(ends, prepend=0))
    if len(used):
        starts = np.concatenate([[0], ends[:-1]])[used]
        sums[used] = np.add.reduceat(spent, starts, axis=0, dtype=np.float64)
    return sums


def predict_language(
    docs: DataFrame,
    training: DataFrame,
    sample_bytes: int = 2 << 20,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """Every document with the language that its whole text is in.

    Learns from the rows of ``training`` with a non-null language.  Adds
    ``lang_pred`` (a learned language; ``und`` if the text is null, has no
    letter, or nothing could be learned) and ``score`` (0 to 1; 0 for ``und``);
    columns of these names are replaced.  An empty table gives an empty table.
    """
    codes = learn(training, sample_bytes, id_col, text_col, lang_col)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        found = [("und", 0.0)] * len(texts)
        usable = [k for k, t in enumerate(texts) if codes.languages and any(map(str.isalpha, t))]
        for part in _parts(texts.iloc[usable]):
            bits = code_lengths(part, codes)
            sizes = np.array([[len(t.encode())] for t in part])
            odds = np.exp2((bits.min(axis=1, keepdims=True) - bits) * np.minimum(1, SCORED_BYTES / sizes))
            for best, share in zip(bits.argmin(axis=1), 1 / odds.sum(axis=1)):
                found[usable.pop(0)] = (codes.languages[best], float(share))
        return pd.DataFrame(found, columns=["lang_pred", "score"])

    return (
        docs.withColumn("_language", predict(text_or_empty(text_col)))
        .withColumns({"lang_pred": F.col("_language.lang_pred"), "score": F.col("_language.score")})
        .drop("_language")
    )


def _parts(texts: pd.Series) -> Iterator[list[str]]:
    """The texts in order, in lists of about BYTES_AT_ONCE; a longer text alone."""
    part, size = [], 0
    for text in texts:
        if part and size + len(text) > BYTES_AT_ONCE:
            yield part
            part, size = [], 0
        part.append(text)
        size += len(text)
    if part:
        yield part


def _grams(text: str) -> np.ndarray:
    """For every byte of the text, the number that it forms with the ORDER bytes before it."""
    data = np.frombuffer(START + text.lower().encode(), dtype=np.uint8).astype(np.uint32)
    n = len(data) - ORDER
    grams = data[:n].copy()
    for k in range(1, ORDER + 1):
        grams = grams << np.uint32(8) | data[k : k + n]
    return grams


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each wanted number stands among the sorted keys, and whether it does."""
    row = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return row, keys[row] == wanted
