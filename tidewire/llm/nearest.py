"""Exact top-k search by inner product with pivot-table elimination.

The distances of every vector to a table of pivots are computed once.  By the
triangle inequality, the largest difference between a query's and a candidate's
distance to the same pivot is a lower bound on their distance, and so gives an
upper bound on their inner product.  Candidates are evaluated in the order of
this bound until none that is left can enter the result.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

PIVOTS = 256
# Queries and candidates meet in blocks of about this size, each pair of blocks in one task.
QUERY_BLOCK, CANDIDATE_BLOCK = 4096, 16_384
FIRST_LOOK = 256


def top_k(vectors: DataFrame, is_query: str, k: int = 10, id_col: str = "vec_id", vector_col: str = "vector") -> DataFrame:
    """The ``k`` largest inner products of every query with all other vectors.

    ``vectors`` holds vectors of whole numbers (array<bigint>); ``is_query`` is
    a condition that picks the queries.  Returns ``query_id``, ``rank`` (from
    1), the candidate's id and ``score``; ties go to the smaller id.  A query
    doesn't meet rows of its own id.  Rows without id or vector take no part,
    and vectors meet only those of their own length.  Fewer candidates than
    ``k`` are all returned; an empty table gives an empty table.
    """
    clean = vectors.where(f"{id_col} is not null and {vector_col} is not null").select(
        F.col(id_col).alias("id"), F.col(vector_col).alias("vector"), F.size(vector_col).alias("length"),
        F.expr(is_query).alias("asked"),
    )
    pivots = {}
    for row in clean.orderBy(F.xxhash64("id"), "id").select("length", "vector").limit(PIVOTS).collect():
        pivots.setdefault(row.length, []).append(row.vector)
    pivots = {length: np.array(chosen, dtype=float) for length, chosen in pivots.items()}

    @F.pandas_udf("array<float>")
    def to_pivots(column: pd.Series) -> pd.Series:
        return pd.Series([_distances(v, pivots.get(len(v))) for v in column], dtype=object)

    table = clean.withColumn("reach", to_pivots("vector")).checkpoint()
    n, asked = table.agg(F.count(F.lit(1)), F.count_if("asked")).first()
    rows, columns = max(1, math.ceil(asked / QUERY_BLOCK)), max(1, math.ceil(n / CANDIDATE_BLOCK))
    block = lambda parts: F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    parts = "id", "vector", "reach"
    queries = table.where("asked").dropDuplicates(["id"]).select("length", block(rows).alias("row"), every(columns).alias("column"), *parts)
    candidates = table.select("length", every(rows).alias("row"), block(columns).alias("column"), *parts)

    def search(asking: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        return _search(asking, found, k)

    keys = "length", "row", "column"
    best = (
        queries.groupBy(*keys)
        .cogroup(candidates.groupBy(*keys))
        .applyInPandas(search, "query_id long, id long, score long")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (
        best.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", F.col("id").alias(id_col), "score")
    )


def _distances(vector: np.ndarray, pivots: np.ndarray | None) -> np.ndarray:
    if pivots is None:
        return np.empty(0, dtype=np.float32)
    return np.sqrt(((pivots - vector) ** 2).sum(axis=1)).astype(np.float32)


def _gaps(reach: np.ndarray, near: np.ndarray) -> np.ndarray | float:
    """Lower bounds on the distances to the vectors of ``reach``, less than rounding to
    single precision can add."""
    if not len(near):
        return 0.0
    gap = np.abs(reach - near).max(axis=1).astype(float)
    return np.maximum(gap - 1e-6 * (reach.max(axis=1) + float(near.max())), 0.0)


def _search(asking: pd.DataFrame, found: pd.DataFrame, k: int) -> pd.DataFrame:
    """The best of one block of candidates for one block of queries."""
    result = []
    if len(asking) and len(found):
        found = found.sort_values("id", kind="stable")
        ids, vectors, reach = found["id"].to_numpy(), np.stack(found["vector"]).astype(np.int64), np.stack(found["reach"])
        squares = (vectors.astype(float) ** 2).sum(axis=1)
        for query, vector, near in zip(asking["id"], asking["vector"], asking["reach"]):
            own = np.asarray(vector, dtype=np.int64)
            bound = (squares + float((own.astype(float) ** 2).sum()) - _gaps(reach, near) ** 2) / 2
            bound += 1e-9 * np.abs(bound) + 1e-9 * squares + 1  # more than rounding can take away
            for row, score in _in_bound_order(own, vectors, bound, ids != query, k):
                result.append((query, ids[row], score))
    return pd.DataFrame(result, columns=["query_id", "id", "score"])


def _in_bound_order(own: np.ndarray, vectors: np.ndarray, bound: np.ndarray, allowed: np.ndarray, k: int):
    """Rows and scores of the k best; rows are in order of id, which settles ties."""
    order = np.argsort(-bound, kind="stable")
    order = order[allowed[order]]
    rows, scores, start, look = np.empty(0, dtype=int), np.empty(0, dtype=np.int64), 0, FIRST_LOOK
    while start < len(order) and (len(rows) < k or bound[order[start]] >= scores[-1]):
        part = order[start : start + look]
        rows, scores = np.concatenate([rows, part]), np.concatenate([scores, vectors[part] @ own])
        best = np.lexsort((rows, -scores))[:k]
        rows, scores, start, look = rows[best], scores[best], start + look, 4 * look
    return zip(rows, scores.tolist())
