"""Approximate nearest neighbours by cosine, with a permutation index.

Each vector is described by its nearest pivots in order. Blocks of vectors
hold one inverted file per pivot: who has it among its nearest, and at which
place. A query reads the files of its own nearest pivots, which ranks a block
by footrule distance (how far the places of the pivots differ). The best ranked share of
each block is then compared exactly.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, functions as F

RESULT = "query_id bigint, vec_id bigint, score double"


class Index(NamedTuple):
    """``pivots`` vectors are drawn from the first ``sample`` by hash; ``places`` of them describe a vector.

    The ``share`` of a block with the smallest footrule distance is compared
    exactly, and ``least`` vectors at any rate. Blocks have about ``block`` vectors.
    """

    pivots: int = 128
    sample: int = 4096
    places: int = 32
    share: float = 0.25
    least: int = 256
    block: int = 4096


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, index: Index = Index(), key: str = "vec_id",
            vector: str = "embedding") -> DataFrame:
    """Per query its ``k`` nearest found rows of ``vectors``: query_id, rank from 1, vec_id, score (cosine).

    Nearest first, ties to the smaller vec_id; the query's own id is left out.
    Vectors that are null, zero, of another length than most pivots, or that hold null
    or non-finite numbers take no part, nor do null ids. All candidates come back
    if there are fewer than ``k``; without a usable vector there is no row.
    """
    vectors, queries = (_usable(rows, key, vector) for rows in (vectors, queries))
    sample = vectors.orderBy(F.xxhash64("id"), "id").limit(index.sample).select("v").distinct().limit(index.pivots)
    pivots = [r.v for r in sample.collect()]
    if not pivots:
        return vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    width = max(map(len, pivots), key=[len(p) for p in pivots].count, default=0)
    unit = _unit(np.array([p for p in pivots if len(p) == width], np.float64).reshape(-1, width))
    vectors, queries = (rows.where(F.size("v") == width) for rows in (vectors, queries))
    blocks = max(1, -(-vectors.count() // index.block))
    asked = max(1, -(-queries.count() // index.block))
    part = lambda ids, n, name: F.pmod(F.xxhash64(ids), F.lit(n)).cast("int").alias(name)
    left = vectors.select("id", "v", part("id", blocks, "b"), F.explode(F.sequence(F.lit(0), F.lit(asked - 1))).alias("q"))
    right = queries.select("id", "v", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("b"), part("id", asked, "q"))

    def search(block, some):
        import pandas as pd

        found = _search(block, some, unit, k, index)
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"]).astype(
            {"query_id": "int64", "vec_id": "int64", "score": "float64"})

    found = left.groupBy("b", "q").cogroup(right.groupBy("b", "q")).applyInPandas(search, RESULT)
    best = F.slice(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("s"), "vec_id"))), 1, k)
    return (found.groupBy("query_id").agg(best.alias("best")).select("query_id", F.posexplode("best").alias("at", "one"))
            .select("query_id", (F.col("at") + 1).alias("rank"), "one.vec_id", (-F.col("one.s")).alias("score")))


def _usable(rows: DataFrame, key: str, vector: str) -> DataFrame:
    rows = rows.select(rows[key].cast("bigint").alias("id"), rows[vector].cast("array<double>").alias("v"))
    finite = F.forall("v", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    return rows.where(F.col("id").isNotNull() & finite & F.exists("v", lambda x: x != 0))


def _unit(rows: np.ndarray) -> np.ndarray:
    """Rows of length one. The largest number of each is made 1 first, so no square is too large or too small."""
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def _places(rows: np.ndarray, pivots: np.ndarray, places: int) -> np.ndarray:
    """The nearest pivots of each row, nearest first."""
    return np.argsort(-(rows @ pivots.T), axis=1, kind="stable")[:, :places]


def _search(block, queries, pivots: np.ndarray, k: int, index: Index) -> list[tuple]:
    if not len(block) or not len(queries):
        return []
    block = block.sort_values("id", kind="stable")
    ids, rows = block["id"].to_numpy(), _unit(np.stack(block["v"].to_numpy()).astype(np.float64))
    asked, asked_rows = queries["id"].to_numpy(), _unit(np.stack(queries["v"].to_numpy()).astype(np.float64))
    places = min(index.places, len(pivots))
    order = _places(rows, pivots, places)
    # Inverted files: for each pivot the rows that have it, and the place it takes there.
    by_pivot = np.argsort(order, axis=None, kind="stable")
    ends = np.searchsorted(order.ravel()[by_pivot], np.arange(len(pivots) + 1))
    who, place = by_pivot // places, by_pivot % places
    kept = min(len(ids), max(index.least, k + 1, int(len(ids) * index.share)))
    found = []
    for own, row, nearest_pivots in zip(asked, asked_rows, _places(asked_rows, pivots, places)):
        # Pivots that only one side has count as standing after its last place.
        distance = np.full(len(ids), places * (places + 1), np.int32)
        for at, pivot in enumerate(nearest_pivots):
            posted = slice(ends[pivot], ends[pivot + 1])
            distance[who[posted]] -= 2 * places - at - place[posted] - np.abs(at - place[posted])
        some = np.sort(np.argsort(distance, kind="stable")[:kept])
        some = some[ids[some] != own]
        score = (rows[some] * row).sum(axis=1)  # the same order of additions for every row, so equal vectors tie
        for i in np.lexsort((ids[some], -score))[:k]:
            found.append((own, ids[some[i]], score[i]))
    return found
