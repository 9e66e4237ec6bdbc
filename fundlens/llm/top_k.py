"""Exact top-k search by inner product over blocks of vectors.

Rows are dealt into shards.  A shard's rows are ordered by their strongest component
and then by id, and cut into blocks, each kept as one matrix with the largest and
smallest value of every component.
For a query these give an upper bound on any score in the block.  Blocks are scored
from the highest bound down, until the bound falls below the query's k-th score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlens.sources.storage import stored

#: Rows of a block, rows and queries that one task scores against each other.
BLOCK, SHARD, QUERIES = 128, 4096, 4096


def quantised(vectors: DataFrame, scale: int = 1024) -> DataFrame:
    """(vec_id, v): components as floor(scale * x); rows with null or non-finite parts are left out."""
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.where(F.col("embedding").isNotNull() & F.col("vec_id").isNotNull() & ~F.coalesce(odd, F.lit(True))).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("v")
    )


def _matrix(rows: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    if all(len(r) == width for r in rows):
        return np.stack(rows.to_numpy()).astype(np.float64).reshape(len(rows), width)
    out = np.zeros((len(rows), width))
    for i, r in enumerate(rows):
        out[i, : len(r)] = r
    return out


def best_in_shard(queries: pd.DataFrame, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """Each query's ``k`` best rows of one shard, best first, ties to the smaller id."""
    width = max([1, *map(len, rows["v"]), *map(len, queries["v"])])
    ids, docs, q = rows["vec_id"].to_numpy(), _matrix(rows["v"], width), _matrix(queries["v"], width)
    order = np.lexsort((ids, docs.argmax(1)))
    ids, docs = ids[order], docs[order]
    cuts = range(0, len(docs), BLOCK)
    high = np.stack([docs[i : i + BLOCK].max(0) for i in cuts])
    low = np.stack([docs[i : i + BLOCK].min(0) for i in cuts])
    bounds = np.maximum(q, 0) @ high.T + np.minimum(q, 0) @ low.T
    out = []
    for own, vector, bound in zip(queries["vec_id"], q, bounds, strict=True):
        scores, found, kth = np.zeros(0), np.zeros(0, np.int64), -np.inf
        for b in np.argsort(-bound, kind="stable"):
            if bound[b] < kth:
                break
            i = int(b) * BLOCK
            others = ids[i : i + BLOCK] != own
            new = docs[i : i + BLOCK][others] @ vector
            good = new >= kth
            scores = np.concatenate((scores, new[good]))
            found = np.concatenate((found, ids[i : i + BLOCK][others][good]))
            best = np.lexsort((found, -scores))[:k]
            scores, found = scores[best], found[best]
            kth = scores[-1] if len(scores) == k else -np.inf
        out.append(pd.DataFrame({"query_id": own, "vec_id": found, "score": scores.astype(np.int64)}))
    return pd.concat(out)


def _dealt(n: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")


def _each(n: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))


def top_k(queries: DataFrame, vectors: DataFrame, k: int = 10) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` largest inner products of each query, exactly.

    ``queries`` and ``vectors`` have an integer id ``vec_id`` and whole numbers ``v``
    (see :func:`quantised`).  A row never matches its own id.  Equal scores go to the
    smaller id.  Fewer than ``k`` other rows give fewer results.  Repeated rows are
    taken once; vectors of unequal lengths are filled up with zeros.  Rows and queries
    meet in blocks of bounded size, one task for each pair of a shard and a query block.
    """
    rows = vectors.select("vec_id", "v").dropDuplicates(["vec_id"])
    asked = queries.select("vec_id", "v").dropDuplicates(["vec_id"])
    rows, asked = stored(rows, "top_k"), stored(asked, "top_k")
    shards, blocks = (max(1, -(-t.count() // size)) for t, size in ((rows, SHARD), (asked, QUERIES)))
    left = asked.select("*", _dealt(blocks).alias("block"), _each(shards).alias("shard"))
    right = rows.select("*", _each(blocks).alias("block"), _dealt(shards).alias("shard"))

    def score(q: pd.DataFrame, d: pd.DataFrame) -> pd.DataFrame:
        if q.empty or d.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype("int64")
        return best_in_shard(q, d, k)

    found = left.groupBy("block", "shard").cogroup(right.groupBy("block", "shard")).applyInPandas(
        score, "query_id long, vec_id long, score long"
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
