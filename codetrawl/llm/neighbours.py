"""Approximate nearest neighbours by learned partitions.

The space is divided so that neighbours stay together: a bounded sample's
neighbour graph is cut into parts of equal size with few edges between them,
and a small classifier learns to tell from a vector which part it belongs to.
Every vector is indexed under its most probable part.  A query visits its
most probable parts only, and all vectors found there are ranked by their
exact cosine.

How many parts a query visits is measured on the sample: the fewest with
which held-out queries find :data:`RECALL` of their true neighbours.  Vectors
without any structure need most parts, clustered ones very few.  A query whose
parts hold too few vectors goes on to its next ones.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codetrawl.llm.blocks import best_in_blocks, part_sizes
from codetrawl.llm.tables import keep

# Vectors that the partitions are learned from at most.
FIT_ROWS = 8192
# Vectors of the sample in one part at least; the number of parts is a power of two.
PART_ROWS = 64
GRAPH_NEIGHBOURS = 10
RECALL = 0.95
BLOCK_ROWS = 8192
# Share of the sample that only measures recall.
HELD_OUT = 8


def _neighbours(queries: np.ndarray, rows: np.ndarray, k: int, own: np.ndarray | None = None) -> np.ndarray:
    out = []
    for start in range(0, len(queries), 1024):
        near = queries[start:start + 1024] @ rows.T
        if own is not None:
            near[np.arange(len(near)), own[start:start + 1024]] = -np.inf
        out.append(np.argpartition(-near, k - 1, axis=1)[:, :k])
    return np.concatenate(out)


def balanced_parts(graph: np.ndarray, depth: int) -> np.ndarray:
    """Cut a neighbour graph into ``2 ** depth`` parts of equal size, halving again and again.

    Each cut splits the nodes at the median of a smooth vector on the graph:
    averaging over neighbours makes connected nodes alike, so few edges cross.
    """
    n = len(graph)
    part = np.zeros(n, np.int64)
    a = np.repeat(np.arange(n), graph.shape[1])
    a, b = np.append(a, graph.ravel()), np.append(graph.ravel(), a)
    rng = np.random.default_rng(5)
    for _ in range(depth):
        inside = part[a] == part[b]
        u, v = a[inside], b[inside]
        degree = np.bincount(u, minlength=n) + 1.0
        x = rng.standard_normal(n)
        size = np.bincount(part)
        for _ in range(60):
            x = (x + np.bincount(u, x[v], n)) / degree
            x -= (np.bincount(part, x * degree) / np.bincount(part, degree))[part]
            x /= np.sqrt(np.bincount(part, x * x) / size + 1e-12)[part]
        order = np.lexsort((x, part))
        place = np.arange(n) - np.repeat(np.cumsum(size) - size, size)
        upper = np.zeros(n, np.int64)
        upper[order] = place * 2 >= np.repeat(size, size)
        part = part * 2 + upper
    return part


def fit_router(x: np.ndarray, part: np.ndarray, parts: int) -> np.ndarray:
    """Weights of a softmax regression from unit vectors to parts; the last row is the bias."""
    x = np.hstack([x, np.ones((len(x), 1))])
    w = np.zeros((x.shape[1], parts))
    goal = np.eye(parts)[part]
    speed = np.zeros_like(w)
    for _ in range(250):
        speed = 0.9 * speed - 8.0 * (x.T @ (_softmax(x @ w) - goal) / len(x) + 1e-5 * w)
        w += speed
    return w


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def route(x: np.ndarray, router: np.ndarray) -> np.ndarray:
    """Parts of each vector, the most probable first."""
    return np.argsort(-(x @ router[:-1] + router[-1]), axis=1, kind="stable")


def learn_partitions(sample: np.ndarray, k: int, recall: float = RECALL) -> tuple[np.ndarray, int]:
    """A router and the number of parts to visit, from unit vectors."""
    held, rows = sample[::HELD_OUT], np.delete(sample, np.s_[::HELD_OUT], axis=0)
    depth = max(0, (len(rows) // PART_ROWS).bit_length() - 1)
    parts = 1 << depth
    near = min(GRAPH_NEIGHBOURS, len(rows) - 1)
    if near < 1:  # nothing to tell apart
        return np.zeros((sample.shape[1] + 1, 1)), 1
    router = fit_router(rows, balanced_parts(_neighbours(rows, rows, near, np.arange(len(rows))), depth), parts)
    true = route(rows, router)[:, 0][_neighbours(held, rows, min(k, len(rows)))]
    order = np.argsort(route(held, router), axis=1)
    visits = np.take_along_axis(order, true, 1)
    found = (visits.ravel()[:, None] <= np.arange(parts)).mean(0)
    return router, int(np.argmax(found >= recall)) + 1


def _rank_block(k: int):
    def rank(candidates: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        out = {"query_id": [], "vec_id": [], "score": []}
        if len(candidates) and len(queries):
            width = max(candidates["x"].map(len).max(), queries["x"].map(len).max())
            x, q = (np.stack([np.pad(v, (0, width - len(v))) for v in t["x"]]) for t in (candidates, queries))
            nx, nq = (np.sqrt((v * v).sum(1)) for v in (x, q))
            ids = candidates["id"].to_numpy()
            for start in range(0, len(q), 256):
                near = (q[start:start + 256] / nq[start:start + 256, None]) @ (x / nx[:, None]).T
                for i, row in enumerate(near, start):
                    own = queries["id"].iloc[i]
                    row[ids == own] = -np.inf
                    # Matrix products round differently by place, so what is about as near as the
                    # k-th is scored again, row by row, before ties are settled by id.
                    edge = np.partition(row, -k)[-k] if len(row) > k else -np.inf
                    at = np.flatnonzero((row >= edge - 1e-9) & (row > -np.inf))
                    score = (x[at] * q[i]).sum(1) / (nx[at] * nq[i])
                    best = np.lexsort((ids[at], -score))[:k]
                    out["query_id"].append(np.full(len(best), own))
                    out["vec_id"].append(ids[at][best])
                    out["score"].append(score[best])
        return pd.DataFrame({c: np.concatenate(v) if v else np.zeros(0) for c, v in out.items()})
    return rank


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "vec_id",
            vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest vectors found for each query: query_id, rank (from 1), vec_id and score.

    The score is the cosine in double precision; ties go to the smaller id and
    a query's own id is no candidate.  Vectors that are null, all zero or hold
    a null or non-finite component take no part, nor do null ids; shorter
    vectors count as if filled up with zeros.  Repeated vectors are ranked one
    by one, and of repeated query ids the smallest vector counts.
    """
    def usable(df):
        x = F.col(vector_col).cast("array<double>")
        rows = df.select(F.col(id_col).cast("long").alias("id"), x.alias("x"))
        return rows.where(F.col("id").isNotNull() & F.exists("x", lambda v: v != 0)
                          & F.forall("x", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))))

    rows, asked = usable(vectors), usable(queries).groupBy("id").agg(F.min("x").alias("x"))
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(FIT_ROWS).select("x").toArrow()["x"].combine_chunks()
    lengths = sample.value_lengths().to_numpy()
    width = int(lengths.max(initial=1))
    units = np.zeros((len(sample), width))
    units[np.arange(width) < lengths[:, None]] = sample.flatten().to_numpy()
    router, visits = learn_partitions(units / np.sqrt((units * units).sum(1, keepdims=True)), k)

    def routed(x: pd.Series) -> np.ndarray:
        fitted = np.stack([np.pad(v[:width], (0, max(0, width - len(v)))) for v in x]) if len(x) else np.zeros((0, width))
        return route(fitted / np.maximum(np.sqrt((fitted * fitted).sum(1, keepdims=True)), 1e-300), router).astype(np.int32)

    @F.pandas_udf("int")
    def home(x: pd.Series) -> pd.Series:
        return pd.Series(routed(x)[:, 0])

    indexed = keep(rows.withColumn("part", home("x")))
    sizes = part_sizes(indexed)
    held = np.array([sizes.get(p, 0) for p in range(router.shape[1])])

    @F.pandas_udf("array<int>")
    def visited(x: pd.Series) -> pd.Series:
        order = routed(x)
        # A query may be among the vectors found itself.
        enough = (held[order].cumsum(1) <= k).sum(1) + 1
        return pd.Series([parts[:max(visits, n)] for parts, n in zip(order, enough)])

    return best_in_blocks(indexed, asked.withColumn("parts", visited("x")), _rank_block(k), k, "double", sizes, BLOCK_ROWS)
