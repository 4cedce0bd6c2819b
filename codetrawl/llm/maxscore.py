"""Exact top-k search by inner product with MaxScore pruning.

Documents and queries are sparse vectors of terms with integer weights.  For
each query the terms are ordered by the largest contribution any document of
the block can get from them.  As long as the terms with the smallest bounds
could not lift a document over the current k-th best score together, they are
non-essential: only the postings of the other, essential terms are traversed,
and the non-essential ones are probed for documents that can still compete.
Weights may be negative; a document then competes through the terms on which
its contribution is positive.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codetrawl.llm.blocks import best_in_blocks, part_sizes

# Postings in one block of documents.
BLOCK_POSTINGS = 1 << 19
# Documents whose scores are settled before the threshold is raised.
STEP = 4096


class Postings:
    """Documents by term, with the extreme weights that bound a contribution.

    A term that every document has needs no list of documents: its weights
    stand in the order of the documents.
    """

    def __init__(self, ids: np.ndarray, terms: list, weights: list):
        self.ids = ids
        owner = np.repeat(np.arange(len(ids)), [len(t) for t in terms])
        term = np.concatenate(terms) if len(terms) else np.zeros(0, np.int64)
        weight = np.concatenate(weights).astype(np.int64) if len(weights) else np.zeros(0, np.int64)
        order = np.lexsort((owner, term))
        term, owner, weight = term[order], owner[order], weight[order]
        names, starts = np.unique(term, return_index=True)
        self.lists = {t: (owner[a:b] if b - a < len(ids) else None, weight[a:b], int(weight[a:b].max()), int(weight[a:b].min()))
                      for t, a, b in zip(names.tolist(), starts, [*starts[1:], len(term)])}

    def search(self, terms, weights, own: int, k: int, threshold: float) -> tuple[np.ndarray, np.ndarray]:
        """Places and scores of the documents that score ``threshold`` or more."""
        lists = [(max(q * self.lists[t][2], q * self.lists[t][3], 0), q, *self.lists[t][:2])
                 for t, q in zip(terms, weights) if q and t in self.lists]
        lists.sort(key=lambda x: -x[0])
        rest = np.append(np.cumsum([x[0] for x in lists][::-1])[::-1], 0)  # bound from here on
        essential = int(np.searchsorted(-rest, -threshold, side="right")) if threshold > 0 else len(lists)

        score = np.zeros(len(self.ids), np.int64)
        competes = np.full(len(self.ids), threshold <= 0)
        everyone = threshold <= 0
        for _, q, docs, w in lists[:essential]:
            gain = q * w
            if docs is None:
                score += gain
                if not everyone:
                    competes |= gain > 0
            else:
                score[docs] += gain
                competes[docs[gain > 0]] = True
            everyone = everyone or bool(competes.all())
        competes &= self.ids != own
        at = np.flatnonzero(competes)
        for i in range(essential, len(lists) + 1):
            at = at[score[at] + rest[i] >= threshold]
            if i < len(lists) and len(at):
                _, q, docs, w = lists[i]
                if docs is None:
                    score[at] += q * w[at]
                    continue
                place = np.minimum(np.searchsorted(docs, at), len(docs) - 1)
                score[at] += np.where(docs[place] == at, q * w[place], 0)
        return at, score[at]


def _search_block(k: int):
    def search(docs: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(queries)
        for start in range(0, len(docs), STEP):
            part = docs.iloc[start:start + STEP]
            postings = Postings(part["id"].to_numpy(), part["terms"].tolist(), part["weights"].tolist())
            for i, (own, terms, weights) in enumerate(zip(queries["id"], queries["terms"], queries["weights"])):
                ids, scores = best[i]
                threshold = int(scores[-1]) if len(ids) == k else -np.inf
                at, new = postings.search(terms.tolist(), weights.tolist(), own, k, threshold)
                if len(at):
                    ids, scores = np.append(ids, postings.ids[at]), np.append(scores, new)
                    top = np.lexsort((ids, -scores))[:k]
                    best[i] = ids[top], scores[top]
        return pd.DataFrame({
            "query_id": np.repeat(queries["id"].to_numpy(np.int64), [len(b[0]) for b in best]),
            "vec_id": np.concatenate([b[0] for b in best]) if best else np.zeros(0, np.int64),
            "score": np.concatenate([b[1] for b in best]) if best else np.zeros(0, np.int64)})
    return search


def top_k(documents: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents with the highest inner product for each query.

    Both tables have ``id`` (long), ``terms`` (array of int, each term once)
    and ``weights`` (array of long, beside the terms); other columns are
    ignored.  Returns query_id, rank (from 1), vec_id and score, all documents
    if there are fewer than ``k``.  Scores may be zero or negative; ties go to
    the smaller id; a query's own id is no candidate.  Rows with a null id,
    null terms or null weights take no part, repeated documents are ranked one
    by one, and of repeated query ids the smallest vector counts.
    """
    fields = ["id", "terms", "weights"]
    docs = documents.select(fields).dropna().withColumn("part", F.lit(0))
    asked = (queries.select(fields).dropna().groupBy("id").agg(F.min(F.struct("terms", "weights")).alias("v"))
             .select("id", "v.terms", "v.weights", F.array(F.lit(0)).alias("parts")))
    return best_in_blocks(docs, asked, _search_block(k), k, "long", part_sizes(docs, "size(terms) + 1"), BLOCK_POSTINGS)
