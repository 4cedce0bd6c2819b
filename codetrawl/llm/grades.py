"""Grade documents with an ordinal regression on hashed text.

Ratings are grades from 0 (worst) upwards.  One set of weights over hashed
text features places a document on a scale, and ordered thresholds cut the
scale into grades, so a text rated between two grades still teaches both.
The model gives the expected grade and the chance of each grade or better,
by which documents are selected.

Features are the distinct words of a text and their beginnings (does it hold
the word at all, or another form of it?) and the shapes of its words: letter case, what surrounds the letters, and whether
a word repeats the one before (which share of the text looks like that?).
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codetrawl.llm.tables import per_worker

# Rated documents that the model is fitted on at most, a bounded sample by hash of the id.
FIT_ROWS = 8_000
BUCKETS = 1 << 18
# Shares of word shapes count this much beside the presence of a word.
SHAPE_SCALE = 8.0
# Letters in the beginnings of words, which forms of one stem have in common.
BEGINNINGS = (3, 4, 5, 6)
# Pull of single weights towards zero, so that words seen by chance keep no weight.
SPARSITY = 6e-4
STEPS = 150
REMEMBERED_WORDS = 340_000

_EDGES = re.compile(r"^(\W*)(.*?)(\W*)$", re.S)


def word_features(word: str) -> tuple[tuple[int, ...], int]:
    """Buckets of a word's letters, whole and by beginnings, and the bucket of its shape."""
    before, core, after = _EDGES.match(word).groups()
    case = "0" if not core else "A" if core.isupper() and len(core) > 1 else "a" if core.islower() else "Aa"
    shape = f"{case} {before[:4]} {after[:4]}"
    letters = core.lower()
    parts = ["w" + letters, *(f"b{n}{letters[:n]}" for n in BEGINNINGS if len(letters) > n)]
    return tuple(xxhash.xxh32_intdigest(p) % BUCKETS for p in parts), xxhash.xxh32_intdigest("s" + shape) % BUCKETS


REPEAT = xxhash.xxh32_intdigest("repeat") % BUCKETS


def features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Buckets and values of a whole text; none for a text without words."""
    words = text.split()
    if not words:
        return np.zeros(0, np.int32), np.zeros(0, np.float32)
    known = {w: word_features(w) for w in set(words)}
    lexical = np.unique([b for f in known.values() for b in f[0]])
    shapes, counts = np.unique([known[w][1] for w in words], return_counts=True)
    repeats = sum(map(str.__eq__, words, words[1:]))
    buckets = np.concatenate([lexical, shapes, [REPEAT]])
    values = np.concatenate([np.ones(len(lexical)), SHAPE_SCALE * counts / len(words), [SHAPE_SCALE * repeats / len(words)]])
    return buckets.astype(np.int32), values.astype(np.float32)


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class GradeModel:
    """Weights per bucket and the thresholds between neighbouring grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def chances(self, scale: np.ndarray) -> np.ndarray:
        """Per document, the chance of grade 1 or better, 2 or better, and so on."""
        return _sigmoid(np.asarray(scale)[:, None] - self.thresholds)


@dataclass
class RatedFeatures:
    """Features of rated documents end to end: how many each document has, and their buckets and values."""

    lengths: np.ndarray
    bucket: np.ndarray
    value: np.ndarray
    grades: np.ndarray


def fit(rated: RatedFeatures) -> GradeModel:
    """Fit by accelerated proximal gradient steps on the cumulative-link likelihood.

    The features are sorted by bucket once, and all steps read the same two
    arrays, eight bytes a feature.
    """
    grades = rated.grades
    top, n = int(grades.max(initial=0)), len(grades)
    # A word that hardly any rated document holds can't be judged.
    held = np.bincount(rated.bucket, minlength=BUCKETS)
    held[held < max(3, n // 1000)] = 0
    used = np.flatnonzero(held)
    counts, starts = held[used], held[used].cumsum() - held[used]
    frequent = np.flatnonzero(held[rated.bucket])
    frequent = frequent[np.argsort(rated.bucket[frequent], kind="stable")]
    doc_of = np.repeat(np.arange(n, dtype=np.int32), rated.lengths)[frequent]
    value_of = rated.value[frequent]
    del frequent

    weights = np.zeros(BUCKETS)
    above = grades[:, None] > np.arange(top)
    share = np.clip(above.mean(0), 1e-3, 1 - 1e-3) if n else np.zeros(0)
    thresholds = -np.log(share / (1 - share))
    if not top or not len(used):
        return GradeModel(weights, thresholds)

    # Rare words may move faster than common ones.
    rate = 1 / (3 * top * (np.add.reduceat(np.square(value_of, dtype=float), starts) / n + 0.02))
    w = z = np.zeros(len(used))
    momentum = 1.0
    for _ in range(STEPS):
        scale = np.bincount(doc_of, np.repeat(z, counts) * value_of, n)
        # Each threshold asks whether the grade lies above it.
        error = _sigmoid(scale[:, None] - thresholds) - above
        slope = np.add.reduceat(error.sum(1)[doc_of] * value_of, starts) / n
        new = z - rate * slope
        new = np.sign(new) * np.maximum(np.abs(new) - rate * SPARSITY, 0)
        thresholds = np.maximum.accumulate(thresholds + 2 * error.mean(0))
        following = (1 + np.sqrt(1 + 4 * momentum ** 2)) / 2
        if (z - new) @ (new - w) > 0:  # overshot: start gathering speed anew
            following, momentum = 1.0, 1.0
        z = new + (momentum - 1) / following * (new - w)
        w, momentum = new, following
    weights[used] = w
    return GradeModel(weights, thresholds)


def rated_features(docs: DataFrame, ratings: DataFrame, rows: int = FIT_ROWS) -> RatedFeatures:
    """Features and grades of at most ``rows`` rated documents, for :func:`fit`.

    ``ratings`` has ``doc_id`` and ``grade``.  The sample is what a hash of the
    id puts first, so it is the same in every run; being bounded, it is
    broadcast to the scan of the documents.  Null grades and ids take no part.
    """
    sample = (ratings.select("doc_id", F.col("grade").cast("int").alias("grade")).dropna()
              .groupBy("doc_id").agg(F.min("grade").alias("grade"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [features(t or "") for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([b for b, _ in found], pa.list_(pa.int32())),
                 pa.array([v for _, v in found], pa.list_(pa.float32()))], ["grade", "buckets", "shares"])

    table = (docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("grade", "text")
             .mapInArrow(read, "grade int, buckets array<int>, shares array<float>").limit(2 * rows).toArrow())
    return RatedFeatures(pc.list_value_length(table["buckets"]).to_numpy(), pc.list_flatten(table["buckets"]).to_numpy(),
                         pc.list_flatten(table["shares"]).to_numpy(), table["grade"].to_numpy())


class _Remembered(dict):
    """A word's weights: of its letters and of its shape."""

    def __init__(self, weights):
        self.weights = weights

    def __missing__(self, word):
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        lexical, shape = word_features(word)
        self[word] = out = (tuple(b for b in lexical if self.weights[b]), self.weights[shape])
        return out


def place_on_scale(text: str, known: _Remembered) -> float:
    """The weighted sum of a text's features, as :func:`features` defines them."""
    words = text.split()
    if not words:
        return 0.0
    found = [known[w] for w in words]
    lexical = sum(known.weights[b] for b in set().union(*{f[0] for f in found}))
    repeats = sum(map(str.__eq__, words, words[1:])) * known.weights[REPEAT]
    return lexical + SHAPE_SCALE * (sum(f[1] for f in found) + repeats) / len(words)


def grade_documents(docs: DataFrame, model: GradeModel, least: int) -> DataFrame:
    """``docs`` with ``expected_grade`` and ``tail_probability``, the chance of grade ``least`` or better.

    Whole texts are read.  Null, empty and blank texts can't be judged good:
    they get 0 for both.  Columns of ``docs`` with these two names are replaced.
    """
    weights = docs.sparkSession.sparkContext.broadcast((model.weights.tolist(), model.thresholds))
    name = f"grades {uuid.uuid4()}"

    @F.pandas_udf("struct<expected_grade double, tail_probability double>")
    def grade(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        of_bucket, thresholds = weights.value
        known, judge = per_worker(name, lambda: _Remembered(of_bucket)), GradeModel(np.zeros(0), thresholds)
        for texts in batches:
            chances = judge.chances([place_on_scale(t or "", known) for t in texts])
            chances[[not (t and t.strip()) for t in texts]] = 0
            tail = chances[:, least - 1] if 0 < least <= chances.shape[1] else np.full(len(texts), float(least <= 0))
            yield pd.DataFrame({"expected_grade": chances.sum(1), "tail_probability": tail})

    names = ["expected_grade", "tail_probability"]
    return (docs.drop(*names).withColumn("_grade", grade(F.col("text")))
            .select(*[F.col(f"`{c}`") for c in docs.columns if c not in names], "_grade.*"))


def keep_documents(docs: DataFrame, model: GradeModel, least: int) -> DataFrame:
    """The documents that are more probably of grade ``least`` or better than not, columns unchanged.

    If no document was rated that high, the ratings can't tell which ones are,
    and all documents that have text stay.
    """
    if len(model.thresholds) < least:
        return docs.where(F.col("text").rlike(r"(?U)\S"))
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), "text")
    return grade_documents(whole, model, least).where("tail_probability >= 0.5").select("doc.*")
