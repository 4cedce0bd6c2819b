"""Draw the documents that resemble a target collection most, by importance resampling.

Words and runs of words are features, hashed into buckets.  A bucket gains
the logarithm of how much more frequent it is in the target than in the
corpus; a document weighs the mean gain of its features.  Adding Gumbel noise
to the weights and keeping the highest sums draws documents without
replacement, with chances in proportion to their importance.

Within a batch, each distinct feature is interned once in an open-addressed
table of NumPy arrays; what is worked out per slot (bucket, count, gain) then
reaches all its occurrences by their slot numbers.
"""

from __future__ import annotations

import math
import operator
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from codetrawl.llm.tables import keep, text_runs

BUCKETS = 10_000
# Words in the longest feature.
LONGEST_RUN = 1
# Documents with fewer words are not drawn.
LEAST_WORDS = 20
PERCENT_DRAWN = 10
SEED = 2024
# Gains and scores are whole thousandths.
SCALE = 1000
# Bytes of text whose features are interned together.
BYTES_AT_ONCE = 1 << 20

# ASCII digits and lower-case letters, and whatever is not ASCII, in UTF-8.
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")


def intern_features(features: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The slot of each occurrence, the slots in use, and one occurrence for each of these.

    Keys are 64-bit hashes, probed linearly in a table at most half full; equal
    hashes count as equal features only if their bytes agree.
    """
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, features), np.uint64, len(features))
    last = (1 << max(1, (2 * len(features)).bit_length())) - 1
    keys = np.zeros(last + 1, np.uint64)
    holder = np.full(last + 1, -1)
    slots = (hashes & np.uint64(last)).astype(np.int64)
    waiting = np.arange(len(features))
    while len(waiting):
        at = slots[waiting]
        free = holder[at] < 0
        holder[at[free]] = waiting[free]  # one of the occurrences that meet here gets the slot
        keys[at[free]] = hashes[holder[at[free]]]
        own = holder[at]
        equal = keys[at] == hashes[waiting]
        equal[equal] = np.fromiter(map(operator.eq, map(features.__getitem__, waiting[equal].tolist()),
                                       map(features.__getitem__, own[equal].tolist())), bool)
        waiting = waiting[~equal]
        slots[waiting] = (slots[waiting] + 1) & last
    used = np.flatnonzero(holder >= 0)
    return slots, used, holder[used]


def _features(text: bytes | None, longest_run: int) -> tuple[int, list[bytes]]:
    """The number of words of a UTF-8 text, and all runs of 1 to ``longest_run`` of them."""
    words = _WORD.findall(text.lower()) if text else []
    runs = [b" ".join(words[i:i + n]) for n in range(2, longest_run + 1) for i in range(len(words) - n + 1)]
    return len(words), words + runs


def _interned(run: pa.RecordBatch, column: int, longest_run: int, buckets: int):
    """Words and features of each text, and the slots, slots in use and their buckets."""
    found = [_features(text, longest_run) for text in run.column(column).cast(pa.binary()).to_pylist()]
    features = [feature for _, own in found for feature in own]
    slots, used, holder = intern_features(features)
    bucket = np.fromiter((zlib.crc32(features[i]) % buckets for i in holder.tolist()), np.int64, len(holder))
    return [n for n, _ in found], np.array([len(own) for _, own in found], np.int64), slots, used, bucket


def bucket_counts(docs: DataFrame, text_col: str = "text", longest_run: int = LONGEST_RUN,
                  buckets: int = BUCKETS) -> list[int]:
    """How many features of all ``docs`` each bucket holds; as many numbers as buckets."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for run in text_runs(batches, BYTES_AT_ONCE, 0):
            _, _, slots, used, bucket = _interned(run, 0, longest_run, buckets)
            np.add.at(total, bucket, np.bincount(slots)[used])
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": pa.array(held), "n": pa.array(total[held])})

    counted = docs.select(text_col).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    held = {r["bucket"]: r["n"] for r in counted.collect()}
    return [held.get(b, 0) for b in range(buckets)]


def bucket_gains(corpus: list[int], target: list[int]) -> list[int]:
    """What a feature of each bucket adds to a document's weight, in thousandths."""
    all_corpus, all_target, buckets = sum(corpus), sum(target), len(corpus)
    return [math.floor(SCALE * math.log((t + 1) * (all_corpus + buckets) / ((s + 1) * (all_target + buckets))))
            for s, t in zip(corpus, target)]


def importance_weights(docs: DataFrame, gains: list[int], id_col: str = "doc_id", text_col: str = "text",
                       longest_run: int = LONGEST_RUN) -> DataFrame:
    """The id, ``n_words``, ``n_features`` and ``weight`` (floored mean gain) of every document.

    Null texts and texts without words have no features and weigh 0.
    """
    rows = docs.select(id_col, text_col)
    id_type = to_arrow_type(rows.schema[0].dataType)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_bucket = np.array(gains, np.int64)
        for run in text_runs(batches, BYTES_AT_ONCE):
            n_words, n_features, slots, used, bucket = _interned(run, 1, longest_run, len(gains))
            gain = np.zeros(slots.max(initial=0) + 1, np.int64)
            gain[used] = by_bucket[bucket]
            sums = np.concatenate([[0], gain[slots].cumsum()])[n_features.cumsum()]
            yield pa.RecordBatch.from_pydict({
                id_col: run.column(0).cast(id_type), "n_words": pa.array(n_words, pa.int64()),
                "n_features": pa.array(n_features),
                "weight": pa.array(np.diff(sums, prepend=0) // np.maximum(n_features, 1))})

    return rows.mapInArrow(weigh, f"`{id_col}` {rows.schema[0].dataType.simpleString()}, "
                                  "n_words long, n_features long, weight long")


def draw(weighted: DataFrame, percent: int = PERCENT_DRAWN, least_words: int = LEAST_WORDS, seed: int = SEED,
         id_col: str = "doc_id") -> DataFrame:
    """Add ``score`` and ``rank``: 1, 2, 3 and so on for the documents drawn, else null.

    Drawn is ``percent`` of the documents with at least ``least_words`` words,
    by the highest scores, ties to the smaller id.  The noise in a score
    depends on ``seed`` and the document's id only, so reruns agree.

    Scores are whole numbers within a narrow range.  Counting the documents of
    each score gives the ranks where it begins, and documents are only sorted
    among those of the same score.
    """
    named = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit("")))
    chance = (F.conv(F.substring(F.sha2(named, 256), 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    scored = keep(weighted.withColumn(
        "score", F.col("weight") + F.floor(-float(SCALE) * F.log(-F.log(chance)))))
    may = F.col("n_words") >= least_words
    counts = {r["score"]: r["count"] for r in scored.where(may).groupBy("score").count().collect()}
    wanted, before, starts = sum(counts.values()) * percent // 100, 0, []
    for score in sorted(counts, reverse=True):
        if before >= wanted:
            break
        starts.append((score, before))
        before += counts[score]
    begun = F.broadcast(scored.sparkSession.createDataFrame(starts, "score long, before long"))
    marked = scored.join(begun, "score", "left").withColumn("before", F.when(may, F.col("before")))
    columns = [*weighted.columns, "score"]
    rank = F.col("before") + F.row_number().over(Window.partitionBy("score").orderBy(id_col, "n_features", "weight"))
    return (marked.where("before is not null").withColumn("rank", rank)
            .select(*columns, F.when(F.col("rank") <= wanted, F.col("rank")).alias("rank"))
            .union(marked.where("before is null").select(*columns, F.lit(None).cast("long"))))


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT_DRAWN, longest_run: int = LONGEST_RUN,
             id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document's id, ``n_words``, ``n_features``, ``weight``, ``score`` and ``rank`` in the draw.

    ``target`` holds example texts in a column of the same name.  An empty
    target or corpus only counts nothing; repeated rows are documents of their own.
    """
    gains = bucket_gains(bucket_counts(docs, text_col, longest_run), bucket_counts(target, text_col, longest_run))
    return draw(importance_weights(docs, gains, id_col, text_col, longest_run), percent, id_col=id_col)
