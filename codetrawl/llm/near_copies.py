"""Find near copies of documents by order min-hashing and banded alignment.

A text is its sequence of five-word shingles.  One sketch takes the few
shingles that a random order puts first, each labelled with its occurrence,
and keeps them in the order of the text; two texts share it when they hold
the same shingles in the same order, which follows their edit similarity.
Texts that share sketches become candidates, and an alignment of their words
within a band decides.

Two texts are near copies when the words that align in order make up
:data:`SIMILARITY` or more of all words of the two, shared ones counted once.
Classes are what links of near copies connect.  Sketches find texts with one
word in twenty changed with a chance of 99 %, and texts of which at least
:data:`SIMILARITY` of the shingles align practically always.

Groups are never expanded into all pairs.  A text is first compared with the
one that it shares most sketches with, and then only with texts that this has
not put into its class yet.  Of a bucket's members, only the :data:`LEADERS`
best-connected ones are compared with the others, which is every pair in
buckets up to that size, and in larger ones the texts that the others were
copied from.  Where a larger bucket is not one class after that, such as texts
that share a template, its texts are split by their rarest shingles: two texts
with that share of aligned shingles always have one of these in common, so no
such link is lost.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from codetrawl.llm.components import components
from codetrawl.llm.tables import keep, per_worker

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# Sketches per text and shingles in each: a pair at the threshold shares one with a chance of
# about one half, and misses two or more of all 24 with about one in a million.
SKETCHES = 24
SKETCH_SHINGLES = 3
SHARED_SKETCHES = 2
LEADERS = 8
# Slots of the table that tells rare shingles from common ones.
COUNTED_SLOTS = 1 << 20
# Shingles times sketches that are hashed at once.
HASHED_AT_ONCE = 1 << 21
REMEMBERED_WORDS = 340_000

_WORD = re.compile(r"\w+")


class _WordHashes(dict):
    def __missing__(self, word):
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = h = xxhash.xxh64_intdigest(word)
        return h


def word_hashes(text: str, hashes: dict) -> np.ndarray:
    """Hashes of the words of a text, in order: lower-cased runs of letters, digits and underscores."""
    words = _WORD.findall(text.lower())
    return np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))


def shingles(text: str, hashes: dict) -> np.ndarray:
    """Hashes of the five-word shingles of a text, in order.

    A text of fewer than five words is one shingle, one without words has none.
    """
    h = word_hashes(text, hashes)
    if not len(h):
        return h
    width = min(SHINGLE_WORDS, len(h))
    out = np.zeros(len(h) - width + 1, np.uint64)
    for i in range(width):
        out = (out ^ h[i:len(h) - width + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return out


def _with_occurrence(x: np.ndarray) -> np.ndarray:
    """Shingles mixed with how often each has come before."""
    order = np.argsort(x, kind="stable")
    y = x[order]
    new = np.append(True, y[1:] != y[:-1])
    if new.all():
        return x
    place = np.arange(len(x))
    seen = np.empty(len(x), np.uint64)
    seen[order] = place - np.maximum.accumulate(np.where(new, place, 0))
    return x ^ (seen * np.uint64(0xD6E8FEB86659FD93))


def order_sketches(x: np.ndarray) -> np.ndarray:
    """The sketches of a shingle sequence, each as one number; short ones take all shingles."""
    rng = np.random.default_rng(7)
    factor = rng.integers(1, 1 << 63, SKETCHES, np.uint64) * np.uint64(2) + np.uint64(1)
    x = _with_occurrence(x)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    take = min(SKETCH_SHINGLES, len(x))
    out = np.zeros(SKETCHES, np.uint64)
    step = max(1, HASHED_AT_ONCE // len(x))
    for a in range(0, SKETCHES, step):
        rank = x * factor[a:a + step, None]
        rank ^= rank >> np.uint64(31)
        first = np.sort(np.argpartition(rank, take - 1, axis=1)[:, :take], axis=1) if take < len(x) \
            else np.tile(np.arange(take), (len(rank), 1))
        for i in range(take):
            out[a:a + step] = (out[a:a + step] ^ x[first[:, i]]) * np.uint64(0x9E3779B97F4A7C15)
            out[a:a + step] ^= out[a:a + step] >> np.uint64(29)
    return out ^ factor


def aligned_similarity(a: np.ndarray, b: np.ndarray, least: float = SIMILARITY) -> float:
    """Aligned items of two sequences over all their items; 0 when it is under ``least``.

    The longest common subsequence, found bit-parallel.  Only items at most
    ``band`` places apart may align: with more insertions than that the pair
    is under the threshold anyway.
    """
    if a is b or (len(a) == len(b) and (a == b).all()):
        return 1.0
    band = int((1 - least) * (len(a) + len(b)) / (1 + least)) + 2
    if abs(len(a) - len(b)) > band:
        return 0.0
    short = min(len(a), len(b))
    head = np.flatnonzero(a[:short] != b[:short])
    head = int(head[0]) if len(head) else short
    tail = np.flatnonzero(a[head:][::-1][:short - head] != b[head:][::-1][:short - head])
    tail = int(tail[0]) if len(tail) else short - head
    x, y = a[head:len(a) - tail].tolist(), b[head:len(b) - tail].tolist()
    common = set(x) & set(y)
    most = head + tail + min(len(x), len(y), sum(s in common for s in x))
    if most / (len(a) + len(b) - most) < least:
        return 0.0
    places: dict[int, int] = {}
    for i, s in enumerate(x):
        if s in common:
            places[s] = places.get(s, 0) | 1 << i
    everything = (1 << len(x)) - 1
    open_, window = everything, (1 << 2 * band + 1) - 1
    for j, s in enumerate(y):
        if s in common:
            near = window << j - band if j >= band else window >> band - j
            match = open_ & places[s] & near
            if match:
                open_ = (open_ + match | open_ - match) & everything
    aligned = head + tail + len(x) - open_.bit_count()
    similarity = aligned / (len(a) + len(b) - aligned)
    return similarity if similarity >= least else 0.0


def _text_key(text: Column) -> Column:
    """The digest of a text, null if there is no text."""
    return F.unhex(F.md5(F.nullif(text, F.lit(""))))


def _sketched(docs: DataFrame) -> DataFrame:
    """key (of the text), doc_id and sketches of every document; texts without words have no sketches."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = per_worker("word hashes", _WordHashes)
        for batch in batches:
            out = [x if x is None or not len(x) else order_sketches(x).view(np.int64)
                   for x in (shingles(t.as_py() or "", hashes) for t in batch.column(2))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(out, pa.list_(pa.int64()))], ["key", "doc_id", "sketches"])

    rows = docs.select(_text_key(F.col("text")).alias("key"), "doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(sketch, f"key binary, doc_id {kind}, sketches array<long>")


def _join_split(left: DataFrame, right: DataFrame, on: str, how: str = "inner") -> DataFrame:
    """Join on ``on`` and its hash: Spark then shuffles both sides and can split a hot key."""
    again = f"_{on}_hash"
    return left.withColumn(again, F.xxhash64(on)).join(
        right.withColumn(again, F.xxhash64(on)), [on, again], how).drop(again)


def _bucket_members(texts: DataFrame) -> DataFrame:
    """sketch, key and the bucket's number of members, for sketches that several texts share."""
    slots = texts.select("key", F.explode("sketches").alias("sketch"))
    shared = slots.groupBy("sketch").agg(F.count("*").alias("members")).where("members > 1")
    return keep(_join_split(slots, shared, "sketch"))


def _candidates(members: DataFrame) -> DataFrame:
    """Pairs of text keys (a, b) that share enough sketches, one of them a leader, and how many they share."""
    standing = members.groupBy("key").agg(F.sum("members").alias("standing"))
    members = members.join(standing, "key").select("sketch", "key", "standing")
    best = Window.partitionBy("sketch").orderBy(F.desc("standing"), "key")
    leaders = (members.withColumn("place", F.row_number().over(best)).where(F.col("place") <= LEADERS)
               .select("sketch", F.col("key").alias("leader")))
    return (
        _join_split(members, leaders, "sketch").where("key <> leader")
        .groupBy(F.least("key", "leader").alias("a"), F.greatest("key", "leader").alias("b"))
        .agg(F.countDistinct("sketch").alias("shared"))
        .where(F.col("shared") >= SHARED_SKETCHES)
    )


def _strongest(pairs: DataFrame) -> DataFrame:
    """The pair of every text with the one that it shares most sketches with."""
    ends = pairs.select(F.col("a").alias("key"), F.struct("shared", F.col("b").alias("other")).alias("near")).union(
        pairs.select("b", F.struct("shared", "a")))
    best = ends.groupBy("key").agg(F.max("near").alias("near"))
    return best.select(F.least("key", "near.other").alias("a"), F.greatest("key", "near.other").alias("b")).distinct()


def _apart(pairs: DataFrame, linked: DataFrame) -> DataFrame:
    """The pairs whose texts are not in one component yet; the others can't change a class."""
    for end in ("a", "b"):
        pairs = _join_split(pairs, linked.select(F.col("node").alias(end), F.col("component").alias(f"{end}_in")), end, "left")
    return pairs.where(F.coalesce("a_in", "a") != F.coalesce("b_in", "b")).select("a", "b")


def _read(docs: DataFrame, texts: DataFrame, keys: DataFrame) -> DataFrame:
    """key and text of the texts in ``keys``."""
    # One document stands for each text, so copies are not read along.
    wanted = keys.join(texts.select("key", "doc_id"), "key")
    source = docs.select(F.col("doc_id").alias("id"), "text")
    return keep(
        source.join(wanted, F.col("id").eqNullSafe(F.col("doc_id")) & (_text_key(F.col("text")) == F.col("key")))
        .groupBy("key").agg(F.first("text").alias("text")))


def rarest_shingles(x: np.ndarray, counted: np.ndarray) -> tuple[np.ndarray, int]:
    """The shingles of a text by which its near copies are found, the rarest first.

    With all shingles in one order, two near copies share one of these, and it
    is among the first few (their number is returned too) of the shorter text:
    otherwise fewer shingles are left in common than near copies need.
    """
    x = _with_occurrence(x)
    x = x[np.lexsort((x, counted[x % np.uint64(len(counted))]))]
    as_longer = int(np.ceil(SIMILARITY * len(x) - 1e-6))
    as_shorter = int(np.ceil(2 * SIMILARITY / (1 + SIMILARITY) * len(x) - 1e-6))
    return x[:len(x) - as_longer + 1], len(x) - as_shorter + 1


def _shingle_counts(read: DataFrame) -> np.ndarray:
    """How often shingles occur in the texts, by slot; any table keeps all pairs, a good one makes few."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, total = per_worker("word hashes", _WordHashes), np.zeros(COUNTED_SLOTS, np.int64)
        for batch in batches:
            for text in batch.column(0):
                slots = _with_occurrence(shingles(text.as_py(), hashes)) % np.uint64(COUNTED_SLOTS)
                np.add.at(total, slots.astype(np.int64), 1)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["slot", "n"])

    table = (read.select("text").mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n"))
             .where("n > 1").toArrow())
    counted = np.ones(COUNTED_SLOTS, np.int64)
    counted[table["slot"].to_numpy()] = table["n"].to_numpy()
    return counted


def _unsettled(members: DataFrame, linked: DataFrame) -> DataFrame:
    """key and component of the texts in buckets that leaders don't cover and that are not one class yet."""
    large = (members.where(F.col("members") > LEADERS + 1)
             .join(linked.withColumnRenamed("node", "key"), "key", "left")
             .withColumn("component", F.coalesce("component", "key")))
    split = (large.groupBy("sketch").agg(F.min("component").alias("least"), F.max("component").alias("most"))
             .where("least <> most").select("sketch"))
    return keep(_join_split(large.select("sketch", "key", "component"), split, "sketch").select("key", "component").distinct())


def _remaining_candidates(read: DataFrame, unsettled: DataFrame) -> DataFrame:
    """All pairs (a, b) of unsettled texts in different components that may share enough aligned shingles."""
    counts = read.sparkSession.sparkContext.broadcast(_shingle_counts(read))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = per_worker("word hashes", _WordHashes)
        for batch in batches:
            for key, component, text in zip(*batch.columns):
                x = shingles(text.as_py(), hashes)
                rare, first = rarest_shingles(x, counts.value)
                n = len(rare)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([key.as_py()] * n, pa.binary()), pa.array([component.as_py()] * n, pa.binary()),
                     pa.array(rare.view(np.int64)), pa.array(np.full(n, len(x))), pa.array(len(x) - np.arange(n)),
                     pa.array(np.arange(n) < first)], ["key", "component", "shingle", "size", "left", "first"])

    rows = keep(read.join(unsettled, "key").select("key", "component", "text").mapInArrow(
        split, "key binary, component binary, shingle long, size long, left long, first boolean"))
    shorter = rows.where("first").select("shingle", *[F.col(c).alias(f"{c}_a") for c in ("key", "component", "size", "left")])
    longer = rows.select("shingle", *[F.col(c).alias(f"{c}_b") for c in ("key", "component", "size", "left")])
    # No more shingles can align than either text has left from the shared one on.
    most = F.least("left_a", "left_b")
    return (
        _join_split(shorter, longer, "shingle")
        .where((F.col("component_a") != F.col("component_b")) & (F.col("size_a") <= F.col("size_b"))
               & (most >= SIMILARITY * (F.col("size_a") + F.col("size_b") - most) - 1e-6))
        .select(F.least("key_a", "key_b").alias("a"), F.greatest("key_a", "key_b").alias("b")).distinct()
    )


def _links(read: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs whose texts align."""

    def verify(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = per_worker("word hashes", _WordHashes)
        for frame in frames:
            near = [aligned_similarity(word_hashes(a, hashes), word_hashes(b, hashes)) > 0
                    for a, b in zip(frame["text_a"], frame["text_b"])]
            yield frame.loc[near, ["a", "b"]]

    both = _join_split(pairs, read.select(F.col("key").alias("a"), F.col("text").alias("text_a")), "a")
    both = _join_split(both, read.select(F.col("key").alias("b"), F.col("text").alias("text_b")), "b")
    return both.mapInPandas(verify, "a binary, b binary")


def _linked(docs: DataFrame, texts: DataFrame) -> DataFrame:
    """node and component of all texts that have near copies."""
    members = _bucket_members(texts)
    pairs = keep(_candidates(members))
    ends = pairs.select(F.col("a").alias("key")).union(pairs.select("b")).distinct()
    read = _read(docs, texts, ends)
    links = keep(_links(read, _strongest(pairs)))
    linked = components(links)
    more = keep(_links(read, keep(_apart(pairs, linked))))
    if not more.isEmpty():
        links = links.union(more)
        linked = components(links)
    unsettled = _unsettled(members, linked)
    if unsettled.isEmpty():
        return linked
    read = _read(docs, texts, unsettled.select("key"))
    more = keep(_links(read, keep(_remaining_candidates(read, unsettled))))
    return linked if more.isEmpty() else components(links.union(more))


def near_copy_classes(docs: DataFrame) -> DataFrame:
    """One row per document: ``key``, ``doc_id``, ``class_id`` and ``kept``.

    ``docs`` has ``doc_id`` and ``text``.  ``class_id`` is the smallest doc_id
    of the document's class, and ``kept`` marks the documents with that id and
    the text it stands for.  Copies of one text are always in one class, and
    texts without words, such as rulers, have no other near copies.  Null and
    empty texts are nobody's copy: each is a class of its own, with a null
    ``key``.  A null doc_id counts as larger than any other; repeated rows get
    a row each.
    """
    sketched = keep(_sketched(docs.select("doc_id", "text")))
    texts = keep(sketched.where("key is not null").groupBy("key").agg(F.min("doc_id").alias("doc_id"), F.first("sketches").alias("sketches")))
    linked = _linked(docs, texts)
    classes = texts.select("key", "doc_id").join(linked.withColumnRenamed("node", "key"), "key", "left")
    classes = classes.withColumn("component", F.coalesce("component", "key"))
    first = classes.groupBy("component").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("none"), F.col("doc_id").alias("id"), "key")).alias("first"))
    classes = keep(_join_split(classes.select("component", "key"), first, "component").select(
        "key", F.col("first.id").alias("class_id"), (F.col("first.key") == F.col("key")).alias("stands")))
    alone = sketched.where("key is null").select("key", "doc_id", F.col("doc_id").alias("class_id"), F.lit(True).alias("kept"))
    return _join_split(sketched.where("key is not null").select("key", "doc_id"), classes, "key").select(
        "key", "doc_id", "class_id", (F.col("stands") & F.col("doc_id").eqNullSafe(F.col("class_id"))).alias("kept")).union(alone)


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each class of near copies, columns unchanged.

    The document with the smallest doc_id stays, once if its row is repeated.
    Documents without text stay as they are.
    """
    kept = (near_copy_classes(docs).where("kept and key is not null").groupBy("key", "doc_id")
            .agg(F.count("*").alias("rows")))
    filled = F.coalesce(F.col("text") != "", F.lit(False))
    # The documents' own columns stay inside one, so that no name of theirs can clash.
    once = (docs.where(filled).select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))
            .join(kept, F.col("doc.doc_id").eqNullSafe(F.col("doc_id")) & (_text_key(F.col("doc.text")) == F.col("key"))))
    single = once.where("rows = 1").select("doc.*")
    repeated = once.where("rows > 1").dropDuplicates(["doc_id", "key"]).select("doc.*")
    return single.union(repeated).union(docs.where(~filled))
