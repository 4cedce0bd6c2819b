"""Mix sources to target weights by Pareto order sampling.

Every source has a target number of words.  A document is due
``target / source size`` copies of itself; the whole copies are certain, and
the fraction left is its inclusion probability in a draw without replacement.
The draw ranks documents by Pareto's ratio, the odds of a random number over
the document's inclusion odds, and takes them in that order until the
source's target is filled, so the size of the sample is fixed, not random.

The order is never built for a whole source.  Ratios are counted in
:data:`BINS` bins per source first; only documents of the one bin in which the
target is reached are ranked among each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from codetrawl.llm.tables import keep

BINS = 1 << 16
MAX_COPIES = 2
# Weights of the sources in order of their names, repeating.
WEIGHTS = (5, 2, 1)
# What the mix holds, as a share of all words.
SHARE = 1.5


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, total_share: float = SHARE, weights: tuple[int, ...] = WEIGHTS,
                   max_copies: int = MAX_COPIES) -> DataFrame:
    """``sizes`` (source, source_size) with the ``target`` words of each source.

    Sources take ``weights`` in the order of their names, null last, and share
    ``total_share`` of all words in proportion; a source stops at
    ``max_copies`` times its size and what is over goes to the others by
    weight.  The table has one row per source, so it is handled in one task.
    """
    names = Window.orderBy(F.col("source").asc_nulls_last())
    limit = F.col("source_size") * F.lit(max_copies)
    # Sources reach their limit in the order of limit by weight; those before the first that
    # stays under it are full, and the others share what is left.
    filling = Window.orderBy(F.col("fills_at"), F.col("place"))
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(0))
    return (
        sizes.withColumn("place", F.row_number().over(names) - 1)
        .withColumn("weight", F.get(F.array(*map(F.lit, weights)), F.col("place") % len(weights)).cast("double"))
        .withColumn("fills_at", limit / F.col("weight"))
        .withColumn("left", F.sum("source_size").over(everything) * F.lit(total_share)
                    - F.coalesce(F.sum(limit).over(before), F.lit(0)))
        .withColumn("heavy", F.sum("weight").over(everything)
                    - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
        .withColumn("level", F.col("left") / F.col("heavy"))
        # The level only rises while sources are filled, so the first open source has the final one.
        .withColumn("level", F.min(F.when(F.col("fills_at") >= F.col("level"), F.struct("fills_at", "level")))
                    .over(everything)["level"])
        .withColumn("target", F.least(limit.cast("double"), F.coalesce(F.col("level") * F.col("weight"), limit)))
        .select("source", "source_size", "target")
    )


def _drawn(rows: DataFrame, sources: DataFrame, max_copies: int) -> DataFrame:
    """Rows with their source's numbers, whole copies and place in the draw."""
    due = F.coalesce(F.try_divide(F.col("target") * F.col("liking"), F.col("liked")), F.lit(0.0))
    chance = (F.shiftrightunsigned("draw", 11) + 0.5) / float(1 << 53)
    odds = F.try_divide(chance / (1 - chance), F.col("part") / (1 - F.col("part")))
    return (
        rows.join(sources.withColumnRenamed("source", "_s"), F.col("source").eqNullSafe(F.col("_s"))).drop("_s")
        .withColumn("due", F.least(due, F.lit(float(max_copies))))
        .withColumn("whole", F.floor("due"))
        .withColumn("part", F.col("due") - F.col("whole"))
        .withColumn("order", F.when(F.col("part") > 0, odds / (1 + odds)))
        .withColumn("bin", F.floor(F.col("order") * BINS))
    )


def _rows(docs: DataFrame, preference: str | None, seed: int) -> DataFrame:
    liking = F.lit(1.0) if preference is None else F.greatest(
        F.coalesce(F.col(preference).cast("double"), F.lit(0.0)), F.lit(0.0))
    return docs.withColumns({"liking": liking, "draw": F.xxhash64(F.lit(seed), "doc_id", F.length("text"))})


def _sources(rows: DataFrame, total_share: float, weights: tuple[int, ...], max_copies: int) -> DataFrame:
    """Per source its target and the last document that the draw takes."""
    sums = keep(rows.groupBy("source").agg(F.sum("size").alias("source_size"),
                                           F.sum(F.col("size") * F.col("liking")).alias("liked")))
    targets = source_targets(sums.select("source", "source_size"), total_share, weights, max_copies)
    same = F.col("source").eqNullSafe(F.col("_s"))
    targets = keep(targets.join(sums.select(F.col("source").alias("_s"), "liked"), same).drop("_s"))

    drawn = _drawn(rows, targets, max_copies)
    upto = Window.partitionBy("source").orderBy("bin")
    edges = keep(
        drawn.groupBy("source", "bin").agg(F.sum("size").alias("n"), F.sum(F.col("size") * F.col("whole")).alias("sure"),
                                           F.first("target").alias("target"))
        .withColumn("open", F.col("target") - F.sum("sure").over(Window.partitionBy("source")))
        .where(F.col("bin").isNotNull())
        .withColumn("before", F.sum("n").over(upto) - F.col("n"))
        .where(F.col("before") + F.col("n") > F.col("open"))
        .groupBy(F.col("source").alias("_s"))
        .agg(F.min("bin").alias("last"), F.min_by(F.col("open") - F.col("before"), "bin").alias("gap")))
    # A document is taken while more than half of it still fits the gap.
    ranked = Window.partitionBy("source").orderBy("order", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    cuts = (
        drawn.join(edges, same & (F.col("bin") == F.col("last")))
        .where(F.col("size") > 0)
        .withColumn("filled", F.sum("size").over(ranked) - F.col("size") / 2).where(F.col("filled") <= F.col("gap"))
        .groupBy(F.col("source").alias("_c")).agg(F.max(F.struct("order", "doc_id")).alias("cut"))
    )
    return keep(targets.join(edges.drop("gap"), same, "left").drop("_s")
                .join(cuts, F.col("source").eqNullSafe(F.col("_c")), "left").drop("_c"))


def _copies() -> Column:
    taken = F.col("last").isNull() | (F.col("bin") < F.col("last")) | (
        (F.col("bin") == F.col("last")) & (F.struct("order", "doc_id") <= F.col("cut")))
    return (F.col("whole") + F.coalesce(F.col("bin").isNotNull() & taken, F.lit(False)).cast("long")).cast("long")


def mix(docs: DataFrame, total_share: float = SHARE, weights: tuple[int, ...] = WEIGHTS,
        max_copies: int = MAX_COPIES, seed: int = 0, preference: str | None = None) -> DataFrame:
    """How often each document goes into the mix.

    ``docs`` has ``doc_id``, ``text`` and ``source``.  Returns doc_id, size
    (words), source_size, target, ``copies`` and ``taken`` (words, repeats
    counted), one row per input row.  ``preference`` names a column of positive
    numbers that raise a document's share within its source; by default all
    documents of a source are due the same number of copies.  While no number is
    more than twice another, every source can still be taken ``max_copies`` times.  Null sources form
    a source of their own, a source without words is not taken, repeated rows
    are drawn together, and the same rows and seed always give the same mix.
    """
    rows = keep(_rows(docs, preference, seed).select(
        "doc_id", "source", word_count(F.col("text")).alias("size"), "liking", "draw"))
    sources = _sources(rows, total_share, weights, max_copies)
    copies = _copies()
    return _drawn(rows, sources, max_copies).select(
        "doc_id", "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken"))


def repeat(docs: DataFrame, total_share: float = SHARE, weights: tuple[int, ...] = WEIGHTS,
           max_copies: int = MAX_COPIES, seed: int = 0, preference: str | None = None) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as :func:`mix` takes it, columns unchanged."""
    rows = _rows(docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"), "doc_id", "source", "text",
                             *([preference] if preference else [])), preference, seed)
    narrow = keep(rows.select("doc_id", "source", word_count(F.col("text")).alias("size"), "liking", "draw"))
    sources = _sources(narrow, total_share, weights, max_copies)
    return (_drawn(rows.drop("text"), sources, max_copies)
            .select("_row", F.explode(F.array_repeat(F.lit(0), _copies().cast("int")))).select("_row.*"))
