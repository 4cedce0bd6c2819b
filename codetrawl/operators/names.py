"""Category names that are probably one name, spelled in several ways."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codetrawl.operators.analysis import distinct_calls, parse_replies

# Single-character edits that still count as a misspelling.
EDITS = 2


def category_names(model_replies: DataFrame, fix_guidance: DataFrame) -> DataFrame:
    """Every category that a successful call or the guidance names, as written, and its mentions."""
    calls = distinct_calls(parse_replies(model_replies).where("success"), ["issue_categories"])
    return (calls.select(F.explode("issue_categories").alias("name"), F.lit(1).alias("n"))
            .union(fix_guidance.select("category", F.lit(0))).where("name IS NOT NULL")
            .groupBy("name").agg(F.sum("n").alias("mentions")))


def _folded(name: Column) -> Column:
    """A name without white space around it, with the letters a to z as capitals."""
    letters = "abcdefghijklmnopqrstuvwxyz"
    return F.translate(F.regexp_replace(name, r"\A[ \t\r\n]+|[ \t\r\n]+\z", ""), letters, letters.upper())


def near_names(names: DataFrame) -> DataFrame:
    """Pairs of different names that at most :data:`EDITS` edits turn into one another.

    ``names`` has distinct ``name`` and ``mentions``.  Names are compared
    folded.  Cut into one piece more than there may be edits, a name shares a
    whole piece with every near one, moved by at most as many places.  So
    names meet in an equality join on these pieces, and the few pairs that
    share one are measured.
    """
    folded = names.select("name", "mentions", _folded(F.col("name")).alias("text"))
    parts = EDITS + 1
    cuts = F.explode(F.expr(f"transform(sequence(0, {EDITS}), k -> struct(k AS part, "
                            f"length div {parts} * k + least(k, length % {parts}) AS start, "
                            f"length div {parts} + int(k < length % {parts}) AS size))"))
    pieces = (folded.withColumn("length", F.length("text")).withColumn("cut", cuts)
              .select("length", "cut.part", F.expr("substring(text, cut.start + 1, cut.size)").alias("piece"),
                      F.struct("name", "mentions", "text").alias("a")))
    # A name looks for names of its own length and of up to EDITS letters fewer.
    looked_for = (
        folded.withColumn("length", F.explode(F.expr(f"sequence(greatest(length(text) - {EDITS}, 0), length(text))")))
        .withColumn("cut", cuts).withColumn("shift", F.explode(F.expr(f"sequence(-{EDITS}, {EDITS})")))
        .where("cut.start + shift >= 0")
        .select("length", "cut.part", F.expr("substring(text, cut.start + shift + 1, cut.size)").alias("piece"),
                F.struct("name", "mentions", "text").alias("b")))
    met = pieces.join(looked_for.distinct(), ["length", "part", "piece"]).where("a.name <> b.name")
    pairs = met.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    return (pairs.withColumn("distance", F.levenshtein("a.text", "b.text", EDITS)).where("distance >= 0")
            .select(F.col("a.name").alias("name_a"), F.col("b.name").alias("name_b"), "distance",
                    F.col("a.mentions").alias("mentions_a"), F.col("b.mentions").alias("mentions_b")))
