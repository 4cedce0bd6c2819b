"""Roll analysis results up by issue category.

Every element of a result's ``issue_categories`` is one mention.  Mentions of
the same category are grouped by exact text (case and spaces matter; null
elements form one group).  A category's mean severity uses the notebook's
overall score once per mention, as the results table stores no per-issue
severity.

The category key has few distinct values, so a plain shuffle on it would put
a hot category in one task.  Aggregations on it are therefore two-level: the
first level groups on (category, notebook) or aggregates partially map-side,
and only small partial states reach the category-level shuffle.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codetrawl.functions.text import round_half_up_ratio
from codetrawl.operators.extract import run_timestamp
from codetrawl.operators.ranking import with_position


def issue_mentions(results: DataFrame) -> DataFrame:
    """One row per category element: notebook_path, position, issue_category,
    severity_score.  Empty lists give no rows."""
    return results.select(
        "notebook_path", "severity_score",
        F.posexplode("issue_categories").alias("pos", "issue_category"),
    ).select("notebook_path", (F.col("pos") + 1).cast("int").alias("position"),
             "issue_category", "severity_score")


def _per_category(mentions: DataFrame, key: str) -> DataFrame:
    """Mentions, severity sum and sorted distinct paths per category.

    First level: (category, notebook) groups collapse a notebook's repeated
    mentions.  Second level: per category, counts and sums are partial
    aggregates; the distinct path list is the output itself.
    """
    per_notebook = (mentions.groupBy(key, "notebook_path")
                    .agg(F.count(F.lit(1)).alias("m"),
                         F.sum("severity_score").alias("s")))
    return (per_notebook.groupBy(key)
            .agg(F.sum("m").alias("mentions"),
                 F.sum("s").alias("severity_sum"),
                 F.count(F.lit(1)).alias("notebooks"),
                 F.sort_array(F.collect_list("notebook_path")).alias("paths")))


def _counts_only(mentions: DataFrame, key: str) -> DataFrame:
    return (mentions.groupBy(key)
            .agg(F.count(F.lit(1)).alias("mentions"),
                 F.sum("severity_score").alias("severity_sum")))


def with_guidance(rows: DataFrame, category: str, fix_guidance: DataFrame) -> DataFrame:
    """``rows`` with ``fix_guidance``: the text of their category, else that of OTHER."""
    key = "__guidance_key"
    own = fix_guidance.select(F.col("category").alias(key), F.col("guidance").alias("own_text"))
    other = (fix_guidance.filter(F.col("category") == "OTHER")
             .select(F.lit(1).alias(key), F.col("guidance").alias("other_text")))
    return (rows.join(own, rows[category] == own[key], "left").withColumn(key, F.lit(1))
            .join(other, key, "left")
            .withColumn("fix_guidance", F.coalesce("own_text", "other_text"))
            .drop(key, "own_text", "other_text"))


def build_patterns(results: DataFrame, fix_guidance: DataFrame,
                   run_ts: datetime | None = None) -> DataFrame:
    """The optimization patterns table.

    pattern_name, occurrence_count (mentions), avg_severity (2 decimals,
    half up), affected_notebooks (distinct paths, sorted), fix_guidance (the
    category's text, else that of OTHER) and updated_at.
    """
    per = _per_category(issue_mentions(results), "issue_category")
    return with_guidance(per, "issue_category", fix_guidance).select(
        F.col("issue_category").alias("pattern_name"),
        F.col("mentions").cast("int").alias("occurrence_count"),
        round_half_up_ratio(F.col("severity_sum"), F.col("mentions"), 2).alias("avg_severity"),
        F.col("paths").alias("affected_notebooks"),
        "fix_guidance",
        run_timestamp(run_ts).alias("updated_at"))


def _null_last_asc(c: str) -> Column:
    return F.col(c).asc_nulls_last()


def pattern_summary(results: DataFrame) -> DataFrame:
    """rank, issue_category, occurrences, avg_severity (1 decimal),
    affected_notebooks; most frequent first."""
    per = _per_category(issue_mentions(results), "issue_category").select(
        "issue_category",
        F.col("mentions").cast("bigint").alias("occurrences"),
        round_half_up_ratio(F.col("severity_sum"), F.col("mentions"), 1).alias("avg_severity"),
        F.col("paths").alias("affected_notebooks"))
    ranked = with_position(per, [F.col("occurrences").desc(), _null_last_asc("issue_category")])
    return ranked.select("rank", "issue_category", "occurrences", "avg_severity",
                         "affected_notebooks")


def issues_by_category(results: DataFrame) -> DataFrame:
    """issue_category, count, avg_severity (1 decimal); by count descending."""
    per = _counts_only(issue_mentions(results), "issue_category")
    return per.select(
        "issue_category",
        F.col("mentions").cast("bigint").alias("count"),
        round_half_up_ratio(F.col("severity_sum"), F.col("mentions"), 1).alias("avg_severity"),
    ).orderBy(F.col("count").desc(), _null_last_asc("issue_category"))


def priority(avg: Column) -> Column:
    """HIGH at 7 and above, MEDIUM at 4 and above, else LOW."""
    return (F.when(avg >= 7, F.lit("HIGH")).when(avg >= 4, F.lit("MEDIUM"))
            .otherwise(F.lit("LOW")))


def priority_matrix(patterns: DataFrame) -> DataFrame:
    """Patterns banded by their stored mean severity, highest first."""
    return patterns.select(
        "pattern_name", "occurrence_count", "avg_severity",
        priority(F.col("avg_severity")).alias("priority"), "fix_guidance",
    ).orderBy(F.col("avg_severity").desc(), _null_last_asc("pattern_name"))


def guidance_by_frequency(patterns: DataFrame) -> DataFrame:
    """Stored patterns with guidance, most frequent first, with rank."""
    ranked = with_position(
        patterns.select("pattern_name", "occurrence_count", "avg_severity", "fix_guidance"),
        [F.col("occurrence_count").desc(), _null_last_asc("pattern_name")])
    return ranked.select("rank", "pattern_name", "occurrence_count", "avg_severity",
                         "fix_guidance")


def category_sets(results: DataFrame) -> DataFrame:
    """Per notebook, its sorted set of distinct non-null categories."""
    return results.select(
        "notebook_path",
        F.array_sort(F.array_distinct(F.filter("issue_categories", lambda c: c.isNotNull())))
        .alias("categories"))


def category_cooccurrence(results: DataFrame) -> DataFrame:
    """Unordered pairs of categories reported together, with notebook counts.

    Pairs are formed inside each notebook's own category set, which is bounded
    by the number of categories a reply names; no join between notebooks.
    """
    sets = category_sets(results)
    pairs = sets.select(F.explode(F.flatten(F.transform(
        "categories",
        lambda a, i: F.transform(F.slice("categories", i + 2, F.size("categories")),
                                 lambda b: F.struct(a.alias("category_a"), b.alias("category_b"))),
    ))).alias("p")).select("p.*")
    return pairs.groupBy("category_a", "category_b").agg(F.count(F.lit(1)).alias("notebooks"))


def approx_notebooks_per_category(results: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct notebooks per non-null category (HyperLogLog++).

    Each category keeps a fixed-size sketch; partial sketches merge after the
    shuffle, so memory does not grow with the number of notebooks.
    """
    m = issue_mentions(results).filter(F.col("issue_category").isNotNull())
    return (m.groupBy("issue_category")
            .agg(F.approx_count_distinct("notebook_path", rsd).cast("bigint").alias("est_notebooks")))
