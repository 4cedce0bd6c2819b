"""Reports over the inventory and the analysis results.

Inputs named ``analyses`` are the output of
:func:`codetrawl.operators.analysis.analyses`: the results columns plus the
chosen call's ``success`` flag and ``call_requested_at`` and the notebook's
language and source, so a report extracts the sources once at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from codetrawl.functions.text import folder_of, round_half_up_ratio, severity_band
from codetrawl.operators.discovery import NOTEBOOK
from codetrawl.operators.ranking import with_position

NO_OPTIMIZATION = "No optimization provided"


def _by_severity() -> list[Column]:
    return [F.col("severity_score").desc(), F.col("notebook_path").asc()]


def severity_distribution(results: DataFrame) -> DataFrame:
    """Counts per severity band and the mean score (1 decimal).

    Failed analyses have score 0 and count as low.  Empty input gives a count
    of 0 and nulls elsewhere.
    """
    score = F.col("severity_score")
    return results.agg(
        F.count(F.lit(1)).alias("total_notebooks"),
        F.sum(F.when(score >= 7, 1).otherwise(0)).cast("bigint").alias("high_severity"),
        F.sum(F.when(score.between(4, 6), 1).otherwise(0)).cast("bigint").alias("medium_severity"),
        F.sum(F.when(score <= 3, 1).otherwise(0)).cast("bigint").alias("low_severity"),
        F.sum(score).alias("_sum"),
    ).select("total_notebooks", "high_severity", "medium_severity", "low_severity",
             round_half_up_ratio(F.col("_sum"), F.col("total_notebooks"), 1).alias("avg_severity"))


def results_by_severity(results: DataFrame) -> DataFrame:
    """All results, most severe first, with their 1-based rank."""
    ranked = with_position(
        results.select("notebook_path", "severity_score", "estimated_impact",
                       "issue_categories", "reasoning"), _by_severity())
    return ranked.select("rank", "notebook_path", "severity_score", "estimated_impact",
                         "issue_categories", "reasoning")


def high_priority_notebooks(results: DataFrame, threshold: int = 7) -> DataFrame:
    """Results scoring ``threshold`` or more, most severe first, ranked."""
    return results_by_severity(results.filter(F.col("severity_score") >= threshold))


def all_results_provenance(results: DataFrame) -> DataFrame:
    """All results with model and analysis time, most severe first, ranked."""
    ranked = with_position(
        results.select("notebook_path", "severity_score", "estimated_impact",
                       "issue_categories", "reasoning", "model_used", "analyzed_at"),
        _by_severity())
    return ranked.select("rank", "notebook_path", "severity_score", "estimated_impact",
                         "issue_categories", "reasoning", "model_used", "analyzed_at")


def analyzed_paths(results: DataFrame) -> DataFrame:
    """Distinct result paths, failures included."""
    return results.select("notebook_path").distinct()


def notebook_lookup(analyses: DataFrame, path: str) -> DataFrame:
    """The stored analysis and source of one notebook by its exact path.

    The path is bound as a literal value, never pasted into SQL text, so
    quotes, '%' and '_' are ordinary characters.
    """
    return analyses.filter(F.col("notebook_path") == F.lit(path)).select(
        "notebook_path", "severity_score", "estimated_impact", "issue_categories",
        "reasoning", "optimized_code", "code_content")


def code_comparison(analyses: DataFrame) -> DataFrame:
    """Original source next to the rewrite and the findings."""
    rewrite = F.coalesce(F.nullif(F.col("optimized_code"), F.lit("")), F.lit(NO_OPTIMIZATION))
    return analyses.select(
        "notebook_path", "severity_score", "estimated_impact", "issue_categories",
        "reasoning", F.col("code_content").alias("original_code"), rewrite.alias("optimized_code"))


def severity_by_language(analyses: DataFrame) -> DataFrame:
    """Per inventory language: notebooks, failed, high severity, mean score."""
    score = F.col("severity_score")
    agg = analyses.groupBy("language").agg(
        F.count(F.lit(1)).alias("notebooks"),
        F.count_if(~F.col("success")).alias("failed"),
        F.count_if(score >= 7).alias("high_severity"),
        F.sum(score).alias("_sum"))
    return agg.select("language", "notebooks", "failed", "high_severity",
                      round_half_up_ratio(F.col("_sum"), F.col("notebooks"), 2).alias("avg_severity"))


def severity_by_root(discovery: DataFrame, analyses: DataFrame) -> DataFrame:
    """Per enabled root with analysed notebooks: counts, worst and mean score.

    A root can own a third of all notebooks; the aggregation is partial
    before its shuffle, so only per-task partial sums travel.
    """
    a = analyses.select("notebook_path", "severity_score", "success")
    joined = discovery.select("root_id", "root_path", "notebook_path").join(a, "notebook_path", "inner")
    score = F.col("severity_score")
    agg = joined.groupBy("root_id", "root_path").agg(
        F.count(F.lit(1)).alias("notebooks"),
        F.count_if(score >= 7).alias("high_severity"),
        F.count_if(~F.col("success")).alias("failed"),
        F.max(score).alias("max_severity"),
        F.sum(score).alias("_sum"))
    return agg.select("root_id", "root_path", "notebooks", "high_severity", "failed",
                      "max_severity",
                      round_half_up_ratio(F.col("_sum"), F.col("notebooks"), 2).alias("avg_severity"))


def directory_hotspots(results: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` folders with the most high-severity notebooks directly inside."""
    per = results.groupBy(folder_of(F.col("notebook_path")).alias("folder")).agg(
        F.count(F.lit(1)).alias("notebooks"),
        F.count_if(F.col("severity_score") >= 7).alias("high_severity"),
        F.sum(F.size("issue_categories")).cast("bigint").alias("mentions"))
    order = [F.col("high_severity").desc(), F.col("notebooks").desc(), F.col("folder").asc()]
    top = per.orderBy(*order).limit(n)
    # At most n rows remain, so a single ordered window is bounded.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "folder", "notebooks", "high_severity", "mentions")


def folder_prefixes(path: Column) -> Column:
    """Every folder of a path: prefixes ending before each '/' past the first
    character ('/a/b/c' gives '/a' and '/a/b')."""
    parts = F.split(path, "/", -1)
    prefixes = F.transform(F.sequence(F.lit(1), F.greatest(F.size(parts) - 1, F.lit(1))),
                           lambda i: F.array_join(F.slice(parts, 1, i), "/"))
    return F.when(F.size(parts) > 1, F.filter(prefixes, lambda p: F.length(p) > 0)) \
        .otherwise(F.array().cast("array<string>"))


def directory_subtree_rollup(analyses: DataFrame) -> DataFrame:
    """Per folder at every level: results below it at any depth."""
    exploded = analyses.select(F.explode(folder_prefixes(F.col("notebook_path"))).alias("folder"),
                               "severity_score", "success")
    agg = exploded.groupBy("folder").agg(
        F.count(F.lit(1)).alias("notebooks"),
        F.count_if(F.col("severity_score") >= 7).alias("high_severity"),
        F.count_if(~F.col("success")).alias("failed"),
        F.max("severity_score").alias("max_severity"))
    depth = (F.length("folder") - F.length(F.regexp_replace("folder", "/", ""))).cast("int")
    return agg.select("folder", depth.alias("depth"), "notebooks", "high_severity", "failed",
                      "max_severity")


def unanalyzed_notebooks(inventory: DataFrame, model_replies: DataFrame) -> DataFrame:
    """Inventory notebooks that never received a model call."""
    called = model_replies.select("notebook_path")
    return inventory.select("notebook_path", "language", "size_bytes") \
        .join(called, "notebook_path", "left_anti")


def orphan_replies(inventory: DataFrame, model_replies: DataFrame,
                   workspace_objects: DataFrame) -> DataFrame:
    """Reply paths no longer in the inventory, with whether they are listed."""
    calls = (model_replies.groupBy("notebook_path")
             .agg(F.count_distinct("call_id").alias("calls"),
                  F.max("requested_at").alias("last_requested_at")))
    orphans = calls.join(inventory.select("notebook_path"), "notebook_path", "left_anti")
    listed = (workspace_objects.filter(F.col("object_type") == NOTEBOOK)
              .select(F.col("path").alias("notebook_path")).distinct()
              .withColumn("listed", F.lit(True)))
    return orphans.join(listed, "notebook_path", "left").select(
        "notebook_path", "calls", "last_requested_at",
        F.coalesce(F.col("listed"), F.lit(False)).alias("listed"))


def stale_analyses(analyses: DataFrame, workspace_objects: DataFrame) -> DataFrame:
    """Notebooks modified after the call their stored analysis came from."""
    modified = (workspace_objects.filter(F.col("object_type") == NOTEBOOK)
                .groupBy(F.col("path").alias("notebook_path"))
                .agg(F.max("modified_at").alias("modified_at")))
    chosen = analyses.filter(F.col("call_id").isNotNull()).select(
        "notebook_path", F.col("call_requested_at").alias("analyzed_call_at"))
    joined = (chosen.join(modified, "notebook_path", "inner")
              .filter(F.col("modified_at") > F.col("analyzed_call_at")))
    lag = (F.unix_micros("modified_at") - F.unix_micros("analyzed_call_at")) / F.lit(3_600_000_000.0)
    return joined.select("notebook_path", "modified_at", "analyzed_call_at",
                         lag.cast("double").alias("lag_hours"))


# Relative accuracy of percentile estimates: the rank error is at most
# n / QUANTILE_ACCURACY, far inside one percent of n.
QUANTILE_ACCURACY = 10_000


def approx_severity_quantiles(analyses: DataFrame) -> DataFrame:
    """Per language: exact n and approximate p50/p90/p99 severity."""
    q = F.percentile_approx("severity_score", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    agg = analyses.groupBy("language").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select("language", "n", *[F.col("q")[i].cast("int").alias(name)
                                         for i, name in enumerate(["p50", "p90", "p99"])])


def approx_code_size_quantiles(inventory: DataFrame) -> DataFrame:
    """Per language: exact n and max, approximate p50/p90/p99 size."""
    q = F.percentile_approx("size_bytes", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    agg = inventory.groupBy("language").agg(F.count(F.lit(1)).alias("n"), q.alias("q"),
                                            F.max("size_bytes").alias("max_size"))
    return agg.select("language", "n", *[F.col("q")[i].cast("bigint").alias(name)
                                         for i, name in enumerate(["p50", "p90", "p99"])],
                      "max_size")


def review_sample_by_band(results: DataFrame, k: int = 25, seed: int = 0) -> DataFrame:
    """A seeded uniform sample of min(k, band size) notebooks per band.

    Each notebook gets a pseudo-random key from a hash of the seed and its
    path; the sample is the k smallest keys per band.  The filter on the row
    number becomes a per-task group limit before the shuffle, so each task
    forwards at most k rows per band.
    """
    band = severity_band(F.col("severity_score"))
    keyed = results.select(band.alias("band"), "notebook_path", "severity_score",
                           F.xxhash64(F.lit(seed), F.col("notebook_path")).alias("_key"))
    w = Window.partitionBy("band").orderBy("_key", "notebook_path")
    return (keyed.withColumn("_rn", F.row_number().over(w))
            .filter(F.col("_rn") <= k)
            .select("band", "notebook_path", "severity_score"))
