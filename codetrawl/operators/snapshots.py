"""What changed between the audit's full crawls, and summaries that answer any span of runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from codetrawl.functions import decode
from codetrawl.operators.analysis import distinct_calls, parse_replies
from codetrawl.operators.similarity import text_digest

# Sizes of the sketches: distinct notebooks are estimated within 1 %, ranks within half a percent.
DISTINCT_LOG_SIZE = 14
QUANTILE_SIZE = 800


def _numbered(runs: DataFrame) -> DataFrame:
    """Runs with their ``place`` in time, from 1; there are few, so one task orders them."""
    return runs.select("run_id", F.row_number().over(Window.orderBy("started_at", "run_id")).alias("place"))


# ------------------------------------------------------------ snapshots
def snapshot_changes(audit_runs: DataFrame, notebook_exports: DataFrame) -> DataFrame:
    """Each finished full run against the one before: paths added, removed or changed.

    run_id (of the later run), path, change and ``moved_from``: for an added
    notebook with text, the smallest removed path that had exactly this text.
    Texts are compared by digest; one that could not be read is unknown and
    never counts as changed.
    """
    snapshots = _numbered(audit_runs.where("run_kind = 'full' AND ended_at IS NOT NULL"))
    latest = F.max_by(F.struct("payload"), F.struct("exported_at", "export_id"))
    held = (notebook_exports.join(F.broadcast(snapshots), "run_id").groupBy("place", "path").agg(latest.alias("e"))
            .select("place", "path", "e.payload"))
    texts = decode.with_decoded(held).select(
        "place", "path", F.when(F.col("status") == decode.OK, text_digest(F.col("code_content")))
        .when(F.col("status") == decode.EMPTY, "").alias("text"))
    later = texts.where("place > 1").withColumn("now", F.lit(True))
    earlier = texts.select((F.col("place") + 1).alias("place"), "path", F.col("text").alias("old_text"), F.lit(True).alias("was"))
    change = (F.when(F.col("was").isNull(), "added").when(F.col("now").isNull(), "removed")
              .when(F.col("text") != F.col("old_text"), "changed"))
    differing = (later.join(earlier, ["place", "path"], "full").withColumn("change", change).where("change IS NOT NULL")
                 .join(F.broadcast(snapshots), "place"))
    removed = (differing.where("change = 'removed' AND old_text <> ''")
               .groupBy("run_id", F.col("old_text").alias("text"), F.lit("added").alias("change"))
               .agg(F.min("path").alias("moved_from")))
    return (differing.drop("old_text").join(removed, ["run_id", "text", "change"], "left")
            .select("run_id", "path", "change", "moved_from"))


# ------------------------------------------------------------ spans of runs
def summarise_runs(model_replies: DataFrame) -> DataFrame:
    """One small row per run and category that successful calls name.

    run_id, category, calls, and sketches of the ``notebooks`` and of the
    ``scores``, whose size does not grow with the number of calls.
    """
    calls = distinct_calls(parse_replies(model_replies).where("success"),
                           ["run_id", "notebook_path", "severity_score", "issue_categories"])
    named = calls.withColumn("category", F.explode(F.array_distinct("issue_categories"))).where("category IS NOT NULL")
    return named.groupBy("run_id", "category").agg(
        F.count("*").alias("calls"), F.hll_sketch_agg("notebook_path", DISTINCT_LOG_SIZE).alias("notebooks"),
        F.kll_sketch_agg_bigint(F.col("severity_score").cast("bigint"), QUANTILE_SIZE).alias("scores"))


def span_summaries(summaries: DataFrame, audit_runs: DataFrame) -> DataFrame:
    """Every span of runs, answered by merging the runs' summaries.

    first_run, last_run, category, calls (exact), est_notebooks, p50 and p90.
    """
    runs = _numbered(audit_runs)
    first, last = (runs.select(F.col("run_id").alias(run), F.col("place").alias(place))
                   for run, place in (("first_run", "from"), ("last_run", "to")))
    placed = summaries.join(F.broadcast(runs), "run_id")
    merged = (placed.join(F.broadcast(first), F.col("place") >= F.col("from"))
              .join(F.broadcast(last), F.col("place") <= F.col("to"))
              .groupBy("first_run", "last_run", "category")
              .agg(F.sum("calls").alias("calls"), F.hll_sketch_estimate(F.hll_union_agg("notebooks")).alias("est_notebooks"),
                   F.kll_merge_agg_bigint("scores", QUANTILE_SIZE).alias("scores")))
    return merged.select("first_run", "last_run", "category", "calls", "est_notebooks",
                         *[F.kll_sketch_get_quantile_bigint("scores", F.lit(q)).cast("int").alias(name)
                           for name, q in (("p50", 0.5), ("p90", 0.9))])
