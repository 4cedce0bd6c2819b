"""Per-run views of model calls: cost, health, retries, coverage and resumes.

Reply rows can repeat exactly (double delivery), so every count here is over
distinct call ids.  Parsing is map-side; the per-run groupings shuffle only
narrow columns (no reply text).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from codetrawl.functions import decode
from codetrawl.functions.text import severity_band
from codetrawl.operators.analysis import distinct_calls, latest_call, parse_replies


def _calls(model_replies: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct calls with the given parsed columns (no reply text kept)."""
    return distinct_calls(parse_replies(model_replies), columns)


def reply_failure_reasons(model_replies: DataFrame) -> DataFrame:
    """Calls per (run_id, first failing outcome)."""
    calls = _calls(model_replies, ["run_id", "outcome"])
    return calls.groupBy("run_id", "outcome").agg(F.count(F.lit(1)).alias("calls"))


def quarantined_replies(model_replies: DataFrame) -> DataFrame:
    """Distinct calls whose reply failed validation, with the outcome."""
    return _calls(model_replies, ["run_id", "notebook_path", "outcome"]) \
        .filter(F.col("outcome") != "ok")


def reply_cutoffs(model_replies: DataFrame) -> DataFrame:
    """Per run: calls, replied, cut at the token limit, cut and failed, share."""
    calls = _calls(model_replies, ["run_id", "has_reply", "finish_reason", "success"])
    cut = F.coalesce(F.col("finish_reason") == "length", F.lit(False))
    agg = calls.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if(F.col("has_reply")).alias("replied"),
        F.count_if(cut).alias("cut"),
        F.count_if(cut & ~F.col("success")).alias("cut_failed"))
    share = F.when(F.col("replied") > 0, F.col("cut") / F.col("replied")).cast("double")
    return agg.select("run_id", "calls", "replied", "cut", "cut_failed", share.alias("cut_share"))


def token_usage_by_run(model_replies: DataFrame, audit_runs: DataFrame) -> DataFrame:
    """Calls, errors and token sums per (run_id, model) with run details."""
    calls = model_replies.select("call_id", "run_id", "model", "error", "prompt_tokens",
                                 "completion_tokens").dropDuplicates(["call_id"])
    agg = calls.groupBy("run_id", "model").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if(F.col("error").isNotNull()).alias("errors"),
        F.coalesce(F.sum("prompt_tokens"), F.lit(0)).cast("bigint").alias("prompt_tokens"),
        F.coalesce(F.sum("completion_tokens"), F.lit(0)).cast("bigint").alias("completion_tokens"))
    runs = audit_runs.select("run_id", "run_kind", "started_at")
    return agg.join(runs, "run_id", "left").select(
        "run_id", "model", "run_kind", "started_at", "calls", "errors", "prompt_tokens",
        "completion_tokens")


def retry_outcomes(model_replies: DataFrame) -> DataFrame:
    """Per run: notebooks called, retried, recovered, exhausted, max attempt."""
    calls = model_replies.select("call_id", "run_id", "notebook_path", "requested_at",
                                 "attempt", F.col("reply").isNotNull().alias("has_reply")) \
        .dropDuplicates(["call_id"])
    groups = (calls.groupBy("run_id", "notebook_path")
              .agg(F.count(F.lit(1)).alias("n"),
                   F.max_by("has_reply", F.struct("requested_at", "call_id")).alias("last_ok"),
                   F.max("attempt").alias("max_attempt")))
    retried = F.col("n") > 1
    return groups.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("notebooks"),
        F.count_if(retried).alias("retried"),
        F.count_if(retried & F.col("last_ok")).alias("recovered"),
        F.count_if(retried & ~F.col("last_ok")).alias("exhausted"),
        F.max("max_attempt").cast("int").alias("max_attempt"))


def run_failure_rates(model_replies: DataFrame, audit_runs: DataFrame) -> DataFrame:
    """Per audit run: transport errors, unparseable replies and successes."""
    calls = _calls(model_replies, ["run_id", "has_reply", "success"])
    agg = calls.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if(~F.col("has_reply")).alias("transport_errors"),
        F.count_if(F.col("has_reply") & ~F.col("success")).alias("parse_failures"),
        F.count_if(F.col("success")).alias("successes"))
    runs = audit_runs.select("run_id", "run_kind", "model")
    joined = runs.join(agg, "run_id", "left")
    zero = F.lit(0).cast("bigint")
    calls_col = F.coalesce(F.col("calls"), zero)
    failures = F.coalesce(F.col("transport_errors"), zero) + F.coalesce(F.col("parse_failures"), zero)
    return joined.select(
        "run_id", "run_kind", "model", calls_col.alias("calls"),
        F.coalesce(F.col("transport_errors"), zero).alias("transport_errors"),
        F.coalesce(F.col("parse_failures"), zero).alias("parse_failures"),
        F.coalesce(F.col("successes"), zero).alias("successes"),
        F.when(calls_col > 0, failures / calls_col).cast("double").alias("failure_rate"))


def late_replies(model_replies: DataFrame, audit_runs: DataFrame) -> DataFrame:
    """Calls received after their run ended, with the delay in minutes."""
    calls = model_replies.filter(F.col("received_at").isNotNull()).select(
        "call_id", "run_id", "notebook_path", "received_at").dropDuplicates(["call_id"])
    runs = audit_runs.filter(F.col("ended_at").isNotNull()).select("run_id", "ended_at")
    late = calls.join(runs, "run_id", "inner").filter(F.col("received_at") > F.col("ended_at"))
    delay = (F.unix_micros("received_at") - F.unix_micros("ended_at")) / F.lit(60_000_000.0)
    return late.select("call_id", "run_id", "notebook_path", "received_at", "ended_at",
                       delay.cast("double").alias("delay_minutes"))


def impact_mismatch(model_replies: DataFrame) -> DataFrame:
    """Successful analyses whose stated impact differs from their score's band."""
    calls = _calls(model_replies, ["notebook_path", "success", "severity_score",
                                   "estimated_impact"]).filter(F.col("success"))
    expected = severity_band(F.col("severity_score"))
    return calls.select("call_id", "notebook_path", "severity_score", "estimated_impact",
                        expected.alias("expected_impact")) \
        .filter(~F.coalesce(F.col("estimated_impact") == F.col("expected_impact"), F.lit(False)))


def category_spelling_variants(model_replies: DataFrame, fix_guidance: DataFrame) -> DataFrame:
    """Category names differing from a known one only by case or edge spaces."""
    calls = _calls(model_replies, ["success", "issue_categories"]).filter(F.col("success"))
    elements = calls.select("call_id", F.explode("issue_categories").alias("variant")) \
        .filter(F.col("variant").isNotNull())
    per_call = elements.groupBy("variant", "call_id").agg(F.count(F.lit(1)).alias("m"))
    known = fix_guidance.select(F.col("category").alias("canonical"))
    exact = fix_guidance.select(F.col("category").alias("variant"))
    folded = F.upper(F.regexp_replace("variant", r"^\s+|\s+$", ""))
    candidates = (per_call.join(exact, "variant", "left_anti")
                  .join(known, folded == F.col("canonical"), "inner"))
    return candidates.groupBy("variant", "canonical").agg(
        F.sum("m").cast("bigint").alias("mentions"),
        F.count(F.lit(1)).alias("calls"))


def first_two_models(audit_runs: DataFrame) -> tuple[str | None, str | None]:
    """The first two models the audit runs used, ordered by their first run.

    Reads the small run table only (one row per model reaches the driver).
    """
    firsts = (audit_runs.groupBy("model").agg(F.min("started_at").alias("first"))
              .orderBy("first", "model").limit(2).collect())
    names = [r["model"] for r in firsts] + [None, None]
    return names[0], names[1]


def model_agreement(model_replies: DataFrame, model_a: str, model_b: str) -> DataFrame:
    """Latest successful analyses of two models, compared per notebook."""
    parsed = parse_replies(model_replies).filter(F.col("model").isin(model_a, model_b))
    latest = latest_call(parsed, ["notebook_path", "model"],
                         ["severity_score", "issue_categories"], only_success=True)
    cats = F.array_sort(F.array_distinct(F.filter("issue_categories", lambda c: c.isNotNull())))
    side = latest.select("notebook_path", "model", "severity_score", cats.alias("cats"))
    a = side.filter(F.col("model") == model_a).select(
        "notebook_path", F.col("severity_score").alias("score_a"), F.col("cats").alias("categories_a"))
    b = side.filter(F.col("model") == model_b).select(
        "notebook_path", F.col("severity_score").alias("score_b"), F.col("cats").alias("categories_b"))
    j = a.join(b, "notebook_path", "inner")
    return j.select(
        "notebook_path", "score_a", "score_b",
        (severity_band(F.col("score_a")) == severity_band(F.col("score_b"))).alias("same_band"),
        "categories_a", "categories_b",
        (F.col("categories_a") == F.col("categories_b")).alias("same_categories"))


def severity_change_between_runs(model_replies: DataFrame) -> DataFrame:
    """Score changes between successive successful analyses of a notebook.

    Partitioned by notebook; a notebook's history is bounded by the number of
    calls made for it, not by the corpus.
    """
    calls = _calls(model_replies, ["notebook_path", "run_id", "requested_at", "success",
                                   "severity_score"]).filter(F.col("success"))
    w = Window.partitionBy("notebook_path").orderBy("requested_at", "call_id")
    prev = F.lag("severity_score").over(w)
    return (calls.select("notebook_path", "call_id", "run_id", prev.alias("previous_score"),
                         "severity_score")
            .filter(F.col("previous_score").isNotNull())
            .withColumn("change", (F.col("severity_score") - F.col("previous_score")).cast("int")))


def pattern_trend_by_run(model_replies: DataFrame, audit_runs: DataFrame) -> DataFrame:
    """Mentions and notebooks per (run, category) over each run's last calls."""
    parsed = parse_replies(model_replies)
    last = latest_call(parsed, ["run_id", "notebook_path"], ["success", "issue_categories"])
    mentions = last.filter(F.col("success")).select(
        "run_id", "notebook_path", F.explode("issue_categories").alias("category"))
    per_nb = mentions.groupBy("run_id", "category", "notebook_path").agg(
        F.count(F.lit(1)).alias("m"))
    agg = per_nb.groupBy("run_id", "category").agg(
        F.sum("m").cast("bigint").alias("mentions"), F.count(F.lit(1)).alias("notebooks"))
    runs = audit_runs.select("run_id", "started_at")
    return agg.join(runs, "run_id", "left").select("run_id", "started_at", "category",
                                                   "mentions", "notebooks")


def run_coverage(audit_runs: DataFrame, notebook_exports: DataFrame,
                 model_replies: DataFrame) -> DataFrame:
    """Per run: exported, decoded, called, answered and missing paths."""
    status = decode.export_status(F.col("payload"))
    exports = notebook_exports.select("run_id", "path", (status == decode.OK).alias("ok"))
    per_export = exports.groupBy("run_id", "path").agg(F.max("ok").alias("decoded"))
    calls = model_replies.select("run_id", F.col("notebook_path").alias("path"),
                                 F.col("reply").isNotNull().alias("answered"))
    per_call = calls.groupBy("run_id", "path").agg(F.max("answered").alias("answered"))
    # A call made by a resume run settles the notebook for the run it resumes.
    resumes = (audit_runs.filter(F.col("resumed_run_id").isNotNull())
               .select(F.col("run_id").alias("resume_id"), F.col("resumed_run_id")))
    called_by_resume = (per_call.join(resumes, per_call.run_id == resumes.resume_id, "inner")
                        .select(F.col("resumed_run_id").alias("run_id"), "path"))
    settled = per_call.select("run_id", "path").unionByName(called_by_resume).distinct() \
        .withColumn("settled", F.lit(True))
    decoded = per_export.filter(F.col("decoded")).select("run_id", "path")
    missing = (decoded.join(settled, ["run_id", "path"], "left")
               .filter(F.col("settled").isNull())
               .groupBy("run_id").agg(F.count(F.lit(1)).alias("missing")))
    exp = per_export.groupBy("run_id").agg(F.count(F.lit(1)).alias("exported"),
                                           F.count_if(F.col("decoded")).alias("decoded"))
    cal = per_call.groupBy("run_id").agg(F.count(F.lit(1)).alias("called"),
                                         F.count_if(F.col("answered")).alias("answered"))
    zero = F.lit(0).cast("bigint")
    runs = audit_runs.select("run_id", "run_kind")
    out = (runs.join(exp, "run_id", "left").join(cal, "run_id", "left")
           .join(missing, "run_id", "left"))
    return out.select("run_id", "run_kind",
                      *[F.coalesce(F.col(c), zero).cast("bigint").alias(c)
                        for c in ("exported", "decoded", "called", "answered", "missing")])


def resume_stopped_run(audit_runs: DataFrame, notebook_exports: DataFrame,
                       model_replies: DataFrame) -> DataFrame:
    """Notebooks a stopped run still owes a model call, with the export to send."""
    stopped = audit_runs.filter(F.col("ended_at").isNull()).select("run_id")
    exports = notebook_exports.join(stopped, "run_id", "left_semi")
    good = exports.filter(decode.export_status(F.col("payload")) == decode.OK)
    due = (good.groupBy("run_id", "path")
           .agg(F.max_by("export_id", F.struct("exported_at", "export_id")).alias("export_id")))
    called = model_replies.select("run_id", F.col("notebook_path").alias("path"))
    return (due.join(called, ["run_id", "path"], "left_anti")
            .select("run_id", F.col("path").alias("notebook_path"), "export_id"))
