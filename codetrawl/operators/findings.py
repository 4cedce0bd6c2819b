"""What notebook owners and the next run work through: issues, reviews and budgets.

A review belongs to the source text it was made of.  A call's text is the
latest good export of its notebook in its run, or in the run that this run
resumed.  Texts are compared by their SHA-256 digest, so joins and groupings
carry 64 characters instead of whole sources.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from codetrawl.functions import decode
from codetrawl.functions.replies import ANALYSIS_FIELDS, with_parsed_reply
from codetrawl.operators.analysis import distinct_calls, latest_call, parse_replies
from codetrawl.operators.extract import decode_exports
from codetrawl.operators.patterns import with_guidance


def _digest(text: Column) -> Column:
    return F.sha2(F.encode(text, "UTF-8"), 256)


# ------------------------------------------------------------ issues
def current_issues(inventory: DataFrame, model_replies: DataFrame) -> DataFrame:
    """Every issue in the latest call of each inventory notebook, if it succeeded.

    notebook_path, position (from 1), category, severity (the issue's own,
    negative and large values kept) and description.
    """
    chosen = latest_call(model_replies, ["notebook_path"], ["reply", "finish_reason"])
    chosen = chosen.join(inventory.select("notebook_path"), "notebook_path", "left_semi")
    parsed = with_parsed_reply(chosen.select("notebook_path", "reply", "finish_reason"), issues=True)
    return parsed.select("notebook_path", F.inline("issues"))


def fix_worklist(issues: DataFrame, fix_guidance: DataFrame) -> DataFrame:
    """``current_issues`` with the fix guidance of their category, else that of OTHER."""
    return with_guidance(issues, "category", fix_guidance).select(
        "notebook_path", "position", "category", "severity", "description", "fix_guidance")


def category_severity_profile(issues: DataFrame) -> DataFrame:
    """Issues and notebooks per category and severity, with the share of the category.

    A notebook's repeated mentions collapse first, so a hot category reaches
    its own group as counts.
    """
    per_notebook = issues.groupBy("category", "severity", "notebook_path").agg(F.count("*").alias("m"))
    counts = per_notebook.groupBy("category", "severity").agg(
        F.sum("m").alias("mentions"), F.count("*").alias("notebooks"))
    of_category = F.sum("mentions").over(Window.partitionBy("category"))
    return counts.withColumn("share", F.col("mentions") / of_category)


def _episodes(model_replies: DataFrame) -> DataFrame:
    """The rows of :func:`finding_lifecycle`, with the last call of each and the call that closed it."""
    calls = distinct_calls(parse_replies(model_replies).where("success"),
                           ["notebook_path", "requested_at", "issue_categories"])
    history = Window.partitionBy("notebook_path").orderBy("requested_at", "call_id")
    reported = calls.select(
        "notebook_path", "requested_at", "call_id", F.row_number().over(history).alias("review"),
        F.lead(F.struct("requested_at", "call_id")).over(history).alias("next"), "issue_categories",
    ).withColumn("category", F.explode(F.array_distinct("issue_categories"))).where("category IS NOT NULL")
    # Within a series, a review's number and its place among those with the finding grow alike.
    finding = Window.partitionBy("notebook_path", "category")
    series = reported.withColumn("series", F.col("review") - F.row_number().over(finding.orderBy("review")))
    episodes = series.groupBy("notebook_path", "category", "series").agg(
        F.min("requested_at").alias("opened_at"), F.max("requested_at").alias("last_seen_at"),
        F.count("*").alias("reviews"), F.max_by(F.struct("call_id", "next"), "review").alias("last"))
    return episodes.select(
        "notebook_path", "category", F.row_number().over(finding.orderBy("series")).alias("episode"),
        "opened_at", "last_seen_at", "reviews", F.col("last.next.requested_at").alias("closed_at"),
        F.col("last.call_id").alias("last_call"), F.col("last.next.call_id").alias("closing_call"))


def finding_lifecycle(model_replies: DataFrame) -> DataFrame:
    """Each unbroken series of a notebook's successful reviews that report a category.

    A finding named twice in one review counts once, null categories are no
    findings, and failed calls neither open nor close one.  ``closed_at`` is
    the first successful review without the finding, null while it is open.
    """
    return _episodes(model_replies).drop("last_call", "closing_call")


def fix_verification(model_replies: DataFrame, audit_runs: DataFrame, notebook_exports: DataFrame) -> DataFrame:
    """Per category, whether findings went away with a change of the source or without one.

    closed_changed and closed_unchanged compare the sources that a finding's
    last review and the one that closed it were made of; closed_unknown counts
    those where either is not known; still_open the rest.
    """
    texts = reviewed_texts(model_replies.select("call_id", "run_id", "notebook_path").dropDuplicates(["call_id"]),
                           audit_runs, notebook_exports).select("call_id", "digest")
    last, closing = (texts.select(F.col("call_id").alias(call), F.col("digest").alias(name))
                     for call, name in (("last_call", "before"), ("closing_call", "after")))
    judged = _episodes(model_replies).join(last, "last_call", "left").join(closing, "closing_call", "left")
    closed, same = F.col("closing_call").isNotNull(), F.col("before") == F.col("after")
    return judged.groupBy("category").agg(
        F.count_if(closed & ~same).alias("closed_changed"), F.count_if(closed & same).alias("closed_unchanged"),
        F.count_if(closed & same.isNull()).alias("closed_unknown"), F.count_if(~closed).alias("still_open"))


# ------------------------------------------------------------ reviews by source text
def good_exports_by_run(notebook_exports: DataFrame) -> DataFrame:
    """The latest export with text of each run and path: run_id, path, export_id, size_bytes, digest."""
    good = decode_exports(notebook_exports).where(F.col("status") == decode.OK)
    good = good.select("run_id", "path", "exported_at", "export_id", "size_bytes", _digest(F.col("code_content")).alias("digest"))
    latest = F.max_by(F.struct("export_id", "size_bytes", "digest"), F.struct("exported_at", "export_id"))
    return good.groupBy("run_id", "path").agg(latest.alias("e")).select("run_id", "path", "e.*")


def reviewed_texts(calls: DataFrame, audit_runs: DataFrame, notebook_exports: DataFrame) -> DataFrame:
    """``calls`` with the ``digest`` of the text they reviewed; those without one are left out."""
    resumed = audit_runs.select("run_id", "resumed_run_id")
    exports = good_exports_by_run(notebook_exports).select(
        F.col("run_id").alias("source_run"), F.col("path").alias("notebook_path"), "digest")
    return (calls.join(resumed, "run_id", "left")
            .withColumn("source_run", F.coalesce("resumed_run_id", "run_id")).drop("resumed_run_id")
            .join(exports, ["source_run", "notebook_path"]))


def results_by_source_text(inventory: DataFrame, model_replies: DataFrame, audit_runs: DataFrame,
                           notebook_exports: DataFrame) -> DataFrame:
    """Per inventory notebook, the newest successful review of exactly its source.

    The review may have been made under another path or in another run.  All
    columns but the path are null when there is none.
    """
    calls = parse_replies(model_replies).where("success")
    newest = latest_call(reviewed_texts(calls, audit_runs, notebook_exports), ["digest"],
                         ["notebook_path", *ANALYSIS_FIELDS]).withColumnRenamed("notebook_path", "reviewed_path")
    texts = inventory.select("notebook_path", _digest(F.col("code_content")).alias("digest"))
    return texts.join(newest, "digest", "left").select("notebook_path", "call_id", "reviewed_path", *ANALYSIS_FIELDS)


def next_review_queue(inventory: DataFrame, model_replies: DataFrame, audit_runs: DataFrame,
                      notebook_exports: DataFrame) -> DataFrame:
    """One row per distinct source that no successful review covers, with the reason.

    'failed': the text was sent, but no call succeeded; 'changed': a notebook
    with it was reviewed with another text; 'new': none was ever sent.
    """
    reviewed = (reviewed_texts(parse_replies(model_replies).select("run_id", "notebook_path", "success"),
                               audit_runs, notebook_exports)
                .groupBy("digest").agg(F.bool_or("success").alias("covered")))
    called = model_replies.select("notebook_path", F.lit(True).alias("called")).distinct()
    texts = (inventory.select("notebook_path", "size_bytes", _digest(F.col("code_content")).alias("digest"))
             .join(called, "notebook_path", "left")
             .groupBy("digest").agg(F.min("notebook_path").alias("notebook_path"), F.count("*").alias("copies"),
                                    F.first("size_bytes").alias("size_bytes"), F.bool_or("called").alias("called")))
    reason = (F.when(F.col("covered").isNotNull(), "failed").when(F.col("called"), "changed").otherwise("new"))
    return (texts.join(reviewed, "digest", "left").where(~F.coalesce("covered", F.lit(False)))
            .select("notebook_path", "copies", "size_bytes", reason.alias("reason")))


def prompt_budget_by_run(audit_runs: DataFrame, notebook_exports: DataFrame, chars_per_token: int = 4,
                         wording_chars: int = 2000) -> DataFrame:
    """Notebooks of each run whose prompt would take more than the run's ``max_tokens``.

    A prompt is the source and ``wording_chars`` of text around it, at
    ``chars_per_token``, rounded up.
    """
    tokens = F.call_function("div", F.col("size_bytes") + F.lit(wording_chars + chars_per_token - 1), F.lit(chars_per_token))
    return (good_exports_by_run(notebook_exports).join(audit_runs.select("run_id", "max_tokens"), "run_id")
            .withColumn("prompt_tokens", tokens).where("prompt_tokens > max_tokens")
            .select("run_id", F.col("path").alias("notebook_path"), "export_id", "size_bytes", "prompt_tokens", "max_tokens"))
