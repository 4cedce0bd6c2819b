"""From recorded model replies to the analysis results table.

Replies are parsed where they are stored (a narrow, map-only step).  Choosing
one call per notebook uses ``max_by`` over (requested_at, call_id), which
aggregates partially before the shuffle, so a notebook called in every run
forwards one parsed reply per map task rather than all of them.  Exact
repeated reply rows (double delivery) carry the same call_id and the same
values, so they never change a maximum; counts use distinct call ids.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codetrawl.functions.replies import ANALYSIS_FIELDS, failure_record, with_parsed_reply
from codetrawl.operators.extract import run_timestamp

CALL_COLUMNS = ["call_id", "run_id", "notebook_path", "model", "requested_at",
                "received_at", "attempt", "finish_reason", "prompt_tokens",
                "completion_tokens", "error"]


def parse_replies(model_replies: DataFrame) -> DataFrame:
    """Every reply row with its call columns and the parsed analysis.

    Adds: success, outcome, severity_score, estimated_impact,
    issue_categories, reasoning, optimized_code, has_reply.
    """
    calls = model_replies.select(*CALL_COLUMNS, "reply",
                                 F.col("reply").isNotNull().alias("has_reply"))
    return with_parsed_reply(calls).drop("reply")


def distinct_calls(parsed: DataFrame, columns: list[str]) -> DataFrame:
    """One row per call_id over the given columns (repeats are exact copies)."""
    cols = list(dict.fromkeys(["call_id", *columns]))
    return parsed.select(*cols).dropDuplicates(["call_id"])


def reply_parse(model_replies: DataFrame) -> DataFrame:
    """Parsed analysis per distinct call."""
    parsed = parse_replies(model_replies)
    return distinct_calls(parsed, ["notebook_path", "run_id", "success", *ANALYSIS_FIELDS])


def _latest(order: list[str], fields: list[str]) -> Column:
    return F.max_by(F.struct(*fields), F.struct(*order))


def latest_call(parsed: DataFrame, keys: list[str], fields: list[str],
                only_success: bool = False) -> DataFrame:
    """The latest call per key (greatest requested_at, ties greater call_id)."""
    source = parsed.filter(F.col("success")) if only_success else parsed
    fields = list(dict.fromkeys(["call_id", "requested_at", *fields]))
    chosen = (source.groupBy(*keys)
              .agg(_latest(["requested_at", "call_id"], fields).alias("c")))
    return chosen.select(*keys, "c.*")


def chosen_calls(model_replies: DataFrame) -> DataFrame:
    """The parsed latest call of each notebook that was ever sent, in the inventory or not."""
    chosen = latest_call(model_replies, ["notebook_path"], ["model", "reply", "finish_reason"])
    return with_parsed_reply(chosen.select("notebook_path", "call_id", "requested_at", "model",
                                           "reply", "finish_reason")).drop("reply")


def analyses(inventory: DataFrame, model_replies: DataFrame,
             run_ts: datetime | None = None) -> DataFrame:
    """Results rows plus the notebook's ``language`` and ``code_content`` and the
    chosen call's ``success``, ``call_id`` and ``call_requested_at``.

    The chosen call of a notebook is its latest call (greatest requested_at,
    ties greater call_id), successful or not.  It is chosen on the raw rows,
    so only one reply per notebook is parsed.  A notebook without any call
    gets the failure record, a null model and ``success`` false.
    """
    return attach_analyses(inventory, chosen_calls(model_replies), run_ts)


def attach_analyses(inventory: DataFrame, chosen: DataFrame, run_ts: datetime | None = None) -> DataFrame:
    """The rows of :func:`analyses` from one parsed call per notebook."""
    inv = inventory.select("notebook_id", "notebook_path", "language", "code_content")
    joined = inv.join(chosen, "notebook_path", "left")
    has_call = F.col("call_id").isNotNull()
    failed = dict(zip(ANALYSIS_FIELDS, failure_record()))
    analysis_cols = [F.when(has_call, F.col(name)).otherwise(failed[name]).alias(name)
                     for name in ANALYSIS_FIELDS]
    return joined.select(
        "notebook_id", "notebook_path", *analysis_cols,
        F.col("model").alias("model_used"),
        run_timestamp(run_ts).alias("analyzed_at"),
        F.coalesce(F.col("success"), F.lit(False)).alias("success"),
        F.col("requested_at").alias("call_requested_at"),
        "call_id", "language", "code_content")


RESULT_COLUMNS = ["notebook_id", "notebook_path", "severity_score", "estimated_impact",
                  "issue_categories", "reasoning", "optimized_code", "model_used",
                  "analyzed_at"]


def results_from_replies(inventory: DataFrame, model_replies: DataFrame,
                         run_ts: datetime | None = None) -> DataFrame:
    """The analysis results table: one normalised analysis per notebook."""
    return analyses(inventory, model_replies, run_ts).select(*RESULT_COLUMNS)


def analysis_status(inventory: DataFrame, model_replies: DataFrame) -> DataFrame:
    """Per notebook: OK or FAILED, with score and categories."""
    a = analyses(inventory, model_replies)
    return a.select("notebook_path",
                    F.when(F.col("success"), F.lit("OK")).otherwise(F.lit("FAILED")).alias("status"),
                    "severity_score", "issue_categories")


def status_counts(statuses: DataFrame) -> DataFrame:
    """Number of notebooks per analysis status."""
    return statuses.groupBy("status").agg(F.count(F.lit(1)).alias("notebooks"))
