"""Streaming maintenance of inventory, results and reply statistics.

Sources are file streams of Parquet files with declared schemas.  The final
result does not depend on batch boundaries, arrival order or repeated rows:

* latest-per-key upserts keep no state: each batch writes its own latest row
  per key, and reading picks the newest by the rows' own times, so texts never
  enter the state store;
* counts that must see each call once first drop repeated call ids with a
  state-store deduplication, then aggregate.

Results leave through ``foreachBatch`` into an upsert log: each micro-batch
writes the keys it changed into its own ``batch_id=`` partition, replacing
that partition if the batch is retried, and the table is the newest row per
key over the log.  A restart from the checkpoint resumes the state store and
the source offsets, so nothing is lost or counted twice.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from codetrawl.functions import decode
from codetrawl.functions.replies import with_parsed_reply
from codetrawl.functions.text import code_points
from codetrawl.operators.discovery import NOTEBOOK, notebook_discovery
from codetrawl.operators.extract import run_timestamp


@dataclass
class StreamPaths:
    """Where a streaming job keeps its checkpoint and its upsert log."""

    checkpoint: str
    table: str

    @classmethod
    def under(cls, root: str, name: str) -> "StreamPaths":
        return cls(posixpath.join(root, name, "_checkpoint"), posixpath.join(root, name, "log"))


def read_stream(spark: SparkSession, folder: str, table: str, schema: StructType,
                files_per_batch: int | None = None) -> DataFrame:
    """Stream the rows of ``table``: files named ``<table>*.parquet`` and the part
    files of folders of such a name, as Spark writes tables."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(posixpath.join(folder, f"{table}*.parquet"))


def _upsert_log(paths: StreamPaths, reduce: Callable[[DataFrame], DataFrame] | None):
    """foreachBatch writer: the batch's changed rows into partition batch_id."""
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = reduce(batch) if reduce else batch
        # A batch without rows still leaves a file, so the table always has columns.
        rows.write.mode("overwrite").parquet(f"{paths.table}/batch_id={batch_id}")
    return write


def run_to_completion(df: DataFrame, paths: StreamPaths,
                      reduce: Callable[[DataFrame], DataFrame] | None = None) -> StreamingQuery:
    """Process everything available now, then stop.

    ``reduce`` is applied to each batch before it is written.
    """
    query = (df.writeStream.outputMode("update")
             .option("checkpointLocation", paths.checkpoint)
             .foreachBatch(_upsert_log(paths, reduce))
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return query


def read_upserts(spark: SparkSession, paths: StreamPaths, keys: list[str],
                 order: tuple[str, ...] = ("batch_id",)) -> DataFrame:
    """The table behind an upsert log: the newest row per key by ``order``."""
    log = spark.read.parquet(paths.table)
    cols = [c for c in log.columns if c not in keys and c != "batch_id"]
    newest = log.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.struct(*order)).alias("r"))
    return newest.select(*keys, "r.*")


def _latest(fields: list[str], order: list[str]) -> Column:
    return F.max_by(F.struct(*fields), F.struct(*order))


# ------------------------------------------------------------ replies
BY_CALL = ("requested_at", "call_id")
BY_EXPORT = ("exported_at", "export_id")


def latest_calls(replies: DataFrame) -> DataFrame:
    """Per notebook of a batch, its latest call."""
    fields = ["call_id", "requested_at", "run_id", "model", "reply", "finish_reason"]
    latest = (replies.groupBy("notebook_path")
              .agg(_latest(fields, list(BY_CALL)).alias("c"))
              .select("notebook_path", "c.*"))
    return latest


def latest_results_table(log: DataFrame) -> DataFrame:
    """Parse the latest call of each notebook from the upsert log."""
    parsed = with_parsed_reply(log)
    return parsed.select("notebook_path", "call_id", "run_id", "model", "success",
                         "severity_score", "estimated_impact", "issue_categories")


def pattern_counts_stream(replies: DataFrame) -> DataFrame:
    """Mentions, calls and worst score per category, each call counted once.

    Repeated call ids are dropped by a state-store deduplication.  Each call
    then contributes one row per distinct category with its mention count,
    so a single aggregation yields mentions, calls and the maximum score.
    """
    calls = replies.dropDuplicates(["call_id"]).select("call_id", "reply", "finish_reason")
    parsed = with_parsed_reply(calls).filter(F.col("success"))
    per_call = parsed.select(
        "severity_score",
        F.explode(F.transform(
            F.array_distinct("issue_categories"),
            lambda c: F.struct(c.alias("category"),
                               F.size(F.filter("issue_categories", lambda x: x.eqNullSafe(c)))
                               .alias("m")))).alias("e"))
    return per_call.groupBy(F.col("e.category").alias("category")).agg(
        F.sum("e.m").cast("bigint").alias("mentions"),
        F.count(F.lit(1)).alias("calls"),
        F.max("severity_score").alias("max_severity"))


def failure_windows_stream(replies: DataFrame) -> DataFrame:
    """Calls and failures per one-hour window of request time."""
    calls = replies.dropDuplicates(["call_id"]).select("call_id", "requested_at", "reply",
                                                        "finish_reason")
    parsed = with_parsed_reply(calls)
    has_reply = F.col("reply").isNotNull()
    return parsed.groupBy(F.window("requested_at", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if(~has_reply).alias("transport_errors"),
        F.count_if(has_reply & ~F.col("success")).alias("parse_failures"),
    ).select(F.col("w.start").alias("window_start"), "calls", "transport_errors", "parse_failures")


def failure_rates(windows: DataFrame) -> DataFrame:
    rate = (F.col("transport_errors") + F.col("parse_failures")) / F.col("calls")
    return windows.select("window_start", "calls", "transport_errors", "parse_failures",
                          rate.cast("double").alias("failure_rate"))


# ------------------------------------------------------------ exports and listing
def latest_exports(exports: DataFrame) -> DataFrame:
    """Per path of a batch, its latest export."""
    return (exports.groupBy("path")
            .agg(_latest(["export_id", "exported_at", "payload", "error"], list(BY_EXPORT)).alias("e"))
            .select("path", "e.*"))


def inventory_from_latest(latest: DataFrame, candidates: DataFrame,
                          run_ts=None) -> tuple[DataFrame, DataFrame]:
    """(inventory rows, quarantined paths) from the latest export per path."""
    latest = latest.join(candidates.select(F.col("notebook_path").alias("path")), "path", "left_semi")
    status = decode.export_status(F.col("payload"))
    judged = latest.select("path", "payload", "error", status.alias("status"))
    ok = judged.filter(F.col("status") == decode.OK).select(
        F.col("path").alias("notebook_path"),
        decode.decoded_text(F.col("payload")).alias("code_content"))
    inventory = ok.join(candidates.select("notebook_path", "notebook_name", "language"),
                        "notebook_path", "inner").select(
        F.sha2(F.col("notebook_path"), 256).alias("notebook_id"), "notebook_path",
        "notebook_name", "language", "code_content",
        code_points(F.col("code_content")).alias("size_bytes"),
        run_timestamp(run_ts).alias("extracted_at"))
    errors = judged.filter(~F.col("status").isin(decode.OK, decode.EMPTY)).select(
        F.col("path"), F.col("status").alias("reason"),
        F.when(F.col("status") == decode.EXPORT_FAILED, F.col("error")).alias("error"))
    return inventory, errors


def discovery_stream(listing: DataFrame, scan_roots: DataFrame) -> DataFrame:
    """Notebook discovery over listing rows arriving as a stream."""
    return notebook_discovery(scan_roots, listing.filter(F.col("object_type") == NOTEBOOK))
