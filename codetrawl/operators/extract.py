"""From crawl listing and exports to the notebook inventory.

Each kept candidate path is judged on its latest export (greatest
``exported_at``, ties to the greater ``export_id``).  The choice is made with
``max_by`` over a struct, which aggregates partially before the shuffle: every
map task forwards one export per path, so a path exported in every run does
not move all its payloads across the network.  Only the chosen payload is
decoded.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from codetrawl.functions import decode
from codetrawl.functions.text import code_points, round_half_up_ratio
from codetrawl.operators.discovery import candidate_notebooks, notebook_discovery

NO_EXPORT = "no_export"


def run_timestamp(run_ts: datetime | None) -> Column:
    """The run's timestamp as a literal, or the current time when not given."""
    return F.current_timestamp() if run_ts is None else F.lit(run_ts).cast("timestamp")


def decode_exports(notebook_exports: DataFrame) -> DataFrame:
    """Every export with its decode status, text and code-point size."""
    exports = notebook_exports.select("export_id", "path", "run_id", "exported_at", "payload",
                                      "error")
    return decode.with_decoded(exports).select(
        "export_id", "path", "run_id", "exported_at", "status", "code_content", "size_bytes",
        "error")


def _latest_struct(*cols: str) -> Column:
    return F.max_by(F.struct(*cols), F.struct("exported_at", "export_id"))


def latest_exports(notebook_exports: DataFrame) -> DataFrame:
    """Latest export per path with the number of exports of the path.

    Columns: path, export_id, run_id, exported_at, payload, error, exports.
    """
    latest = (notebook_exports
              .groupBy("path")
              .agg(_latest_struct("export_id", "run_id", "exported_at", "payload", "error")
                   .alias("e"),
                   F.count(F.lit(1)).alias("exports")))
    return latest.select("path", "e.*", "exports")


def latest_export_per_path(notebook_exports: DataFrame) -> DataFrame:
    """Latest export per path and its decode status (path, export_id, run_id,
    exported_at, status, exports)."""
    latest = latest_exports(notebook_exports)
    return latest.select("path", "export_id", "run_id", "exported_at",
                         decode.export_status(F.col("payload")).alias("status"),
                         "exports")


@dataclass
class Extraction:
    """Outcome of extracting the kept candidate paths.

    ``judged`` has one row per kept candidate with its ``outcome``: 'ok',
    'empty', 'no_export', 'export_failed', 'bad_base64' or 'bad_utf8'.
    """

    judged: DataFrame
    run_ts: datetime | None

    @property
    def inventory(self) -> DataFrame:
        """Inventory rows: one per path whose latest export decodes to text."""
        ok = self.judged.filter(F.col("outcome") == decode.OK)
        return ok.select(
            F.sha2(F.col("notebook_path"), 256).alias("notebook_id"),
            "notebook_path", "notebook_name", "language", "code_content",
            code_points(F.col("code_content")).alias("size_bytes"),
            run_timestamp(self.run_ts).alias("extracted_at"))

    @property
    def errors(self) -> DataFrame:
        """Quarantined paths with a reason code (path, reason, error)."""
        failed = self.judged.filter(~F.col("outcome").isin(decode.OK, decode.EMPTY))
        return failed.select(
            F.col("notebook_path").alias("path"),
            F.col("outcome").alias("reason"),
            F.when(F.col("outcome") == decode.EXPORT_FAILED, F.col("error")).alias("error"))

    @property
    def empty(self) -> DataFrame:
        """Kept paths whose latest export decodes to empty text."""
        return self.judged.filter(F.col("outcome") == decode.EMPTY).select("notebook_path")


def extract(scan_roots: DataFrame, workspace_objects: DataFrame, notebook_exports: DataFrame,
            include: str | None = None, exclude: str | None = None,
            run_ts: datetime | None = None) -> Extraction:
    """Judge every kept candidate notebook on its latest export."""
    candidates = candidate_notebooks(scan_roots, workspace_objects, include, exclude)
    # The latest export is chosen before anything is joined: the join then reuses the
    # aggregation's partitioning, and payloads that lose within a task are never shuffled.
    latest = latest_exports(notebook_exports)
    return _extraction(decode.with_decoded(
        candidates.join(latest, candidates.notebook_path == latest.path, "left")), run_ts)


def judge(candidates: DataFrame, latest: DataFrame, run_ts: datetime | None = None) -> Extraction:
    """Judge candidate notebooks on their latest exports, which are decoded already."""
    return _extraction(candidates.join(latest, candidates.notebook_path == latest.path, "left"), run_ts)


def _extraction(judged: DataFrame, run_ts: datetime | None) -> Extraction:
    outcome = F.when(F.col("export_id").isNull(), F.lit(NO_EXPORT)).otherwise(F.col("status"))
    return Extraction(judged.select("notebook_path", "notebook_name", "language",
                                    outcome.alias("outcome"), "code_content", "error"), run_ts)


def extract_inventory(scan_roots: DataFrame, workspace_objects: DataFrame,
                      notebook_exports: DataFrame, include: str | None = None,
                      exclude: str | None = None, run_ts: datetime | None = None) -> DataFrame:
    """The notebook inventory: one decoded, non-empty source per kept path."""
    return extract(scan_roots, workspace_objects, notebook_exports,
                   include, exclude, run_ts).inventory


def extraction_funnel(scan_roots: DataFrame, workspace_objects: DataFrame,
                      notebook_exports: DataFrame, include: str | None = None,
                      exclude: str | None = None) -> DataFrame:
    """One row: found, discovered, kept, extracted, failed, empty.

    Discovery rows and judged candidates are stacked and counted in a single
    aggregation, so the funnel is one job without joins.
    """
    discovery = notebook_discovery(scan_roots, workspace_objects).select(
        F.lit("found").alias("stage"), "notebook_path", F.lit(None).cast("string").alias("outcome"))
    judged = extract(scan_roots, workspace_objects, notebook_exports, include, exclude).judged \
        .select(F.lit("kept").alias("stage"), "notebook_path", "outcome")
    stacked = discovery.unionByName(judged)
    is_found = F.col("stage") == "found"
    is_kept = F.col("stage") == "kept"
    outcome = F.col("outcome")
    return stacked.agg(
        F.count_if(is_found).alias("found"),
        F.count_distinct(F.when(is_found, F.col("notebook_path"))).alias("discovered"),
        F.count_if(is_kept).alias("kept"),
        F.count_if(is_kept & (outcome == decode.OK)).alias("extracted"),
        F.count_if(is_kept & ~outcome.isin(decode.OK, decode.EMPTY)).alias("failed"),
        F.count_if(is_kept & (outcome == decode.EMPTY)).alias("empty"),
    ).select(*[F.col(c).cast("bigint").alias(c)
               for c in ("found", "discovered", "kept", "extracted", "failed", "empty")])


def attach_scalars(rows: DataFrame, scalars: DataFrame) -> DataFrame:
    """Add the columns of a one-row DataFrame to every row of ``rows``.

    An equi-join on a constant key against a single broadcast row.
    """
    key = "__scalar_key"
    return (rows.withColumn(key, F.lit(1))
            .join(F.broadcast(scalars.withColumn(key, F.lit(1))), key, "inner")
            .drop(key))


def error_sample(errors: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` errors by path plus how many more there are."""
    total = errors.agg(F.count(F.lit(1)).alias("total"))
    first = errors.orderBy("path").limit(n)
    return attach_scalars(first, total).select(
        "path", "reason", "error",
        F.greatest(F.col("total") - F.lit(n), F.lit(0)).cast("bigint").alias("remaining"))


def export_error_breakdown(notebook_exports: DataFrame) -> DataFrame:
    """Failed exports per (run_id, kind); kind is the error text before ':'."""
    failed = notebook_exports.filter(F.col("error").isNotNull())
    kind = F.trim(F.substring_index(F.col("error"), ":", 1))
    return (failed.groupBy("run_id", kind.alias("kind"))
            .agg(F.count(F.lit(1)).alias("exports"),
                 F.count_distinct("path").alias("paths")))


def export_change_feed(notebook_exports: DataFrame) -> DataFrame:
    """Change feed of good exports per path: new, changed or unchanged.

    The window is partitioned by path; per-path history is bounded by the
    number of audit runs, so no window partition grows with the corpus.  Text
    equality is decided on a 256-bit digest so the sort carries hashes, not
    whole sources.
    """
    decoded = decode_exports(notebook_exports).filter(F.col("status") == decode.OK)
    decoded = decoded.select("path", "export_id", "run_id", "exported_at", "size_bytes",
                             F.sha2(F.encode(F.col("code_content"), "UTF-8"), 256).alias("digest"))
    w = Window.partitionBy("path").orderBy("exported_at", "export_id")
    prev_digest = F.lag("digest").over(w)
    prev_size = F.lag("size_bytes").over(w)
    change = (F.when(prev_digest.isNull(), F.lit("new"))
              .when(prev_digest != F.col("digest"), F.lit("changed"))
              .otherwise(F.lit("unchanged")))
    return decoded.select("path", "export_id", "run_id", "exported_at",
                          change.alias("change"),
                          (F.col("size_bytes") - prev_size).alias("size_delta"))


def inventory_summary(inventory: DataFrame) -> DataFrame:
    """Count, total size and mean size in 1024-based units; no row if empty."""
    agg = inventory.agg(F.count(F.lit(1)).alias("n"), F.sum("size_bytes").alias("s"))
    return agg.filter(F.col("n") > 0).select(
        F.col("n").cast("bigint").alias("total_notebooks"),
        F.col("s").cast("bigint").alias("total_bytes"),
        round_half_up_ratio(F.col("s"), F.lit(1024 * 1024), 2).alias("total_mb"),
        round_half_up_ratio(F.col("s"), F.col("n") * F.lit(1024), 2).alias("avg_kb"))


def largest_notebooks(inventory: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` largest notebooks, ties by path; a per-partition top-k."""
    top = inventory.select("notebook_path", "language", "size_bytes") \
        .orderBy(F.col("size_bytes").desc(), F.col("notebook_path").asc()).limit(n)
    # At most n rows remain, so a single ordered window is bounded.
    w = Window.orderBy(F.col("size_bytes").desc(), F.col("notebook_path").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"),
                      "notebook_path", "language", "size_bytes")


def size_histogram(inventory: DataFrame) -> DataFrame:
    """Notebooks and total size per (language, power-of-two size bucket).

    The bucket is the largest power of two not above the size (0 for size 0),
    computed exactly from the bit length of the size.
    """
    size = F.col("size_bytes")
    bit_length = F.length(F.bin(size))
    bucket = F.when(size <= 0, F.lit(0).cast("bigint")).otherwise(
        F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_length - 1))
    return (inventory.groupBy("language", bucket.alias("bucket"))
            .agg(F.count(F.lit(1)).alias("notebooks"),
                 F.sum(size).cast("bigint").alias("total_size")))
