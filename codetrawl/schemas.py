"""Declared schemas of the input tables and of the three audit tables."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# ---------------------------------------------------------------- inputs
SCAN_ROOTS = _struct(
    ("root_id", LongType()), ("root_path", StringType()),
    ("enabled", BooleanType()), ("added_at", TimestampType()),
)

AUDIT_RUNS = _struct(
    ("run_id", LongType()), ("run_kind", StringType()), ("model", StringType()),
    ("started_at", TimestampType()), ("ended_at", TimestampType()),
    ("resumed_run_id", LongType()), ("include_pattern", StringType()),
    ("exclude_pattern", StringType()), ("max_tokens", IntegerType()),
    ("temperature", DoubleType()),
)

FIX_GUIDANCE = _struct(
    ("category", StringType()), ("guidance", StringType()), ("updated_at", TimestampType()),
)

WORKSPACE_OBJECTS = _struct(
    ("object_id", LongType()), ("scan_root_id", LongType()), ("listed_dir", StringType()),
    ("path", StringType()), ("object_type", StringType()), ("language", StringType()),
    ("created_at", TimestampType()), ("modified_at", TimestampType()),
    ("listed_at", TimestampType()),
)

NOTEBOOK_EXPORTS = _struct(
    ("export_id", LongType()), ("path", StringType()), ("run_id", LongType()),
    ("exported_at", TimestampType()), ("payload", StringType()), ("error", StringType()),
)

MODEL_REPLIES = _struct(
    ("call_id", LongType()), ("run_id", LongType()), ("notebook_path", StringType()),
    ("model", StringType()), ("requested_at", TimestampType()),
    ("received_at", TimestampType()), ("attempt", IntegerType()),
    ("finish_reason", StringType()), ("prompt_tokens", IntegerType()),
    ("completion_tokens", IntegerType()), ("reply", StringType()), ("error", StringType()),
)

INPUT_SCHEMAS = {
    "scan_roots": SCAN_ROOTS,
    "audit_runs": AUDIT_RUNS,
    "fix_guidance": FIX_GUIDANCE,
    "workspace_objects": WORKSPACE_OBJECTS,
    "notebook_exports": NOTEBOOK_EXPORTS,
    "model_replies": MODEL_REPLIES,
}

# ---------------------------------------------------------------- audit tables
INVENTORY = _struct(
    ("notebook_id", StringType()), ("notebook_path", StringType()),
    ("notebook_name", StringType()), ("language", StringType()),
    ("code_content", StringType()), ("size_bytes", LongType()),
    ("extracted_at", TimestampType()),
)

RESULTS = _struct(
    ("notebook_id", StringType()), ("notebook_path", StringType()),
    ("severity_score", IntegerType()), ("estimated_impact", StringType()),
    ("issue_categories", ArrayType(StringType())), ("reasoning", StringType()),
    ("optimized_code", StringType()), ("model_used", StringType()),
    ("analyzed_at", TimestampType()),
)

PATTERNS = _struct(
    ("pattern_name", StringType()), ("occurrence_count", IntegerType()),
    ("avg_severity", DoubleType()), ("affected_notebooks", ArrayType(StringType())),
    ("fix_guidance", StringType()), ("updated_at", TimestampType()),
)

# Live calls are stored as recorded replies are, so every report on runs reads both,
# with the SHA-256 digest of the source that was sent.
MODEL_CALLS = StructType([*MODEL_REPLIES.fields, StructField("source_digest", StringType(), True)])

RUN_REPORTS = _struct(
    ("run_ts", TimestampType()), ("report", StringType()), ("item", StringType()),
    ("value", DoubleType()),
)

LISTING_QUARANTINE = StructType([*WORKSPACE_OBJECTS.fields, StructField("outcome", StringType(), True)])

REPLY_QUARANTINE = _struct(
    ("call_id", LongType()), ("run_id", LongType()), ("notebook_path", StringType()),
    ("outcome", StringType()),
)

EXTRACTION_ERRORS = _struct(
    ("path", StringType()), ("reason", StringType()), ("error", StringType()),
)

# The issue categories the review prompt asks the model to use.
CATEGORIES = [
    "COLLECT_ANTIPATTERN",
    "TOPANDAS_ANTIPATTERN",
    "PYTHON_UDF",
    "MISSING_BROADCAST",
    "SELECT_STAR",
    "NO_PARTITION_FILTER",
    "MISSING_CACHE",
    "CROSS_JOIN",
    "OTHER",
]

# Object types a workspace listing may return.
OBJECT_TYPES = ["NOTEBOOK", "DIRECTORY", "FILE", "LIBRARY", "DASHBOARD", "REPO"]

# Values of the failure record stored for a notebook whose analysis failed.
FAILED_IMPACT = "unknown"
FAILED_REASONING = "Analysis failed"
