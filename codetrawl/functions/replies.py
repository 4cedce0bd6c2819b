"""Normalise raw model reply text into a typed analysis, inside the JVM.

The reply is meant to be one JSON object::

    {"issues": [{"category": ..., "description": ..., "severity": ...}],
     "reasoning": ..., "optimized_code": ..., "estimated_impact": ...}

Models wrap it in prose or code fences, so the candidate span runs from the
first '{' to the last '}' of the text.  The span must be exactly one strict
JSON object: double quotes, no NaN or Infinity literals, no duplicate keys, no
raw control characters and nothing after it.  ``try_parse_json`` enforces all
of that except the last rule, because it stops after the first value; the
trailing-text rule is enforced with two array wrappers: ``[span]`` must parse
to exactly one element and ``[span,1]`` must count exactly two.  Any text
after the object either breaks the first parse or closes the array early,
which the count exposes.  The count only skips over elements (the object was
already validated strictly), so it builds no second value.

Key rules (a missing key is not the same as an explicit null):

* ``issues``: missing means no issues; otherwise it must be a list of objects.
* ``category``: missing gives 'OTHER'; null stays null; a string is kept exactly.
* ``severity``: missing is 0; an integer; a number truncated toward zero; or a
  string holding an integer after trimming white space.  Anything else fails.
* ``estimated_impact`` defaults to 'medium', ``reasoning`` and
  ``optimized_code`` to '' - only when the key is missing.
* the score is the largest severity, never below 0 and with no ceiling.

A failed reply yields the failure record (score 0, impact 'unknown', no
categories, reasoning 'Analysis failed', empty code).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codetrawl.schemas import FAILED_IMPACT, FAILED_REASONING

# Outcomes of reply validation, in the order they are checked.
TRANSPORT_ERROR = "transport_error"
NO_JSON = "no_json"
CUT_OFF = "cut_off"
BAD_JSON = "bad_json"
BAD_ISSUES = "bad_issues"
BAD_SEVERITY = "bad_severity"
BAD_FIELD = "bad_field"
OK = "ok"

_INT_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")
_INT_TEXT = r"^[+-]?[0-9]+$"
_EDGE_SPACE = r"^\s+|\s+$"


def json_span(reply: Column) -> Column:
    """Text from the first '{' to the last '}', or null when there is none.

    The last '}' is found from the text after it (``substring_index`` with a
    negative count searches from the end), so no reversed copy is made.
    """
    first = F.instr(reply, "{")
    last = F.length(reply) - F.length(F.substring_index(reply, "}", -1))
    has_span = (first > 0) & (F.instr(reply, "}") > 0) & (last >= first)
    return F.when(has_span, F.substring(reply, first, last - first + 1))


def _vtype(v: Column) -> Column:
    return F.schema_of_variant(v)


def _field(obj: Column, key: str) -> Column:
    """Variant value of ``key``; SQL NULL when the key is missing."""
    return F.try_variant_get(obj, f"$.{key}", "variant")


def _is_string_or_null(v: Column) -> Column:
    """True for a missing key, a JSON null or a JSON string."""
    return v.isNull() | F.is_variant_null(v) | (_vtype(v) == "STRING")


def _text_field(obj: Column, key: str, default: str) -> Column:
    v = _field(obj, key)
    return F.when(v.isNull(), F.lit(default)).otherwise(F.try_variant_get(v, "$", "string"))


def _severity(v: Column) -> Column:
    """Integer severity of one issue, or null when the value is unacceptable."""
    t = _vtype(v)
    text = F.regexp_replace(F.try_variant_get(v, "$", "string"), _EDGE_SPACE, "")
    number = F.try_variant_get(v, "$", "double")
    truncated = F.when(F.abs(number) < F.lit(2147483648.0), number.cast("int"))
    return (
        F.when(v.isNull(), F.lit(0))
        .when(t.isin(*_INT_TYPES), F.try_variant_get(v, "$", "int"))
        .when(t.startswith("DECIMAL") | t.isin("DOUBLE", "FLOAT"), truncated)
        .when((t == "STRING") & text.rlike(_INT_TEXT), text.try_cast("int"))
    )


def _description(v: Column) -> Column:
    """The text of a JSON string, null for anything else."""
    return F.when(_vtype(v) == "STRING", F.try_variant_get(v, "$", "string"))


PARSE_FIELDS = ["success", "outcome", "severity_score", "estimated_impact",
                "issue_categories", "reasoning", "optimized_code"]


def with_parsed_reply(df: DataFrame, reply: str = "reply",
                      finish_reason: str | None = "finish_reason", issues: bool = False) -> DataFrame:
    """Add the parsed analysis of column ``reply`` to ``df``.

    Adds: success, outcome, severity_score, estimated_impact,
    issue_categories, reasoning, optimized_code and, if asked for, ``issues``:
    position, category, severity and description of each issue, none when the
    reply failed.  The work is split over
    successive projections so that each JSON parse runs once per row; the
    optimizer keeps projections apart when merging them would repeat an
    expensive expression.
    """
    keep = df.columns
    r = F.col(reply)
    staged = df.select(*keep, json_span(r).alias("_span"))
    span = F.col("_span")
    staged = staged.select(
        *keep, "_span",
        F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), span, F.lit("]"))),
                          "$", "array<variant>").alias("_wrapped"),
        F.json_array_length(F.concat(F.lit("["), span, F.lit(",1]"))).alias("_probe"))
    valid_json = F.coalesce((F.array_size("_wrapped") == 1) & (F.col("_probe") == 2),
                            F.lit(False))
    staged = staged.select(*keep, "_span", valid_json.alias("_valid"),
                           F.when(valid_json, F.element_at("_wrapped", 1)).alias("_obj"))
    obj = F.col("_obj")
    staged = staged.select(
        *keep, "_span", "_valid", "_obj",
        _field(obj, "issues").alias("_issues_raw"),
        F.try_variant_get(obj, "$.issues", "array<variant>").alias("_issues_list"))
    issues_ok = F.col("_issues_raw").isNull() | (
        F.col("_issues_list").isNotNull()
        & F.forall("_issues_list", lambda x: _vtype(x).startswith("OBJECT")))
    listed = F.coalesce(F.col("_issues_list"), F.array().cast("array<variant>"))
    fields_ok = F.forall(listed, lambda x: _is_string_or_null(_field(x, "category")))
    for key in ("estimated_impact", "reasoning", "optimized_code"):
        fields_ok = fields_ok & _is_string_or_null(_field(obj, key))
    staged = staged.select(
        *keep, "_span", "_valid", "_obj",
        F.coalesce(issues_ok, F.lit(False)).alias("_issues_ok"),
        F.transform(listed, lambda x: _severity(_field(x, "severity"))).alias("_sev"),
        *([F.transform(listed, lambda x: _description(_field(x, "description"))).alias("_texts")] if issues else []),
        F.transform(listed, lambda x: F.when(_field(x, "category").isNull(), F.lit("OTHER"))
                    .otherwise(F.try_variant_get(x, "$.category", "string"))).alias("_cats"),
        F.coalesce(fields_ok, F.lit(False)).alias("_fields_ok"))
    severity_ok = F.coalesce(F.forall("_sev", lambda v: v.isNotNull()), F.lit(False))
    cut = F.lit(False) if finish_reason is None else \
        F.coalesce(F.col(finish_reason) == "length", F.lit(False))
    outcome = (
        F.when(r.isNull(), F.lit(TRANSPORT_ERROR))
        .when(span.isNull(), F.lit(NO_JSON))
        .when(~F.col("_valid") & cut, F.lit(CUT_OFF))
        .when(~F.col("_valid"), F.lit(BAD_JSON))
        .when(~F.col("_issues_ok"), F.lit(BAD_ISSUES))
        .when(~severity_ok, F.lit(BAD_SEVERITY))
        .when(~F.col("_fields_ok"), F.lit(BAD_FIELD))
        .otherwise(F.lit(OK))
    )
    staged = staged.select(*keep, "_obj", "_sev", "_cats", *(["_texts"] if issues else []), outcome.alias("outcome"))
    success = F.col("outcome") == OK
    score = F.greatest(F.lit(0), F.array_max("_sev"))
    each = F.transform("_cats", lambda c, i: F.struct(
        (i + 1).alias("position"), c.alias("category"), F.get("_sev", i).alias("severity"),
        F.get("_texts", i).alias("description")))
    parsed = F.struct(
        success.alias("success"),
        F.col("outcome").alias("outcome"),
        F.when(success, score).otherwise(F.lit(0)).cast("int").alias("severity_score"),
        F.when(success, _text_field(obj, "estimated_impact", "medium"))
        .otherwise(F.lit(FAILED_IMPACT)).alias("estimated_impact"),
        F.when(success, F.col("_cats")).otherwise(F.array().cast("array<string>"))
        .alias("issue_categories"),
        F.when(success, _text_field(obj, "reasoning", ""))
        .otherwise(F.lit(FAILED_REASONING)).alias("reasoning"),
        F.when(success, _text_field(obj, "optimized_code", ""))
        .otherwise(F.lit("")).alias("optimized_code"),
        *([F.when(success, each).alias("issues")] if issues else []),
    )
    # The parsed fields come out of a generator over a one-element array.
    # Filters on generated columns are never pushed below the generator, so
    # a later filter (say on success or on the category list) cannot be
    # rewritten into the parse stages, which would repeat every JSON parse
    # inside the predicate.
    return staged.select(*keep, F.inline(F.array(parsed)))


ANALYSIS_FIELDS = ["severity_score", "estimated_impact", "issue_categories",
                   "reasoning", "optimized_code"]


def failure_record() -> list[Column]:
    """Columns of the failure record, named as the analysis fields."""
    return [
        F.lit(0).cast("int").alias("severity_score"),
        F.lit(FAILED_IMPACT).alias("estimated_impact"),
        F.array().cast("array<string>").alias("issue_categories"),
        F.lit(FAILED_REASONING).alias("reasoning"),
        F.lit("").alias("optimized_code"),
    ]
