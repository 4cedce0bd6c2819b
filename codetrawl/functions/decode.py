"""Strict decoding of exported notebook payloads (base64 of UTF-8 bytes).

A payload is accepted only when it is canonical padded base64: the characters
A-Z, a-z, 0-9, '+' and '/', a length that is a multiple of four and at most two
trailing '='.  Stray characters, line breaks and missing padding are errors,
never skipped.  The decoded bytes must be valid UTF-8; the text is kept as is,
including a leading byte-order mark, CR characters and white space.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codetrawl.functions.text import code_points

# Export outcomes, in the order they are checked.
EXPORT_FAILED = "export_failed"
EMPTY = "empty"
BAD_BASE64 = "bad_base64"
BAD_UTF8 = "bad_utf8"
OK = "ok"

_BASE64 = r"^[A-Za-z0-9+/]*={0,2}\z"


def is_strict_base64(payload: Column) -> Column:
    return payload.rlike(_BASE64) & ((F.length(payload) % 4) == 0)


def decoded_text(payload: Column) -> Column:
    """Payload bytes reinterpreted as a string (validity checked separately)."""
    return F.try_to_binary(payload, F.lit("base64")).cast("string")


def export_status(payload: Column) -> Column:
    """Classify a payload: export_failed, empty, bad_base64, bad_utf8 or ok."""
    text = decoded_text(payload)
    return (
        F.when(payload.isNull(), F.lit(EXPORT_FAILED))
        .when(payload == "", F.lit(EMPTY))
        .when(~is_strict_base64(payload), F.lit(BAD_BASE64))
        .when(~F.is_valid_utf8(text), F.lit(BAD_UTF8))
        .when(F.length(text) == 0, F.lit(EMPTY))
        .otherwise(F.lit(OK))
    )


def with_decoded(df: DataFrame, payload: str = "payload") -> DataFrame:
    """Add status, code_content and size_bytes for column ``payload``.

    The base64 decode runs once per row in its own projection; status, text
    and size are derived from its result.
    """
    keep = df.columns
    p = F.col(payload)
    staged = df.select(*keep, F.when(is_strict_base64(p), F.try_to_binary(p, F.lit("base64")))
                       .alias("_bytes"))
    text = F.col("_bytes").cast("string")
    status = (
        F.when(p.isNull(), F.lit(EXPORT_FAILED))
        .when(p == "", F.lit(EMPTY))
        .when(F.col("_bytes").isNull(), F.lit(BAD_BASE64))
        .when(~F.is_valid_utf8(text), F.lit(BAD_UTF8))
        .when(F.length(F.col("_bytes")) == 0, F.lit(EMPTY))
        .otherwise(F.lit(OK)))
    staged = staged.select(*keep, "_bytes", status.alias("status"))
    ok = F.col("status") == OK
    decoded = F.when(ok, F.col("_bytes").cast("string"))
    derived = F.struct(F.col("status"), decoded.alias("code_content"),
                       F.when(ok, code_points(decoded)).alias("size_bytes"))
    # Emitted by a generator so that later filters on the status are not
    # rewritten into the decode stage, which would decode every payload twice.
    return staged.select(*keep, F.inline(F.array(derived)))
