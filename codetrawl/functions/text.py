"""Path, name, language and number helpers as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_LANGUAGE = "python"


def name_of(path: Column) -> Column:
    """Last '/'-separated segment of a path (the notebook or file name)."""
    return F.substring_index(path, "/", -1)


def folder_of(path: Column) -> Column:
    """Path up to, not including, its last '/'."""
    return F.substring(path, F.lit(1), F.length(path) - F.length(name_of(path)) - 1)


def language_or_default(language: Column) -> Column:
    """Lower-cased listing language; 'python' when it is null or empty."""
    return F.coalesce(F.lower(F.nullif(language, F.lit(""))), F.lit(DEFAULT_LANGUAGE))


def code_points(text: Column) -> Column:
    """Number of Unicode code points of a string (not its UTF-8 byte count)."""
    return F.length(text).cast("bigint")


def is_below(path: Column, root: Column) -> Column:
    """True when ``path`` lies under folder ``root`` by whole segments."""
    return F.startswith(path, F.concat(root, F.lit("/")))


def contains_literal(text: Column, needle: str | None) -> Column:
    """Case-sensitive literal substring test; no wildcard characters."""
    return F.instr(text, F.lit(needle)) > 0


def name_filter(name: Column, include: str | None, exclude: str | None) -> Column:
    """Include/exclude filter on a notebook name.

    A side that is None or empty is disabled.  Matching is a literal,
    case-sensitive substring test, and the exclude text wins.
    """
    keep = F.lit(True)
    if include:
        keep = keep & contains_literal(name, include)
    if exclude:
        keep = keep & ~contains_literal(name, exclude)
    return keep


def round_half_up_ratio(numerator: Column, denominator: Column, digits: int) -> Column:
    """numerator / denominator rounded half up to ``digits`` decimals, as a double.

    Works on non-negative integer inputs with exact long arithmetic, so the
    result never suffers from the binary representation of the quotient.
    Returns null when the denominator is zero or null.
    """
    scale = 10 ** digits
    num = numerator.cast("long")
    den = denominator.cast("long")
    quotient = F.call_function("div", num * F.lit(2 * scale) + den, den * F.lit(2))
    return F.when(den > 0, quotient / F.lit(float(scale))).cast("double")


def severity_band(score: Column) -> Column:
    """'high' for 7 and above, 'medium' for 4 to 6, else 'low'."""
    return (F.when(score >= 7, F.lit("high"))
            .when(score >= 4, F.lit("medium"))
            .otherwise(F.lit("low")))
