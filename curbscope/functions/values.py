"""Parsing of the text fields of a report export, as JVM-side column expressions.

Exports arrive as text with padding, alternative spellings and missing-value
markers. These helpers turn them into typed values without Python UDFs, so
they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text values that a report export uses to mean "no value". These are the
# markers that common CSV tooling (pandas' default NA list) reads as missing;
# a value matches only when it is exactly equal, case and spaces included.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# A decimal number within outer Unicode white space: optional sign, digits with an
# optional point (or a point then digits), optional exponent. "3d", "inf" and "?" are
# not numbers, and no missing-value marker is one.
NUMBER_PATTERN = r"(?U)^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$"

# Leading or trailing Unicode white space (spaces, tabs, no-break spaces,
# line breaks), matched with Java's Unicode character classes.
OUTER_SPACE_PATTERN = r"(?U)^\s+|\s+$"

# Trimmed, lower-cased flag words that mean "temporary".
TRUE_WORDS = ("true", "t", "yes", "y")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing_token(c: Column | str) -> Column:
    """True when a text value is one of the missing-value markers."""
    return _col(c).isin(*MISSING_TOKENS)


def null_if_missing(c: Column | str) -> Column:
    """The text value, or null when it is a missing-value marker."""
    c = _col(c)
    return F.when(is_missing_token(c), F.lit(None).cast("string")).otherwise(c)


def null_if_nan(c: Column | str) -> Column:
    """The double value, or null when it is NaN."""
    c = _col(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def strip_outer_space(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; inner spaces stay."""
    return F.regexp_replace(_col(c), OUTER_SPACE_PATTERN, "")


def normalize_name(c: Column | str) -> Column:
    """Matching key of an area name: outer white space removed, lower case."""
    return F.lower(strip_outer_space(c))


def parse_number(c: Column | str) -> Column:
    """Numeric value of a text field, or null when it is not a finite number.

    Markers and non-numbers ("3d", "unrated") give null; outer white space is
    ignored. The pattern keeps the conversion exact and finds
    the number in one search, as this runs on every report.
    """
    v = F.regexp_extract(_col(c), NUMBER_PATTERN, 1).try_cast("double")
    return F.when(F.abs(v) < F.lit(float("inf")), v)


def temporary_flag(c: Column | str) -> Column:
    """0/1 temporary flag: 'true', 't', 'yes', 'y' or a non-zero number give 1.

    Anything else, null and markers included, gives 0.
    """
    c = _col(c)
    word = F.lower(strip_outer_space(c))
    return (
        F.when(word.isin(*TRUE_WORDS), F.lit(1))
        .when(parse_number(c) != 0, F.lit(1))
        .otherwise(F.lit(0))
        .cast("int")
    )


def is_finite(c: Column | str) -> Column:
    """True for a non-null double that is neither NaN nor infinite."""
    c = _col(c)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf")))
