"""Positional text parsing of exported account lines and saved roster lines.

Every helper returns a Column made of built-in expressions, so parsing stays inside whole-stage
code generation. Regular expressions anchor with ``\\A`` and ``\\z`` rather than ``^`` and ``$``:
Java's ``$`` also matches before a final line terminator, which would accept ``"123\\n"``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000

DIGITS = r"\A[0-9]+\z"
NEGATIVE_INT = r"\A-[0-9]+\z"
SIGNED_INT = r"\A[+-]?[0-9]+\z"


def strip_trailing_cr(line: Column) -> Column:
    """Remove one carriage return at the end of a line (files exported with CRLF endings)."""
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def colon_fields(line: Column) -> Column:
    """Split a passwd/shadow line on ':' with no quoting; empty fields, trailing ones included, stay."""
    return F.split(line, ":", -1)


def field(fields: Column, n: int) -> Column:
    """1-based field ``n`` of a split line, null when the line has fewer fields."""
    return F.get(fields, n - 1)


def is_digits(c: Column) -> Column:
    """True when ``c`` is one or more ASCII digits."""
    return c.rlike(DIGITS)


def digits_to_long(c: Column) -> Column:
    """An all-digit text as bigint; null for other text or for values beyond 64 bits."""
    return F.when(is_digits(c), c.try_cast("bigint"))


def blank_fields(line: Column) -> Column:
    """Fields of a saved roster line: every CR deleted, then runs of spaces and tabs separate fields.

    Leading and trailing blanks give no empty field, and a blank line gives an empty array.
    """
    return F.regexp_extract_all(F.translate(line, "\r", ""), F.lit(r"([^ \t]+)"), 1)


def days_field_to_ms(days: Column) -> Column:
    """Expiry field in epoch days to epoch milliseconds.

    Missing (null), empty or negative (``-`` then digits) give 0, the panel's "never expires".
    One or more digits give days x 86,400,000, computed in 64 bits; a product beyond 64 bits is null.
    Anything else (junk such as ``2O1OO``) is null.
    """
    return (
        F.when(days.isNull() | (days == "") | days.rlike(NEGATIVE_INT), F.lit(0).cast("bigint"))
        .when(is_digits(days), F.try_multiply(days.try_cast("bigint"), F.lit(MS_PER_DAY).cast("bigint")))
    )


def is_junk_days(days: Column) -> Column:
    """True when an expiry-day field is present and non-empty but not a '-'-optionally signed integer."""
    return days.isNotNull() & (days != "") & ~days.rlike(r"\A-?[0-9]+\z")


def is_unusable_days(days: Column) -> Column:
    """True when an expiry-day field gives no time: junk, or a day count beyond 64 bits of milliseconds."""
    return days_field_to_ms(days).isNull()


def signed_long(c: Column) -> Column:
    """An optionally signed decimal integer as bigint; null otherwise or beyond 64 bits."""
    return F.when(c.rlike(SIGNED_INT), c.try_cast("bigint"))
