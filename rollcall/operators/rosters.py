"""Saved rosters: text lines of ``name expiry_ms`` kept so a sync can be replayed without a fresh
export.

A line has every carriage return deleted and is split on runs of spaces and tabs; field 1 is the
name, field 2 the expiry in epoch ms, and any further fields are ignored. A blank line, a line with a
single field or a non-integer expiry would break a replay, so such lines are flagged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.functions.text import blank_fields, signed_long


def scan_roster(roster_lines: DataFrame) -> DataFrame:
    """``snapshot_id, line_no, email, expiry_ms, extra, ok, reason`` for every saved-roster line.

    ``reason`` is ``blank``, ``no_expiry`` or ``junk_expiry`` for a line that would break a replay,
    else null.
    """
    f = blank_fields(F.col("line"))
    n = F.size(f)
    expiry = signed_long(F.get(f, 1))
    reason = (
        F.when(n == 0, F.lit("blank"))
        .when(n == 1, F.lit("no_expiry"))
        .when(expiry.isNull(), F.lit("junk_expiry"))
    )
    return roster_lines.select(
        "snapshot_id",
        "line_no",
        "line",
        F.get(f, 0).alias("email"),
        expiry.alias("expiry_ms"),
        F.greatest(n - 2, F.lit(0)).alias("extra"),
        reason.isNull().alias("ok"),
        reason.alias("reason"),
    )


def roster_from_saved(roster_lines: DataFrame) -> DataFrame:
    """Roster rows of saved rosters: ``snapshot_id, ord, email, expiry_ms, junk``.

    ``junk`` marks a line that would break a replay (blank, one field, or junk expiry).
    """
    return scan_roster(roster_lines).select(
        "snapshot_id",
        F.col("line_no").alias("ord"),
        "email",
        "expiry_ms",
        (~F.col("ok")).alias("junk"),
    )


def format_roster_line(email, expiry_ms):
    """The saved-roster text of one entry: name, one space, expiry in decimal."""
    return F.concat_ws(" ", email, expiry_ms.cast("string"))
