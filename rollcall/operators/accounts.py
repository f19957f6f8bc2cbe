"""Stage 1: the roster of ``(name, expiry_ms)`` derived from exported passwd and shadow lines.

Input line tables have ``snapshot_id, line_no, line``; rows equal in ``(snapshot_id, line_no)`` are
delivery copies and count once. A name is eligible when the same snapshot holds a passwd line with
that name and an all-digit uid inside ``[uid_lo, uid_hi]`` (both bounds inclusive, so 65534,
conventionally ``nobody``, is synced). The roster is every shadow line with an eligible name, in
line order, duplicates kept; its expiry is field 8 in epoch days turned into epoch milliseconds.

All joins are keyed on ``(snapshot_id, name)`` or ``(snapshot_id, line_no)``, never on the snapshot
alone, so a hot export (one holding a large share of all lines) spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.functions.text import (
    colon_fields,
    days_field_to_ms,
    digits_to_long,
    field,
    is_unusable_days,
    strip_trailing_cr,
)

UID_LO = 1000
UID_HI = 65534


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per ``(snapshot_id, line_no)``; repeated deliveries of a line are identical copies."""
    return lines.dropDuplicates(["snapshot_id", "line_no"])


def _split(lines: DataFrame) -> DataFrame:
    return lines.withColumn("_f", colon_fields(strip_trailing_cr(F.col("line"))))


def scan_passwd(passwd_lines: DataFrame) -> DataFrame:
    """Parse passwd lines by position: name (field 1), uid (field 3 when all digits) and ``ok``.

    ``ok`` marks a line with at least the 7 passwd fields and a readable uid.
    """
    f = F.col("_f")
    uid = digits_to_long(field(f, 3))
    return (
        _split(distinct_lines(passwd_lines))
        .select(
            "snapshot_id",
            "line_no",
            field(f, 1).alias("name"),
            uid.alias("uid"),
            ((F.size(f) >= 7) & uid.isNotNull()).alias("ok"),
        )
    )


def filter_uid_range(passwd_lines: DataFrame, uid_lo: int = UID_LO, uid_hi: int = UID_HI) -> DataFrame:
    """Passwd lines of regular accounts: ``snapshot_id, line_no, name, uid`` with uid in range."""
    f = F.col("_f")
    uid = digits_to_long(field(f, 3))
    return (
        _split(distinct_lines(passwd_lines))
        .select("snapshot_id", "line_no", field(f, 1).alias("name"), uid.alias("uid"))
        .where(F.col("uid").between(uid_lo, uid_hi))
    )


def eligible_names(passwd_lines: DataFrame, uid_lo: int = UID_LO, uid_hi: int = UID_HI) -> DataFrame:
    """Distinct ``(snapshot_id, name)`` of regular accounts; the keys a roster may hold.

    Copies of a line do not matter for a set, so the lines are not de-duplicated first. The filter names the uid
    once: Spark moves it to the scan, where each mention would split the line again.
    """
    f = F.col("_f")
    regular = F.exists(F.array(field(f, 3)), lambda uid: digits_to_long(uid).between(uid_lo, uid_hi))
    return _split(passwd_lines).where(regular).select("snapshot_id", field(f, 1).alias("name")).distinct()


def parse_shadow(shadow_lines: DataFrame) -> DataFrame:
    """Shadow lines by position, copies included: name (field 1), raw field 8 and field count."""
    f = F.col("_f")
    return _split(shadow_lines).select(
        "snapshot_id",
        "line_no",
        "line",
        field(f, 1).alias("name"),
        field(f, 8).alias("expire_days"),
        F.size(f).alias("n_fields"),
    )


def scan_shadow(shadow_lines: DataFrame) -> DataFrame:
    """One row per distinct shadow line: ``snapshot_id, line_no, name, expire_days, n_fields``."""
    return parse_shadow(distinct_lines(shadow_lines)).drop("line")


def normalize_expiry(shadow_lines: DataFrame) -> DataFrame:
    """Expiry of every distinct shadow line in epoch ms, with ``junk`` for unreadable day fields."""
    ms = days_field_to_ms(F.col("expire_days"))
    return scan_shadow(shadow_lines).select(
        "snapshot_id", "line_no", "name", ms.alias("expiry_ms"), ms.isNull().alias("junk")
    )


def eligible_accounts(
    shadow_lines: DataFrame, passwd_lines: DataFrame, uid_lo: int = UID_LO, uid_hi: int = UID_HI
) -> DataFrame:
    """Semi-join of shadow lines to the regular accounts of the same snapshot.

    Keeps the shadow line order and repeated names; several matching passwd lines still give one
    row per shadow line. The semi-join runs before the copy removal so that both share the
    ``(snapshot_id, name)`` partitioning.
    """
    names = eligible_names(passwd_lines, uid_lo, uid_hi)
    return (
        parse_shadow(shadow_lines)
        .join(names, ["snapshot_id", "name"], "left_semi")
        .dropDuplicates(["snapshot_id", "name", "line_no"])
        .select("snapshot_id", "line_no", "name", "expire_days", "n_fields", "line")
    )


def roster_from_exports(
    shadow_lines: DataFrame, passwd_lines: DataFrame, uid_lo: int = UID_LO, uid_hi: int = UID_HI
) -> DataFrame:
    """The roster rows of every export: ``snapshot_id, ord, email, expiry_ms, junk``.

    ``ord`` is the shadow line number; ``expiry_ms`` is null and ``junk`` true when field 8 is
    present, non-empty and not an integer that fits (such a line makes its scope unsafe to sync).
    """
    days = F.col("expire_days")
    return eligible_accounts(shadow_lines, passwd_lines, uid_lo, uid_hi).select(
        "snapshot_id",
        F.col("line_no").alias("ord"),
        F.col("name").alias("email"),
        days_field_to_ms(days).alias("expiry_ms"),
        is_unusable_days(days).alias("junk"),
    )


def dedupe_roster(roster: DataFrame, keys: list[str]) -> DataFrame:
    """One entry per name: the expiry on its last line, at the position of its first line.

    Returns ``keys + [email, expiry_ms, first_ord, occurrences]``. The aggregation combines map-side,
    so a name repeated in many lines of one roster does not gather in one task.
    """
    return roster.groupBy(*keys, "email").agg(
        F.max_by("expiry_ms", "ord").alias("expiry_ms"),
        F.min("ord").alias("first_ord"),
        F.count(F.lit(1)).alias("occurrences"),
    )


def roster_stats(roster: DataFrame, keys: list[str]) -> DataFrame:
    """Per roster: ``total`` lines (duplicates counted) and whether any line has a junk expiry."""
    return roster.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total"),
        F.max(F.col("junk").cast("int")).cast("boolean").alias("has_junk"),
    )
