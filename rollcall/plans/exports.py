"""Jobs over exported account lines and saved roster lines (stage 1 and its quality reports).

Each public function takes a session and the folder holding the tables and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollcall.functions.text import colon_fields, field, is_digits, is_junk_days, strip_trailing_cr
from rollcall.operators import accounts as acc
from rollcall.operators.rosters import blank_fields, format_roster_line, scan_roster as scan_roster_lines
from rollcall.operators.snapshots import EXPORT, current_exports, distinct_snapshots
from rollcall.plans.sync import current_ms, export_roster_rows, restrict, sync_state_root
from rollcall.sources.state import Run, write_table, write_text_by_scope
from rollcall.sources.tables import Tables


def _written(df: DataFrame, path: str) -> DataFrame:
    """``df`` written as a table in a new folder and read back, so that its steps run once."""
    write_table(df, path)
    return df.sparkSession.read.parquet(path)


def scan_passwd(spark: SparkSession, root: str) -> DataFrame:
    """Passwd lines parsed by position into name and uid, with ``ok`` for readable lines."""
    return acc.scan_passwd(Tables(spark, root).passwd_lines)


def scan_shadow(spark: SparkSession, root: str) -> DataFrame:
    """Shadow lines parsed by position into name, raw expiry-day field and field count."""
    return acc.scan_shadow(Tables(spark, root).shadow_lines).withColumn("n_fields", F.col("n_fields").cast("int"))


def filter_uid_range(spark: SparkSession, root: str) -> DataFrame:
    """Passwd lines of regular accounts, uid 1000 to 65534 inclusive."""
    return acc.filter_uid_range(Tables(spark, root).passwd_lines)


def normalize_expiry(spark: SparkSession, root: str) -> DataFrame:
    """Every shadow line's expiry in epoch ms (0 = never), with junk day fields flagged."""
    return acc.normalize_expiry(Tables(spark, root).shadow_lines)


def eligible_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Shadow lines whose name is a regular account of the same export, order and repeats kept."""
    t = Tables(spark, root)
    return acc.eligible_accounts(t.shadow_lines, t.passwd_lines).select(
        "snapshot_id", "line_no", "name", "expire_days"
    )


def distinct_eligible_names(spark: SparkSession, root: str) -> DataFrame:
    """The set of regular account names per export."""
    return acc.eligible_names(Tables(spark, root).passwd_lines)


def dedupe_roster(spark: SparkSession, root: str) -> DataFrame:
    """Each export's roster reduced to one entry per name: last expiry, first position, line count."""
    t = Tables(spark, root)
    rows = acc.roster_from_exports(t.shadow_lines, t.passwd_lines).where(~F.col("junk"))
    return acc.dedupe_roster(rows, ["snapshot_id"]).select(
        "snapshot_id", "email", "expiry_ms", "first_ord", "occurrences"
    )


def bad_account_lines(spark: SparkSession, root: str) -> DataFrame:
    """Export lines a sync must not trust, with the reason: blank, short, uid or junk_expiry.

    They are kept in a quarantine table in the session's shared folder.
    """
    t = Tables(spark, root)

    def parsed(lines: DataFrame) -> DataFrame:
        clean = strip_trailing_cr(F.col("line"))
        return acc.distinct_lines(lines).select(
            "snapshot_id", "line_no", "line", clean.alias("_clean"), colon_fields(clean).alias("_f")
        )

    p = parsed(t.passwd_lines)
    p_reason = (
        F.when(F.col("_clean") == "", F.lit("blank"))
        .when(F.size("_f") < 7, F.lit("short"))
        .when(~is_digits(F.coalesce(field(F.col("_f"), 3), F.lit(""))), F.lit("uid"))
    )
    s = parsed(t.shadow_lines)
    s_reason = F.when(F.col("_clean") == "", F.lit("blank")).when(
        is_junk_days(field(F.col("_f"), 8)), F.lit("junk_expiry")
    )
    cols = ["file", "snapshot_id", "line_no", "reason", "line"]
    bad = (
        p.withColumn("reason", p_reason).withColumn("file", F.lit("passwd")).select(*cols)
        .unionByName(s.withColumn("reason", s_reason).withColumn("file", F.lit("shadow")).select(*cols))
        .where(F.col("reason").isNotNull())
    )
    return _written(bad, f"{sync_state_root(spark, 'bad_account_lines')}/quarantine")


def duplicate_roster_names(spark: SparkSession, root: str) -> DataFrame:
    """Names listed more than once in one roster, with the winning raw value and the competitors."""
    t = Tables(spark, root)
    exported = acc.eligible_accounts(t.shadow_lines, t.passwd_lines).select(
        "snapshot_id", "line_no", "name", F.col("expire_days").alias("raw")
    )
    fields = blank_fields(F.col("line"))
    saved = t.roster_lines.select(
        "snapshot_id", "line_no", F.get(fields, 0).alias("name"), F.get(fields, 1).alias("raw")
    ).where(F.col("name").isNotNull())
    rows = exported.unionByName(saved)
    return (
        rows.groupBy("snapshot_id", "name")
        .agg(
            F.count(F.lit(1)).alias("occurrences"),
            F.count_distinct("raw").alias("distinct_values"),
            F.max_by("raw", "line_no").alias("winner"),
        )
        .where(F.col("occurrences") > 1)
    )


def roster_changes(spark: SparkSession, root: str) -> DataFrame:
    """Each export's roster against the previous export of its scope: added, removed, expiry."""
    t = Tables(spark, root)
    exports = distinct_snapshots(t.snapshots).where(F.col("kind") == EXPORT)
    prev = F.lag("snapshot_id").over(Window.partitionBy("inbound_id").orderBy("snapshot_id"))
    pairs = exports.select("snapshot_id", "inbound_id", prev.alias("prev_id")).where(F.col("prev_id").isNotNull())
    rows = acc.roster_from_exports(t.shadow_lines, t.passwd_lines).where(~F.col("junk"))
    roster = acc.dedupe_roster(rows, ["snapshot_id"]).select("snapshot_id", "email", "expiry_ms")
    new = roster.join(pairs.select("snapshot_id"), "snapshot_id", "left_semi").withColumnRenamed(
        "expiry_ms", "new_expiry_ms"
    )
    old = roster.withColumnRenamed("snapshot_id", "prev_id").withColumnRenamed("expiry_ms", "old_expiry_ms").join(
        pairs.select("prev_id", "snapshot_id"), "prev_id"
    ).drop("prev_id")
    j = new.join(old, ["snapshot_id", "email"], "full_outer").join(pairs.select("snapshot_id", "inbound_id"), "snapshot_id")
    change = (
        F.when(F.col("old_expiry_ms").isNull(), F.lit("added"))
        .when(F.col("new_expiry_ms").isNull(), F.lit("removed"))
        .when(F.col("old_expiry_ms") != F.col("new_expiry_ms"), F.lit("expiry"))
    )
    return j.select(
        "snapshot_id", "inbound_id", "email", change.alias("change"), "old_expiry_ms", "new_expiry_ms"
    ).where(F.col("change").isNotNull())


def approx_distinct_accounts(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct regular account names per scope over all its exports (HyperLogLog++)."""
    t = Tables(spark, root)
    exports = distinct_snapshots(t.snapshots).where(F.col("kind") == EXPORT).select("snapshot_id", "inbound_id")
    names = acc.filter_uid_range(restrict(t.passwd_lines, exports)).select("snapshot_id", "name")
    return (
        names.join(exports, "snapshot_id")
        .groupBy("inbound_id")
        .agg(F.approx_count_distinct("name", rsd).cast("bigint").alias("approx_names"))
    )


def extract_roster(spark: SparkSession, root: str) -> DataFrame:
    """The ordered roster of every export: stage 1 of a sync, junk expiries as null.

    The rows are also saved as text, one folder per snapshot, in the session's shared folder.
    """
    t = Tables(spark, root)
    exports = distinct_snapshots(t.snapshots).where(F.col("kind") == EXPORT).select(
        "snapshot_id", "inbound_id", "now_ms"
    )
    folder = sync_state_root(spark, "extract_roster")
    rows = export_roster_rows(t, exports).select("snapshot_id", "inbound_id", "email", "expiry_ms", "ord")
    rows = _written(rows, f"{folder}/rows")
    save_rosters(rows, f"{folder}/rosters")
    return rows


def save_rosters(roster: DataFrame, path: str) -> None:
    """Write roster rows (``snapshot_id, ord, email, expiry_ms``) as ``name expiry`` text lines,
    one folder per snapshot, in ``ord`` order; junk rows are left out."""
    lines = roster.where(F.col("expiry_ms").isNotNull()).select(
        "snapshot_id", "ord", format_roster_line(F.col("email"), F.col("expiry_ms")).alias("line")
    )
    write_text_by_scope(lines, path, one_file_per_scope=False, key="snapshot_id")


def save_current_rosters(spark: SparkSession, tables_root: str, state_root: str, now_ms: int | None = None) -> tuple[str, DataFrame]:
    """Save each scope's current roster as one text file, which replaces the one saved before.

    The files are the text table ``rosters`` of a new run, so readers of the latest run find them in place of the
    previous files. Lines with a junk expiry are left out. Returns the run and its table ``roster_lines``.
    """
    rows = export_roster_rows(Tables(spark, tables_root)).where(~F.col("junk"))
    line = format_roster_line(F.col("email"), F.col("expiry_ms")).alias("line")
    run = Run(spark, state_root)
    lines = run.write("roster_lines", rows.select("inbound_id", "ord", line))
    run.write_text("rosters", lines)
    return run.commit(now_ms or current_ms()), lines


def write_roster(spark: SparkSession, root: str) -> DataFrame:
    """The saved-roster text lines of each scope's current export."""
    return save_current_rosters(spark, root, sync_state_root(spark, "write_roster"))[1]


def count_roster(spark: SparkSession, root: str) -> DataFrame:
    """Roster lines of each scope's current export before de-duplication, and whether to proceed."""
    t = Tables(spark, root)
    cur = current_exports(t.snapshots)
    stats = acc.roster_stats(export_roster_rows(t, cur), ["snapshot_id"])
    total = F.coalesce("total", F.lit(0)).cast("bigint")
    return cur.join(stats, "snapshot_id", "left").select(
        "inbound_id", "snapshot_id", total.alias("total"), (total > 0).alias("proceed")
    )


def scan_roster(spark: SparkSession, root: str) -> DataFrame:
    """Saved roster lines read into name and expiry, with ``ok`` for lines a replay can use."""
    return scan_roster_lines(Tables(spark, root).roster_lines).select(
        "snapshot_id", "line_no", "email", "expiry_ms", "extra", "ok"
    )


def bad_roster_lines(spark: SparkSession, root: str) -> DataFrame:
    """Saved roster lines that would break a replay, with the reason, kept in a quarantine table."""
    bad = scan_roster_lines(Tables(spark, root).roster_lines).where(~F.col("ok"))
    bad = bad.select("snapshot_id", "line_no", "reason", "line")
    return _written(bad, f"{sync_state_root(spark, 'bad_roster_lines')}/quarantine")


# Reference SQL (DuckDB) for the export scans, used to test them. Lines are de-duplicated, one
# trailing CR removed and split on ':'; ``f[n]`` is field n (1-based), null past the last field.
_SPLIT_LINES = r"""SELECT DISTINCT snapshot_id, line_no,
       string_split(regexp_replace(line, '\r$', ''), ':') AS f
FROM {table}"""
_REGULAR_UID = "regexp_full_match(f[3], '[0-9]+') AND TRY_CAST(f[3] AS HUGEINT) BETWEEN 1000 AND 65534"

PASSWD_SCAN_SQL = f"""
SELECT snapshot_id, line_no, f[1] AS name,
       CASE WHEN regexp_full_match(f[3], '[0-9]+') THEN TRY_CAST(f[3] AS BIGINT) END AS uid,
       COALESCE(len(f) >= 7 AND regexp_full_match(f[3], '[0-9]+')
                AND TRY_CAST(f[3] AS BIGINT) IS NOT NULL, false) AS ok
FROM ({_SPLIT_LINES.format(table="passwd_lines")})
"""

SHADOW_SCAN_SQL = f"""
SELECT snapshot_id, line_no, f[1] AS name,
       CASE WHEN len(f) >= 8 THEN f[8] END AS expire_days,
       CAST(len(f) AS INTEGER) AS n_fields
FROM ({_SPLIT_LINES.format(table="shadow_lines")})
"""

REGULAR_ACCOUNTS_SQL = f"""
SELECT snapshot_id, line_no, f[1] AS name, TRY_CAST(f[3] AS BIGINT) AS uid
FROM ({_SPLIT_LINES.format(table="passwd_lines")})
WHERE {_REGULAR_UID}
"""

EXPIRY_MS_SQL = f"""
SELECT snapshot_id, line_no, f[1] AS name,
       CASE WHEN f[8] IS NULL OR f[8] = '' OR regexp_full_match(f[8], '-[0-9]+') THEN CAST(0 AS BIGINT)
            WHEN regexp_full_match(f[8], '[0-9]+') THEN TRY_CAST(TRY_CAST(f[8] AS HUGEINT) * 86400000 AS BIGINT)
       END AS expiry_ms,
       NOT (f[8] IS NULL OR f[8] = '' OR regexp_full_match(f[8], '-?[0-9]+')) AS junk
FROM ({_SPLIT_LINES.format(table="shadow_lines")})
"""

ELIGIBLE_NAMES_SQL = f"""
SELECT DISTINCT snapshot_id, f[1] AS name
FROM ({_SPLIT_LINES.format(table="passwd_lines")})
WHERE {_REGULAR_UID}
"""

ROSTER_COUNT_SQL = f"""
WITH cur AS (
    SELECT inbound_id, max(snapshot_id) AS snapshot_id FROM snapshots WHERE kind = 'export' GROUP BY inbound_id
),
regular AS (
    SELECT DISTINCT snapshot_id, f[1] AS name FROM ({_SPLIT_LINES.format(table="passwd_lines")}) WHERE {_REGULAR_UID}
),
shadow AS (
    SELECT snapshot_id, line_no, f[1] AS name FROM ({_SPLIT_LINES.format(table="shadow_lines")})
)
SELECT cur.inbound_id, cur.snapshot_id, count(regular.name) AS total, count(regular.name) > 0 AS proceed
FROM cur
LEFT JOIN shadow ON shadow.snapshot_id = cur.snapshot_id
LEFT JOIN regular ON regular.snapshot_id = shadow.snapshot_id AND regular.name = shadow.name
GROUP BY cur.inbound_id, cur.snapshot_id
"""
