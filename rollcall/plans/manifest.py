"""Jobs over snapshot manifests and scopes: what arrived, what is current, what waits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.operators import scopes as sc
from rollcall.operators.snapshots import (
    EXPORT,
    ROSTER,
    distinct_snapshots,
    latest_by_kind,
    line_counts,
    with_superseding,
)
from rollcall.sources.tables import Tables


def snapshot_inventory(spark: SparkSession, root: str) -> DataFrame:
    """One line per delivered snapshot: manifest copies, line counts per table and ``empty``."""
    t = Tables(spark, root)
    inv = distinct_snapshots(t.snapshots)
    for lines, name in ((t.passwd_lines, "passwd"), (t.shadow_lines, "shadow"), (t.roster_lines, "roster")):
        inv = inv.join(line_counts(lines, name), "snapshot_id", "left").withColumn(
            name, F.coalesce(F.col(name), F.lit(0)).cast("bigint")
        )
    empty = (F.col("passwd") == 0) & (F.col("shadow") == 0) & (F.col("roster") == 0)
    return inv.select(
        "snapshot_id", "inbound_id", "kind", "now_ms", "arrived_at", "copies", "passwd", "shadow", "roster",
        empty.alias("empty"),
    )


def latest_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """The newest snapshot per scope and kind, with its clock and its number of lines."""
    t = Tables(spark, root)
    latest = latest_by_kind(t.snapshots)
    counts = line_counts(t.shadow_lines, "_e").join(line_counts(t.roster_lines, "_r"), "snapshot_id", "full_outer")
    lines = F.when(F.col("kind") == EXPORT, F.col("_e")).when(F.col("kind") == ROSTER, F.col("_r"))
    return latest.join(counts, "snapshot_id", "left").select(
        "inbound_id", "kind", "snapshot_id", "now_ms", F.coalesce(lines, F.lit(0)).cast("bigint").alias("lines")
    )


def late_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Snapshots that arrived after a newer snapshot of the same scope, with the one that won."""
    s = with_superseding(Tables(spark, root).snapshots)
    return s.where(F.col("superseded_by").isNotNull()).select(
        "snapshot_id", "inbound_id", "kind", "arrived_at", "superseded_by"
    )


def validate_scopes(spark: SparkSession, root: str) -> DataFrame:
    """Every scope named by a snapshot checked against the panel's scopes."""
    t = Tables(spark, root)
    requested = t.snapshots.groupBy("inbound_id").agg(F.count_distinct("snapshot_id").alias("snapshots"))
    return sc.validate_scopes(requested, t.inbounds).select("inbound_id", "valid", "protocol", "snapshots")


def lookup_scope(spark: SparkSession, root: str) -> DataFrame:
    """Protocol and settings, as stored, of the scopes the snapshots ask for."""
    t = Tables(spark, root)
    return sc.lookup_scopes(t.inbounds, t.snapshots.select(F.col("inbound_id").alias("id")))


def list_scopes(spark: SparkSession, root: str) -> DataFrame:
    """All scopes with a display label, for choosing what to sync."""
    return sc.list_scopes(Tables(spark, root).inbounds)


def last_sync(spark: SparkSession, root: str) -> DataFrame:
    """When each scope was last synced, as Bangkok local time, or ``never``."""
    t = Tables(spark, root)
    return sc.last_sync(t.inbounds, t.sync_log)


def scope_sync_status(spark: SparkSession, root: str) -> DataFrame:
    """Per scope: last sync, newest export, and whether that export still waits to be synced."""
    t = Tables(spark, root)
    last = t.sync_log.groupBy("inbound_id").agg(F.max("synced_at_ms").alias("last_sync_ms"))
    newest = latest_by_kind(t.snapshots, EXPORT).select(
        "inbound_id", F.col("snapshot_id").alias("latest_export"), F.col("now_ms").alias("latest_now_ms")
    )
    pending = F.col("latest_export").isNotNull() & (
        F.col("last_sync_ms").isNull() | (F.col("latest_now_ms") > F.col("last_sync_ms"))
    )
    return (
        t.inbounds.select(F.col("id").alias("inbound_id"))
        .join(last, "inbound_id", "left")
        .join(newest, "inbound_id", "left")
        .select("inbound_id", "last_sync_ms", "latest_export", "latest_now_ms",
                F.coalesce(pending, F.lit(False)).alias("pending"))
    )


# Reference SQL (DuckDB) for the scope and manifest views, used to test them.
SCOPE_LABELS_SQL = """
SELECT id, remark, protocol, port,
       '[' || CAST(id AS VARCHAR) || '] ' || COALESCE(remark, '') || ' - ' || COALESCE(protocol, '')
       || ' :' || CAST(port AS VARCHAR) AS label
FROM inbounds
"""

SNAPSHOT_INVENTORY_SQL = """
WITH s AS (
    SELECT snapshot_id, min(inbound_id) AS inbound_id, min(kind) AS kind, min(now_ms) AS now_ms,
           min(arrived_at) AS arrived_at, count(*) AS copies
    FROM snapshots GROUP BY snapshot_id
),
p AS (SELECT snapshot_id, count(DISTINCT line_no) AS n FROM passwd_lines GROUP BY snapshot_id),
h AS (SELECT snapshot_id, count(DISTINCT line_no) AS n FROM shadow_lines GROUP BY snapshot_id),
r AS (SELECT snapshot_id, count(DISTINCT line_no) AS n FROM roster_lines GROUP BY snapshot_id)
SELECT s.snapshot_id, s.inbound_id, s.kind, s.now_ms, s.arrived_at, s.copies,
       COALESCE(p.n, 0) AS passwd, COALESCE(h.n, 0) AS shadow, COALESCE(r.n, 0) AS roster,
       COALESCE(p.n, 0) + COALESCE(h.n, 0) + COALESCE(r.n, 0) = 0 AS empty
FROM s
LEFT JOIN p ON p.snapshot_id = s.snapshot_id
LEFT JOIN h ON h.snapshot_id = s.snapshot_id
LEFT JOIN r ON r.snapshot_id = s.snapshot_id
"""

LATE_SNAPSHOTS_SQL = """
WITH d AS (
    SELECT snapshot_id, min(inbound_id) AS inbound_id, min(kind) AS kind, min(arrived_at) AS arrived_at
    FROM snapshots GROUP BY snapshot_id
)
SELECT s.snapshot_id, s.inbound_id, s.kind, s.arrived_at, max(o.snapshot_id) AS superseded_by
FROM d s JOIN d o ON o.inbound_id = s.inbound_id AND o.arrived_at < s.arrived_at
GROUP BY s.snapshot_id, s.inbound_id, s.kind, s.arrived_at
HAVING max(o.snapshot_id) > s.snapshot_id
"""
