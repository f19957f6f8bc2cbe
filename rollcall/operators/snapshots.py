"""Snapshot manifests: which exports and saved rosters arrived, for which scope, and which to use.

A manifest row is ``snapshot_id, inbound_id, kind, now_ms, arrived_at``. ``kind`` is ``export`` (the
lines are in the passwd and shadow tables) or ``roster`` (a saved roster). Rows repeated with the same
``snapshot_id`` are identical copies. Manifests are small next to the line tables (one row per
delivered file), so windows over a scope's snapshots hold few rows even for a hot scope.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

EXPORT = "export"
ROSTER = "roster"


def distinct_snapshots(snapshots: DataFrame) -> DataFrame:
    """One row per snapshot_id with its scope, kind, clock, earliest arrival and copy count."""
    return snapshots.groupBy("snapshot_id").agg(
        F.first("inbound_id", ignorenulls=True).alias("inbound_id"),
        F.first("kind", ignorenulls=True).alias("kind"),
        F.first("now_ms", ignorenulls=True).alias("now_ms"),
        F.min("arrived_at").alias("arrived_at"),
        F.count(F.lit(1)).alias("copies"),
    )


def latest_by_kind(snapshots: DataFrame, kind: str | None = None) -> DataFrame:
    """The newest snapshot (greatest id, whatever its arrival) per scope and kind.

    With ``kind`` given, only that kind is considered and the result has one row per scope.
    """
    rows = snapshots if kind is None else snapshots.where(F.col("kind") == kind)
    keys = ["inbound_id", "kind"] if kind is None else ["inbound_id"]
    return rows.groupBy(*keys).agg(
        F.max("snapshot_id").alias("snapshot_id"),
        F.max_by("now_ms", "snapshot_id").alias("now_ms"),
    )


def current_exports(snapshots: DataFrame) -> DataFrame:
    """``inbound_id, snapshot_id, now_ms`` of each scope's current export (its greatest export id)."""
    return latest_by_kind(snapshots, EXPORT)


def with_superseding(snapshots: DataFrame) -> DataFrame:
    """Distinct snapshots with ``superseded_by``: the greatest id of the same scope that arrived
    strictly earlier, kept only when it is greater than the snapshot's own id (a late arrival).

    A running maximum over the scope's arrivals replaces a pairwise comparison of snapshots.
    """
    d = distinct_snapshots(snapshots).withColumn("_t", F.unix_micros("arrived_at"))
    earlier = Window.partitionBy("inbound_id").orderBy("_t").rangeBetween(Window.unboundedPreceding, -1)
    best = F.max("snapshot_id").over(earlier)
    return d.withColumn("superseded_by", F.when(best > F.col("snapshot_id"), best)).drop("_t")


def line_counts(lines: DataFrame, name: str) -> DataFrame:
    """Distinct line numbers per snapshot, as column ``name``."""
    return lines.groupBy("snapshot_id").agg(F.count_distinct("line_no").alias(name))
