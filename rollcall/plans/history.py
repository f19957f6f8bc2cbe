"""Replaying a scope's whole snapshot history at once.

Applying snapshots in id order makes each applied snapshot's roster the scope's member list, so
the state after the last one follows from set logic instead of a loop: a member's ``created_at`` is
the clock of the first snapshot of its final unbroken run of memberships (a gaps-and-islands
window per scope and email), or its original document stamp when that run reaches back to the
original document. Windows hold one scope-and-email pair's snapshots, never a whole scope.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollcall.functions.json import as_long
from rollcall.operators import documents as doc
from rollcall.operators.accounts import dedupe_roster
from rollcall.operators.snapshots import EXPORT, ROSTER, distinct_snapshots, with_superseding
from rollcall.plans.sync import export_roster_rows, plan_scopes, saved_roster_rows, sync_state_root
from rollcall.sources.state import write_table
from rollcall.sources.tables import Tables


def history_plan(t: Tables, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All snapshots of both kinds with their skip reasons, and their roster rows."""
    snaps = distinct_snapshots(t.snapshots).select("inbound_id", "snapshot_id", "now_ms", "kind")
    rows = export_roster_rows(t, snaps.where(F.col("kind") == EXPORT)).unionByName(
        saved_roster_rows(t, snaps.where(F.col("kind") == ROSTER))
    )
    return plan_scopes(snaps, rows, docs), rows


def replay_history(t: Tables) -> tuple[DataFrame, DataFrame]:
    """Members after each scope's last applied snapshot, and the report of skipped snapshots.

    Returns ``(members, skipped)``: members as ``inbound_id, email, expiry_time, created_at,
    updated_at``; skipped as ``inbound_id, snapshot_id, skip_reason``.
    """
    parsed = doc.stored_documents(t.inbounds)
    plan, rows = history_plan(t, parsed)
    applied = plan.where(F.col("skip_reason").isNull()).select("inbound_id", "snapshot_id", "now_ms")
    by_scope = Window.partitionBy("inbound_id")
    ranked = applied.withColumn("r", F.row_number().over(by_scope.orderBy("snapshot_id"))).withColumn(
        "n", F.max("r").over(by_scope)
    )
    roster = dedupe_roster(rows.join(applied.select("snapshot_id"), "snapshot_id", "left_semi"), ["snapshot_id"])
    present = roster.join(ranked, "snapshot_id").select(
        "inbound_id", "email", "r", "n", "now_ms", "expiry_ms"
    )
    island = F.col("r") - F.row_number().over(Window.partitionBy("inbound_id", "email").orderBy("r"))
    runs = present.withColumn("_island", island)
    start = F.min("r").over(Window.partitionBy("inbound_id", "email", "_island"))
    finals = runs.withColumn("_start", start).where(F.col("r") == F.col("n"))

    first_now = ranked.select("inbound_id", F.col("r").alias("_start"), F.col("now_ms").alias("_start_now"))
    docs = parsed.where(F.col("usable"))
    original = doc.last_member_per_email(doc.explode_members(docs)).select(
        "inbound_id", "email", as_long(F.col("member").getItem("created_at")).alias("_orig_created"),
        F.lit(True).alias("_was_member"),
    )
    j = finals.join(first_now, ["inbound_id", "_start"]).join(original, ["inbound_id", "email"], "left")
    kept_original = (F.col("_start") == 1) & F.col("_was_member").isNotNull()
    members = j.select(
        "inbound_id",
        "email",
        F.col("expiry_ms").alias("expiry_time"),
        F.when(kept_original, F.col("_orig_created")).otherwise(F.col("_start_now")).alias("created_at"),
        F.col("now_ms").alias("updated_at"),
    )
    skipped = plan.where(F.col("skip_reason").isNotNull()).select("inbound_id", "snapshot_id", "skip_reason")
    return members, skipped


def backfill_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Each scope's members and stamps after replaying its full snapshot history in id order.

    Snapshots that were skipped are listed with the reason in a table in the session's shared folder.
    """
    members, skipped = replay_history(Tables(spark, root))
    write_table(skipped, f"{sync_state_root(spark, 'backfill_snapshots')}/skipped_snapshots")
    return members


def membership_history(spark: SparkSession, root: str) -> DataFrame:
    """Each unbroken run of membership over the applied snapshots of a scope, as an audit trail.

    Applied are the snapshots that a sync could use and that no newer one had overtaken. A run begins with
    ``first_snapshot`` at ``joined_at`` and ends at ``left_at``, null while it lasts; ``changed_at`` and
    ``expiries`` have one entry for the joining and one for each change of expiry. Windows hold the snapshots
    of one member, or one row per snapshot of a scope.
    """
    t = Tables(spark, root)
    plan, rows = history_plan(t, doc.stored_documents(t.inbounds))
    valid = plan.where(F.col("skip_reason").isNull()).select("snapshot_id")
    applied = with_superseding(t.snapshots.join(valid, "snapshot_id", "left_semi")).where(F.col("superseded_by").isNull())
    in_order = Window.partitionBy("inbound_id").orderBy("snapshot_id")
    applied = applied.select(
        "inbound_id", "snapshot_id", "now_ms", F.row_number().over(in_order).alias("r"), F.lead("now_ms").over(in_order).alias("next_ms")
    )
    roster = dedupe_roster(rows.drop("inbound_id", "now_ms"), ["snapshot_id"]).join(applied, "snapshot_id")
    own = Window.partitionBy("inbound_id", "email").orderBy("r")
    same = (F.lag("r").over(own) == F.col("r") - 1) & (F.lag("expiry_ms").over(own) == F.col("expiry_ms"))
    present = roster.select("*", (F.col("r") - F.row_number().over(own)).alias("_run"), F.coalesce(same, F.lit(False)).alias("_same"))
    changes = F.array_sort(F.collect_list(F.when(~F.col("_same"), F.struct("r", "now_ms", "expiry_ms"))))
    runs = present.groupBy("inbound_id", "email", "_run").agg(
        F.min("snapshot_id").alias("first_snapshot"),
        F.min_by("now_ms", "r").alias("joined_at"),
        F.max_by("next_ms", "r").alias("left_at"),
        changes.alias("_changes"),
    )
    return runs.select(
        "inbound_id", "email", "first_snapshot", "joined_at", "left_at",
        F.col("_changes.now_ms").alias("changed_at"), F.col("_changes.expiry_ms").alias("expiries"),
    )
