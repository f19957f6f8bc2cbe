"""End-to-end sync jobs: roster -> merged documents -> reconciled tables -> one published run.

``fetch_and_sync`` syncs every scope from its current export; ``replay_saved_roster`` from its latest
saved roster. Both plan the scopes first: a scope is skipped, and left exactly as it was, when its
snapshot is unknown to the panel, has no roster lines, holds a line that cannot be read, or its
document is corrupt. An empty snapshot therefore never wipes a scope.

The merged members are written once, as the ``members`` table of the run, and every later step
reads them back: the document rewrite, the three tables and the result share one computation.
"""

from __future__ import annotations

import logging
import time
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.json import as_long
from rollcall.operators.accounts import dedupe_roster, roster_from_exports, roster_stats
from rollcall.operators.documents import (
    explode_members,
    last_member_per_email,
    merge_roster,
    nest_clients,
    project_member,
    rebuild_settings,
    stored_documents,
    update_documents,
)
from rollcall.operators.panel import CLIENT_COLUMNS, member_extremes, prune_orphans, sync_links, sync_traffic, upsert_clients, wanted_links
from rollcall.operators.ranking import dense_positions
from rollcall.operators.rosters import format_roster_line, roster_from_saved
from rollcall.operators.snapshots import ROSTER, current_exports, latest_by_kind
from rollcall.operators.spreading import join_spread
from rollcall.plans.checks import validate_state_keys
from rollcall.session import shared_dir
from rollcall.sources.state import Run, latest_run, read_state, read_state_or_empty
from rollcall.sources.tables import Tables

# Clock of the example tables (2024-10-04 00:00 UTC), for queries over them. Jobs use the current time unless told.
DEFAULT_NOW_MS = 1728000000000

log = logging.getLogger("rollcall")

STATE_TABLES = ("inbounds", "panel_clients", "client_inbounds", "client_traffics", "sync_log")
APPLIED_SCHEMA = "inbound_id bigint, snapshot_id bigint"
SCOPE_MEMBERS_SCHEMA = "inbound_id bigint, email string, expiry_time bigint, snapshot_id bigint"


def current_ms() -> int:
    return int(time.time() * 1000)


def restrict(lines: DataFrame, snapshot_ids: DataFrame) -> DataFrame:
    """Lines of the given snapshots only; the lines of a large snapshot are spread over many tasks."""
    return join_spread(lines, snapshot_ids.select("snapshot_id"), "snapshot_id", "line_no", "left_semi")


def of_snapshots(rows: DataFrame, snaps: DataFrame) -> DataFrame:
    """Roster rows with the ``inbound_id`` and ``now_ms`` of their snapshot."""
    return join_spread(rows, snaps.select("snapshot_id", "inbound_id", "now_ms"), "snapshot_id", "ord")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the session's shared folder, for several later steps."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def export_roster_rows(t: Tables, which: DataFrame | None = None) -> DataFrame:
    """Roster rows of exports: ``inbound_id, snapshot_id, now_ms, ord, email, expiry_ms, junk``.

    ``which`` (``inbound_id, snapshot_id, now_ms``) selects the exports; by default each scope's
    current export.
    """
    snaps = current_exports(t.snapshots) if which is None else which
    return of_snapshots(roster_from_exports(restrict(t.shadow_lines, snaps), restrict(t.passwd_lines, snaps)), snaps)


def saved_roster_rows(t: Tables, which: DataFrame | None = None) -> DataFrame:
    """Roster rows of saved rosters (default: each scope's latest), same columns as exports."""
    snaps = latest_by_kind(t.snapshots, ROSTER) if which is None else which
    return of_snapshots(roster_from_saved(restrict(t.roster_lines, snaps)), snaps)


def plan_scopes(snaps: DataFrame, rows: DataFrame, docs: DataFrame) -> DataFrame:
    """Per planned snapshot: ``inbound_id, snapshot_id, now_ms, total, skip_reason, status, protocol``.

    ``docs`` are the parsed documents of the panel's scopes (``stored_documents``).

    ``skip_reason``, first that applies: ``unknown_scope`` (no inbounds row), ``empty`` (no roster
    line), ``bad_line`` (a line that cannot be read), ``bad_document``; null when the scope syncs.
    """
    stats = roster_stats(rows, ["snapshot_id"])
    docs = docs.select(F.col("id").alias("inbound_id"), "status", "usable", "protocol")
    total = F.coalesce("total", F.lit(0)).cast("bigint")
    reason = (
        F.when(F.col("status").isNull(), F.lit("unknown_scope"))
        .when(total == 0, F.lit("empty"))
        .when(F.coalesce("has_junk", F.lit(False)), F.lit("bad_line"))
        .when(~F.col("usable"), F.lit("bad_document"))
    )
    return (
        snaps.select("inbound_id", "snapshot_id", "now_ms")
        .join(stats, "snapshot_id", "left")
        .join(docs, "inbound_id", "left")
        .select("inbound_id", "snapshot_id", "now_ms", total.alias("total"), reason.alias("skip_reason"),
                "status", "protocol")
    )


def document_members(docs: DataFrame) -> DataFrame:
    """``inbound_id, email, member``: the members of parsed documents, the last one of each email."""
    return last_member_per_email(explode_members(docs)).select("inbound_id", "email", "member")


def merge_scopes(
    rows: DataFrame, docs: DataFrame, synced: DataFrame, now_ms: Column | None = None, old_members: DataFrame | None = None
) -> DataFrame:
    """Merged members of the synced scopes, with their new array position ``pos``.

    ``rows`` are roster rows, ``docs`` the parsed documents and ``synced`` holds ``inbound_id`` (and ``now_ms`` when ``now_ms`` is
    None, so each scope is stamped with its own snapshot's clock). ``old_members`` (``inbound_id, email, member``) are
    what the roster is merged into, by default the members of ``docs``. Returns ``inbound_id, email,
    expiry_ms, first_ord, occurrences, pos, status, old_member, member``. Positions depend on the roster alone, so it
    is numbered before the merge: numbering reads its input twice, and members are costly to read and to sort.
    """
    ids = synced.select("inbound_id")
    roster = dedupe_roster(join_spread(rows, ids, "inbound_id", "email", "left_semi"), ["inbound_id"])
    if now_ms is None:
        roster = join_spread(roster, synced.select("inbound_id", F.col("now_ms").alias("_now")), "inbound_id", "email")
        now_ms = F.col("_now")
    if old_members is None:
        old_members = document_members(docs.join(ids.withColumnRenamed("inbound_id", "id"), "id", "left_semi"))
    return merge_roster(dense_positions(roster, ["inbound_id"], "first_ord"), old_members, now_ms).drop("_now")


def members_table(merged: DataFrame) -> DataFrame:
    """The merged members as a storable table: typed columns plus the member's JSON text."""
    old_expiry = F.col("old_member").getItem("expiryTime")
    return merged.select(
        "inbound_id",
        "pos",
        "email",
        F.col("status").alias("action"),
        F.col("expiry_ms").alias("roster_expiry"),
        as_long(old_expiry).alias("old_expiry"),
        F.to_json("member").alias("member_json"),
        *project_member(F.col("member")),
    )


def load_state(spark: SparkSession, tables_root: str, state_root: str | None) -> dict[str, DataFrame]:
    """The panel state to sync into: the latest published run, or the source tables before one."""
    if state_root is not None and latest_run(spark, state_root, "inbounds") is not None:
        return {name: read_state(spark, state_root, name) for name in STATE_TABLES}
    t = Tables(spark, tables_root)
    return {name: getattr(t, name) for name in STATE_TABLES}


def require_valid_keys(state: dict[str, DataFrame]) -> None:
    """Refuse to sync when a key check fails: null or repeated keys would corrupt the deletes."""
    failed = validate_state_keys(
        state["inbounds"], state["panel_clients"], state["client_inbounds"], state["client_traffics"]
    ).where(~F.col("passed"))
    bad = [f"{r['table_name']}.{r['key_columns']} {r['check']}: {r['violations']}" for r in failed.collect()]
    if bad:
        raise ValueError("panel keys are not safe to sync: " + "; ".join(bad))


def write_documents(run: Run, state: dict[str, DataFrame], members: DataFrame, docs: DataFrame) -> None:
    """Write ``inbounds`` with the documents of the scopes that ``members`` belong to rebuilt from them."""
    doc_cols = docs.select(F.col("id").alias("inbound_id"), "doc", "protocol")
    new_settings = nest_clients(members).join(doc_cols, "inbound_id").select(
        F.col("inbound_id").alias("id"),
        rebuild_settings(F.col("doc"), F.col("clients_json"), F.col("protocol")).alias("settings_new"),
    )
    run.write("inbounds", update_documents(state["inbounds"], new_settings))


def apply_sync(
    spark: SparkSession,
    state: dict[str, DataFrame],
    rows: DataFrame,
    report: DataFrame,
    now_ms: int,
    state_root: str,
    save_rosters: bool = True,
    per_scope_now: bool = False,
    docs: DataFrame | None = None,
    more: dict[str, DataFrame] | None = None,
    old_members: DataFrame | None = None,
    also_seed: DataFrame | None = None,
) -> tuple[str, DataFrame]:
    """Merge the rows of the scopes ``report`` lets through and publish the new state as one run.

    Writes ``members``, ``inbounds``, ``panel_clients``, ``client_inbounds``, ``client_traffics``,
    ``sync_log`` (one row per synced scope), ``sync_report`` and, with ``save_rosters``, the saved
    roster text of each synced scope. The report is written first and read back, so the plan is
    computed once however many steps consult it. With ``per_scope_now`` each scope's members and log
    row take the ``now_ms`` of its report row; the table steps use ``now_ms``. ``docs`` are the parsed
    documents of ``state["inbounds"]`` when the caller already holds them, and ``old_members`` replaces their
    members as what the rosters are merged into. ``also_seed`` are typed members of other scopes, whose expired
    counters start again like those of synced ones. Every run also says which
    snapshot each scope has last taken and which members it gave, so manual and repeat syncs can take
    turns on one state folder. ``more`` are further tables to keep with the run. Returns the run name and the
    members read back.
    """
    require_valid_keys(state)
    if docs is None:
        docs = stored_documents(state["inbounds"])
    now = F.lit(now_ms).cast("bigint")
    run = Run(spark, state_root)
    report = run.write("sync_report", report)
    synced = report.where(F.col("skip_reason").isNull()).select("inbound_id", "now_ms").distinct()
    if not per_scope_now:
        synced = synced.withColumn("now_ms", now)
    members = run.write("members", members_table(merge_scopes(rows, docs, synced, None, old_members)))
    write_documents(run, state, members, docs)

    typed = members.drop("member_json")
    extremes = checkpointed(member_extremes(typed))
    upserted = checkpointed(upsert_clients(state["panel_clients"], extremes, links=state["client_inbounds"]))
    links = run.write("client_inbounds", sync_links(state["client_inbounds"], wanted_links(upserted, typed), synced, now))
    run.write("panel_clients", prune_orphans(upserted, links).select(*CLIENT_COLUMNS))
    if also_seed is not None:
        extremes = member_extremes(typed.select(*also_seed.columns).unionByName(also_seed))
    run.write("client_traffics", sync_traffic(state["client_traffics"], typed, synced, now, extremes))
    log_rows = synced.select("inbound_id", F.col("now_ms").alias("synced_at_ms"))
    run.write("sync_log", state["sync_log"].select("inbound_id", "synced_at_ms").unionByName(log_rows))
    if save_rosters:
        lines = join_spread(rows, synced.select("inbound_id"), "inbound_id", "ord", "left_semi").select(
            "inbound_id", "ord", format_roster_line(F.col("email"), F.col("expiry_ms")).alias("line")
        )
        run.write_text("rosters", lines.where(F.col("expiry_ms").isNotNull()))
    record_applied(run, members, report)
    for name, table in (more or {}).items():
        run.write(name, table)
    run.commit(now_ms)
    return run.run, members


def record_applied(run: Run, members: DataFrame, report: DataFrame) -> None:
    """Write ``applied``, the newest snapshot each scope has taken, and ``scope_members``, its members."""
    done = report.where(F.col("skip_reason").isNull()).select("inbound_id", "snapshot_id")
    applied = read_state_or_empty(run.spark, run.state_root, "applied", APPLIED_SCHEMA).unionByName(done)
    run.write("applied", applied.groupBy("inbound_id").agg(F.max("snapshot_id").alias("snapshot_id")))
    others = read_state_or_empty(run.spark, run.state_root, "scope_members", SCOPE_MEMBERS_SCHEMA)
    others = others.join(done, "inbound_id", "left_anti")
    own = join_spread(members, done, "inbound_id", "email").select("inbound_id", "email", F.col("roster_expiry").alias("expiry_time"), "snapshot_id")
    run.write("scope_members", others.unionByName(own))


def sync_state_root(spark: SparkSession, job: str) -> str:
    """A new state folder for one job invocation inside the session's shared folder; its path is logged."""
    path = f"{shared_dir(spark).rstrip('/')}/rollcall/{job}/{uuid.uuid4().hex}"
    log.info("%s writes to %s", job, path)
    return path


def sync_result(members: DataFrame) -> DataFrame:
    """The job result: ``inbound_id, email, expiry_time, action`` per synced member."""
    return members.select("inbound_id", "email", F.col("roster_expiry").alias("expiry_time"), "action")


def run_fetch_and_sync(
    spark: SparkSession, tables_root: str, state_root: str, now_ms: int | None = None
) -> tuple[str, DataFrame]:
    """Sync every scope from its current export into ``state_root``; returns run and members.

    ``now_ms``, by default the current time, stamps the members and decides which counters have expired.
    """
    t = Tables(spark, tables_root)
    snaps = current_exports(t.snapshots)
    state = load_state(spark, tables_root, state_root)
    rows = checkpointed(export_roster_rows(t, snaps))
    docs = stored_documents(state["inbounds"])
    report = plan_scopes(snaps, rows, docs)
    return apply_sync(spark, state, rows, report, now_ms or current_ms(), state_root, docs=docs)


def run_replay_saved_roster(
    spark: SparkSession, tables_root: str, state_root: str, now_ms: int | None = None
) -> tuple[str, DataFrame]:
    """Sync every scope that has a saved roster from its latest one into ``state_root``."""
    t = Tables(spark, tables_root)
    snaps = latest_by_kind(t.snapshots, ROSTER)
    state = load_state(spark, tables_root, state_root)
    rows = checkpointed(saved_roster_rows(t, snaps))
    docs = stored_documents(state["inbounds"])
    report = plan_scopes(snaps, rows, docs)
    return apply_sync(spark, state, rows, report, now_ms or current_ms(), state_root, save_rosters=False, docs=docs)


def fetch_and_sync(spark: SparkSession, tables_root: str) -> DataFrame:
    """Full sync of the example tables from current exports into a new state folder; one row per synced member."""
    _, members = run_fetch_and_sync(spark, tables_root, sync_state_root(spark, "fetch_and_sync"), DEFAULT_NOW_MS)
    return sync_result(members)


def replay_saved_roster(spark: SparkSession, tables_root: str) -> DataFrame:
    """Full sync of the example tables from saved rosters into a new state folder; one row per synced member."""
    _, members = run_replay_saved_roster(spark, tables_root, sync_state_root(spark, "replay_saved_roster"), DEFAULT_NOW_MS)
    return sync_result(members)

