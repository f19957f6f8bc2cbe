"""Catching up on a backlog of exports in one pass, with the state that applying them one by one would leave.

Applied one by one, in the order in which they were taken, the exports of a scope give each name unbroken stays on
its roster. Everything that a sync keeps follows from when stays begin and end:

- a member dates from the beginning of its last stay, or is the document's own if that stay goes back to it;
- a link lasts as long as the stay, and a client row as long as any link of it does, without a gap;
- a counter is deleted with the stay of its scope or when it expires, and the next export with its name starts it
  at zero.

No step loops over exports. Names that many exports hold, such as ``nobody``, have one short row for each of them
in a group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollcall.operators import documents as doc
from rollcall.operators import host_exports as hosts
from rollcall.operators.accounts import dedupe_roster
from rollcall.operators.panel import CLIENT_COLUMNS, LINK_COLUMNS, TRAFFIC_COLUMNS, taken_ids
from rollcall.operators.ranking import assign_surrogate_ids
from rollcall.operators.spreading import join_spread
from rollcall.plans import sync
from rollcall.sources.state import Run, read_state
from rollcall.sources.tables import Tables

MOMENT = "struct<now_ms: bigint, snapshot_id: bigint>"
COUNTER = f"struct<at: {MOMENT}, inbound_id: bigint, enable: boolean, up: bigint, down: bigint, expiry_time: bigint, total: bigint, reset: int, left_at: {MOMENT}>"


def _moment(value: int) -> Column:
    return F.struct(F.lit(value).alias("now_ms"), F.lit(value).alias("snapshot_id")).cast(MOMENT)


#: Before the first export, and after the last.
BEFORE, NEVER = -(1 << 62), 1 << 62


def applied_steps(plan: DataFrame) -> DataFrame:
    """Applied exports with their moment ``at``, their place ``r`` in their scope, and the scope's ``next_at``.

    ``plan`` is ``inbound_id, snapshot_id, now_ms, skip_reason``. A moment is the export's clock, then its id.
    """
    order = Window.partitionBy("inbound_id").orderBy("now_ms", "snapshot_id")
    at = F.struct("now_ms", "snapshot_id")
    return plan.where("skip_reason is null").select(
        "inbound_id", "snapshot_id", at.alias("at"), F.row_number().over(order).alias("r"), F.lead(at).over(order).alias("next_at")
    )


def roster_stays(rows: DataFrame, steps: DataFrame) -> DataFrame:
    """Each name of each applied roster with the stay it belongs to.

    Adds to the steps ``email, expiry_ms``, ``first_r`` and ``since`` (when the stay began) and ``left_at``, the first
    export of the scope without the name, null while the stay lasts.
    """
    present = join_spread(dedupe_roster(rows, ["snapshot_id"]), steps, "snapshot_id", "email")
    stay = F.col("r") - F.row_number().over(Window.partitionBy("inbound_id", "email").orderBy("r"))
    whole = Window.partitionBy("inbound_id", "email", "_stay")
    return present.withColumn("_stay", stay).select(
        "inbound_id", "snapshot_id", "email", "expiry_ms", "at", "r", "next_at",
        F.min("r").over(whole).alias("first_r"), F.min("at").over(whole).alias("since"), F.max_by("next_at", "r").over(whole).alias("left_at"),
    )


def members_then(stays: DataFrame, old_members: DataFrame) -> DataFrame:
    """``stays`` with ``member``, what the scope's document held for the name right after that export."""
    old = old_members.select("inbound_id", "email", F.lit(1).cast("int").alias("first_r"), F.col("member").alias("_old"))
    started = F.coalesce("_old", doc.default_member(F.col("email"), F.col("expiry_ms"), F.col("since.now_ms")))
    member = doc.patch_member(started, F.col("expiry_ms"), F.col("at.now_ms"))
    return stays.join(old, ["inbound_id", "email", "first_r"], "left").withColumn("member", member).drop("_old")


def _until(rows: DataFrame, stays: DataFrame, steps: DataFrame) -> DataFrame:
    """Stored rows ``inbound_id, email, ...`` with ``left_at``, when the backlog ends them, null if it doesn't."""
    going_on = stays.where("r = 1").select("inbound_id", "email", F.col("left_at").alias("_end"), F.lit(True).alias("_stays"))
    firsts = steps.where("r = 1").select("inbound_id", F.col("at").alias("_first"))
    rows = join_spread(rows.join(going_on, ["inbound_id", "email"], "left"), firsts, "inbound_id", "email", "left")
    return rows.withColumn("left_at", F.when(F.col("_stays"), F.col("_end")).otherwise(F.col("_first"))).drop("_end", "_stays", "_first")


def replay_counters(traffic: DataFrame, stays: DataFrame, steps: DataFrame) -> DataFrame:
    """The usage counters after all exports.

    A name's counter is followed through the exports that list it: it goes on unless its scope dropped the name
    or it had expired by then, in which case that export starts a new one.
    """
    last = steps.agg(F.max("at").alias("at"))
    stored = _until(traffic.select(*TRAFFIC_COLUMNS), stays, steps).withColumn("at", _moment(BEFORE))
    started = stays.select(
        "at", "inbound_id", "email", F.lit(True).alias("enable"), F.lit(0).cast("bigint").alias("up"), F.lit(0).cast("bigint").alias("down"),
        F.col("expiry_ms").alias("expiry_time"), F.lit(0).cast("bigint").alias("total"), F.lit(0).alias("reset"), "left_at",
    )
    fields = ["at", "inbound_id", "enable", "up", "down", "expiry_time", "total", "reset", "left_at"]
    events = stored.select("email", F.struct(*fields).cast(COUNTER).alias("e")).unionByName(started.select("email", F.struct(*fields).cast(COUNTER).alias("e")))

    def expired(counter: Column, at: Column) -> Column:
        return F.coalesce((counter["expiry_time"] > 0) & (counter["expiry_time"] < at["now_ms"]) & (counter["at"] < at), F.lit(False))

    def follow(counter: Column, event: Column) -> Column:
        ended = F.coalesce(counter["left_at"] <= event["at"], F.lit(False)) | expired(counter, event["at"])
        return F.when(counter.isNull() | ended, event).otherwise(counter)

    counter = F.aggregate(F.array_sort(F.collect_list("e")), F.lit(None).cast(COUNTER), follow)
    # ``last`` is a single row.
    left = events.groupBy("email").agg(counter.alias("c")).join(F.broadcast(last.select(F.col("at").alias("_last"))), how="cross")
    left = left.where(F.col("c.left_at").isNull() & ~expired(F.col("c"), F.col("_last")))
    return left.select("email", "c.*").select(*TRAFFIC_COLUMNS)


def replay_clients_and_links(clients: DataFrame, links: DataFrame, then: DataFrame, steps: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The client rows and links after all exports; ``then`` is from ``members_then``."""
    own = clients.select(F.col("id").alias("client_id"), "email")
    stored = links.select(*LINK_COLUMNS).dropDuplicates(["client_id", "inbound_id"])
    held = sync.checkpointed(_until(stored.join(own, "client_id"), then, steps))
    first = steps.agg(F.min("at").alias("end"))

    # A client row lives while its links follow each other; a stored one gets to the first export without any.
    stays = then.where("r = first_r").select("email", F.col("at").alias("start"), "left_at")
    spans = stays.unionByName(held.select("email", _moment(BEFORE).alias("start"), "left_at"))
    spans = spans.select("email", "start", F.coalesce("left_at", _moment(NEVER)).alias("end"))
    spans = spans.unionByName(own.select("email", _moment(BEFORE).alias("start")).join(F.broadcast(first), how="cross"))
    earlier = Window.partitionBy("email").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    gap = F.coalesce(F.col("start") > F.max("end").over(earlier), F.lit(True))
    lives = spans.withColumn("_gap", gap).groupBy("email").agg(F.max("end").alias("_end"), F.max(F.when(F.col("_gap"), F.col("start"))).alias("born"))
    lives = sync.checkpointed(lives.where(F.col("_end") == _moment(NEVER)).select("email", "born"))

    latest = then.groupBy("email").agg(F.max_by("member", "at").alias("_last"))
    fresh = lives.where(F.col("born") > _moment(BEFORE)).join(then.select("email", F.col("at").alias("born"), "member"), ["email", "born"])
    fresh = fresh.select("email", *doc.project_member(F.col("member")), F.lit("").alias("group_name")).withColumn("password", F.col("uuid"))
    fresh = assign_surrogate_ids(fresh, "email", taken_ids(clients, links))
    kept = clients.join(lives.where(F.col("born") == _moment(BEFORE)), "email", "left_semi")
    rows = kept.select(*CLIENT_COLUMNS).unionByName(fresh.select(*CLIENT_COLUMNS)).join(latest, "email", "left")
    for c in ("expiry_time", "enable", "updated_at"):
        rows = rows.withColumn(c, F.when(F.col("_last").isNotNull(), doc.member_field(F.col("_last"), c)).otherwise(F.col(c)))
    rows = sync.checkpointed(rows.select(*CLIENT_COLUMNS))

    ids = rows.select(F.col("id").alias("client_id"), "email")
    going_on = held.where("left_at is null").select(*LINK_COLUMNS)
    unknown = stored.join(own, "client_id", "left_anti")
    unknown = join_spread(unknown, steps.select("inbound_id").distinct(), "inbound_id", "client_id", "left_anti")
    added = then.where("next_at is null").join(ids, "email").select(
        "client_id", "inbound_id", F.lit("").alias("flow_override"), F.col("since.now_ms").alias("created_at")
    )
    added = added.join(going_on, ["client_id", "inbound_id"], "left_anti")
    return rows, going_on.unionByName(unknown.select(*LINK_COLUMNS)).unionByName(added)


def run_replay_backlog(spark: SparkSession, tables_root: str, state_root: str) -> str:
    """Apply all host exports in the order they were taken and publish the end state as one run; returns the run.

    Exports that can't be applied are skipped, as ``sync_report`` says. ``sync_log`` gets a row for each applied one.
    """
    t = Tables(spark, tables_root)
    state = sync.load_state(spark, tables_root, state_root)
    sync.require_valid_keys(state)
    docs = doc.stored_documents(state["inbounds"])
    rows = sync.checkpointed(sync.of_snapshots(hosts.host_rosters(t.host_lines), hosts.as_snapshots(t.host_exports)))
    run = Run(spark, state_root)
    report = run.write("sync_report", sync.plan_scopes(hosts.as_snapshots(t.host_exports), rows, docs))
    steps = sync.checkpointed(applied_steps(report))
    then = members_then(roster_stays(rows.drop("inbound_id", "now_ms"), steps), sync.document_members(docs.where("usable")))
    then = sync.checkpointed(then)

    final = steps.where("next_at is null").select("inbound_id", "snapshot_id", "at.now_ms")
    last_rows = join_spread(rows, final.select("snapshot_id"), "snapshot_id", "ord", "left_semi")
    before = then.where("next_at is null").select("inbound_id", "email", "member")
    members = run.write("members", sync.members_table(sync.merge_scopes(last_rows, docs, final, None, before)))
    sync.write_documents(run, state, members, docs)
    clients, links = replay_clients_and_links(state["panel_clients"], state["client_inbounds"], then, steps)
    run.write("panel_clients", clients)
    run.write("client_inbounds", links)
    run.write("client_traffics", replay_counters(state["client_traffics"], then, steps))
    log_rows = steps.select("inbound_id", F.col("at.now_ms").alias("synced_at_ms"))
    run.write("sync_log", state["sync_log"].select("inbound_id", "synced_at_ms").unionByName(log_rows))
    sync.record_applied(run, members, report.join(final.select("snapshot_id"), "snapshot_id", "left_semi"))
    run.commit(sync.current_ms())
    return run.run


def replay_backlog(spark: SparkSession, root: str) -> DataFrame:
    """The usage counters after all host exports were applied in one go."""
    state_root = sync.sync_state_root(spark, "replay_backlog")
    run = run_replay_backlog(spark, root, state_root)
    return read_state(spark, state_root, "client_traffics", run).select("email", "inbound_id", "expiry_time", "up", "down")
