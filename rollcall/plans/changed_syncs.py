"""A nightly sync that merges only the scopes whose roster has changed.

Most rosters are the same as the night before. A digest of each roster, in which the order of lines plays no part, is
kept from run to run, and an export with the digest of the one before it changes nothing. Only counters go on as if
every scope were synced: expired ones are purged and started again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollcall.operators import documents as doc
from rollcall.operators import host_exports as hosts
from rollcall.operators.accounts import dedupe_roster
from rollcall.operators.spreading import join_spread
from rollcall.plans import sync
from rollcall.sources.state import read_state, read_state_or_empty
from rollcall.sources.tables import Tables

SEEN_SCHEMA = "inbound_id bigint, at struct<now_ms: bigint, snapshot_id: bigint>, digest string, merges bigint"


def roster_digests(rows: DataFrame) -> DataFrame:
    """``snapshot_id, digest`` of each roster: equal for the same names with the same expiries, in any order.

    A digest is the number of names with a sum and a parity of two different 64-bit hashes.
    """
    entry = ["email", "expiry_ms"]
    parts = [F.count(F.lit(1)), F.sum(F.xxhash64(*entry).cast("decimal(38,0)")), F.bit_xor(F.xxhash64(F.lit("second"), *entry))]
    return dedupe_roster(rows, ["snapshot_id"]).groupBy("snapshot_id").agg(F.concat_ws("/", *(p.cast("string") for p in parts)).alias("digest"))


def run_sync_changed(spark: SparkSession, tables_root: str, state_root: str, now_ms: int | None = None) -> str:
    """Take the host exports that are new since the last run and sync the scopes whose roster they change.

    Of several exports that wait for a scope, the last one that changed its roster is merged. The run's table
    ``rosters_seen`` remembers each scope's last usable export, its digest and how many exports have changed the
    roster so far; documents and links of other scopes stay as they are. Returns the run.
    """
    t = Tables(spark, tables_root)
    state = sync.load_state(spark, tables_root, state_root)
    docs = doc.stored_documents(state["inbounds"])
    seen = sync.checkpointed(read_state_or_empty(spark, state_root, "rosters_seen", SEEN_SCHEMA))
    at = F.struct("now_ms", "snapshot_id")
    new = hosts.as_snapshots(t.host_exports).join(seen.select("inbound_id", F.col("at").alias("_seen")), "inbound_id", "left")
    new = sync.checkpointed(new.where(F.col("_seen").isNull() | (at > F.col("_seen"))).drop("_seen"))
    lines = join_spread(t.host_lines.withColumnRenamed("export_id", "snapshot_id"), new.select("snapshot_id"), "snapshot_id", "line_no", "left_semi")
    rows = sync.checkpointed(sync.of_snapshots(hosts.host_rosters(lines.withColumnRenamed("snapshot_id", "export_id")), new))

    plan = sync.checkpointed(sync.plan_scopes(new, rows, docs))
    usable = plan.where("skip_reason is null").join(roster_digests(rows), "snapshot_id").select("inbound_id", at.alias("at"), "digest", F.lit(0).alias("merges"))
    before = Window.partitionBy("inbound_id").orderBy("at")
    steps = usable.withColumn("_new", F.lit(True)).unionByName(seen.withColumn("_new", F.lit(False)))
    changed = F.col("_new") & ~F.col("digest").eqNullSafe(F.lag("digest").over(before))
    steps = sync.checkpointed(steps.withColumn("_changed", changed))
    now_seen = steps.groupBy("inbound_id").agg(
        F.max("at").alias("at"), F.max_by("digest", "at").alias("digest"), (F.max("merges") + F.count_if("_changed")).alias("merges")
    )
    merged = steps.where("_changed").groupBy("inbound_id").agg(F.max("at").alias("at")).select("at.snapshot_id")
    report = plan.join(merged, "snapshot_id", "left_semi")
    others = seen.select("inbound_id").join(report.select("inbound_id"), "inbound_id", "left_anti").withColumnRenamed("inbound_id", "id")
    unchanged = doc.project_members(sync.document_members(docs.where("usable").join(others, "id", "left_semi")))
    run, _ = sync.apply_sync(
        spark, state, join_spread(rows, merged, "snapshot_id", "ord", "left_semi"), report, now_ms or sync.current_ms(), state_root,
        per_scope_now=True, docs=docs, more={"rosters_seen": now_seen, "skipped_exports": plan.where("skip_reason is not null")}, also_seed=unchanged,
    )
    return run


def sync_changed_scopes(spark: SparkSession, root: str) -> DataFrame:
    """The members of each scope's last changed roster: ``inbound_id, email, expiry_time, updated_at, merges``."""
    state_root = sync.sync_state_root(spark, "sync_changed_scopes")
    run = run_sync_changed(spark, root, state_root, sync.DEFAULT_NOW_MS)
    return merged_members(spark, root, state_root, run)


def merged_members(spark: SparkSession, tables_root: str, state_root: str, run: str) -> DataFrame:
    """The members that a scope has from its last merged export, with that export's clock."""
    members = read_state(spark, state_root, "scope_members", run)
    clocks = hosts.as_snapshots(Tables(spark, tables_root).host_exports).select("snapshot_id", F.col("now_ms").alias("updated_at"))
    merges = read_state(spark, state_root, "rosters_seen", run).select("inbound_id", "merges")
    found = join_spread(join_spread(members, clocks, "snapshot_id", "email"), merges, "inbound_id", "email")
    return found.select("inbound_id", "email", "expiry_time", "updated_at", "merges")
