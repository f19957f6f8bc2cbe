"""Syncs from the exports that hosts announce, guarded against exports cut short and aware of renamed accounts.

Host exports have ids of their own, apart from those of other snapshots, so they need a state folder of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.json import to_variant
from rollcall.operators import documents as doc
from rollcall.operators import host_exports as hosts
from rollcall.plans import sync
from rollcall.sources.state import read_state
from rollcall.sources.tables import Tables


def run_guarded_sync(spark: SparkSession, tables_root: str, state_root: str, now_ms: int | None = None) -> str:
    """Sync each scope from its newest export that is not suspiciously small; returns the run.

    A half-fetched roster would delete members. An export with far fewer names than its host's earlier ones is
    held back, and the scope takes the newest export before it that is not. The run's table ``export_sizes`` has
    every export with ``names, expected, held``; ``sync_report`` says which one each scope took.
    """
    t = Tables(spark, tables_root)
    state = sync.load_state(spark, tables_root, state_root)
    rosters = sync.checkpointed(hosts.host_rosters(t.host_lines))
    sizes = sync.checkpointed(hosts.export_sizes(t.host_exports, rosters))
    snaps = hosts.as_snapshots(sizes.where(~F.col("held")))
    snaps = snaps.groupBy("inbound_id").agg(F.max("snapshot_id").alias("snapshot_id"), F.max_by("now_ms", "snapshot_id").alias("now_ms"))
    rows = sync.of_snapshots(rosters, snaps)
    docs = doc.stored_documents(state["inbounds"])
    report = sync.plan_scopes(snaps, rows, docs)
    run, _ = sync.apply_sync(spark, state, rows, report, now_ms or sync.current_ms(), state_root, docs=docs, more={"export_sizes": sizes})
    return run


def hold_shrunken_exports(spark: SparkSession, root: str) -> DataFrame:
    """Every host export with its number of names, what earlier ones suggest, and whether the sync held it back."""
    state_root = sync.sync_state_root(spark, "hold_shrunken_exports")
    run = run_guarded_sync(spark, root, state_root, sync.DEFAULT_NOW_MS)
    return read_state(spark, state_root, "export_sizes", run).select("export_id", "inbound_id", "names", "expected", "held")


def carried_over(clients: DataFrame, traffic: DataFrame, members: DataFrame, renamed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Client rows and counters with the new names of renamed members, so that links, usage and settings stay.

    A client row serves all scopes. It takes the new name only if every scope that has the member renames it so,
    and if no client has that name yet; else the new name gets a client row of its own from the member.
    """
    used = members.groupBy("email").agg(F.count(F.lit(1)).alias("scopes")).withColumnRenamed("email", "former_email")
    agreed = renamed.groupBy("former_email").agg(F.min("email").alias("email"), F.max("email").alias("_other"), F.count(F.lit(1)).alias("n"))
    agreed = agreed.join(used, "former_email").where((F.col("email") == F.col("_other")) & (F.col("n") == F.col("scopes")))
    agreed = agreed.groupBy("email").agg(F.min("former_email").alias("former_email"), F.count(F.lit(1)).alias("n")).where("n = 1").drop("n")

    def moved(table: DataFrame) -> DataFrame:
        free = agreed.join(table.select("email"), "email", "left_anti").select(F.col("former_email").alias("email"), F.col("email").alias("_new"))
        return table.join(free, "email", "left").withColumn("email", F.coalesce("_new", "email")).select(*table.columns)

    return moved(clients), moved(traffic)


def run_sync_with_renames(spark: SparkSession, tables_root: str, state_root: str, now_ms: int | None = None) -> tuple[str, DataFrame]:
    """Sync each scope from its newest export with a roster, keeping members whose account was renamed.

    A renamed member keeps all its keys but ``email``, and its client row, links and counter where they serve
    nobody else. Pairs that might be mistaken are left alone: the old name drops out and the new one starts
    afresh; the run's table ``renames`` lists them with ``ambiguous``. Returns the run and the renamed members as
    ``inbound_id, email, former_email, member``.
    """
    t = Tables(spark, tables_root)
    state = sync.load_state(spark, tables_root, state_root)
    rosters = sync.checkpointed(hosts.host_rosters(t.host_lines))
    docs = doc.stored_documents(state["inbounds"])
    members = sync.checkpointed(sync.document_members(docs.where("usable")))
    known = members.join(docs.where(F.col("status") == doc.OK).select(F.col("id").alias("inbound_id")), "inbound_id", "left_semi")
    found = hosts.renamed_accounts(known, t.host_exports, rosters, hosts.host_accounts(t.host_lines))
    renames = sync.checkpointed(found)
    sure = renames.where(~F.col("ambiguous")).drop("ambiguous")

    new_names = sure.withColumnsRenamed({"email": "_new", "former_email": "email"})
    renamed = F.when(F.col("_new").isNotNull(), doc.set_key(F.col("member"), "email", to_variant(F.col("_new")))).otherwise(F.col("member"))
    old_members = members.join(new_names, ["inbound_id", "email"], "left").select(
        "inbound_id", F.coalesce("_new", "email").alias("email"), renamed.alias("member"), F.when(F.col("_new").isNotNull(), F.col("email")).alias("former_email")
    )
    old_members = sync.checkpointed(old_members)
    state["panel_clients"], state["client_traffics"] = (
        sync.checkpointed(x) for x in carried_over(state["panel_clients"], state["client_traffics"], members, sure)
    )

    filled = t.host_exports.join(rosters.select(F.col("snapshot_id").alias("export_id")).distinct(), "export_id", "left_semi")
    snaps = hosts.as_snapshots(filled).groupBy("inbound_id").agg(
        F.max("snapshot_id").alias("snapshot_id"), F.max_by("now_ms", "snapshot_id").alias("now_ms")
    )
    rows = sync.of_snapshots(rosters, snaps)
    report = sync.plan_scopes(snaps, rows, docs)
    run, _ = sync.apply_sync(
        spark, state, rows, report, now_ms or sync.current_ms(), state_root, docs=docs,
        more={"renames": renames}, old_members=old_members.drop("former_email"),
    )
    return run, old_members.where("former_email is not null")


def keep_renamed_members(spark: SparkSession, root: str) -> DataFrame:
    """The members that a sync recognised under a new name, with the id, quota and comment they keep."""
    _, renamed = run_sync_with_renames(spark, root, sync.sync_state_root(spark, "keep_renamed_members"), sync.DEFAULT_NOW_MS)
    kept = (doc.member_field(F.col("member"), c).alias(c) for c in ("uuid", "total_gb", "comment"))
    return renamed.select("inbound_id", "email", "former_email", *kept)
