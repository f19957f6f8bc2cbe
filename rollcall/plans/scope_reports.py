"""Reports on how scopes hang together, which export a sync could see, and how much traffic was used."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollcall.operators import host_exports as hosts
from rollcall.operators.accounts import eligible_names
from rollcall.operators.groups import tied_groups
from rollcall.operators.panel import is_expired
from rollcall.operators.snapshots import EXPORT
from rollcall.operators.spreading import join_spread
from rollcall.plans import sync
from rollcall.sources.state import write_table
from rollcall.sources.tables import Tables

#: A name that so many of ten scopes hold says nothing about their belonging together.
COMMON_TENTHS = 9


def exports_in_force(runs: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Each sync run with the export it could use: ``run_id, inbound_id, started_ms, snapshot_id, age_ms, missed_id``.

    ``snapshot_id`` is the greatest that had arrived when the run started, and ``age_ms`` how long before it had been
    taken; ``missed_id`` is a greater one that had been taken but arrived later. Runs, arrivals and takings of a scope
    are put in one order of time, in which running maxima answer all runs in a single pass.
    """
    exports = snapshots.where(F.col("kind") == EXPORT)
    export = F.struct("snapshot_id", "now_ms")
    none = F.lit(None)
    arrived = exports.select("inbound_id", F.unix_micros("arrived_at").alias("_t"), export.alias("_in"), none.cast("bigint").alias("_taken"), none.cast("bigint").alias("run_id"))
    taken = exports.select("inbound_id", (F.col("now_ms") * 1000).alias("_t"), F.lit(None).cast("struct<snapshot_id: bigint, now_ms: bigint>").alias("_in"), F.col("snapshot_id").alias("_taken"), none.cast("bigint").alias("run_id"))
    started = runs.select("inbound_id", (F.col("started_ms") * 1000).alias("_t"), F.lit(None).cast("struct<snapshot_id: bigint, now_ms: bigint>").alias("_in"), none.cast("bigint").alias("_taken"), "run_id")
    so_far = Window.partitionBy("inbound_id").orderBy("_t").rangeBetween(Window.unboundedPreceding, 0)
    seen = arrived.unionByName(taken).unionByName(started).select("*", F.max("_in").over(so_far).alias("_used"), F.max("_taken").over(so_far).alias("_newest"))
    used, ms = F.col("_used.snapshot_id"), F.expr("_t div 1000")
    return seen.where(F.col("run_id").isNotNull()).select(
        "run_id", "inbound_id", ms.alias("started_ms"), used.alias("snapshot_id"), (ms - F.col("_used.now_ms")).alias("age_ms"),
        F.when(used.isNull() | (F.col("_newest") > used), F.col("_newest")).alias("missed_id"),
    )


def export_at_sync(spark: SparkSession, root: str) -> DataFrame:
    """Audit: the export in force at each start of a sync, its age, and a newer one that was still on its way."""
    t = Tables(spark, root)
    return exports_in_force(t.sync_runs, t.snapshots)


def scope_groups(names: DataFrame, scopes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Scopes tied together by shared names, and the names that are too common to tie any.

    ``names`` are distinct ``inbound_id, email``. Returns ``inbound_id, group_id, scopes, shared_names`` for each of the
    ``scopes``, and ``email, holders``. Each name ties its scopes to the smallest of them, so a name never makes pairs
    of all scopes that hold it.
    """
    holders = names.groupBy("email").agg(F.count(F.lit(1)).alias("holders"), F.min("inbound_id").alias("_least"))
    total = names.agg(F.count_distinct("inbound_id").alias("_total"))  # a single row
    holders = sync.checkpointed(holders.join(F.broadcast(total), how="cross"))
    is_common = F.col("holders") * 10 >= F.col("_total") * COMMON_TENTHS
    shared = sync.checkpointed(names.join(holders.where(~is_common & (F.col("holders") > 1)), "email"))
    groups = tied_groups(scopes.select(F.col("inbound_id").alias("node")), shared.select(F.col("inbound_id").alias("a"), F.col("_least").alias("b")))
    sizes = groups.groupBy("group").agg(F.count(F.lit(1)).alias("scopes"))
    counts = shared.groupBy(F.col("inbound_id").alias("node")).agg(F.count(F.lit(1)).alias("shared_names"))
    found = groups.join(sizes, "group").join(counts, "node", "left").na.fill(0, ["shared_names"])
    return found.select(F.col("node").alias("inbound_id"), F.col("group").alias("group_id"), "scopes", "shared_names"), holders.where(is_common).select("email", "holders")


def crossing_links(links: DataFrame, groups: DataFrame) -> DataFrame:
    """Stored links of clients that tie scopes of different groups together: ``client_id, inbound_id, group_id``."""
    known = join_spread(links.select("client_id", "inbound_id").distinct(), groups.select("inbound_id", "group_id"), "inbound_id", "client_id")
    mixed = known.groupBy("client_id").agg(F.min("group_id").alias("_a"), F.max("group_id").alias("_b")).where("_a <> _b")
    return known.join(mixed.select("client_id"), "client_id", "left_semi").select("client_id", "inbound_id", "group_id")


def sync_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of scopes that write the same client rows; separate groups can be synced side by side.

    Names too common to tie scopes, and stored links that cross groups, are written to the session's shared folder.
    """
    t = Tables(spark, root)
    passwd, shadow = (hosts.file_lines(t.host_lines, f) for f in ("passwd", "shadow"))
    listed = hosts.host_names(shadow).join(eligible_names(passwd).withColumnRenamed("name", "email"), ["snapshot_id", "email"], "left_semi")
    names = join_spread(listed, hosts.as_snapshots(t.host_exports), "snapshot_id", "email").select("inbound_id", "email").distinct()
    groups, common = scope_groups(sync.checkpointed(names), t.host_exports.select("inbound_id").distinct())
    groups = sync.checkpointed(groups)
    folder = sync.sync_state_root(spark, "sync_groups")
    write_table(common, f"{folder}/common_names")
    write_table(crossing_links(t.client_inbounds, groups), f"{folder}/crossing_links")
    return groups


def usage(traffic: DataFrame, inbounds: DataFrame, now_ms: int) -> DataFrame:
    """Traffic by scope, by protocol and overall: ``level, inbound_id, protocol, counters, up, down, at_quota, to_purge``.

    ``at_quota`` counts members who have used up a quota above 0; ``to_purge`` is the traffic on counters that a sync at
    ``now_ms`` deletes. Counters are added up per scope first; the other levels add up scopes.
    """
    up, down = (F.col(c).cast("decimal(20,0)") for c in ("up", "down"))
    scopes = traffic.groupBy("inbound_id").agg(
        F.count(F.lit(1)).alias("counters"), F.sum(up).alias("up"), F.sum(down).alias("down"),
        F.count_if((F.col("total") > 0) & (up + down >= F.col("total"))).alias("at_quota"),
        F.sum(F.when(is_expired(F.col("expiry_time"), F.lit(now_ms)), up + down).otherwise(0)).alias("to_purge"),
    )
    scopes = scopes.join(inbounds.select(F.col("id").alias("inbound_id"), "protocol"), "inbound_id", "left")
    kinds = {"counters": "bigint", "up": "decimal(38,0)", "down": "decimal(38,0)", "at_quota": "bigint", "to_purge": "decimal(38,0)"}
    sums = [F.coalesce(F.sum(c), F.lit(0)).cast(kind).alias(c) for c, kind in kinds.items()]
    none = F.lit(None)
    levels = [
        scopes.select(F.lit("scope").alias("level"), "inbound_id", "protocol", *(F.col(c).cast(kind) for c, kind in kinds.items())),
        scopes.groupBy("protocol").agg(*sums).select(F.lit("protocol").alias("level"), none.cast("bigint").alias("inbound_id"), "protocol", *kinds),
        scopes.agg(*sums).select(F.lit("all").alias("level"), none.cast("bigint").alias("inbound_id"), none.cast("string").alias("protocol"), *kinds),
    ]
    return levels[0].unionByName(levels[1]).unionByName(levels[2])


def usage_report(spark: SparkSession, root: str) -> DataFrame:
    """Traffic used per scope, per protocol and overall, to save before a sync purges expired counters."""
    t = Tables(spark, root)
    return usage(t.client_traffics, t.inbounds, sync.DEFAULT_NOW_MS)


# Reference SQL (DuckDB), used to test the reports.
EXPORT_AT_SYNC_SQL = """
WITH exports AS (SELECT DISTINCT snapshot_id, inbound_id, now_ms, epoch_us(arrived_at) AS arrived_us FROM snapshots WHERE kind = 'export'),
used AS (
    SELECT r.run_id, r.inbound_id, r.started_ms, max(e.snapshot_id) AS snapshot_id
    FROM sync_runs r LEFT JOIN exports e ON e.inbound_id = r.inbound_id AND e.arrived_us <= r.started_ms * 1000
    GROUP BY ALL
)
SELECT u.run_id, u.inbound_id, u.started_ms, u.snapshot_id, u.started_ms - (SELECT any_value(now_ms) FROM exports e WHERE e.snapshot_id = u.snapshot_id) AS age_ms,
    (SELECT max(e.snapshot_id) FROM exports e WHERE e.inbound_id = u.inbound_id AND e.now_ms <= u.started_ms
        AND e.arrived_us > u.started_ms * 1000 AND (u.snapshot_id IS NULL OR e.snapshot_id > u.snapshot_id)) AS missed_id
FROM used u
"""

USAGE_SQL = """
WITH rows AS (SELECT t.*, i.protocol FROM client_traffics t LEFT JOIN inbounds i ON i.id = t.inbound_id)
SELECT CASE grouping(inbound_id, protocol) WHEN 0 THEN 'scope' WHEN 2 THEN 'protocol' ELSE 'all' END AS level, inbound_id, protocol,
    count(*) AS counters, sum(up)::DECIMAL(38,0) AS up, sum(down)::DECIMAL(38,0) AS down,
    count(*) FILTER (total > 0 AND up::HUGEINT + down >= total) AS at_quota,
    coalesce(sum(up::HUGEINT + down) FILTER (expiry_time > 0 AND expiry_time < 1728000000000), 0)::DECIMAL(38,0) AS to_purge
FROM rows GROUP BY GROUPING SETS ((inbound_id, protocol), (protocol), ())
"""
