"""Jobs over the panel tables: each half of stage 3 on its own, and audits of the tables.

Here the members come from the documents as they are stored: a scope counts as synced when its
document is a clean object whose clients is a non-empty array of objects, each with a string email.
This is the view stage 3 takes right after stage 2 has rewritten the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.operators import documents as doc
from rollcall.operators import panel as pn
from rollcall.operators.ranking import assign_surrogate_ids
from rollcall.plans import checks
from rollcall.plans.sync import DEFAULT_NOW_MS, load_state, require_valid_keys, sync_state_root
from rollcall.sources.state import Run, publish, published_runs, read_state, write_table
from rollcall.sources.tables import Tables


class PanelSync:
    """Stage-3 inputs: tables, the synced scopes of the stored documents and their typed members."""

    def __init__(self, spark: SparkSession, root: str, now_ms: int = DEFAULT_NOW_MS):
        self.spark = spark
        self.t = Tables(spark, root)
        self.now_ms = now_ms
        self.now = F.lit(now_ms).cast("bigint")
        docs = doc.stored_documents(self.t.inbounds).where(
            (F.col("status") == doc.OK) & (F.col("members") > 0)
        )
        self.synced = docs.select(F.col("id").alias("inbound_id"))
        self.members = doc.project_members(doc.last_member_per_email(doc.explode_members(docs)))
        self.extremes = pn.member_extremes(self.members)

    @property
    def clients(self) -> DataFrame:
        return self.t.panel_clients

    @property
    def links(self) -> DataFrame:
        return self.t.client_inbounds

    @property
    def traffic(self) -> DataFrame:
        return self.t.client_traffics


def insert_clients(spark: SparkSession, root: str) -> DataFrame:
    """Stored clients plus a new client row for every member email the panel does not know."""
    p = PanelSync(spark, root)
    return pn.insert_clients(p.clients, p.extremes).select(
        "email", "is_new", "uuid", "password", "sub_id", "limit_ip", "total_gb", "expiry_time", "enable",
        "tg_id", "group_name", "comment", "reset", "created_at", "updated_at",
    )


def assign_client_ids(spark: SparkSession, root: str) -> DataFrame:
    """Surrogate ids of the clients a sync inserts: unique, above stored ids, repeatable."""
    p = PanelSync(spark, root)
    fresh = pn.new_clients(p.clients, p.extremes).select("email")
    return assign_surrogate_ids(fresh, "email", p.clients.select("id")).select("email", "id")


def update_clients(spark: SparkSession, root: str) -> DataFrame:
    """Every client, with expiry, enable and update stamp taken from its member when it has one."""
    p = PanelSync(spark, root)
    return pn.update_clients(p.clients, p.extremes).select(
        "id", "email", "expiry_time", "enable", "updated_at", "updated"
    )


def resolve_client_ids(spark: SparkSession, root: str) -> DataFrame:
    """The links each synced scope should have, as stored client ids."""
    p = PanelSync(spark, root)
    return pn.wanted_links(p.clients, p.members)


def insert_links(spark: SparkSession, root: str) -> DataFrame:
    """Stored links plus each wanted link that is missing, stamped now."""
    p = PanelSync(spark, root)
    return pn.insert_links(p.links, pn.wanted_links(p.clients, p.members), p.now)


def prune_links(spark: SparkSession, root: str) -> DataFrame:
    """Stored links without the ones synced scopes no longer want."""
    p = PanelSync(spark, root)
    return pn.prune_links(p.links, pn.wanted_links(p.clients, p.members), p.synced)


def linked_client_ids(spark: SparkSession, root: str) -> DataFrame:
    """Client ids with a link to any scope, with their number of links."""
    return pn.linked_client_ids(Tables(spark, root).client_inbounds)


def prune_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Clients that keep at least one link; the rest are deleted."""
    t = Tables(spark, root)
    return pn.prune_orphans(t.panel_clients, t.client_inbounds).select("id", "email")


def prune_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Traffic rows without those of non-members in synced scopes."""
    p = PanelSync(spark, root)
    return pn.prune_traffic(p.traffic, p.members, p.synced).select(*_TRAFFIC_OUT)


def purge_expired(spark: SparkSession, root: str) -> DataFrame:
    """Traffic rows without the expired ones (0 < expiry_time < now), in every scope."""
    return pn.purge_expired(Tables(spark, root).client_traffics, F.lit(DEFAULT_NOW_MS)).select(*_TRAFFIC_OUT)


def seed_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Stored traffic rows plus a zeroed, enabled row for each member without one."""
    p = PanelSync(spark, root)
    return pn.seed_traffic(p.traffic, p.extremes).select(*_TRAFFIC_OUT)


_TRAFFIC_OUT = ["inbound_id", "email", "enable", "up", "down", "expiry_time", "total", "reset"]


def _published(p: PanelSync, job: str, name: str, table: DataFrame) -> DataFrame:
    """``table`` published as the panel's new ``name``, next to its other tables as they are, and read back."""
    state_root = sync_state_root(p.spark, job)
    run = publish(p.spark, state_root, {**load_state(p.spark, p.t.root, None), name: table}, p.now_ms)
    return read_state(p.spark, state_root, name, run)


def sync_clients(spark: SparkSession, root: str) -> DataFrame:
    """Client half of stage 3: insert, update, then drop clients left without any link; publishes ``panel_clients``."""
    p = PanelSync(spark, root)
    upserted = pn.upsert_clients(p.clients, p.extremes, links=p.links)
    links = pn.sync_links(p.links, pn.wanted_links(upserted, p.members), p.synced, p.now)
    clients = _published(p, "sync_clients", "panel_clients", pn.prune_orphans(upserted, links).select(*pn.CLIENT_COLUMNS))
    stored = p.clients.select("id", F.lit(True).alias("_stored"))
    return clients.join(stored, "id", "left").withColumn("is_new", F.col("_stored").isNull()).select(
        "email", "is_new", "uuid", "password", "sub_id", "group_name", "expiry_time", "enable", "updated_at"
    )


def sync_links(spark: SparkSession, root: str) -> DataFrame:
    """Link half of stage 3: missing member links added, unwanted ones removed; publishes ``client_inbounds``."""
    p = PanelSync(spark, root)
    upserted = pn.upsert_clients(p.clients, p.extremes, links=p.links)
    links = pn.sync_links(p.links, pn.wanted_links(upserted, p.members), p.synced, p.now)
    links = _published(p, "sync_links", "client_inbounds", links)
    emails = upserted.select(F.col("id").alias("client_id"), "email")
    return links.join(emails, "client_id", "left").select(
        "client_id", "email", "inbound_id", "flow_override", "created_at"
    )


def sync_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Traffic half of stage 3: prune non-members, purge expired rows, seed members; publishes ``client_traffics``."""
    p = PanelSync(spark, root)
    traffic = pn.sync_traffic(p.traffic, p.members, p.synced, p.now, p.extremes)
    return _published(p, "sync_traffic", "client_traffics", traffic).select(*_TRAFFIC_OUT)


def orphan_clients(spark: SparkSession, root: str) -> DataFrame:
    """Clients without any link: the rows the next sync deletes, reported beforehand."""
    t = Tables(spark, root)
    return checks.orphan_clients(t.panel_clients, t.client_inbounds)


def dangling_links(spark: SparkSession, root: str) -> DataFrame:
    """Links to a client or a scope that does not exist."""
    t = Tables(spark, root)
    return checks.dangling_links(t.client_inbounds, t.panel_clients, t.inbounds)


def guessable_credentials(spark: SparkSession, root: str) -> DataFrame:
    """Clients whose uuid, password or subscription id equals their login name."""
    return checks.guessable_credentials(Tables(spark, root).panel_clients)


def validate_state_keys(spark: SparkSession, root: str) -> DataFrame:
    """The nine key checks a sync runs before any keyed change."""
    t = Tables(spark, root)
    return checks.validate_state_keys(t.inbounds, t.panel_clients, t.client_inbounds, t.client_traffics)


def traffic_resets(spark: SparkSession, root: str) -> DataFrame:
    """Members whose expired traffic row the next sync purges and re-seeds with zero counters."""
    p = PanelSync(spark, root)
    first = p.extremes.select(
        "email", F.col("first")["inbound_id"].alias("new_inbound_id"),
        F.col("first")["expiry_time"].alias("new_expiry_time"),
    )
    return (
        p.traffic.where(pn.is_expired(F.col("expiry_time"), p.now))
        .join(first, "email")
        .select("email", "inbound_id", "up", "down", "expiry_time", "new_inbound_id", "new_expiry_time")
    )


def stale_traffic_expiry(spark: SparkSession, root: str) -> DataFrame:
    """Traffic rows that survive a sync with an expiry different from their member's."""
    p = PanelSync(spark, root)
    m = p.members.select("inbound_id", "email", F.col("expiry_time").alias("member_expiry"))
    return (
        p.traffic.where(~pn.is_expired(F.col("expiry_time"), p.now))
        .join(m, ["inbound_id", "email"])
        .where(~F.col("expiry_time").eqNullSafe(F.col("member_expiry")))
        .select("inbound_id", "email", F.col("expiry_time").alias("traffic_expiry"), "member_expiry")
    )


def document_table_drift(spark: SparkSession, root: str) -> DataFrame:
    """Members without client, link or traffic row, and links of synced scopes to non-members."""
    p = PanelSync(spark, root)
    members = p.members.select("inbound_id", "email")
    ids = p.clients.select(F.col("id").alias("client_id"), "email")
    with_id = members.join(ids, "email", "left")
    no_client = with_id.where(F.col("client_id").isNull()).select("inbound_id", "email", F.lit("no_client").alias("issue"))
    pairs = p.links.select("client_id", "inbound_id").distinct()
    no_link = (
        with_id.where(F.col("client_id").isNotNull())
        .join(pairs, ["client_id", "inbound_id"], "left_anti")
        .select("inbound_id", "email", F.lit("no_link").alias("issue"))
    )
    no_traffic = members.join(p.traffic.select("email"), "email", "left_anti").select(
        "inbound_id", "email", F.lit("no_traffic").alias("issue")
    )
    extra = (
        pairs.join(p.synced, "inbound_id", "left_semi")
        .join(ids, "client_id")
        .join(members, ["inbound_id", "email"], "left_anti")
        .select("inbound_id", "email", F.lit("extra_link").alias("issue"))
        .distinct()
    )
    return no_client.unionByName(no_link).unionByName(no_traffic).unionByName(extra)


def _reconcile(p: PanelSync):
    return pn.reconcile_tables(p.clients, p.links, p.traffic, p.members, p.synced, p.now)


def reconcile_tables(spark: SparkSession, root: str) -> DataFrame:
    """Stage 3 over the stored documents; one row per table with its size before and after."""
    p = PanelSync(spark, root)
    clients, links, traffic = _reconcile(p)

    def tagged(name: str, df: DataFrame, side: str) -> DataFrame:
        return df.select(F.lit(name).alias("table_name"), F.lit(side).alias("side"))

    rows = [
        tagged("panel_clients", p.clients, "before"), tagged("panel_clients", clients, "after"),
        tagged("client_inbounds", p.links, "before"), tagged("client_inbounds", links, "after"),
        tagged("client_traffics", p.traffic, "before"), tagged("client_traffics", traffic, "after"),
    ]
    union = rows[0]
    for r in rows[1:]:
        union = union.unionByName(r)
    return union.groupBy("table_name").agg(
        F.count_if(F.col("side") == "before").alias("rows_before"),
        F.count_if(F.col("side") == "after").alias("rows_after"),
    )


def panel_changes(spark: SparkSession, root: str) -> DataFrame:
    """The changes that bring the panel's tables in line with its documents, for a live panel.

    One row per change: ``table_name, op, inbound_id, client_id, email``. The rows with all their new values
    are written to the session's shared folder, a table each; there an expired counter that starts again is
    deleted first and inserted after. New clients have no ``client_id`` here.
    """
    p = PanelSync(spark, root)
    clients = p.clients.select(*pn.CLIENT_COLUMNS)
    upserted = pn.upsert_clients(p.clients, p.extremes, links=p.links)
    links = pn.sync_links(p.links, pn.wanted_links(upserted, p.members), p.synced, p.now)
    kept = pn.prune_orphans(upserted, links).select(*pn.CLIENT_COLUMNS)
    stored_links = p.links.select(*pn.LINK_COLUMNS).dropDuplicates(["client_id", "inbound_id"])
    counters = p.traffic.select(*pn.TRAFFIC_COLUMNS)
    remaining = pn.purge_expired(pn.prune_traffic(counters, p.members, p.synced), p.now)
    changes = {
        "panel_clients": pn.table_changes(clients, kept, ["id"]),
        "client_inbounds": pn.table_changes(stored_links, links, ["client_id", "inbound_id"]),
        "client_traffics": pn.table_changes(counters, remaining, ["email"]).unionByName(
            pn.table_changes(remaining, pn.seed_traffic(remaining, p.extremes), ["email"])
        ),
    }
    folder = sync_state_root(spark, "panel_changes")
    for name, rows in changes.items():
        write_table(rows, f"{folder}/{name}")
    written = {name: spark.read.parquet(f"{folder}/{name}") for name in changes}
    none = F.lit(None).cast("bigint")
    known = clients.select(F.col("id").alias("client_id"), "email", F.col("id").alias("known_id"))
    fresh = written["panel_clients"].where("op = 'insert'").select(F.col("id").alias("client_id"), "email", none.alias("known_id"))
    links = written["client_inbounds"].join(known.unionByName(fresh), "client_id", "left")
    columns = {
        "panel_clients": [none, F.when(F.col("op") != "insert", F.col("id")), F.col("email")],
        "client_inbounds": [F.col("inbound_id"), F.when(F.col("email").isNull(), F.col("client_id")).otherwise(F.col("known_id")), F.col("email")],
        "client_traffics": [F.col("inbound_id"), none, F.col("email")],
    }
    parts = [
        (links if name == "client_inbounds" else rows).select(
            F.lit(name).alias("table_name"), "op", *(c.alias(a) for c, a in zip(columns[name], ("inbound_id", "client_id", "email")))
        )
        for name, rows in written.items()
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def publish_state(spark: SparkSession, root: str) -> DataFrame:
    """Reconcile the tables from the stored documents and publish all four as one run.

    Refuses to when the stored tables' keys are not safe. Returns the commit log of the state folder: a
    reader sees the tables of the latest committed run.
    """
    require_valid_keys(load_state(spark, root, None))
    p = PanelSync(spark, root)
    clients, links, traffic = _reconcile(p)
    state_root = sync_state_root(spark, "publish_state")
    run = Run(spark, state_root)
    run.write("inbounds", p.t.inbounds)
    run.write("client_inbounds", links)
    run.write("panel_clients", clients.select(*pn.CLIENT_COLUMNS))
    run.write("client_traffics", traffic)
    run.write("sync_log", p.t.sync_log)
    run.commit(p.now_ms)
    return published_runs(spark, state_root)


# Reference SQL (DuckDB) for the panel audits, used to test them.
GUESSABLE_CREDENTIALS_SQL = """
SELECT id, email,
       COALESCE(uuid = email, false) AS uuid_is_email,
       COALESCE(password = email, false) AS password_is_email,
       COALESCE(sub_id = email, false) AS sub_id_is_email
FROM panel_clients
WHERE uuid = email OR password = email OR sub_id = email
"""

UNLINKED_CLIENTS_SQL = """
SELECT id, email, expiry_time, enable
FROM panel_clients c
WHERE NOT EXISTS (SELECT 1 FROM client_inbounds l WHERE l.client_id = c.id)
"""

DANGLING_LINKS_SQL = """
WITH pairs AS (SELECT DISTINCT client_id, inbound_id FROM client_inbounds),
flags AS (
    SELECT client_id, inbound_id,
           NOT EXISTS (SELECT 1 FROM panel_clients c WHERE c.id = pairs.client_id) AS no_client,
           NOT EXISTS (SELECT 1 FROM inbounds s WHERE s.id = pairs.inbound_id) AS no_scope
    FROM pairs
)
SELECT client_id, inbound_id,
       CASE WHEN no_client AND no_scope THEN 'both' WHEN no_client THEN 'client' ELSE 'scope' END AS missing
FROM flags
WHERE no_client OR no_scope
"""

LINK_COUNTS_SQL = """
SELECT client_id, count(*) AS links FROM client_inbounds WHERE client_id IS NOT NULL GROUP BY client_id
"""

UNEXPIRED_TRAFFIC_SQL = """
SELECT inbound_id, email, enable, up, down, expiry_time, total, reset
FROM client_traffics
WHERE NOT COALESCE(expiry_time > 0 AND expiry_time < 1728000000000, false)
"""
