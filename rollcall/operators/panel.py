"""Stage 3: the panel's client, link and traffic tables brought into line with merged members.

``members`` carries ``inbound_id, email`` and the typed member columns; ``synced`` lists the scope ids
of the run. Steps, in the order a sync runs them:

1. client upsert: insert unseen emails (values from the member in the lowest scope), update matched
   clients' ``expiry_time``, ``enable`` and ``updated_at`` (from the member in the highest scope,
   null included);
2. add missing links for members and remove unwanted links in synced scopes only;
3. remove clients left without any link, in every scope;
4. remove traffic rows of non-members in synced scopes, purge rows with ``0 < expiry_time < now`` in
   every scope, then seed a zeroed, enabled row for each member without one.

The order matters: the purge runs before the seed, so an expired member's traffic row comes back
enabled with zero counters, and surviving rows keep their old expiry after a renewal.

Everything keyed by email alone goes through ``member_extremes`` first, a map-side-combined
aggregation to one row per email, so an account present in every scope does not gather its rows in
one task before the joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.operators.ranking import assign_surrogate_ids
from rollcall.operators.spreading import join_spread

CLIENT_COLUMNS = [
    "id", "email", "sub_id", "uuid", "password", "limit_ip", "total_gb", "expiry_time", "enable",
    "tg_id", "group_name", "comment", "reset", "created_at", "updated_at",
]
LINK_COLUMNS = ["client_id", "inbound_id", "flow_override", "created_at"]
TRAFFIC_COLUMNS = ["inbound_id", "enable", "email", "up", "down", "expiry_time", "total", "reset"]

MEMBER_FIELDS = [
    "uuid", "sub_id", "enable", "expiry_time", "limit_ip", "total_gb", "reset", "comment", "tg_id",
    "created_at", "updated_at",
]


def member_extremes(members: DataFrame) -> DataFrame:
    """Per email: ``first`` (member of the lowest scope) and ``last`` (member of the highest scope).

    The lowest scope supplies inserts of clients and traffic rows, the highest supplies updates;
    with one scope both are the same member.
    """
    row = F.struct("inbound_id", *MEMBER_FIELDS)
    return members.groupBy("email").agg(
        F.min_by(row, "inbound_id").alias("first"), F.max_by(row, "inbound_id").alias("last")
    )


def new_clients(clients: DataFrame, extremes: DataFrame) -> DataFrame:
    """Client rows (without ``id``) for member emails the panel does not know yet.

    uuid and password both take the member's id; group_name is empty.
    """
    def f(name: str) -> Column:
        return F.col("first")[name]

    return extremes.join(clients.select("email"), "email", "left_anti").select(
        "email",
        f("sub_id").alias("sub_id"),
        f("uuid").alias("uuid"),
        f("uuid").alias("password"),
        f("limit_ip").alias("limit_ip"),
        f("total_gb").alias("total_gb"),
        f("expiry_time").alias("expiry_time"),
        f("enable").alias("enable"),
        f("tg_id").alias("tg_id"),
        F.lit("").alias("group_name"),
        f("comment").alias("comment"),
        f("reset").alias("reset"),
        f("created_at").alias("created_at"),
        f("updated_at").alias("updated_at"),
    )


def taken_ids(clients: DataFrame, links: DataFrame | None = None) -> DataFrame:
    """Client ids in use. Links may name clients that no longer exist; a new client must not inherit them."""
    ids = clients.select("id")
    return ids if links is None else ids.unionByName(links.select(F.col("client_id").alias("id")))


def insert_clients(clients: DataFrame, extremes: DataFrame, id_buckets: int | None = None, links: DataFrame | None = None) -> DataFrame:
    """All stored clients (``is_new`` false) plus new ones with fresh surrogate ids (``is_new`` true)."""
    fresh = new_clients(clients, extremes)
    kwargs = {} if id_buckets is None else {"buckets": id_buckets}
    fresh = assign_surrogate_ids(fresh, "email", taken_ids(clients, links), **kwargs)
    return clients.select(*CLIENT_COLUMNS, F.lit(False).alias("is_new")).unionByName(
        fresh.select(*CLIENT_COLUMNS, F.lit(True).alias("is_new"))
    )


def update_clients(clients: DataFrame, extremes: DataFrame) -> DataFrame:
    """Clients whose email is a member take expiry_time, enable and updated_at from it, even null.

    Adds ``updated``. No row is added or removed.
    """
    last = extremes.select("email", F.col("last").alias("_m"), F.lit(True).alias("_hit"))
    hit = F.col("_hit").isNotNull()
    out = clients.join(last, "email", "left")
    for c in ("expiry_time", "enable", "updated_at"):
        out = out.withColumn(c, F.when(hit, F.col("_m")[c]).otherwise(F.col(c)))
    return out.withColumn("updated", hit).drop("_m", "_hit")


def upsert_clients(clients: DataFrame, extremes: DataFrame, id_buckets: int | None = None, links: DataFrame | None = None) -> DataFrame:
    """The client half of the sync before orphan removal: insert, then update, with ``is_new``."""
    return update_clients(insert_clients(clients, extremes, id_buckets, links), extremes).drop("updated")


def wanted_links(clients: DataFrame, members: DataFrame) -> DataFrame:
    """``client_id, inbound_id`` of every member whose email has a client row.

    Members are unique per ``(inbound_id, email)`` and client ids are unique, so the pairs are
    distinct without a further shuffle.
    """
    ids = clients.select(F.col("id").alias("client_id"), "email")
    return members.select("inbound_id", "email").join(ids, "email").select("client_id", "inbound_id")


def _flag_synced(df: DataFrame, synced: DataFrame, spread_by: str = "client_id") -> DataFrame:
    s = synced.select("inbound_id").distinct().withColumn("_synced", F.lit(True))
    return join_spread(df, s, "inbound_id", spread_by, "left").withColumn("_synced", F.coalesce("_synced", F.lit(False)))


def sync_links(links: DataFrame, wanted: DataFrame, synced: DataFrame, now_ms: Column) -> DataFrame:
    """Links after the sync: stored pairs of unsynced scopes or wanted by a member, plus wanted pairs
    not stored yet (empty flow_override, created now). Repeated stored pairs count once.
    """
    stored = links.select(*LINK_COLUMNS).dropDuplicates(["client_id", "inbound_id"]).withColumn(
        "_stored", F.lit(True)
    )
    w = wanted.select("client_id", "inbound_id").withColumn("_wanted", F.lit(True))
    j = _flag_synced(stored.join(w, ["client_id", "inbound_id"], "full_outer"), synced)
    keep = (F.col("_stored") & (~F.col("_synced") | F.col("_wanted").isNotNull())) | F.col(
        "_stored"
    ).isNull()
    return j.where(keep).select(
        "client_id",
        "inbound_id",
        F.when(F.col("_stored").isNull(), F.lit("")).otherwise(F.col("flow_override")).alias("flow_override"),
        F.when(F.col("_stored").isNull(), now_ms.cast("bigint")).otherwise(F.col("created_at")).alias("created_at"),
    )


def insert_links(links: DataFrame, wanted: DataFrame, now_ms: Column) -> DataFrame:
    """Distinct stored links plus each wanted link that is missing, stamped now."""
    stored = links.select(*LINK_COLUMNS).dropDuplicates(["client_id", "inbound_id"])
    missing = wanted.join(stored, ["client_id", "inbound_id"], "left_anti").select(
        "client_id", "inbound_id", F.lit("").alias("flow_override"), now_ms.cast("bigint").alias("created_at")
    )
    return stored.unionByName(missing)


def prune_links(links: DataFrame, wanted: DataFrame, synced: DataFrame) -> DataFrame:
    """Stored links (copies kept) of unsynced scopes, or wanted by a member of their synced scope."""
    w = wanted.select("client_id", "inbound_id").distinct().withColumn("_wanted", F.lit(True))
    j = _flag_synced(links.join(w, ["client_id", "inbound_id"], "left"), synced)
    return j.where(~F.col("_synced") | F.col("_wanted").isNotNull()).select(*links.columns)


def linked_client_ids(links: DataFrame) -> DataFrame:
    """Distinct non-null client ids with a link to any scope, with their link count."""
    return (
        links.where(F.col("client_id").isNotNull())
        .groupBy("client_id")
        .agg(F.count(F.lit(1)).alias("links"))
    )


def prune_orphans(clients: DataFrame, links: DataFrame) -> DataFrame:
    """Clients with at least one link to any scope; null link ids match nothing."""
    ids = links.where(F.col("client_id").isNotNull()).select(F.col("client_id").alias("id"))
    return clients.join(ids, "id", "left_semi")


def prune_traffic(traffic: DataFrame, members: DataFrame, synced: DataFrame) -> DataFrame:
    """Traffic rows of unsynced scopes, or of an email that is a member of its synced scope."""
    m = members.select("inbound_id", "email").withColumn("_member", F.lit(True))
    j = _flag_synced(traffic.join(m, ["inbound_id", "email"], "left"), synced, "email")
    return j.where(~F.col("_synced") | F.col("_member").isNotNull()).select(*traffic.columns)


def is_expired(expiry: Column, now_ms: Column) -> Column:
    """``0 < expiry < now``; null, zero, negative and not-yet-past expiries are not expired."""
    return F.coalesce((expiry > 0) & (expiry < now_ms), F.lit(False))


def purge_expired(traffic: DataFrame, now_ms: Column) -> DataFrame:
    """Traffic rows minus the expired ones, in every scope, synced or not."""
    return traffic.where(~is_expired(F.col("expiry_time"), now_ms))


def seed_traffic(traffic: DataFrame, extremes: DataFrame) -> DataFrame:
    """Stored rows unchanged, plus a zeroed, enabled row for each member email without one.

    The seed takes the scope and expiry of the member in the lowest scope and ignores its enable
    flag and quota.
    """
    seeds = extremes.join(traffic.select("email"), "email", "left_anti").select(
        F.col("first")["inbound_id"].alias("inbound_id"),
        F.lit(True).alias("enable"),
        "email",
        F.lit(0).cast("bigint").alias("up"),
        F.lit(0).cast("bigint").alias("down"),
        F.col("first")["expiry_time"].alias("expiry_time"),
        F.lit(0).cast("bigint").alias("total"),
        F.lit(0).alias("reset"),
    )
    return traffic.select(*TRAFFIC_COLUMNS).unionByName(seeds)


def sync_traffic(traffic: DataFrame, members: DataFrame, synced: DataFrame, now_ms: Column,
                 extremes: DataFrame | None = None) -> DataFrame:
    """Traffic after the sync: prune non-members of synced scopes, purge expired rows, seed members."""
    ext = member_extremes(members) if extremes is None else extremes
    kept = purge_expired(prune_traffic(traffic, members, synced), now_ms)
    return seed_traffic(kept, ext)


def reconcile_tables(clients: DataFrame, links: DataFrame, traffic: DataFrame, members: DataFrame,
                     synced: DataFrame, now_ms: Column, id_buckets: int | None = None):
    """The three tables after a sync, as ``(clients, links, traffic)``; ``clients`` keeps ``is_new``.

    Steps run in the sync's order: client upsert, link insert and prune, orphan removal, then the
    traffic prune, purge and seed.
    """
    ext = member_extremes(members)
    upserted = upsert_clients(clients, ext, id_buckets, links)
    new_links = sync_links(links, wanted_links(upserted, members), synced, now_ms)
    kept_clients = prune_orphans(upserted, new_links)
    new_traffic = sync_traffic(traffic, members, synced, now_ms, ext)
    return kept_clients, new_links, new_traffic


def table_changes(before: DataFrame, after: DataFrame, keys: list[str]) -> DataFrame:
    """What turns ``before`` into ``after``: ``op`` (insert, update or delete) and the row.

    Both have unique ``keys`` and the same columns. A deleted row has its last values.
    """
    old, new = F.col("_before"), F.col("_after")
    same = [old[k].eqNullSafe(new[k]) for k in keys]
    rows = before.select(F.struct(*before.columns).alias("_before")).join(
        after.select(F.struct(*before.columns).alias("_after")), same, "full_outer"
    )
    op = F.when(old.isNull(), "insert").when(new.isNull(), "delete").when(~old.eqNullSafe(new), "update")
    return rows.select(op.alias("op"), F.coalesce(new, old).alias("_row")).where("op is not null").select("op", "_row.*")
