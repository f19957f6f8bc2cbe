"""Audits that warn operators of what a sync leaves as it is: lapsing members, drift, reuse and lost quotas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.text import colon_fields, digits_to_long, field, strip_trailing_cr
from rollcall.operators import documents as doc
from rollcall.operators.accounts import UID_HI, UID_LO
from rollcall.plans.merge_views import CurrentSync
from rollcall.plans.sync import DEFAULT_NOW_MS
from rollcall.sources.tables import Tables

DAY_MS = 86_400_000


def expiring_members(spark: SparkSession, root: str, now_ms: int = DEFAULT_NOW_MS, days: int = 7) -> DataFrame:
    """Members whose access ends within ``days``, disabled ones too, with the whole days left."""
    docs = doc.stored_documents(Tables(spark, root).inbounds).where(F.col("status").isin(*doc.READABLE))
    members = doc.last_member_per_email(doc.explode_members(docs))
    members = members.select("inbound_id", "email", doc.member_field(F.col("member"), "expiry_time").alias("expiry_time"))
    left = F.floor((F.col("expiry_time") - now_ms) / DAY_MS).cast("int")
    return members.where(F.col("expiry_time").between(now_ms, now_ms + days * DAY_MS)).withColumn("days_left", left)


def export_drift(spark: SparkSession, root: str) -> DataFrame:
    """Names that only one of an export's two files lists, so that they never reach the roster.

    ``regular`` tells whether a name missing from the shadow file would have been synced. Both files are
    reduced to their names before they meet, in one aggregation by export and name.
    """
    t = Tables(spark, root)
    f = colon_fields(strip_trailing_cr(F.col("line")))
    regular = F.coalesce(digits_to_long(field(f, 3)).between(UID_LO, UID_HI), F.lit(False))
    passwd = t.passwd_lines.select("snapshot_id", field(f, 1).alias("name"), F.lit(True).alias("in_passwd"), regular.alias("regular"))
    shadow = t.shadow_lines.select("snapshot_id", field(f, 1).alias("name"), F.lit(False).alias("in_passwd"), F.lit(None).cast("boolean").alias("regular"))
    names = passwd.unionByName(shadow).where(F.col("name") != "").groupBy("snapshot_id", "name").agg(
        F.bool_or("in_passwd").alias("in_passwd"), F.bool_and("in_passwd").alias("only_passwd"), F.bool_or("regular").alias("regular")
    )
    missing = F.when(F.col("only_passwd"), "shadow").when(~F.col("in_passwd"), "passwd")
    return names.select("snapshot_id", "name", missing.alias("missing_from"), "regular").where("missing_from is not null")


def client_reuse(spark: SparkSession, root: str) -> DataFrame:
    """Names that several synced scopes hold with differing expiries, though they share one client row.

    The scope with the highest id updates the row last, so its expiry stays (``kept``).
    """
    s = CurrentSync(spark, root)
    held = s.roster(drop_junk=False).join(s.synced, "inbound_id", "left_semi")
    held = held.select("email", "inbound_id", F.col("expiry_ms").alias("expiry_time"))
    shared = held.groupBy("email").agg(
        F.min("expiry_time").alias("least"),
        F.max("expiry_time").alias("most"),
        F.max_by("expiry_time", "inbound_id").alias("client_expiry"),
        F.max("inbound_id").alias("last_scope"),
    )
    rows = held.join(shared.where("least <> most"), "email")
    return rows.select("email", "inbound_id", "expiry_time", "client_expiry", (F.col("inbound_id") == F.col("last_scope")).alias("kept"))


def lost_quotas(spark: SparkSession, root: str, now_ms: int = DEFAULT_NOW_MS) -> DataFrame:
    """Members with a traffic quota whose counter has none after the next sync.

    ``cause``: ``reset`` where the sync deletes the stored counter and seeds a new one, ``new`` where there
    was none, ``stored`` where the counter stays and has no quota.
    """
    t = Tables(spark, root)
    docs = doc.stored_documents(t.inbounds).where((F.col("status") == doc.OK) & (F.col("members") > 0))
    members = doc.last_member_per_email(doc.explode_members(docs))
    quotas = members.select("inbound_id", "email", doc.member_field(F.col("member"), "total_gb").alias("quota")).where("quota > 0")
    synced = docs.select(F.col("id").alias("inbound_id"), F.lit(True).alias("synced"))
    own = members.select("inbound_id", "email", F.lit(True).alias("member"))
    expired = F.coalesce((F.col("expiry_time") > 0) & (F.col("expiry_time") < now_ms), F.lit(False))
    counters = t.client_traffics.join(synced, "inbound_id", "left").join(own, ["inbound_id", "email"], "left").select(
        "email", "total", (expired | (F.col("synced").isNotNull() & F.col("member").isNull())).alias("deleted")
    )
    cause = F.when(F.col("deleted").isNull(), "new").when(F.col("deleted"), "reset").when(F.col("total") == 0, "stored")
    return quotas.join(counters, "email", "left").select("inbound_id", "email", "quota", cause.alias("cause")).where("cause is not null")
