"""Audits of the panel tables: key checks before a sync, and reports of rows a sync will change or
that are unsafe as they stand.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# (table, key columns) whose values must be unique, and (table, key column) that must not be null.
REPEAT_CHECKS = [
    ("inbounds", ["id"]),
    ("panel_clients", ["id"]),
    ("panel_clients", ["email"]),
    ("client_inbounds", ["client_id", "inbound_id"]),
    ("client_traffics", ["email"]),
]
NULL_CHECKS = [
    ("inbounds", "id"),
    ("panel_clients", "id"),
    ("panel_clients", "email"),
    ("client_inbounds", "client_id"),
]
CHECK_SCHEMA = "table_name string, key_columns string, check string"


def _null_counts(df: DataFrame, table: str, keys: list[str]) -> DataFrame:
    """One pass over ``df``: the number of null values of each key, one row per key."""
    counts = df.agg(*[F.count_if(F.col(k).isNull()).alias(k) for k in keys])
    return counts.select(
        F.explode(
            F.array(*[
                F.struct(F.lit(table).alias("table_name"), F.lit(k).alias("key_columns"),
                         F.lit("null").alias("check"), F.col(k).alias("violations"))
                for k in keys
            ])
        ).alias("c")
    ).select("c.*")


def _key_values(df: DataFrame, table: str, keys: list[str]) -> DataFrame:
    present = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    return df.where(present).select(
        F.lit(table).alias("table_name"),
        F.lit(",".join(keys)).alias("key_columns"),
        F.to_json(F.struct(*keys)).alias("_key"),
    )


def validate_state_keys(
    inbounds: DataFrame, clients: DataFrame, links: DataFrame, traffic: DataFrame
) -> DataFrame:
    """Nine key checks: null and repeated keys that would corrupt or void the keyed deletes.

    ``violations`` counts rows with a null key, or rows whose key value occurs more than once. The
    key values of all five repeat checks go through one shared aggregation, so the checks cost one
    shuffle, partially aggregated before it, rather than one each.
    """
    tables = {"inbounds": inbounds, "panel_clients": clients, "client_inbounds": links, "client_traffics": traffic}
    nulls = [
        _null_counts(tables[t], t, [k for tt, k in NULL_CHECKS if tt == t])
        for t in dict.fromkeys(t for t, _ in NULL_CHECKS)
    ]
    values = reduce(DataFrame.unionByName, [_key_values(tables[t], t, keys) for t, keys in REPEAT_CHECKS])
    repeated = (
        values.groupBy("table_name", "key_columns", "_key")
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .groupBy("table_name", "key_columns")
        .agg(F.sum("_n").cast("bigint").alias("violations"))
    )
    spark = inbounds.sparkSession
    repeat_checks = spark.createDataFrame(
        [(t, ",".join(keys), "repeated") for t, keys in REPEAT_CHECKS], CHECK_SCHEMA
    )
    repeats = repeat_checks.join(F.broadcast(repeated), ["table_name", "key_columns"], "left").select(
        "table_name", "key_columns", "check", F.coalesce("violations", F.lit(0)).cast("bigint").alias("violations")
    )
    checks = [*nulls, repeats]
    return reduce(DataFrame.unionByName, checks).withColumn("passed", F.col("violations") == 0)


def orphan_clients(clients: DataFrame, links: DataFrame) -> DataFrame:
    """Clients that no link ties to any scope: the rows the next sync deletes."""
    ids = links.where(F.col("client_id").isNotNull()).select(F.col("client_id").alias("id"))
    return clients.join(ids, "id", "left_anti").select("id", "email", "expiry_time", "enable")


def dangling_links(links: DataFrame, clients: DataFrame, inbounds: DataFrame) -> DataFrame:
    """Distinct links whose client or scope does not exist (``missing``: client, scope or both)."""
    c = clients.select(F.col("id").alias("client_id"), F.lit(True).alias("_c")).distinct()
    s = inbounds.select(F.col("id").alias("inbound_id"), F.lit(True).alias("_s")).distinct()
    pairs = links.select("client_id", "inbound_id").distinct()
    j = pairs.join(c, "client_id", "left").join(s, "inbound_id", "left")
    no_c, no_s = F.col("_c").isNull(), F.col("_s").isNull()
    missing = F.when(no_c & no_s, "both").when(no_c, "client").when(no_s, "scope")
    return j.where(no_c | no_s).select("client_id", "inbound_id", missing.alias("missing"))


def guessable_credentials(clients: DataFrame) -> DataFrame:
    """Clients whose uuid, password or subscription id equals the login name (guessable secrets)."""
    eq = {c: F.coalesce(F.col(c) == F.col("email"), F.lit(False)) for c in ("uuid", "password", "sub_id")}
    return clients.where(eq["uuid"] | eq["password"] | eq["sub_id"]).select(
        "id",
        "email",
        eq["uuid"].alias("uuid_is_email"),
        eq["password"].alias("password_is_email"),
        eq["sub_id"].alias("sub_id_is_email"),
    )
