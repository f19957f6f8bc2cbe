"""Panel scopes (``inbounds`` rows): listing, lookup by id, validation of requested ids and the
time of the last sync of each scope.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.functions.time import epoch_ms_to_local_text

LOCAL_ZONE = "Asia/Bangkok"


def list_scopes(inbounds: DataFrame) -> DataFrame:
    """Every scope with a display label ``[id] remark - protocol :port`` for choosing what to sync."""
    label = F.concat(
        F.lit("["), F.col("id").cast("string"), F.lit("] "),
        F.coalesce(F.col("remark"), F.lit("")), F.lit(" - "),
        F.coalesce(F.col("protocol"), F.lit("")), F.lit(" :"),
        F.coalesce(F.col("port").cast("string"), F.lit("")),
    )
    return inbounds.select("id", "remark", "protocol", "port", label.alias("label"))


def lookup_scopes(inbounds: DataFrame, requested: DataFrame) -> DataFrame:
    """``id, protocol, settings`` of the requested scope ids (a one-column DataFrame ``id``)."""
    return inbounds.join(requested.select("id").distinct(), "id", "left_semi").select(
        "id", "protocol", "settings"
    )


def validate_scopes(requested: DataFrame, inbounds: DataFrame) -> DataFrame:
    """Requested ``inbound_id`` values checked against the panel: ``valid`` and the protocol.

    Unknown ids are reported rather than applied, so a roster never creates a scope.
    """
    known = inbounds.select(F.col("id").alias("inbound_id"), "protocol", F.lit(True).alias("_known"))
    return (
        requested.join(known, "inbound_id", "left")
        .withColumn("valid", F.coalesce("_known", F.lit(False)))
        .drop("_known")
    )


def last_sync(inbounds: DataFrame, sync_log: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Per scope: the latest sync time in ms and as local text in ``zone``, or ``never``."""
    latest = sync_log.groupBy("inbound_id").agg(F.max("synced_at_ms").alias("last_sync_ms"))
    return (
        inbounds.select(F.col("id").alias("inbound_id"))
        .join(latest, "inbound_id", "left")
        .select(
            "inbound_id",
            "last_sync_ms",
            F.coalesce(epoch_ms_to_local_text(F.col("last_sync_ms"), zone), F.lit("never")).alias(
                "last_sync"
            ),
        )
    )
