"""Joins of many rows to a short list, for keys that may hold a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PARTS = 32


def join_spread(rows: DataFrame, few: DataFrame, key: str, spread_by: str, how: str = "inner", parts: int = PARTS) -> DataFrame:
    """``rows`` joined to ``few`` on ``key``, the rows of one key dealt over ``parts`` groups by ``spread_by``.

    ``few`` is repeated for each group, so it should be short next to ``rows``: a row per scope or snapshot.
    """
    group = F.pmod(F.xxhash64(spread_by), F.lit(parts)).cast("int")
    few = few.withColumn("_group", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    return rows.withColumn("_group", group).join(few, [key, "_group"], how).drop("_group")
