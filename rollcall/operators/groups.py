"""Groups of things tied together by links, over any number of steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.session import shared_dir


def tied_groups(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``node, group``: the smallest node that ``links`` (``a, b``) lead to from each of the ``nodes``.

    Each round, nodes take the smallest group among their neighbours', and then the group which that one has by
    now, so chains shorten by half. Every round is stored in the session's shared folder.
    """
    shared_dir(nodes.sparkSession)
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).where("a <> b").distinct().checkpoint()
    groups, changed = nodes.select("node", F.col("node").alias("group")).distinct(), True
    while changed:
        near = both.join(groups.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("group").alias("_near"))
        least = groups.join(near, "node", "left").select("node", F.col("group").alias("_old"), F.least("group", "_near").alias("group"))
        further = least.select(F.col("node").alias("group"), F.col("group").alias("_next"))
        moved = least.join(further, "group", "left").select("node", "_old", F.least("group", "_next").alias("group")).checkpoint()
        changed = not moved.where(F.col("_old") != F.col("group")).isEmpty()
        groups = moved.drop("_old")
    return groups
