"""Dense numbering of rows without gathering a group in one task.

A window partitioned by scope would send a hot scope's rows to a single task. Here rows are cut into
buckets, only the per-bucket counts (a small table) are summed into offsets, and each row is
numbered inside its bucket. The result equals a global ``row_number`` over the same order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_WIDTH = 1 << 16
DEFAULT_ID_BUCKETS = 4096


def dense_positions(
    df: DataFrame,
    group_cols: list[str],
    order_col: str,
    out_col: str = "pos",
    width: int = DEFAULT_WIDTH,
) -> DataFrame:
    """Add ``out_col``: the 0-based rank of ``order_col`` (unique, non-negative) within the group.

    Buckets are ranges of ``width`` consecutive order values, so a bucket never holds more than
    ``width`` rows of a group.
    """
    b = (F.col(order_col) / F.lit(width)).cast("bigint")
    with_b = df.withColumn("_b", b)
    counts = with_b.groupBy(*group_cols, "_b").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group_cols).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*group_cols, "_b", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    inner = Window.partitionBy(*group_cols, "_b").orderBy(order_col)
    return (
        with_b.join(offsets, [*group_cols, "_b"])
        .withColumn(out_col, (F.col("_off") + F.row_number().over(inner) - 1).cast("int"))
        .drop("_b", "_off")
    )


def assign_surrogate_ids(
    new_rows: DataFrame,
    key: str,
    existing_ids: DataFrame,
    id_col: str = "id",
    buckets: int = DEFAULT_ID_BUCKETS,
) -> DataFrame:
    """Add ``id_col`` to rows with a unique ``key``: ids above every existing id, pairwise distinct.

    Rows are hashed into a fixed number of buckets, numbered by key inside each bucket, and offset
    by the counts of earlier buckets plus the greatest existing id. The ids depend only on the keys
    and the existing ids, so a rerun with any partitioning gives the same ids. ``existing_ids`` is a
    DataFrame with column ``id_col``.
    """
    bucket = F.pmod(F.xxhash64(F.col(key)), F.lit(buckets))
    keyed = new_rows.withColumn("_b", bucket)
    counts = keyed.groupBy("_b").agg(F.count(F.lit(1)).alias("_n"), F.lit(None).cast("bigint").alias("_max"))
    top = existing_ids.agg(
        F.lit(-1).cast("bigint").alias("_b"),
        F.lit(0).cast("bigint").alias("_n"),
        F.max(id_col).cast("bigint").alias("_max"),
    )
    # At most ``buckets + 1`` rows: a bounded table that is safe to number in one task and broadcast.
    everything = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        counts.unionByName(top)
        .select(
            "_b",
            (
                F.coalesce(F.max("_max").over(everything), F.lit(0))
                + F.coalesce(F.sum("_n").over(before), F.lit(0))
            ).alias("_off"),
        )
        .where(F.col("_b") >= 0)
    )
    inner = Window.partitionBy("_b").orderBy(key)
    return (
        keyed.join(F.broadcast(offsets), "_b")
        .withColumn(id_col, F.col("_off") + F.row_number().over(inner))
        .drop("_b", "_off")
    )
