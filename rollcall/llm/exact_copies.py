"""Exact copies of texts, found with an extendible-hash index on shared files.

Entries are filed by a 64-bit hash of the text. The directory starts with one bucket and doubles while
a bucket holds more entries than it may; each split tells two buckets apart by one more leading bit of
the hash. Texts with the same hash form a chain in their bucket and are told apart by their bytes.
Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.llm.storage import stored

#: Distinct texts a bucket may hold before it splits.
BUCKET_ENTRIES = 1 << 16
#: The directory never has more than 2^MAX_DEPTH slots; fuller buckets then grow longer.
MAX_DEPTH = 16


def grow_directory(counts: dict[int, int], capacity: int, max_depth: int = MAX_DEPTH) -> list[tuple[int, int]]:
    """The bucket of each used slot, from the entries per slot of a directory at its greatest depth.

    A bucket is named by its local depth and its leading bits, with a leading 1 that keeps zeros:
    bucket ``0b1`` is the whole table and ``0b101`` holds the hashes that start with 01.
    """
    buckets, open_buckets = {}, [(0, 1, counts)]
    while open_buckets:
        depth, name, held = open_buckets.pop()
        if depth == max_depth or sum(held.values()) <= capacity:
            buckets |= {slot: name for slot in held}
            continue
        bit = max_depth - depth - 1
        for side in (0, 1):
            half = {slot: n for slot, n in held.items() if slot >> bit & 1 == side}
            open_buckets.append((depth + 1, name << 1 | side, half))
    return sorted(buckets.items())


def build_index(docs: DataFrame, capacity: int = BUCKET_ENTRIES) -> tuple[DataFrame, DataFrame]:
    """The index of ``doc_id, text`` rows as files in a folder per bucket, and its directory.

    Grouping by hash and text compares the bytes of texts that share a hash. Copies are merged before
    they are shuffled, so a text with very many copies costs its owner one row per input partition.
    """
    slot = F.shiftrightunsigned("key", 64 - MAX_DEPTH)
    pages = stored(
        docs.groupBy(F.xxhash64("text").alias("key"), "text")
        .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .select(slot.alias("slot"), "key", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    counts = {r["slot"]: r["count"] for r in pages.groupBy("slot").count().collect()}  # 2^MAX_DEPTH at most
    directory = docs.sparkSession.createDataFrame(grow_directory(counts, capacity), "slot bigint, bucket int")
    index = pages.join(F.broadcast(directory), "slot").drop("slot")
    return stored(index.repartitionByRange("bucket", "key").sortWithinPartitions("bucket", "key"), "bucket"), directory


def mark_copies(docs: DataFrame, capacity: int = BUCKET_ENTRIES) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` for every document.

    Texts are equal when their bytes are; a null text counts as empty. Of equal texts the row with the
    largest ``doc_id`` stays. A row that repeats both ``doc_id`` and text counts in ``group_size`` and
    is returned like any other, so each repeated row of the kept document is marked kept. A group
    without any ``doc_id`` has a null ``keep_id`` and keeps its rows. Other columns are ignored.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    index, directory = build_index(docs, capacity)
    entries = docs.select("doc_id", F.xxhash64("text").alias("key"), F.sha2("text", 256).alias("text_sha256"))
    entries = entries.withColumn("slot", F.shiftrightunsigned("key", 64 - MAX_DEPTH)).join(F.broadcast(directory), "slot")
    return entries.join(index, ["bucket", "key", "text_sha256"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row per distinct text and all its columns: the one with the largest ``doc_id``."""
    kept = mark_copies(docs).where("kept").select(F.col("doc_id").alias("_id"), F.col("text_sha256").alias("_sha"))
    rows = docs.select(
        F.col("doc_id").alias("_id"), F.sha2(F.coalesce("text", F.lit("")), 256).alias("_sha"), F.struct("*").alias("_row")
    )
    same = F.col("a._id").eqNullSafe(F.col("b._id")) & (F.col("a._sha") == F.col("b._sha"))
    once = rows.alias("a").join(kept.distinct().alias("b"), same, "left_semi").dropDuplicates(["_id", "_sha"])
    return once.select("_row.*")


def exact_copies(spark, sf_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    return mark_copies(spark.read.parquet(f"{sf_dir}/documents.parquet"))
