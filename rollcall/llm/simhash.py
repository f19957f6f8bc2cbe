"""Near-duplicates by SimHash fingerprints, found by the Hamming balls around them.

The index files each 64-bit fingerprint under its own value and under every value that differs from it in
one bit. Two fingerprints meet under a common value exactly when they differ in two bits or fewer, and
no value can gather more than 65 different fingerprints, so neither a large group of near copies nor
frequent wording makes a long list.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from rollcall.llm.components import connected_components
from rollcall.llm.storage import stored

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
_CHUNK = 1 << 16


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of a UTF-8 text as a signed 64-bit number; 0 for a text without words."""
    words = text.lower().split()  # bytes: only A-Z change, only ASCII white space splits
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate([[0], ends[:-1]])
    count = max(1, len(words) - shingle_words + 1)
    first, last = starts[:count].tolist(), (ends[-count:] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(64, np.int64)
    for i in range(0, count, _CHUNK):
        hashes = [digest(line[a:b], SEED) for a, b in zip(first[i : i + _CHUNK], last[i : i + _CHUNK])]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<i8")[0])


@F.pandas_udf(LongType())
def _simhash(texts: pd.Series) -> pd.Series:
    return texts.map(simhash).astype("int64")


def fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id, fingerprint`` (a 64-bit number) of every document."""
    return docs.select("doc_id", _simhash(F.coalesce("text", F.lit("")).cast("binary")).alias("fingerprint"))


def link_fingerprints(prints: DataFrame) -> DataFrame:
    """Links ``a, b`` that join all distinct fingerprints within ``MAX_BITS`` bits of each other.

    Fingerprints filed under one value are linked to the smallest of them; links are kept only where
    the complete distance holds. Balls of radius 1 meet up to two bits apart, so a greater ``MAX_BITS`` is
    an error.
    """
    if MAX_BITS > 2:
        raise ValueError(f"MAX_BITS is {MAX_BITS}; links are found up to 2 bits")
    ball = F.expr("transform(sequence(0, 63), i -> a ^ shiftleft(1L, i))")
    filed = prints.select(F.col("fingerprint").alias("a")).distinct()
    filed = filed.select("a", F.explode(F.concat(F.array("a"), ball)).alias("value"))
    met = filed.select("a", F.min("a").over(Window.partitionBy("value")).alias("b"))
    return met.where((F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_BITS))


def grouped_fingerprints(prints: DataFrame, value: Column) -> DataFrame:
    """``fingerprint, component, first`` for every fingerprint; ``first`` is the smallest ``value`` of its rows."""
    groups = connected_components(link_fingerprints(prints))
    nodes = prints.groupBy("fingerprint").agg(F.min(value).alias("first"))
    return nodes.join(groups, nodes["fingerprint"] == groups["node"], "left").select(
        "fingerprint", F.coalesce("component", "fingerprint").alias("component"), "first"
    )


def near_copies(docs: DataFrame) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every document.

    Documents are linked where fingerprints differ in ``MAX_BITS`` bits or fewer; ``component_id`` is
    the smallest ``doc_id`` that links reach, null where no row of the component has one. A null text
    is empty; texts without words share the fingerprint 0. Repeated rows are returned as they come;
    other columns are ignored.
    """
    prints = stored(fingerprints(docs))
    nodes = grouped_fingerprints(prints, F.col("doc_id"))
    least = nodes.groupBy("component").agg(F.min("first").alias("component_id"))
    members = nodes.select("fingerprint", "component").join(least, "component").select("fingerprint", "component_id")
    return prints.join(members, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of near copies, the one with the smallest ``doc_id``.

    Rows without a ``doc_id`` come last. The digest of the text tells rows apart that share a ``doc_id`` or
    have none, so unrelated texts all stay.
    """
    text = F.coalesce("text", F.lit(""))
    prints = stored(docs.select("doc_id", F.sha2(text, 256).alias("sha"), _simhash(text.cast("binary")).alias("fingerprint")))
    row = F.struct(F.col("doc_id").isNull().alias("last"), F.col("doc_id").alias("_id"), F.col("sha").alias("_sha"))
    kept = grouped_fingerprints(prints, row).groupBy("component").agg(F.min("first").alias("row")).select("row._id", "row._sha")
    rows = docs.select(F.col("doc_id").alias("_id"), F.sha2(text, 256).alias("_sha"), F.struct("*").alias("_row"))
    same = F.col("a._id").eqNullSafe(F.col("b._id")) & (F.col("a._sha") == F.col("b._sha"))
    once = rows.alias("a").join(kept.alias("b"), same, "left_semi").dropDuplicates(["_id", "_sha"])
    return once.select("_row.*")


def near_copy_groups(spark, sf_dir: str) -> DataFrame:
    """Every document with its fingerprint and the group of near copies it belongs to."""
    return near_copies(spark.read.parquet(f"{sf_dir}/documents.parquet"))
