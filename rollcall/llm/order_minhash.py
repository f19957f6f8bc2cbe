"""Order MinHash: fingerprints whose likeness follows edit distance, not only shared content.

A text is a set of k-mers (runs of ``K`` code points), each numbered by how often it has occurred
before, so a repeated passage counts as often as it is there. Every hash function of the family picks
its ``PICKS`` smallest k-mers; they are put back into text order, and the tuple is hashed into one
entry of the fingerprint. Two entries agree only where the same k-mers stand in the same order.

The family rotates one hash: function ``i`` ranks a k-mer by ``(h - i * 2^64 / ENTRIES) mod 2^64``, so
one sort serves all functions and a text costs n log n however many entries it gets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

K = 8
PICKS = 2
ENTRIES = 64

_MIX = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0x100000001B3
_POSITION_BITS = 24

SCHEMA = (
    "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double"
)


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * _MIX
    return h ^ (h >> np.uint64(29))


def _order(keys: np.ndarray) -> np.ndarray:
    """The stable order of 40-bit keys; packing the position into the key lets a plain sort do it."""
    if len(keys) >= 1 << _POSITION_BITS:
        return np.argsort(keys, kind="stable")
    packed = (keys << np.uint64(_POSITION_BITS)) | np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    return (packed & np.uint64((1 << _POSITION_BITS) - 1)).astype(np.int64)


def signature(text: str) -> np.ndarray:
    """The ``ENTRIES`` 16-bit entries of one text; all zero for an empty one."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    n = len(codes)
    if n == 0:
        return np.zeros(ENTRIES, np.uint16)
    kmers = np.concatenate([codes + np.uint64(1), np.zeros(K, np.uint64)])
    width = 1
    while width < K:  # hashes of 2, 4, 8 code points, each from two halves
        kmers = kmers[:-width] * np.uint64(pow(_BASE, width, 1 << 64)) + kmers[width:]
        width *= 2
    kmers = _mixed(kmers[:n]) >> np.uint64(_POSITION_BITS)

    at = _order(kmers)
    same = kmers[at]
    index = np.arange(n)
    first = np.concatenate([[True], same[1:] != same[:-1]])
    occurrence = index - np.maximum.accumulate(np.where(first, index, 0))
    ranks = _mixed(same + occurrence.astype(np.uint64) * _MIX) >> np.uint64(_POSITION_BITS)

    by_rank = _order(ranks)
    turns = np.arange(ENTRIES, dtype=np.uint64) * np.uint64((1 << 40) // ENTRIES)
    start = np.searchsorted(ranks[by_rank], turns)
    picked = by_rank[(start[:, None] + np.arange(PICKS)) % n]
    picked = np.take_along_axis(picked, np.argsort(at[picked], axis=1), 1)  # back into text order
    entry = np.zeros(ENTRIES, np.uint64)
    for column in ranks[picked].T:
        entry = _mixed(entry * np.uint64(_BASE) + column + np.uint64(1))
    return (entry >> np.uint64(48)).astype(np.uint16)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """The share of equal entries, 0 to 1."""
    return float(np.mean(a == b))


def printed(entries: np.ndarray) -> str:
    return entries.astype(">u2").tobytes().hex()


@F.pandas_udf(StringType())
def fingerprint(texts: pd.Series) -> pd.Series:
    """The fingerprint of a text column as hex; a null text counts as empty."""
    return texts.map(lambda t: printed(signature(t or "")))


def _ranges(docs: DataFrame, parts: int) -> tuple[Column, dict[int, int]]:
    """The range of ``doc_id`` a row belongs to, and for the largest id of each range the range above it.

    Both are as small as the number of partitions, however many documents there are.
    """
    steps = [i / parts for i in range(1, parts)]
    cuts = docs.agg(F.percentile_approx("doc_id", steps, 10 * parts)).first()[0] if steps else []
    cuts = sorted(set(cuts or []))
    bounds = F.array(*[F.lit(c).cast("bigint") for c in cuts]) if cuts else F.array().cast("array<bigint>")
    part = F.coalesce(F.size(F.filter(bounds, lambda c: c < F.col("doc_id"))), F.lit(0))
    tops = docs.groupBy(part.alias("part")).agg(F.max("doc_id").alias("top")).where("top is not null")
    tops = sorted((r["part"], r["top"]) for r in tops.collect())
    above = [p for p, _ in tops[1:]] + [p for p, _ in tops[:1]]
    return part, {top: p for (_, top), p in zip(tops, above)}


def _compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each document against the one that follows it in its range; only one is held back at a time."""
    held = None
    for batch in batches:
        rows = []
        for part, doc_id, text, guest in zip(batch["part"], batch["doc_id"], batch["text"], batch["guest"]):
            if held is not None and held[0] != part:
                rows.append(_row(held, "", signature("")))
                held = None
            if held is None and guest:
                continue
            own = signature(text)
            if held is not None:
                rows.append(_row(held, text, own))
            held = None if guest else (part, doc_id, text, own)
        yield pd.DataFrame(rows, columns=[c.split()[0] for c in SCHEMA.split(", ")])
    if held is not None:
        yield pd.DataFrame([_row(held, "", signature(""))], columns=[c.split()[0] for c in SCHEMA.split(", ")])


def _row(held: tuple, next_text: str, next_entries: np.ndarray) -> tuple:
    _, doc_id, text, own = held
    moved = len(text) // 3
    edited = text[: len(text) - moved] + next_text[:moved]
    entries = signature(edited)
    digest = hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest()
    near, near_next = likeness(own, entries), likeness(own, next_entries)
    return doc_id, len(text), digest, printed(own), printed(entries), near, near_next


def compare_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every text and an edited copy of it, and tell how alike the fingerprints are.

    The copy has its last third replaced by the start of the next document in descending ``doc_id``
    (after the last comes the first). Rows are dealt out by ranges of ``doc_id``; the first document of
    a range is also sent to the range before it, so each text is shuffled once. A null text is empty;
    rows that share a ``doc_id`` follow each other in text order; rows without one come last. In a table
    where no row has a ``doc_id``, an empty text follows the last one. Other columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    part, above = _ranges(docs.select("doc_id"), parts)
    own = F.struct(part.cast("int").alias("part"), F.lit(False).alias("guest"))
    seats = F.array(own)
    if above:
        pairs = F.create_map(*[F.lit(x) for top, p in above.items() for x in (top, p)])
        seat = F.struct(F.element_at(pairs, F.col("doc_id")).cast("int").alias("part"), F.lit(True).alias("guest"))
        seats = F.when(F.col("doc_id").isin(list(above)), F.array(own, seat)).otherwise(seats)
    return (
        docs.select(F.inline(seats), "doc_id", "text")
        .repartition(parts, "part")
        .sortWithinPartitions("part", "guest", F.desc_nulls_last("doc_id"), "text")
        .mapInPandas(_compared, SCHEMA)
    )


def document_fingerprints(spark, sf_dir: str) -> DataFrame:
    """Fingerprints of every document and of its edited copy, with their likeness."""
    return compare_edits(spark.read.parquet(f"{sf_dir}/documents.parquet"))
