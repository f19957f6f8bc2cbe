"""Removal of passages that a corpus holds more than once, down to the byte.

A string of ``LENGTH`` bytes is removed wherever it also starts earlier in the corpus. To spread the work,
each string is filed under an anchor: the first of its ``GRAM``-byte windows with the smallest hash. Equal
strings have equal anchors, and neighbouring strings mostly share one, so texts fall into pieces of strings
with a common anchor.

1. Pieces are sorted by anchor and content. All but the first of equal pieces are copies, whole.
2. Where an anchor has pieces that differ, the first of each kind are compared with the others: their
   suffixes are put in order by merged Burrows-Wheeler transforms (see ``bwt_merge``), and each repeated
   interval keeps its first string.
3. An anchor with very many kinds of pieces, such as a common line between different texts, would not fit
   into one comparison. Its pieces are cut into single strings, which are either equal or unrelated, so
   that the sort of step 1 settles them.

Sorting deals rows out by range, so equal keys spread over as many tasks as they need.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rollcall.llm.bwt_merge import join, repeated_intervals
from rollcall.llm.storage import stored

LENGTH = 100
GRAM = 32
#: Kinds of pieces that one comparison takes; anchors with more are cut into single strings.
MAX_KINDS = 4096
#: Bytes of pieces that are compared at once, in whole groups of one anchor.
BLOCK_BYTES = 1 << 20

_SPAN = LENGTH - GRAM + 1
_CHUNK = 1 << 17
_BASE = 0x01000193
#: Where a piece lies, in one number: a hash that tells texts with one doc_id apart, the start, the number of strings.
_COUNT_BITS, _START_BITS, _TWIN_BITS = 7, 31, 25

_PIECES = "anchor bigint, content bigint, doc bigint, at bigint"
_MARKS = "anchor bigint, doc bigint, at bigint, is_open boolean"


def anchored(data: np.ndarray, usable: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First string, number of strings and anchor of each piece, for the strings that start at usable bytes."""
    found = []
    for begin in range(0, len(data), _CHUNK):
        low = max(begin - 1, 0)
        hashes = data[low : begin + _CHUNK + 2 * LENGTH].astype(np.uint32) + np.uint32(1)
        width = 1
        while width < GRAM:
            hashes = hashes[:-width] * np.uint32(pow(_BASE, width, 1 << 32)) + hashes[width:]
            width *= 2
        hashes = (hashes ^ (hashes >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
        hashes ^= hashes >> np.uint32(13)
        least, width = hashes, 1
        while 2 * width <= _SPAN:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        rest = _SPAN - width
        least = np.minimum(least[: max(0, len(least) - rest)], least[rest:])
        own = usable[low : low + len(least)]
        goes_on = np.zeros(len(own) + 1, bool)  # whether a string and the next have the same anchor
        goes_on[1:-1] = own[:-1] & own[1:] & (hashes[: len(own) - 1] != least[:-1]) & (least[:-1] == least[1:])
        starts = np.flatnonzero(own & ~goes_on[:-1])
        stops = np.flatnonzero(own & ~goes_on[1:])
        here = (starts >= begin - low) & (starts < begin - low + _CHUNK)
        starts, stops = starts[here], stops[here]
        nearest = np.argmax(hashes[stops[:, None] + np.arange(_SPAN)] == least[stops][:, None], axis=1)
        found.append(np.stack([starts + low, stops - starts + 1, stops + nearest + low]))
    return tuple(np.concatenate(found, axis=1)) if found else (np.zeros(0, np.int64),) * 3


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    digest = xxhash.xxh3_64_intdigest
    for batch in batches:
        texts = batch.column("data").cast(pa.large_binary())
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        if len(texts) == 0 or offsets[-1] == offsets[0]:
            continue
        raw = memoryview(texts.buffers()[2])[offsets[0] : offsets[-1]]
        offsets = offsets - offsets[0]
        data, usable = np.frombuffer(raw, np.uint8), np.ones(offsets[-1], bool)
        for begin, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            usable[max(begin, end - LENGTH + 1) : end] = False
        starts, counts, anchors = anchored(data, usable)
        row = np.searchsorted(offsets, starts, "right") - 1
        twin = batch.column("twin").to_numpy().astype(np.int64)[row]
        at = (twin << _START_BITS | starts - offsets[row]) << _COUNT_BITS | counts
        content = [digest(raw[a:b]) for a, b in zip(starts.tolist(), (starts + counts + LENGTH - 1).tolist())]
        anchor = [digest(raw[a : a + GRAM]) for a in anchors.tolist()]
        columns = [np.array(anchor, np.uint64).view(np.int64), np.array(content, np.uint64).view(np.int64)]
        columns += [batch.column("doc").to_numpy()[row], at]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor", "content", "doc", "at"])


def _marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Copies, and first pieces whose anchor may have others. Where rows of an anchor lie beyond a batch, it may."""
    before = (None, None, 0, 0)
    for batch in batches:
        if batch.num_rows == 0:
            continue
        anchor, content, doc, at = (c.to_numpy() for c in batch.columns)
        new_anchor = np.concatenate([[anchor[0] != before[0]], anchor[1:] != anchor[:-1]])
        new_kind = new_anchor | np.concatenate([[content[0] != before[1]], content[1:] != content[:-1]])
        first = np.maximum.accumulate(np.where(new_kind, np.arange(len(anchor)), -1))
        first_doc = np.where(first < 0, before[2], doc[first])
        first_at = np.where(first < 0, before[3], at[first])
        copies = ~new_kind & ((doc != first_doc) | (at != first_at))
        group = np.cumsum(new_anchor) - new_anchor[0]
        open_group = np.bincount(group, new_kind) > 1
        open_group[[0, -1]] = True
        is_open = new_kind & open_group[group]
        before = anchor[-1], content[-1], first_doc[-1], first_at[-1]
        told = copies | is_open
        columns = [pa.array(c[told]) for c in (anchor, doc, at, is_open)]
        yield pa.RecordBatch.from_arrays(columns, ["anchor", "doc", "at", "is_open"])


def mark(pieces: DataFrame) -> DataFrame:
    """``anchor, doc, at, is_open`` of pieces that repeat an earlier one or must be compared (``is_open``)."""
    keys = ["anchor", "content", "doc", "at"]
    return pieces.repartitionByRange(*keys).sortWithinPartitions(*keys).mapInArrow(_marked, _MARKS)


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The strings to remove from pieces that come sorted by anchor, as pieces of one string."""
    held, size = [], 0
    for batch in batches:
        for row in zip(*(batch.column(c).to_pylist() for c in ("anchor", "doc", "at", "piece"))):
            if size >= BLOCK_BYTES and row[0] != held[-1][0]:
                yield _later_strings(held)
                held, size = [], 0
            held.append(row)
            size += len(row[3])
    if held:
        yield _later_strings(held)


def _later_strings(rows: list[tuple]) -> pa.RecordBatch:
    places, interval = repeated_intervals([r[3] for r in rows], LENGTH)
    ends = join([r[3] for r in rows])[1]
    row = np.searchsorted(ends, places)
    begins = np.concatenate([[0], ends[:-1] + 1])
    doc = np.array([r[1] for r in rows], np.int64)[row]
    at = (np.array([r[2] for r in rows], np.int64)[row] >> _COUNT_BITS) + places - begins[row]
    order = np.lexsort((at, doc, interval))
    doc, at, interval = doc[order], at[order], interval[order]
    new = np.concatenate([[True], interval[1:] != interval[:-1]]) if len(order) else np.zeros(0, bool)
    first = np.maximum.accumulate(np.where(new, np.arange(len(order)), 0)) if len(order) else np.zeros(0, np.int64)
    later = (doc != doc[first]) | (at != at[first])
    return pa.RecordBatch.from_arrays([pa.array(doc[later]), pa.array(at[later] << _COUNT_BITS | 1)], ["doc", "at"])


def spans(at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of the maximal runs of bytes that pieces at the places ``at`` cover."""
    begin = np.sort(at) >> _COUNT_BITS & (1 << _START_BITS) - 1
    end = np.maximum.accumulate(begin + (np.sort(at) & (1 << _COUNT_BITS) - 1) + LENGTH - 1)
    cut = np.flatnonzero(begin[1:] > end[:-1])
    return begin[np.append(0, cut + 1)], end[np.append(cut, len(end) - 1)]


@F.pandas_udf(StructType().add("n_removed", "long").add("n_spans", "long").add("kept", "binary"))
def _without(texts: pd.Series, places: pd.Series) -> pd.DataFrame:
    rows = []
    for text, at in zip(texts, places):
        if at is None or len(at) == 0:
            rows.append((0, 0, text))
            continue
        begins, ends = spans(np.asarray(at, np.int64))
        kept = b"".join(text[a:b] for a, b in zip([0, *ends.tolist()], [*begins.tolist(), len(text)]))
        rows.append((len(text) - len(kept), len(begins), kept))
    return pd.DataFrame(rows, columns=["n_removed", "n_spans", "kept"])


def _part(at: Column | str, bits: int, above: int) -> Column:
    return F.shiftrightunsigned(at, above).bitwiseAND(F.lit((1 << bits) - 1))


def _cut(texts: DataFrame, marks: DataFrame, cut) -> DataFrame:
    """Rows made by ``cut(data, mark)`` for each mark of a text; only what it cuts out is copied."""
    marks = marks.withColumn("twin", _part("at", _TWIN_BITS, _START_BITS + _COUNT_BITS).cast("int"))
    marks = marks.groupBy("doc", "twin").agg(F.collect_list(F.struct("anchor", "at")).alias("marks"))
    return texts.join(marks, ["doc", "twin"]).select("doc", F.explode(F.transform("marks", lambda m: cut(F.col("data"), m))).alias("m"))


def _piece(data: Column, m: Column) -> Column:
    start, count = _part(m["at"], _START_BITS, _COUNT_BITS), _part(m["at"], _COUNT_BITS, 0)
    piece = F.substring(data, start.cast("int") + 1, count.cast("int") + LENGTH - 1)
    return F.struct(m["anchor"].alias("anchor"), m["at"].alias("at"), piece.alias("piece"))


def _strings(data: Column, m: Column) -> Column:
    start, count = _part(m["at"], _START_BITS, _COUNT_BITS).cast("int"), _part(m["at"], _COUNT_BITS, 0).cast("int")

    def string(i: Column) -> Column:
        own = F.substring(data, start + i + 1, F.lit(LENGTH))
        at = m["at"] - count + F.shiftleft(i.cast("bigint"), _COUNT_BITS) + 1
        return F.struct(F.xxhash64(own).alias("anchor"), F.xxhash64(own, F.lit(1)).alias("content"), at.alias("at"))

    return F.transform(F.sequence(F.lit(0), count - 1), string)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` for every document; ``kept`` is what is left, in bytes.

    Each byte goes that lies in a string of ``LENGTH`` bytes which also starts earlier: in a document with a
    smaller ``doc_id`` or further ahead in the same one. Strings never cross documents and are judged on the
    texts as they came. A null text is empty; rows without a ``doc_id`` come last. Rows with one ``doc_id``
    and different texts are compared like any others; rows that repeat both are one document and are
    returned as often as they came. Other columns are ignored.
    """
    data = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    texts = docs.select("doc_id", F.coalesce(F.col("doc_id").cast("bigint"), F.lit((1 << 63) - 1)).alias("doc"), data.alias("data"))
    texts = texts.withColumn("twin", F.xxhash64("data").bitwiseAND(F.lit((1 << _TWIN_BITS) - 1)).cast("int"))
    marks = stored(mark(texts.select("doc", "twin", "data").mapInArrow(_pieces, _PIECES)))

    crowded = marks.where("is_open").groupBy("anchor").count().where(F.col("count") > MAX_KINDS).select("anchor")
    crowded = stored(crowded)
    texts = texts.repartition("doc", "twin")
    pieces = _cut(texts, marks.where("is_open").join(crowded, "anchor", "left_anti"), _piece)
    compared = pieces.select("m.anchor", "doc", "m.at", "m.piece").repartition("anchor").sortWithinPartitions("anchor")
    later = compared.mapInArrow(_compared, "doc bigint, at bigint")
    strings = _cut(texts, marks.where("is_open").join(crowded, "anchor", "left_semi"), _strings)
    strings = strings.select("doc", F.explode("m").alias("m")).select("m.anchor", "m.content", "doc", "m.at")
    single = stored(mark(strings))
    edges = single.where("is_open").select("anchor", F.struct("doc", "at").alias("place"))  # a few from each batch
    firsts = edges.groupBy("anchor").agg(F.min("place").alias("first"))
    edges = edges.join(firsts, "anchor").where("place <> first").select("place.*")

    copies = marks.select("doc", "at", "is_open").unionByName(single.select("doc", "at", "is_open")).where("not is_open")
    removed = copies.drop("is_open").unionByName(later).unionByName(edges)
    removed = removed.withColumn("twin", _part("at", _TWIN_BITS, _START_BITS + _COUNT_BITS).cast("int"))
    removed = removed.groupBy("doc", "twin").agg(F.collect_list("at").alias("places"))
    left = texts.join(removed, ["doc", "twin"], "left").withColumn("left", _without("data", "places"))
    return left.select("doc_id", F.length("data").cast("bigint").alias("n_bytes"), "left.*")


def repeated_passages(spark, sf_dir: str) -> DataFrame:
    """How much of every document repeats an earlier passage, and a digest of what is left."""
    left = remove_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return left.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")
