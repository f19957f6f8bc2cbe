"""Language-model scores by context-tree weighting over bytes.

A byte is eight binary decisions, each in the context of the decisions before it and of up to ``DEPTH``
bytes before the byte. For every context of every length the Krichevsky-Trofimov estimate gives the odds of
the decision; the weighting mixes the estimates of all lengths by how well each has described the corpus.
A context that the corpus does not have counts as the longest one it has. The logarithm of the mixed
probability is the code length, so scores of texts compare as compression does.

The tree holds every context of the corpus, so it grows with the corpus and is never sent out whole. Texts
are dealt into blocks instead: each block names the byte strings and words it has, once each, and gets
their values back. The tree is cut at depth ``TOP``: the subtrees below are dealt into shards, each worked
out by one task, and what is above is joined and grouped by Spark.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.llm.storage import stored

DEPTH = 5
#: Subtrees start here, so that none holds more than 256^(DEPTH - TOP + 1) strings.
TOP = 3
#: Distinct byte strings in a shard of the tree, on average.
SHARD_STRINGS = 1 << 18
#: Bytes of text in a block. A block is read by one task, portion by portion.
BLOCK_BYTES = 48 << 20
_PORTION = 1 << 19

_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_WHITE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_END = b"\xff"
_WORD = np.uint64(1 << 63)
_BASE = 0x9E3779B97F4A7C15


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base % (1 << 64), np.uint64)
    powers[0] = 1
    return np.cumprod(powers)


def _portions(texts: pa.ChunkedArray) -> Iterator[tuple[list[int], list[bytes], list[bytes], list[bool]]]:
    """Rows, text parts, what stands before each part, and whether it ends its text. Words stay whole."""
    rows, parts, before, ends, size = [], [], [], [], 0
    for row, text in enumerate(t.as_py().translate(_LOWER) for t in texts):
        begin = 0
        while True:
            end = begin + _PORTION
            while end < len(text) and not _WHITE[text[end]]:
                end += 1
            rows.append(row)
            parts.append(text[begin:end])
            before.append(text[max(0, begin - DEPTH) : begin].rjust(DEPTH, b"\0"))
            ends.append(end >= len(text))
            size += len(parts[-1])
            if size >= _PORTION:
                yield rows, parts, before, ends
                rows, parts, before, ends, size = [], [], [], [], 0
            if end >= len(text):
                break
            begin = end
    if rows:
        yield rows, parts, before, ends


def strings(parts: list[bytes], before: list[bytes], ends: list[bool]) -> tuple[np.ndarray, np.ndarray]:
    """Each byte with the ``DEPTH`` bytes before it as one number, and the part it is in.

    The byte comes last and its nearest neighbour first, so numbers in order are in the order of the tree.
    """
    shown = [p + _END * e for p, e in zip(parts, ends)]
    data = np.frombuffer(b"".join(b + s for b, s in zip(before, shown)), np.uint8).astype(np.int64)
    codes = data[DEPTH:].copy()
    for back in range(1, DEPTH + 1):
        codes |= data[DEPTH - back : len(data) - back] << 8 * (DEPTH + 1 - back)
    sizes = np.array([len(s) for s in shown])
    part = np.repeat(np.arange(len(parts)), sizes)
    return codes[np.arange(len(part)) + DEPTH * part], part


def words(parts: list[bytes], ends: list[bool]) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each word, and of each end of a text, and the part it is in."""
    data = np.frombuffer(b" " + b" ".join(parts) + b" ", np.uint8)
    white = _WHITE[data]
    begins = np.flatnonzero(white[:-1] & ~white[1:]) + 1
    stops = np.flatnonzero(~white[:-1] & white[1:]) + 1
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data + np.uint64(1)) * _powers(_BASE, len(data)))])
    hashes = (sums[stops] - sums[begins]) * _powers(pow(_BASE, -1, 1 << 64), len(data))[begins]
    hashes ^= hashes >> np.uint64(32)
    firsts = np.cumsum([1] + [len(p) + 1 for p in parts[:-1]])
    part = np.searchsorted(firsts, begins, "right") - 1
    ended = np.flatnonzero(ends)
    hashes = np.concatenate([hashes, np.zeros(len(ended), np.uint64)]) | _WORD
    return hashes.view(np.int64), np.concatenate([part, ended])


def _named(block: pa.Table) -> pa.Table:
    """What a block has: byte strings and words with their number in the texts that are learnt from.

    Portions are added up whenever they hold twice as much as the sum so far, so memory follows what is distinct.
    """
    learnt = ~block["held_out"].to_numpy()
    total = pa.table({"key": pa.array([], pa.int64()), "n": pa.array([], pa.int64())})
    found, waiting = [total], 0

    def added() -> pa.Table:
        return pa.concat_tables(found).group_by("key").aggregate([("n", "sum")]).rename_columns(["key", "n"])

    for rows, parts, before, ends in _portions(block["data"]):
        for keys, part in (strings(parts, before, ends), words(parts, ends)):
            told = pa.array(keys).dictionary_encode()
            n = np.bincount(told.indices.to_numpy(), learnt[np.array(rows)[part]], len(told.dictionary))
            found.append(pa.table({"key": told.dictionary, "n": n.astype(np.int64)}))
            waiting += len(told.dictionary)
        if waiting > max(_PORTION, 2 * total.num_rows):
            total = added()
            found, waiting = [total], 0
    total = added()
    return pa.table({"block": pa.repeat(block["block"][0], total.num_rows), "key": total["key"], "n": total["n"]})


def _log_gamma(x, log):
    """ln of the gamma function for x > 0, a column or an array: Stirling's series at x + 7, carried back."""
    y = x + 7
    back = x
    for i in range(1, 7):
        back = back * (x + i)
    return (y - 0.5) * log(y) - y + 0.5 * math.log(2 * math.pi) + 1 / (12 * y) - 1 / (360 * y * y * y) - log(back)


def _estimated(zeros, ones, log):
    """ln of the probability that the Krichevsky-Trofimov estimate gives to so many zeros and ones."""
    return _log_gamma(zeros + 0.5, log) + _log_gamma(ones + 0.5, log) - _log_gamma(zeros + ones + 1, log) - math.log(math.pi)


class Level(NamedTuple):
    """Nodes of one depth for one decision; ``up`` has the node that each node of the next depth hangs on."""

    ids: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    evidence: np.ndarray
    stop: np.ndarray
    up: np.ndarray


def _subtrees(keys: np.ndarray, n: np.ndarray, k: int) -> list[Level]:
    """The nodes for the decision after ``k`` bits of the last byte, from depth ``TOP`` to ``DEPTH``.

    ``keys`` are in order. A node is its context followed by the ``k`` bits; ``up`` of the last level has the
    leaf of each key.
    """
    ids = keys >> (8 - k)
    new = np.concatenate([[True], ids[1:] != ids[:-1]])
    first = np.flatnonzero(new)
    ones = np.add.reduceat(n * (keys >> (7 - k) & 1), first).astype(float)
    zeros = np.add.reduceat(n, first) - ones
    levels = [Level(ids[first], zeros, ones, _estimated(zeros, ones, np.log), np.ones(len(first)), np.cumsum(new) - 1)]
    for _ in range(TOP, DEPTH):
        below = levels[0]
        ids, up = np.unique(below.ids >> (8 + k) << k | below.ids & ((1 << k) - 1), return_inverse=True)
        zeros, ones, under = (np.bincount(up, x) for x in (below.zeros, below.ones, below.evidence))
        own = _estimated(zeros, ones, np.log) - math.log(2)
        evidence = np.logaddexp(own, under - math.log(2))
        levels.insert(0, Level(ids, zeros, ones, evidence, np.exp(own - evidence), up))
    return levels


def _nodes(ids: np.ndarray, k: int) -> np.ndarray:
    """Nodes of all decisions as one number: the context, then the bits led by a 1."""
    return ids >> k << 8 | 1 << k | ids & ((1 << k) - 1)


def _tops(shard: pa.Table) -> pa.Table:
    """The nodes at depth ``TOP`` of a shard of the tree."""
    keys, n = shard["key"].to_numpy(), shard["n"].to_numpy()
    order = np.argsort(keys)
    tops = []
    for k in range(8):
        top = _subtrees(keys[order], n[order], k)[0]
        columns = {"node": _nodes(top.ids, k), "zeros": top.zeros, "ones": top.ones, "evidence": top.evidence, "stop": top.stop}
        tops.append(pa.table(columns))
    return pa.concat_tables(tops)


def _valued(shard: pa.Table, tops: pa.Table) -> pa.Table:
    """The strings of a shard with their values, from what is mixed down to depth ``TOP``."""
    keys, n = shard["key"].to_numpy(), shard["n"].to_numpy()
    order = np.argsort(keys)
    keys, n, sums = keys[order], n[order], np.zeros(len(keys))
    nodes = tops["node"].to_numpy()
    by_node = np.argsort(nodes)
    for k in range(8):
        levels = _subtrees(keys, n, k)
        at = by_node[np.searchsorted(nodes, _nodes(levels[0].ids, k), sorter=by_node)]
        mix, rest, estimate = (tops[c].to_numpy()[at] for c in ("mix", "rest", "above"))
        for above, level in zip(levels, levels[1:]):
            mix, rest, estimate = mix[above.up], rest[above.up], estimate[above.up]
            seen = level.zeros + level.ones
            estimate = np.where(seen > 0, (level.ones + 0.5) / (seen + 1), estimate)
            mix, rest = mix + rest * level.stop * estimate, rest * (1 - level.stop)
        one = mix[levels[-1].up]
        sums += np.log10(np.where(keys >> (7 - k) & 1, one, 1 - one))
    values = np.empty(len(keys))
    values[order] = sums
    return pa.table({"key": shard["key"], "blocks": shard["blocks"], "value": values})


def _parent(node: str) -> Column:
    return F.shiftleft(F.shiftright(node, 16), 8).bitwiseOR(F.col(node).bitwiseAND(F.lit(255)))


def byte_scores(strings: DataFrame, shards: int) -> DataFrame:
    """``key, blocks, value``: log10 of the probability of the last byte of each string, given those before it.

    ``strings`` has each string (``key``, see ``strings``) once with its number ``n`` in the corpus and the
    ``blocks`` that ask for it; those with an ``n`` of 0 are only asked for.
    """
    shard = lambda top: F.pmod(F.xxhash64(top), F.lit(shards)).alias("shard")
    strings = strings.select(shard(F.shiftright("key", 8 * (DEPTH - TOP + 1))), "key", "n", "blocks")
    schema = "node bigint, zeros double, ones double, evidence double, stop double"
    levels = [stored(strings.select("shard", "key", "n").groupBy("shard").applyInArrow(_tops, schema))]
    own = _estimated(F.col("zeros"), F.col("ones"), F.log) - math.log(2)
    for _ in range(TOP):
        nodes = levels[0].groupBy(_parent("node").alias("node")).agg(
            F.sum("zeros").alias("zeros"), F.sum("ones").alias("ones"), (F.sum("evidence") - math.log(2)).alias("under")
        )
        nodes = nodes.withColumn("own", own)
        evidence = F.greatest("own", "under") + F.log1p(F.exp(-F.abs(F.col("own") - F.col("under"))))
        nodes = nodes.withColumn("evidence", evidence).withColumn("stop", F.exp(F.col("own") - F.col("evidence")))
        levels.insert(0, stored(nodes.drop("own", "under")))

    mixed = None
    for nodes in levels:
        if mixed is None:
            nodes = nodes.select("*", F.lit(0.0).alias("mix"), F.lit(1.0).alias("rest"), F.lit(0.5).alias("above"))
        else:
            nodes = nodes.withColumn("parent", _parent("node")).join(mixed.withColumnRenamed("node", "parent"), "parent")
        seen = F.col("zeros") + F.col("ones")
        estimate = F.when(seen > 0, (F.col("ones") + 0.5) / (seen + 1)).otherwise(F.col("above"))
        nodes = nodes.withColumn("estimate", estimate)
        mix = F.col("mix") + F.col("rest") * F.col("stop") * F.col("estimate")
        mixed = nodes.select("node", mix.alias("mix"), (F.col("rest") * (1 - F.col("stop"))).alias("rest"), F.col("estimate").alias("above"))
    tops = mixed.select(shard(F.shiftright("node", 8)), "*").groupBy("shard")
    return strings.groupBy("shard").cogroup(tops).applyInArrow(_valued, "key bigint, blocks array<int>, value double")


def score_documents(docs: DataFrame) -> DataFrame:
    """``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score`` for every document.

    ``score`` is the log10 probability of the whole text, with A-Z in lower case and its end as a last
    symbol. ``base_score`` is that of a plain word count with half a count added. Both learn from the texts
    that are not ``held_out``, a fifth of all by a hash of ``doc_id``. A null text is empty; rows without a
    ``doc_id`` are learnt from. Repeated rows count and are returned as often as they come. Where nothing is
    learnt every decision is even. Other columns are ignored.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1, F.lit(False))
    texts = docs.select("doc_id", held_out.alias("held_out"), F.coalesce("text", F.lit("")).cast("binary").alias("data"))
    size = texts.agg(F.sum(F.length("data"))).first()[0] or 0
    blocks = math.ceil((size + 1) / BLOCK_BYTES)
    texts = texts.withColumn("block", F.pmod(F.xxhash64("doc_id", "data"), F.lit(blocks)).cast("int"))

    named = texts.groupBy("block").applyInArrow(_named, "block int, key bigint, n bigint")
    named = stored(named.groupBy("key").agg(F.sum("n").alias("n"), F.collect_list("block").alias("blocks")))
    is_word = F.col("key") < 0
    n, v, n_strings = named.agg(
        F.coalesce(F.sum(F.when(is_word, F.col("n"))), F.lit(0)), F.count_if(is_word & (F.col("n") > 0)), F.count_if(~is_word)
    ).first()

    values = byte_scores(named.where(~is_word), math.ceil((n_strings + 1) / SHARD_STRINGS))
    values = values.unionByName(named.where(is_word).select("key", "blocks", F.col("n").cast("double").alias("value")))
    values = values.select(F.explode("blocks").alias("block"), "key", "value")

    def scored(block: pa.Table, values: pa.Table) -> pa.Table:
        keys, value = values["key"].to_numpy(), values["value"].to_numpy()
        order = np.argsort(keys)
        keys, value = keys[order], value[order]
        sums = np.zeros((4, block.num_rows))
        for rows, parts, before, ends in _portions(block["data"]):
            for is_words, (found, part) in enumerate((strings(parts, before, ends), words(parts, ends))):
                told = pa.array(found).dictionary_encode()
                of, row = value[np.searchsorted(keys, told.dictionary.to_numpy())], np.array(rows)[part]
                add = lambda x: np.bincount(row, x[told.indices.to_numpy()], block.num_rows)
                if is_words:
                    sums[:3] += add(np.ones(len(of))), add(of > 0), add(np.log10((of + 0.5) / (n + 0.5 * (v + 1))))
                else:
                    sums[3] += add(of)
        names = ["n_tokens", "n_known", "base_score", "score"]
        numbers = {c: pa.array(s if "score" in c else s.astype(np.int64)) for c, s in zip(names, sums)}
        return pa.table({"doc_id": block["doc_id"], "held_out": block["held_out"], **numbers})

    kind = docs.select("doc_id").schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, held_out boolean, n_tokens bigint, n_known bigint, base_score double, score double"
    scores = texts.groupBy("block").cogroup(values.groupBy("block")).applyInArrow(scored, schema)
    return scores.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(n).cast("bigint").alias("train_tokens"), "base_score", "score")


def corpus_scores(spark, sf_dir: str) -> DataFrame:
    """How probable every document is, by a model of the corpus and by plain word counts."""
    return score_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
