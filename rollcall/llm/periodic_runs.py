"""Periodic runs: stretches of words that repeat themselves at once, as a stuck generator writes them.

A run is a maximal stretch with a smallest period ``q``: words ``q`` apart are equal and no neighbouring word
continues that. Suffixes of a text form classes that grow as the length they must share falls. Pairs of
neighbours in suffix order are united from the longest common prefix down, as in Kruskal's algorithm, and each
class keeps its positions in order. When two positions become neighbours in such an order while they share a
prefix at least as long as their distance, the words between them repeat: their distance is the smallest period
there. The pair at the start of a run always meets this way, so pairs that could be moved one word to the left are
passed over and each run is found once.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A run counts if it has at least so many words and repeats its period at least so often.
MIN_WORDS = 6
MIN_REPEATS = 4
#: Texts are worked on together until they have so many words; a longer text is worked on alone.
WORDS_TOGETHER = 1 << 19
REPEATS_TYPE = "struct<words: bigint, runs: array<struct<start: bigint, length: bigint, period: bigint>>, collapsed: binary>"


def suffix_levels(symbols: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Ranks of all suffixes by their first 1, 2, 4, ... symbols, until all differ, and their order then.

    Suffixes have equal ranks on a level when these symbols are equal. Each round sorts only the suffixes
    that are still alike. The last symbol must occur only once.
    """
    sizes = np.bincount(symbols)
    rank = (np.cumsum(sizes) - sizes)[symbols]
    levels, alike, step = [rank.astype(np.int32)], np.flatnonzero(sizes[symbols] > 1), 1
    while len(alike):
        keys = rank[alike] * len(symbols) + rank[alike + step]
        order = np.argsort(keys)
        alike, keys = alike[order], keys[order]
        old, place = rank[alike], np.arange(len(alike))
        first_old = np.maximum.accumulate(np.where(np.diff(old, prepend=-1) != 0, place, 0))
        starts = np.diff(keys, prepend=-1) != 0
        first_new = np.maximum.accumulate(np.where(starts, place, 0))
        rank = rank.copy()
        rank[alike] = old + first_new - first_old
        levels.append(rank.astype(np.int32))
        ends = np.append(starts[1:], True)
        alike, step = alike[~(starts & ends)], step * 2
    order = np.empty(len(symbols), np.int64)
    order[rank] = np.arange(len(symbols))
    return levels, order


def common_prefixes(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many symbols the suffixes at ``a`` and at ``b`` have in common, pair by pair."""
    shared = np.zeros(len(a), np.int64)
    for k in range(len(levels) - 1, -1, -1):
        shared += (levels[k][a + shared] == levels[k][b + shared]).astype(np.int64) << k
    return shared


def new_neighbours(pairs: list[tuple[int, int]]) -> tuple[list[int], list[int], list[int]]:
    """Unite the classes of each pair in turn; the positions that become neighbours, and by which pair.

    Classes are ordered lists of positions. The smaller one is put into the larger one.
    """
    parent: dict[int, int] = {}
    members: dict[int, list[int]] = {}
    left, right, by = [], [], []
    for n, (a, b) in enumerate(pairs):
        while (up := parent.get(a, a)) != a:
            parent[a] = a = parent.get(up, up)
        while (up := parent.get(b, b)) != b:
            parent[b] = b = parent.get(up, up)
        large, small = members.pop(a, None) or [a], members.pop(b, None) or [b]
        if len(large) < len(small):
            a, b, large, small = b, a, small, large
        parent[b], members[a] = a, large
        before = -1
        for k, x in enumerate(small):
            at = bisect_left(large, x)
            if at and large[at - 1] != before:
                left.append(large[at - 1]), right.append(x), by.append(n)
            if at < len(large) and (k + 1 == len(small) or large[at] < small[k + 1]):
                left.append(x), right.append(large[at]), by.append(n)
            large.insert(at, x)
            before = x
    return left, right, by


def periodic_runs(symbols: np.ndarray, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> np.ndarray:
    """``start, length, period`` of all runs in ``symbols``, by start, then period.

    Symbols are numbers from 0. Texts can follow each other if they share no symbol; the last symbol must
    occur only once.
    """
    levels, order = suffix_levels(symbols)
    least = min(max(min_words, min_repeats * q) - q for q in range(1, min_words + 1))
    level = min(len(levels) - 1, max(0, least.bit_length() - 1))
    near = np.flatnonzero(levels[level][order[:-1]] == levels[level][order[1:]])
    a, b = order[near], order[near + 1]
    shared = common_prefixes(levels, a, b)
    longest = np.argsort(-shared, kind="stable")
    longest = longest[shared[longest] >= least]
    a, b, shared = a[longest], b[longest], shared[longest]
    left, right, by = (np.array(x, np.int64) for x in new_neighbours(list(zip(a.tolist(), b.tolist()))))
    period, shared = right - left, shared[by]
    leftmost = (left == 0) | (symbols[left - 1] != symbols[right - 1])
    good = (period <= shared) & leftmost & (shared + period >= np.maximum(min_words, min_repeats * period))
    runs = np.stack([left, shared + period, period], 1)[good]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _numbered(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """The words of texts as numbers that no two texts share, each text with an end of its own; where texts start."""
    numbers, starts, used = [], [0], 0
    for words in texts:
        known: defaultdict[bytes, int] = defaultdict()
        known.default_factory = known.__len__
        own = np.fromiter(map(known.__getitem__, words), np.int64, len(words))
        numbers.append(np.append(own, len(known)) + used)
        used += len(known) + 1
        starts.append(starts[-1] + len(words) + 1)
    return np.concatenate(numbers), np.array(starts)


def _described(texts: list[list[bytes]]) -> list[dict]:
    symbols, starts = _numbered(texts)
    runs = periodic_runs(symbols)
    at = np.searchsorted(runs[:, 0], starts)
    found = []
    for i, words in enumerate(texts):
        own = (runs[at[i] : at[i + 1]] - [starts[i], 0, 0]).tolist()
        n = len(words)
        if own:
            extra = np.zeros(n, bool)
            for start, length, period in own:
                extra[start + period : start + length] = True
            words = [words[k] for k in np.flatnonzero(~extra).tolist()]
        found.append({"words": n, "runs": [dict(zip(("start", "length", "period"), r)) for r in own], "collapsed": b" ".join(words)})
    return found


def repeats(text: Column) -> Column:
    """What repeats in a text: ``words`` (their number), ``runs``, and ``collapsed``, the text with each run cut to one period.

    Words are what ASCII white space separates, numbered from 0; the collapsed text has one blank between
    words. A null text is empty. Runs may overlap; a word goes if any run repeats it.
    """
    span = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
    kind = pa.struct([("words", pa.int64()), ("runs", pa.list_(span)), ("collapsed", pa.binary())])

    @F.arrow_udf(REPEATS_TYPE)
    def find(texts: pa.Array) -> pa.Array:
        found, waiting, size = [], [], 0
        for text in texts:
            waiting.append((text.as_py() or b"").split())
            size += len(waiting[-1])
            if size >= WORDS_TOGETHER:
                found += _described(waiting)
                waiting, size = [], 0
        return pa.array(found + (_described(waiting) if waiting else []), kind)

    return find(F.coalesce(text, F.lit("")).cast("binary"))


def run_report(docs: DataFrame) -> DataFrame:
    """One row per document: its number of runs, the longest run, and digests of all runs and of the collapsed text.

    Of equally long runs the first counts, then the one with the smaller period; without runs its columns
    are null. ``exponent_milli`` is how often the period fits, in thousandths. Documents are judged on their
    own, so repeated rows and rows without ``doc_id`` come back as they are; other columns are ignored.
    """
    found = docs.select("doc_id", repeats(F.col("text")).alias("found")).select("doc_id", "found.runs", "found.collapsed")
    best = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"), r["period"].cast("string")), F.lit("\n")))
    return found.withColumn("best", best).select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        (-F.col("best.start")).alias("start"),
        F.col("best.length").alias("length"),
        (-F.col("best.period")).alias("period"),
        F.expr("1000 * best.length div -best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
