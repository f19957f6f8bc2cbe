"""Repeated substrings of many short strings, from merged Burrows-Wheeler transforms.

Strings are taken in shards. Each shard gets the order of its suffixes, from which follow its transform
(the byte before each suffix) and the step from a suffix to the one that starts a byte earlier. Shards are
merged by refining their interleaving: where suffixes are in order of their first h bytes, a stable sort
by the bytes before them orders the suffixes one byte longer by h + 1 bytes. Two neighbours are told apart
in round h exactly when they share h - 1 bytes, so common prefixes come out of the refinement. Suffixes
that only their own shard shares leave it: their shard has already ordered them.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

#: Bytes of text in a shard; small enough for its arrays to stay in a processor's cache.
SHARD_BYTES = 1 << 16
_PACKED = 7


class Shard(NamedTuple):
    """A transform in the order of its suffixes. ``at`` is where a suffix starts in the joined strings."""

    at: np.ndarray
    before: np.ndarray
    first: np.ndarray
    earlier: np.ndarray
    repeats: np.ndarray


def join(strings: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all strings, each followed by an end mark, and the place of every end mark."""
    data = np.frombuffer(b"\0".join(strings) + b"\0", np.uint8)
    return data, np.cumsum([len(s) + 1 for s in strings]) - 1


def _ranks(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    ordered = keys[order]
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = np.cumsum(np.concatenate([[1], ordered[1:] != ordered[:-1]]))
    return order, ranks


def transform(data: np.ndarray, ends: np.ndarray, length: int) -> Shard:
    """The transform of joined strings, with suffixes in order of their first ``length`` bytes."""
    size = len(data)
    symbols = data.astype(np.int64) + 1
    symbols[ends] = 0
    last = np.repeat(ends, np.diff(ends, prepend=-1))  # the end mark that follows each byte
    here = np.arange(size)
    keys = np.zeros(size, np.int64)
    for step in range(min(_PACKED, length)):
        keys = keys << 9 | symbols[np.minimum(here + step, last)]
    order, ranks = _ranks(keys)
    depth = min(_PACKED, length)
    while depth < length:
        step = min(depth, length - depth)
        order, ranks = _ranks(ranks * (size + 1) + ranks[np.minimum(here + step, last)])
        depth += step
    place = np.empty(size, np.int64)
    place[order] = here
    first = np.zeros(size, bool)
    first[ends[:-1] + 1] = first[0] = True
    ordered = ranks[order]
    repeats = np.concatenate([[False], ordered[1:] == ordered[:-1]])
    return Shard(order, data[order - 1], first[order], place[order - 1], repeats)


def merge(shards: list[Shard], length: int) -> tuple[np.ndarray, np.ndarray]:
    """``places, block``: suffixes of different shards that share ``length`` bytes have the same block.

    Places count through the shards' suffixes, one shard after the other.
    """
    sizes = [len(s.at) for s in shards]
    offsets = np.cumsum(sizes) - sizes
    before, first = np.concatenate([s.before for s in shards]), np.concatenate([s.first for s in shards])
    earlier = np.concatenate([s.earlier + o for s, o in zip(shards, offsets)]).astype(np.int32)
    shard = np.repeat(np.arange(len(shards), dtype=np.int32), sizes)
    places, block = np.arange(len(before), dtype=np.int32), np.zeros(len(before), np.int32)
    for _ in range(length if len(shards) > 1 else 0):
        inner = ~first[places]
        places, block = places[inner], block[inner]
        order = np.argsort(before[places], kind="stable")
        places, block = places[order], block[order]
        symbols = before[places]
        places = earlier[places]
        edges = np.flatnonzero(np.concatenate([[True], (symbols[1:] != symbols[:-1]) | (block[1:] != block[:-1])]))
        if not len(places):
            break
        counts = np.diff(np.append(edges, len(places)))
        owner = shard[places]
        mixed = np.minimum.reduceat(owner, edges) != np.maximum.reduceat(owner, edges)
        block = np.repeat(np.arange(len(edges), dtype=np.int32), counts)
        kept = np.repeat(mixed, counts)
        places, block = places[kept], block[kept]
    return (places, block) if len(shards) > 1 else (places[:0], block[:0])


def repeated_intervals(strings: list[bytes], length: int, shard_bytes: int = SHARD_BYTES) -> tuple[np.ndarray, np.ndarray]:
    """``at, interval`` of every suffix that shares its first ``length`` bytes with another.

    ``at`` counts through the joined strings (see ``join``). Suffixes with the same interval begin alike.
    """
    data, ends = join(strings)
    shards, begin = [], 0
    while begin < len(data):
        stop = ends[max(np.searchsorted(ends, begin + shard_bytes) - 1, np.searchsorted(ends, begin))] + 1
        own = ends[np.searchsorted(ends, begin) : np.searchsorted(ends, stop)]
        shards.append(transform(data[begin:stop], own - begin, length))
        shards[-1] = shards[-1]._replace(at=shards[-1].at + begin)
        begin = stop
    at = np.concatenate([s.at for s in shards])
    interval = np.cumsum(~np.concatenate([s.repeats for s in shards]))
    places, block = merge(shards, length)
    if len(places):  # intervals of different shards that met become one
        met = np.unique(np.stack([block, interval[places]]), axis=1)
        least = met[1][np.searchsorted(met[0], met[0])]
        joined = np.arange(interval[-1] + 1)
        joined[met[1]] = least
        interval = joined[interval]
    long_enough = np.repeat(ends, np.diff(ends, prepend=-1))[at] - at >= length
    at, interval = at[long_enough], interval[long_enough]
    shared = np.bincount(interval, minlength=1)[interval] > 1
    return at[shared], interval[shared]
