"""Context-tree scores against a plain recursion over the tree, and word scores against counts."""

import math
import random
import zlib
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from rollcall.llm import context_tree


def log_kt(zeros, ones):
    return math.lgamma(zeros + 0.5) + math.lgamma(ones + 0.5) - math.lgamma(zeros + ones + 1) - math.log(math.pi)


def decisions(text: bytes):
    """Context and way of every binary decision of a text with its end mark."""
    shown = b"\0" * context_tree.DEPTH + text + b"\xff"
    for i in range(context_tree.DEPTH, len(shown)):
        for k in range(8):
            yield shown[i] >> (8 - k) | 1 << k, shown[i - context_tree.DEPTH : i][::-1], shown[i] >> (7 - k) & 1


def brute_scores(learnt: list, texts: list) -> list:
    seen, children = defaultdict(lambda: [0, 0]), defaultdict(set)
    for text in learnt:
        for bits, context, way in decisions(text):
            for d in range(context_tree.DEPTH + 1):
                seen[bits, context[:d]][way] += 1
                if d:
                    children[bits, context[: d - 1]].add((bits, context[:d]))
    evidence = {}

    def weigh(node):
        own = log_kt(*seen[node])
        if len(node[1]) < context_tree.DEPTH:
            below = sum(weigh(c) for c in children[node])
            own = max(own, below) + math.log1p(math.exp(-abs(own - below))) - math.log(2)
        evidence[node] = own
        return own

    for root in [node for node in seen if not node[1]]:
        weigh(root)

    def chance(bits, context, way):
        mix, rest, estimate = 0.0, 1.0, 0.5
        for d in range(context_tree.DEPTH + 1):
            node = (bits, context[:d])
            zeros, ones = seen.get(node, (0, 0))
            if zeros + ones:
                estimate = (ones + 0.5) / (zeros + ones + 1)
            stop = 1 if d == context_tree.DEPTH else math.exp(log_kt(zeros, ones) - math.log(2) - evidence.get(node, 0))
            mix, rest = mix + rest * stop * estimate, rest * (1 - stop)
        return mix if way else 1 - mix

    return [sum(math.log10(chance(*d)) for d in decisions(t)) for t in texts]


def lowered(text):
    return (text or "").encode().lower()


@pytest.mark.parametrize("block_bytes", [48 << 20, 300])
def test_scores(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(context_tree, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(context_tree, "SHARD_STRINGS", block_bytes)
    draw = random.Random(4)
    some = lambda: " ".join(draw.choices(["the", "The", "then", "hen", "café", "\t", "x\x00y", "\x1f", "a" * 30], k=draw.randint(0, 25)))
    rows = [(i, some(), "s") for i in range(60)] + [(99, None, "s"), (None, "the hen", "s"), (100, "", None), (7, "the", None), (7, "the", None)]
    held_out = lambda i: i is not None and zlib.crc32(str(i).encode()) % 5 == 1
    learnt = [lowered(t) for i, t, _ in rows if not held_out(i)]
    counts = Counter(w for t in learnt for w in [*t.split(), None])
    n, v = sum(counts.values()), len(counts)
    found = context_tree.score_documents(spark.createDataFrame(rows, "doc_id bigint, text string, block string")).collect()
    expected = []
    for (i, t, _), score in zip(rows, brute_scores(learnt, [lowered(t) for _, t, _ in rows])):
        tokens = [*lowered(t).split(), None]
        base = sum(math.log10((counts[w] + 0.5) / (n + 0.5 * (v + 1))) for w in tokens)
        expected.append((i, held_out(i), len(tokens), sum(counts[w] > 0 for w in tokens), n, round(base, 6), round(score, 6)))
    found = [(*r[:5], round(r.base_score, 6), round(r.score, 6)) for r in found]
    assert sorted(found, key=repr) == sorted(expected, key=repr)


def test_odd_rows(docs, no_docs):
    found = context_tree.score_documents(docs).collect()
    assert len(found) == docs.count() and all(r.score < 0 and r.base_score < 0 for r in found)
    assert context_tree.score_documents(no_docs).count() == 0


def test_long_texts_are_read_in_portions(monkeypatch):
    texts = ["some words and a rather long text " * 40, "", "x" * 900 + " y", "end"]
    block = pa.table({"block": pa.array([3] * 4, pa.int32()), "held_out": [False, True, False, False], "data": [t.encode() for t in texts]})
    named = lambda: sorted(zip(*(c.to_pylist() for c in context_tree._named(block).columns)))
    whole = named()
    monkeypatch.setattr(context_tree, "_PORTION", 50)
    assert named() == whole
