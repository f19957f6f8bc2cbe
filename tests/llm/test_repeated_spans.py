"""Merged transforms and the removal of repeated passages against brute force."""

import random
from collections import defaultdict

import pytest

from rollcall.llm import bwt_merge, repeated_spans


def test_intervals_do_not_depend_on_shards():
    draw = random.Random(1)
    for _ in range(150):
        length = draw.choice([1, 3, 7, 8, 10, 20])
        pool = [bytes(draw.choices(b"ab\0", k=draw.randint(0, 60))) for _ in range(6)]
        strings = [draw.choice(pool) + draw.choice(pool) for _ in range(draw.randint(1, 15))]
        expected, begin = defaultdict(list), 0
        for s in strings:
            for i in range(len(s) - length + 1):
                expected[s[i : i + length]].append(begin + i)
            begin += len(s) + 1
        found = defaultdict(list)
        for at, interval in zip(*bwt_merge.repeated_intervals(strings, length, draw.choice([10, 50, 1 << 16]))):
            found[int(interval)].append(int(at))
        assert sorted(map(sorted, found.values())) == sorted(v for v in expected.values() if len(v) > 1)


def brute_removal(texts: dict) -> dict:
    """Per key: bytes removed, runs removed, and what is left, with keys in corpus order."""
    seen, out = set(), {}
    for key in sorted(texts):
        data, gone = texts[key], [False] * len(texts[key])
        for i in range(len(data) - repeated_spans.LENGTH + 1):
            string = data[i : i + repeated_spans.LENGTH]
            if string in seen:
                gone[i : i + repeated_spans.LENGTH] = [True] * repeated_spans.LENGTH
            seen.add(string)
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out[key] = (sum(gone), runs, bytes(b for b, g in zip(data, gone) if not g))
    return out


def compare(df):
    last = (1 << 63) - 1
    rows = [(last if r.doc_id is None else r.doc_id, (r.text or "").encode()) for r in df.collect()]
    expected = brute_removal({r: r[1] for r in rows})
    found = [(last if r.doc_id is None else r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeated_spans.remove_repeats(df).collect()]
    assert sorted(found) == sorted((i, len(t), *expected[(i, t)]) for i, t in rows)
    return found


@pytest.mark.parametrize("kinds", [4096, 2])
def test_removal_of_planted_passages(spark, monkeypatch, kinds):
    """With two kinds of pieces allowed, nearly all comparisons are cut into single strings."""
    monkeypatch.setattr(repeated_spans, "MAX_KINDS", kinds)
    draw = random.Random(8)
    some = lambda n: "".join(draw.choices("abcdefghij klmné", k=n))
    passages = [some(n) for n in (60, 101, 140, 300, 700)] + ["-" * 250, "ab " * 90]
    rows = []
    for i in range(90):
        text = "".join(draw.choice([some(draw.randint(0, 200)), draw.choice(passages)[draw.randint(0, 20) :]]) for _ in range(draw.randint(0, 8)))
        rows.append((i * 7 % 90, text))
    rows += [(200 + i, some(30) + passages[3] + some(40)) for i in range(60)]
    assert sum(r[2] for r in compare(spark.createDataFrame(rows, "doc_id bigint, text string").repartition(5))) > 5000


def test_odd_rows(docs, no_docs):
    compare(docs)
    assert repeated_spans.remove_repeats(no_docs).count() == 0


def test_pieces_follow_content_alone(monkeypatch):
    import numpy as np

    draw = random.Random(9)
    text = bytes(draw.choices(b"abc ", k=3000)) + b"x" * 300 + bytes(draw.choices(b"abc ", k=900))
    usable = lambda n: np.arange(n) <= n - repeated_spans.LENGTH

    def contents(data):
        starts, counts, anchors = repeated_spans.anchored(np.frombuffer(data, np.uint8), usable(len(data)))
        assert sum(counts) == len(data) - repeated_spans.LENGTH + 1 and (anchors >= starts + counts - 1).all()
        return [data[s : s + n + repeated_spans.LENGTH - 1] for s, n in zip(starts, counts)]

    whole = contents(text)
    assert set(whole[3:-3]) <= set(contents(b"some other start" + text + b"and end"))
    monkeypatch.setattr(repeated_spans, "_CHUNK", 256)
    assert contents(text) == whole
