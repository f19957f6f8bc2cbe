"""Runs of repeated words against a search that tries every period at every place. All texts are made up."""

import hashlib
import random

from rollcall.llm.periodic_runs import repeats, run_report


def runs_of(words: list[str]) -> list[tuple[int, int, int]]:
    """All runs by definition: longest stretches whose words are equal ``q`` apart, for the smallest such ``q``."""
    found, n = [], len(words)
    for q in range(1, n // 4 + 1):
        i = 0
        while i + q < n:
            start = i
            while i + q < n and words[i] == words[i + q]:
                i += 1
            length = i + q - start
            if i > start and length >= max(6, 4 * q):
                if not any(all(words[k] == words[k + p] for k in range(start, start + length - p)) for p in range(1, q)):
                    found.append((start, length, q))
            i += 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def made_up_texts() -> list[str]:
    draw, texts = random.Random(5), []
    for _ in range(400):
        words, kinds = [], draw.choice([1, 2, 3, 6])
        for _ in range(draw.randint(0, 8)):
            words += [f"w{draw.randrange(kinds)}" for _ in range(draw.randint(1, 7))] * draw.randint(1, 7)
        texts.append(draw.choice([" ", "\n\t "]).join(words))
    return texts


def test_runs_match_brute_force(spark):
    texts = [*made_up_texts(), "la " * 5000, " ".join(f"{i} {i}" for i in range(3000)), "", None]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(3)
    found = {r.doc_id: r.found for r in rows.select("doc_id", repeats(rows.text).alias("found")).collect()}
    reported = {r.doc_id: r for r in run_report(rows).collect()}
    assert len(found) == len(reported) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").split()
        expected = [(0, 5000, 1)] if text == "la " * 5000 else [] if len(words) > 5000 else runs_of(words)
        assert [(r.start, r.length, r.period) for r in found[i].runs] == expected
        dropped = {k for s, n, q in expected for k in range(s + q, s + n)}
        kept = " ".join(w for k, w in enumerate(words) if k not in dropped)
        assert (found[i].words, bytes(found[i].collapsed).decode()) == (len(words), kept)
        r, lines = reported[i], "".join(f"{s},{n},{q}\n" for s, n, q in expected)
        assert (r.n_runs, r.runs_sha256) == (len(expected), hashlib.sha256(lines.encode()).hexdigest())
        assert r.collapsed_sha256 == hashlib.sha256(kept.encode()).hexdigest()
        best = max(expected, key=lambda x: (x[1], -x[0], -x[2]), default=None)
        assert (r.start, r.length, r.period) == (best or (None, None, None))
        assert r.exponent_milli == (None if best is None else 1000 * best[1] // best[2])


def test_odd_rows(docs, no_docs):
    assert run_report(docs).count() == docs.count()
    assert run_report(no_docs).collect() == []
