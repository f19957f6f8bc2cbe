"""Fingerprints, exact copies, near copies and components against brute force."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from llm_brute import components_of
from pyspark.sql import functions as F

from rollcall.llm import components, exact_copies, order_minhash, simhash


def test_order_minhash_follows_edits_and_order():
    draw = random.Random(1)
    words = ["".join(draw.choices("abcdefgh", k=5)) for _ in range(400)]
    text = " ".join(words)
    same = order_minhash.signature(text)
    edited = order_minhash.signature(" ".join(words[:380] + words[:20]))
    turned = order_minhash.signature(" ".join(words[200:] + words[:200]))
    other = order_minhash.signature(" ".join(draw.choices(words, k=400)))
    assert order_minhash.likeness(same, order_minhash.signature(text)) == 1
    assert order_minhash.likeness(same, edited) > 0.75
    assert order_minhash.likeness(same, turned) < order_minhash.likeness(same, edited)
    assert order_minhash.likeness(same, other) < 0.2


def test_long_texts_sort_like_short_ones(monkeypatch):
    text = "abc " * 50 + "some other words " * 9
    packed = order_minhash.signature(text)
    monkeypatch.setattr(order_minhash, "_order", lambda keys: np.argsort(keys, kind="stable"))
    assert (order_minhash.signature(text) == packed).all()


def test_edits_use_the_next_document(docs, no_docs):
    rows = [(r.doc_id, r.text or "") for r in docs.collect()]
    rows.sort(key=lambda r: (r[0] is None, -(r[0] or 0), r[1]))
    expected = []
    for i, (doc_id, text) in enumerate(rows):
        following = rows[(i + 1) % len(rows)][1]
        keep, moved = len(text) - len(text) // 3, len(text) // 3
        expected.append((doc_id, len(text), hashlib.sha256((text[:keep] + following[:moved]).encode()).hexdigest()))
    found = order_minhash.compare_edits(docs).collect()
    assert sorted((tuple(r[:3]) for r in found), key=repr) == sorted(expected, key=repr)
    assert all(0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1 for r in found)
    assert order_minhash.compare_edits(no_docs).count() == 0


def test_exact_copies(docs, no_docs):
    groups = defaultdict(list)
    rows = [(r.doc_id, r.text or "") for r in docs.collect()]
    for doc_id, text in rows:
        groups[text].append(doc_id)
    expected = []
    for doc_id, text in rows:
        keep = max((i for i in groups[text] if i is not None), default=None)
        expected.append((doc_id, keep, len(groups[text]), doc_id == keep, hashlib.sha256(text.encode()).hexdigest()))
    for capacity in (1, 1000):  # buckets that split to the last bit, and one bucket for all
        found = exact_copies.mark_copies(docs, capacity).collect()
        assert sorted(map(tuple, found), key=repr) == sorted(expected, key=repr)
    assert exact_copies.mark_copies(no_docs).count() == 0
    kept = exact_copies.drop_copies(docs)
    assert kept.columns == docs.columns
    assert sorted((r.text or "") for r in kept.collect()) == sorted(groups)


def test_directory_splits_only_full_buckets():
    counts = {0b000: 5, 0b001: 5, 0b100: 1, 0b111: 2}
    assert exact_copies.grow_directory(counts, 5, 3) == [(0, 0b1000), (1, 0b1001), (4, 0b11), (7, 0b11)]
    assert exact_copies.grow_directory({3: 99}, 5, 3) == [(3, 0b1011)]


def brute_simhash(text: str) -> int:
    words = text.encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_copies(docs, no_docs):
    rows = [(r.doc_id, brute_simhash(r.text or "")) for r in docs.collect()]
    group = components_of({p for _, p in rows}, lambda a, b: (a ^ b).bit_count() <= 2)
    least = {}
    for doc_id, p in rows:
        if doc_id is not None:
            least[group[p]] = min(doc_id, least.get(group[p], doc_id))
    expected = sorted(((i, f"{p:016x}", least.get(group[p])) for i, p in rows), key=repr)
    assert sorted(map(tuple, simhash.near_copies(docs).collect()), key=repr) == expected
    assert simhash.near_copies(no_docs).count() == 0
    kept = simhash.drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.where("doc_id is not null").collect()) == sorted(set(least.values()))


def test_unrelated_texts_without_an_id_of_their_own_stay(spark):
    draw = random.Random(8)
    texts = [" ".join("".join(draw.choices("abcdefgh", k=5)) for _ in range(40)) for _ in range(9)]
    rows = [(None, t) for t in texts[:4]] + [(7, t) for t in texts[4:8]] + [(8, texts[8])]
    again = [(None, texts[0]), (7, texts[4]), (9, texts[8].upper()), (None, texts[8].title())]
    kept = simhash.drop_near_copies(spark.createDataFrame(rows + again, "doc_id bigint, text string").repartition(3))
    found = sorted(((r.doc_id, r.text.lower()) for r in kept.collect()), key=repr)
    assert found == sorted(rows, key=repr)


def test_links_join_all_prints_within_two_bits(spark):
    draw = random.Random(3)
    centres = [draw.getrandbits(64) for _ in range(30)]
    prints = {c ^ sum(1 << b for b in draw.sample(range(64), draw.randint(0, 3))) for c in centres for _ in range(8)}
    signed = [(p - (1 << 64) if p >> 63 else p,) for p in prints]
    links = simhash.link_fingerprints(spark.createDataFrame(signed, "fingerprint bigint"))
    found = {r.node % (1 << 64): r.component for r in components.connected_components(links).collect()}
    group = components_of(prints, lambda a, b: (a ^ b).bit_count() <= 2)
    same = defaultdict(set)
    for p in prints:
        same[group[p]].add(found.get(p, p))
    assert all(len(s) == 1 for s in same.values())
    assert len(set.union(*same.values())) == len(same)


def test_links_beyond_two_bits_are_refused(spark, monkeypatch):
    monkeypatch.setattr(simhash, "MAX_BITS", 3)
    with pytest.raises(ValueError):
        simhash.link_fingerprints(spark.createDataFrame([(1,), (8,)], "fingerprint bigint"))


def test_components_of_a_long_chain_and_a_hub(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(9, i) for i in range(10, 60)] + [(7, 7)]
    draw = random.Random(5)
    draw.shuffle(links)
    found = components.connected_components(spark.createDataFrame(links, "a bigint, b bigint"))
    assert {(r.component, r.n) for r in found.groupBy("component").agg(F.count("*").alias("n")).collect()} == {(100, 61), (9, 51)}
    assert components.connected_components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0
