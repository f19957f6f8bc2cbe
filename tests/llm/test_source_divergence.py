"""The audit of sources against the same audit in SQL."""

import random
from collections import Counter

import duckdb
import pyarrow as pa

from rollcall.llm import source_divergence as sd

COLUMNS = "lang, source, part, item, value, rank"


def by_sql(rows: list[tuple]) -> Counter:
    con = duckdb.connect()
    con.execute("create table documents (lang varchar, source varchar, text varchar)")
    if rows:
        con.executemany("insert into documents values (?, ?, ?)", rows)
    return Counter(con.execute(f"select {COLUMNS} from ({sd.SOURCE_DIVERGENCE_SQL})").fetchall())


def test_stripes_are_handed_on_when_large(monkeypatch):
    texts = [b"a b a", b"b c", b"", b"a d e f"] * 3
    batch = pa.RecordBatch.from_arrays([pa.array([b"en"] * 12), pa.array([b"x", b"y"] * 6), pa.array(texts)], ["lang", "source", "text"])

    def folded() -> tuple[int, Counter]:
        parts, total = [b.to_pylist() for b in sd.fold(iter([batch]))], Counter()
        for row in (r for part in parts for r in part):
            total[row["lang"], row["source"], row["term"]] += row["n"]
        return len(parts), total

    at_once = folded()
    monkeypatch.setattr(sd, "STRIPE_ENTRIES", 5)
    in_parts = folded()
    assert in_parts[0] > at_once[0] == 3 and in_parts[1] == at_once[1]
    assert at_once[1][b"en", None, b"a"] == 6 and at_once[1][b"en", b"x", b"a"] == 6 and at_once[1][b"en", b"y", b""] == 0


def test_audit_matches_sql(spark, monkeypatch):
    """Made-up texts in which every source prefers words of its own; one language has too few documents."""
    monkeypatch.setattr(sd, "TERMS_PER_BLOCK", 7)
    draw, rows = random.Random(3), []
    words = [*"abcdefghijklmnopqrstuvwxyz", "Été", "漢字", "x1y", "don't", "ABC", "ß"]
    for i in range(600):
        source = draw.choice(["s1", "s2", "s3", "", None])
        likely = words[len(source or "") * 5 :][: draw.randint(3, 20)]
        rows.append((draw.choice(["en", "de", None]), source, " ".join(draw.choices(likely, k=draw.randint(0, 30)))))
    rows += [("rare", "s1", "one two"), ("rare", "s2", None), ("en", "wordless", "")]
    got = sd.source_divergence(spark.createDataFrame(rows, "lang string, source string, text string").repartition(4))
    got = Counter(tuple(r) for r in got.select(*COLUMNS.split(", ")).collect())
    assert got == by_sql(rows)
    assert {r[2] for r in got} == {"pair", "term"} and ("rare", "s1", "pair", "s2", 0, 1) in got


def test_odd_rows(docs, no_docs):
    rows = [(r.lang, r.source, (r.text or "").replace("\0", " ")) for r in docs.collect()]
    assert Counter(tuple(r) for r in sd.source_divergence(docs).collect()) == by_sql(rows)
    assert sd.source_divergence(no_docs).collect() == []


def test_whole_tables(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    found = Counter(tuple(r) for r in sd.divergence_audit(spark, root).collect())
    con = duckdb.connect()
    con.execute(f"create view documents as select * from '{root}/documents.parquet'")
    assert found == Counter(con.execute(f"select {COLUMNS} from ({sd.SOURCE_DIVERGENCE_SQL})").fetchall())
