"""How the sources of a language differ in their wording: an audit of term frequencies.

Each task folds whole documents into stripes, one per language and term: in how many documents the term occurs,
and how often in each source. A task hands its stripes on whenever they have grown to a fixed size, and they are
merged by key. The merged stripes are dealt into blocks of terms, and each block gives its part of the
divergence of every two sources and the terms that stand out in each source.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollcall.llm.storage import stored

#: A term counts in a language if at least so many of its documents hold it.
MIN_DOCUMENTS = 30
#: Added to each term's count.
PSEUDO_COUNT = 5
#: Shares are whole numbers of this part.
SCALE = 1_000_000_000
TOP_TERMS = 50
#: Entries that a task keeps in its stripes before it hands them on.
STRIPE_ENTRIES = 1 << 20
TERMS_PER_BLOCK = 4096

#: A-Z become a-z; other ASCII characters separate terms; bytes of other scripts stay.
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c > 127 else 32 for c in range(256))
STRIPES = "lang binary, term binary, source binary, n bigint"


def _entries(frequency: dict[bytes, Counter], counts: dict[tuple[bytes, bytes], Counter]) -> Iterator[pa.RecordBatch]:
    """Rows ``lang, term, source, n``; without ``source``, ``n`` is a number of documents."""
    for lang, source, terms in [*((k, None, v) for k, v in frequency.items()), *((*k, v) for k, v in counts.items())]:
        n = len(terms)
        columns = [[lang] * n, list(terms), [source] * n]
        yield pa.RecordBatch.from_arrays(
            [*(pa.array(c, pa.binary()) for c in columns), pa.array(list(terms.values()), pa.int64())], ["lang", "term", "source", "n"]
        )


def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stripes of the documents ``lang, source, text``; each source also has an entry for the empty term."""
    frequency, counts, size = defaultdict(Counter), defaultdict(Counter), 0
    for batch in batches:
        for lang, source, text in zip(*(c.to_pylist() for c in batch.columns)):
            terms, own, documents = text.translate(_LETTERS).split(), counts[lang, source], frequency[lang]
            size -= len(own) + len(documents)
            own[b""] = 0
            own.update(terms)
            documents.update(set(terms))
            size += len(own) + len(documents)
            if size > STRIPE_ENTRIES:
                yield from _entries(frequency, counts)
                frequency, counts, size = defaultdict(Counter), defaultdict(Counter), 0
    yield from _entries(frequency, counts)


def merged_stripes(docs: DataFrame) -> DataFrame:
    """``lang, term, source, n`` of all documents, each key once; see ``fold``. Null columns are empty."""
    rows = docs.select(*(F.coalesce(c, F.lit("")).cast("binary").alias(c) for c in ("lang", "source", "text")))
    return rows.mapInArrow(fold, STRIPES).groupBy("lang", "term", "source").agg(F.sum("n").alias("n"))


def _share(n: str, total: str) -> F.Column:
    """``n`` of ``total``, smoothed, as a whole number; exact however large the counts are."""
    up = f"cast({n} + {PSEUDO_COUNT} as decimal(20)) * {SCALE}"
    return F.expr(f"1 + ({up}) div nullif(cast({total} as decimal(20)) + {PSEUDO_COUNT} * cast(terms as decimal(18)), 0)")


def block_divergence(key: tuple, groups: pd.DataFrame, stripes: pd.DataFrame) -> pd.DataFrame:
    """What one block of terms adds: per two sources the sum of differences, per source its outstanding terms.

    ``groups`` has each source of the language with ``floor``, its share of a term that it lacks; ``stripes`` has
    the shares ``p`` of the terms that a source holds, and ``q`` in the whole language.
    """
    lang = key[0]
    groups = groups.sort_values("source")
    sources = groups["source"].tolist()
    place, terms = {s: i for i, s in enumerate(sources)}, sorted(set(stripes["term"]))
    row = {t: i for i, t in enumerate(terms)}
    shares = np.tile(groups["floor"].fillna(0).to_numpy(np.int64), (len(terms), 1))
    at = stripes["term"].map(row).to_numpy(np.int64), stripes["source"].map(place).to_numpy(np.int64)
    shares[at] = stripes["p"].to_numpy(np.int64)
    above = np.zeros_like(shares)
    above[at] = stripes["p"].to_numpy(np.int64) - stripes["q"].to_numpy(np.int64)
    found = []
    for i, source in enumerate(sources):
        apart = np.abs(shares - shares[:, i : i + 1]).sum(0).tolist()
        found += [(lang, source, "pair", other, apart[j]) for j, other in enumerate(sources) if j != i]
        best = np.argsort(-above[:, i], kind="stable")[:TOP_TERMS]
        found += [(lang, source, "term", terms[k], int(above[k, i])) for k in best.tolist() if above[k, i] > 0]
    return pd.DataFrame(found, columns=["lang", "source", "part", "item", "value"])


def source_divergence(docs: DataFrame) -> DataFrame:
    """``lang, source, part, item, value, rank``: how each source of a language differs.

    Terms are runs of letters, and of all characters beyond ASCII; only A-Z are lower-cased. A language keeps the
    terms that ``MIN_DOCUMENTS`` of its documents hold. Part ``pair`` has the sum of the differences between
    the shares of all kept terms in ``source`` and in ``item``, another source. Part ``term`` has the ``TOP_TERMS``
    terms whose share in the source lies furthest above that in the whole language. Ties are in the order of
    ``item``. Null columns count as empty texts; repeated rows count each time; a language without kept terms
    has pairs with a value of 0; other columns are ignored.
    """
    stripes = stored(merged_stripes(docs))
    kept = stripes.where(F.col("source").isNull() & (F.col("n") >= MIN_DOCUMENTS)).select("lang", "term")
    held = stored(stripes.where(F.col("source").isNotNull()).join(kept, ["lang", "term"], "left_semi"))
    sizes = held.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    known = stripes.where(F.col("source").isNotNull() & (F.col("term") == F.lit(b""))).select("lang", "source")
    languages = known.select("lang").distinct().join(kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms")), "lang", "left")
    languages = languages.join(sizes.groupBy("lang").agg(F.sum("total").alias("all_terms")), "lang", "left").na.fill(0)
    groups = known.join(sizes, ["lang", "source"], "left").na.fill(0).join(languages, "lang")
    groups = stored(groups.withColumn("blocks", F.expr(f"cast(1 + terms div {TERMS_PER_BLOCK} as int)")))

    whole = held.groupBy("lang", "term").agg(F.sum("n").alias("all_n"))
    shares = held.join(whole, ["lang", "term"]).join(groups, ["lang", "source"])
    shares = shares.select(
        "lang", F.pmod(F.xxhash64("term"), F.col("blocks")).cast("int").alias("block"), "term", "source",
        _share("n", "total").alias("p"), _share("all_n", "all_terms").alias("q"),
    )
    spread = groups.select("lang", F.explode(F.expr("sequence(0, blocks - 1)")).alias("block"), "source", _share("0", "total").alias("floor"))
    parts = spread.groupBy("lang", "block").cogroup(shares.groupBy("lang", "block")).applyInPandas(
        block_divergence, "lang binary, source binary, part string, item binary, value bigint"
    )
    sums = parts.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    ranked = sums.withColumn("rank", F.row_number().over(order)).where((F.col("part") == "pair") | (F.col("rank") <= TOP_TERMS))
    return ranked.select(*(F.col(c).cast("string").alias(c) for c in ("lang", "source", "part", "item")), "value", "rank")


def divergence_audit(spark, sf_dir: str) -> DataFrame:
    """How the sources of ``documents`` differ, language by language."""
    return source_divergence(spark.read.parquet(f"{sf_dir}/documents.parquet"))


#: The same result in DuckDB SQL over the table ``documents``.
SOURCE_DIVERGENCE_SQL = r"""
with docs as (
  select row_number() over () as d, coalesce(lang, '') as lang, coalesce(source, '') as source, coalesce(text, '') as text from documents
), words as (
  select d, lang, source, translate(unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')),
    'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') as term from docs
), kept as (
  select lang, term from words group by all having count(distinct d) >= 30
), v as (
  select g.lang, count(k.term) as v from (select distinct lang from docs) g left join kept k on k.lang = g.lang group by 1
), counts as (
  select lang, source, term, count(*) as n from words semi join kept using (lang, term) group by all
), groups as (
  select g.lang, g.source, coalesce(sum(n), 0) as total from (select distinct lang, source from docs) g
  left join counts c on c.lang = g.lang and c.source = g.source group by all
), shares as (
  select g.lang, g.source, k.term, coalesce(c.n, 0) as n, 1 + (1000000000 * (coalesce(c.n, 0) + 5)::hugeint) // (g.total + 5 * v.v)::hugeint as p
  from groups g join v using (lang) join kept k on k.lang = g.lang
  left join counts c on c.lang = g.lang and c.source = g.source and c.term = k.term
), whole as (
  select lang, term, 1 + (1000000000 * (sum(n) + 5)::hugeint) // (any_value(t) + 5 * any_value(v))::hugeint as q
  from shares join v using (lang) join (select lang, sum(total) as t from groups group by 1) using (lang) group by all
), found as (
  select a.lang, a.source, 'pair' as part, b.source as item, coalesce(sum(abs(x.p - y.p)), 0) as value
  from groups a join groups b on a.lang = b.lang and a.source <> b.source
  left join shares x on x.lang = a.lang and x.source = a.source
  left join shares y on y.lang = b.lang and y.source = b.source and y.term = x.term group by all
  union all
  select lang, source, 'term', term, p - q from shares join whole using (lang, term) where n > 0 and p > q
)
select lang, source, part, item, value::bigint as value, (row_number() over (partition by lang, source, part order by value desc, item))::int as rank
from found qualify part = 'pair' or rank <= 50
"""
