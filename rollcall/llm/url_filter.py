"""URL filtering by site rules and by a weighted vocabulary.

Rules on host and path decide where one fits. Elsewhere an Aho-Corasick automaton finds all terms of the
vocabulary in the whole URL, query and fragment included, in one pass; a term counts only where no letter or
digit touches it, and once however often it is there. A strict term weighs 1 and is enough to block; soft terms
weigh less and block only when several different ones add up to 1. A caller can bring terms and weights of its own.
"""

from __future__ import annotations

import math
from functools import lru_cache
from urllib.parse import unquote

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: What blocks a URL: the weight of one strict term, or of several soft ones together.
BLOCKING = 1.0
#: Terms by weight, a line for each subject: gambling, sex, medicines, pirated goods, money, advertising.
VOCABULARY = {
    1.0: """
        baccarat bookmaker bookmakers casino gambling jackpot poker roulette sportsbook
        bdsm blowjob camgirl camgirls escort escorts hentai milf nude nudes porn porno pornstar sexcam sextoys tits xxx
        cialis kamagra levitra phentermine tramadol viagra xanax
        cracked keygen torrent torrents warez
        payday-loan payday-loans get-rich-quick
        malware phishing
    """,
    0.5: """
        bet bets betting bingo blackjack bonus lottery odds slots spins wager
        adult adults amateur cams dating erotic fetish girls hookup lingerie naked sex sexy singles webcam
        diet enlargement pharmacy pills prescription steroids supplements weight-loss
        activator crack free nulled serial unlocked
        cash cheap credit crypto debt forex investment loan loans millionaire mortgage replica
        ads adserver affiliate banner clickbait clicks farm popup seo spam track tracker
    """,
    0.35: """
        deposit lucky win winner
        babes hot teen teens
        doctor generic meds
        download full-version hack mod
        deal deals discount earn offer offers rich
        promo redirect sponsored traffic
    """,
}
#: More terms than this are refused: every worker holds all of them.
MOST_TERMS = 1_000_000

#: verdict, host and start of the path.
RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def split_url(url: Column) -> tuple[Column, Column]:
    """Host with A-Z in lower case and path of a URL; both empty where there is no ``://``."""
    part = lambda group: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.translate(part(1), upper, lower), part(2)


def fitting_rule(host: Column, path: Column, rules=RULES) -> Column:
    """``rule, verdict`` of the longest rule that fits a host or a domain above it, else null."""
    chosen = F.lit(None).cast("struct<rule: string, verdict: string>")
    for verdict, site, start in sorted(rules, key=lambda r: len(r[1]) + len(r[2])):
        fits = ((host == site) | host.endswith(f".{site}")) & path.startswith(start)
        found = F.struct(F.lit(site + start).alias("rule"), F.lit(verdict).alias("verdict"))
        chosen = F.when(fits, found).otherwise(chosen)
    return chosen


def default_terms() -> tuple[tuple[str, float], ...]:
    """The library's own vocabulary as ``(term, weight)``."""
    return tuple((term, weight) for weight, terms in VOCABULARY.items() for term in terms.split())


def terms_of(table: DataFrame) -> tuple[tuple[str, float], ...]:
    """A vocabulary from the columns ``term, weight``; a term given twice takes its greater weight.

    Terms are looked for in lower case. Rows without a term or a weight above 0 are passed over.
    """
    rows = table.select(F.lower("term").alias("term"), F.col("weight").cast("double").alias("weight")).where("term <> '' AND weight > 0")
    found = rows.groupBy("term").agg(F.max("weight").alias("weight")).limit(MOST_TERMS + 1).collect()
    if len(found) > MOST_TERMS:
        raise ValueError(f"a URL vocabulary may have {MOST_TERMS} terms at most")
    return tuple(sorted((r["term"], r["weight"]) for r in found))


@lru_cache(maxsize=4)
def _automaton(vocabulary: tuple[tuple[str, float], ...]) -> ahocorasick.Automaton:
    terms = ahocorasick.Automaton()
    for term, weight in vocabulary:
        terms.add_word(term, (term, weight))
    terms.make_automaton()
    return terms


def find_terms(text: str, vocabulary: tuple[tuple[str, float], ...]) -> dict[str, float]:
    """The different terms that stand alone in a text, with their weights."""
    text, found = text.lower(), {}
    for end, (term, weight) in _automaton(vocabulary).iter(text) if vocabulary else ():
        before, after = text[end - len(term) : end - len(term) + 1] if end >= len(term) else "", text[end + 1 : end + 2]
        if not before.isalnum() and not after.isalnum():
            found[term] = weight
    return found


def vocabulary_terms(url: Column, vocabulary: tuple[tuple[str, float], ...]) -> Column:
    """``strict_terms, soft_terms, weight`` of each URL as it reads once its %-escapes are decoded.

    ``%20casino`` thus holds a term. ``weight`` is that of all its terms together.
    """
    kind = StructType().add("strict_terms", "integer").add("soft_terms", "integer").add("weight", "double")

    @F.pandas_udf(kind)
    def search(urls: pd.Series) -> pd.DataFrame:
        found = [find_terms(unquote(u), vocabulary).values() for u in urls]
        rows = [(sum(w >= BLOCKING for w in f), sum(w < BLOCKING for w in f), math.fsum(f)) for f in found]
        return pd.DataFrame(rows, columns=kind.names).astype({"strict_terms": "int32", "soft_terms": "int32", "weight": "float64"})

    return search(url)


def judge_urls(pages: DataFrame, terms: DataFrame | None = None, rules=RULES) -> DataFrame:
    """``page_id, host, path, rule, verdict, strict_terms, soft_terms, weight`` for every page.

    The verdict is the rule's, or else ``block`` if the URL's terms weigh ``BLOCKING`` or more together and
    ``allow`` if less. ``terms`` (``term, weight``) take the place of the library's vocabulary. A null URL or one without ``://`` has an empty host and path, so no rule fits it; its terms
    count all the same. Repeated rows are returned as they come; other columns are ignored.
    """
    host, path = split_url(F.col("url"))
    vocabulary = default_terms() if terms is None else terms_of(terms)
    parts = pages.select("page_id", host.alias("host"), path.alias("path"), F.coalesce("url", F.lit("")).alias("url"))
    judged = parts.select(
        "*",
        fitting_rule(F.col("host"), F.col("path"), rules).alias("fit"),
        vocabulary_terms(F.col("url"), vocabulary).alias("terms"),
    )
    worded = F.when(F.col("terms.weight") >= BLOCKING, "block").otherwise("allow")
    return judged.select(
        "page_id", "host", "path", "fit.rule", F.coalesce("fit.verdict", worded).alias("verdict"), "terms.*"
    )


def judged_urls(spark, sf_dir: str) -> DataFrame:
    """The verdict on every page's URL."""
    return judge_urls(spark.read.parquet(f"{sf_dir}/pages.parquet"))
