"""Toxicity scores from averaged subword embeddings and a linear softmax, trained together in numpy.

A passage is any stretch of a text of a fixed length, or a shorter text as a whole. It is the average of the
embeddings of its character n-grams, hashed into a fixed number of buckets. A text is as toxic as its worst
passage, in training too, so one insult in a long document is neither averaged away nor blamed on the rest.
Misspelt words share most of their n-grams with the words they come from.

A model is surer of the texts it has learnt from than of others. A trial run therefore leaves out a part of them, and
the scores it gives to that part show how likely a text with such a score really is toxic.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_GRAM, MAX_GRAM = 3, 6
BUCKET_BITS = 16
DIMENSIONS = 8
PASSAGE_BYTES = 32
THRESHOLD = 0.7
#: Labelled rows that training takes at most, chosen by a hash of their ids.
MAX_TRAINING_ROWS = 4000
#: Longer texts are not learnt from, which bounds what training holds; they are scored like others.
MAX_TRAINING_BYTES = 1 << 14
#: One of so many training texts is left out of the trial run.
TRIAL_PARTS = 3
EPOCHS = 8
BATCH = 32
RATE = 0.3

#: A-Z become a-z; other ASCII characters separate words; bytes of other scripts stay.
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c > 127 else 32 for c in range(256))


def grams(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all n-grams by length and first byte, and which of them lie within one word."""
    data = np.frombuffer(b" " + text.translate(_LETTERS) + b" " * MAX_GRAM, np.uint8).astype(np.uint32)
    n = len(data) - MAX_GRAM + 1
    inner = data != 32
    codes, whole = data[:n] + np.uint32(1), np.ones(n, bool)
    buckets, valid = [], []
    for size in range(2, MAX_GRAM + 1):
        codes = (codes * np.uint32(0x01000193)) ^ data[size - 1 : size - 1 + n]
        if size >= 3:
            whole = whole & inner[size - 2 : size - 2 + n]
        if size >= MIN_GRAM:
            buckets.append(((codes * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS)).astype(np.uint16))
            valid.append(whole)
    return np.array(buckets), np.array(valid)


def worst_passage(weights: np.ndarray, buckets: np.ndarray, valid: np.ndarray) -> tuple[float, int]:
    """The highest average weight of a passage's n-grams, and where the passage starts.

    Passages start at every byte, so the score of some words does not depend on how much text is before them.
    """
    size = min(PASSAGE_BYTES, buckets.shape[1])
    total, count = np.zeros(buckets.shape[1] + 1), np.zeros(buckets.shape[1] + 1, np.int64)
    np.cumsum(np.where(valid, weights[buckets], 0).sum(0), dtype=np.float64, out=total[1:])
    np.cumsum(valid.sum(0), out=count[1:])
    total, count = total[size:] - total[:-size], count[size:] - count[:-size]
    average = np.where(count > 0, total / np.maximum(count, 1), 0)
    worst = int(np.argmax(average))
    return float(average[worst]), worst


def train(texts: list[bytes], labels: list[int]) -> tuple[np.ndarray, float]:
    """The weight of each bucket and the bias; their worst average gives the log odds of toxicity.

    Embeddings and softmax learn by AdaGrad from the passage that is worst at the time. As both are
    linear, their product is all that scoring needs. Without texts all weights are 0.
    """
    if not texts:
        return np.zeros(1 << BUCKET_BITS, np.float32), 0.0
    draw = np.random.default_rng(0)
    vectors = draw.normal(0, 0.1, (1 << BUCKET_BITS, DIMENSIONS)).astype(np.float32)
    softmax, bias = draw.normal(0, 0.1, (DIMENSIONS, 2)).astype(np.float32), np.zeros(2, np.float32)
    seen = [np.full(x.shape, 1e-8, np.float32) for x in (vectors, softmax, bias)]
    target = np.eye(2, dtype=np.float32)[labels]
    bags = [grams(t) for t in texts]
    for _ in range(EPOCHS):
        order = draw.permutation(len(texts))
        for i in range(0, len(order), BATCH):
            weights, rows = vectors @ (softmax[:, 1] - softmax[:, 0]), order[i : i + BATCH]
            picked = []
            for r in rows:
                buckets, valid = bags[r]
                at = worst_passage(weights, buckets, valid)[1]
                passage = slice(at, at + PASSAGE_BYTES)
                picked.append(buckets[:, passage][valid[:, passage]])
            size = np.array([max(1, len(p)) for p in picked], np.float32)[:, None]
            bag, used = np.concatenate(picked), np.repeat(np.arange(len(rows)), [len(p) for p in picked])
            means = np.zeros((len(rows), DIMENSIONS), np.float32)
            np.add.at(means, used, vectors[bag])
            means /= size
            odds = means @ softmax + bias
            odds = np.exp(odds - odds.max(1, keepdims=True))
            error = (odds / odds.sum(1, keepdims=True) - target[rows]) / len(rows)
            unique, place = np.unique(bag, return_inverse=True)
            step = np.zeros((len(unique), DIMENSIONS), np.float32)
            np.add.at(step, place, (error @ softmax.T / size)[used])
            for values, squares, where, slope in (
                (softmax, seen[1], slice(None), means.T @ error),
                (bias, seen[2], slice(None), error.sum(0)),
                (vectors, seen[0], unique, step),
            ):
                squares[where] += slope * slope
                values[where] -= RATE * slope / np.sqrt(squares[where])
    return vectors @ (softmax[:, 1] - softmax[:, 0]), float(bias[1] - bias[0])


def missing_odds(odds: np.ndarray, toxic: int) -> float:
    """What must be added to the log ``odds`` of unseen texts for their chances to add up to the number of ``toxic`` ones.

    Found by halving, as the sum only grows. Without both kinds of texts nothing is added.
    """
    low, high = (-20.0, 20.0) if 0 < toxic < len(odds) else (0.0, 0.0)
    for _ in range(40):
        middle = (low + high) / 2
        few = (1 / (1 + np.exp(-np.clip(odds + middle, -50, 50)))).sum() < toxic
        low, high = (middle, high) if few else (low, middle)
    return low


def calibrated(texts: list[bytes], labels: list[int]) -> tuple[np.ndarray, float]:
    """``train`` on all texts, with the bias that a trial run needed on texts it had not seen."""
    unseen = [i % TRIAL_PARTS == 0 for i in range(len(texts))]
    weights, bias = train([t for t, out in zip(texts, unseen) if not out], [y for y, out in zip(labels, unseen) if not out])
    odds = np.array([worst_passage(weights, *grams(t))[0] + bias for t, out in zip(texts, unseen) if out])
    more = missing_odds(odds, sum(y for y, out in zip(labels, unseen) if out))
    weights, bias = train(texts, labels)
    return weights, bias + more


def held_out(doc_id: Column) -> Column:
    """Rows whose labels are never learnt from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def fit(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, float]:
    """Train on at most ``MAX_TRAINING_ROWS`` labelled documents outside the held-out third."""
    rows = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    rows = rows.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    rows = rows.orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_TRAINING_ROWS)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    texts = texts.where(F.octet_length("text") <= MAX_TRAINING_BYTES)
    found = texts.join(F.broadcast(rows), "doc_id").dropDuplicates(["doc_id"]).collect()
    found.sort(key=lambda r: r["doc_id"])
    return calibrated([bytes(r["text"]) for r in found], [int(r["toxic"]) for r in found])


def toxicity(text: Column, model: tuple[np.ndarray, float]) -> Column:
    """The probability, 0 to 1, that a text is toxic; a null text is empty."""
    weights, bias = model

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        odds = [worst_passage(weights, *grams(t))[0] + bias for t in texts]
        return pd.Series(1 / (1 + np.exp(-np.clip(odds, -50, 50))), dtype="float64")

    return score(F.coalesce(text, F.lit("")).cast("binary"))


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every document.

    Scores depend on nothing but the text; rows without a ``doc_id`` are scored and not learnt from.
    Repeated rows are returned as they come; without any labels every score is 0.5.
    """
    score = toxicity(F.col("text"), fit(docs, labels))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the documents that score ``THRESHOLD`` or more.

    Null texts score as empty ones do, like the most harmless texts, so they stay. Without labels all rows stay.
    """
    return docs.where(toxicity(F.col("text"), fit(docs, labels)) < THRESHOLD)


def toxicity_scores(spark, sf_dir: str) -> DataFrame:
    """The toxicity of every document, learnt from the labelled ones."""
    return score_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/labels.parquet"))
