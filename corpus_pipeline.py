"""The corpus pipeline: from raw documents to mixed, tokenized training text.

Each stage takes the documents that the stage before it kept and returns those it keeps, with the same
columns; the mix adds each document's position in the training run. The last stage returns positions and
digests of the token ids in training order. Stages are stored in between, so a later stage never repeats an
earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollcall.llm import byte_bpe, exact_copies, mixing, simhash
from rollcall.llm import toxicity as toxic
from rollcall.llm.storage import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return toxic.drop_toxic(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return exact_copies.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return simhash.drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mixing.mixed_documents(docs, "position")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    digests = stored(byte_bpe.token_digests(docs, keep=("position", "doc_id")))  # sorting reads its input twice
    return digests.orderBy("position", "doc_id")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of the folder ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
