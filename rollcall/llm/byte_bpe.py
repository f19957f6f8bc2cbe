"""Byte-level BPE by tree reduction: halves are encoded alone, then neighbours are joined.

Encoding a text in parts only goes wrong around the cuts. A join therefore re-encodes a window around
the cut and grows it until both its ends stand between a word character and white space. No match of the
split pattern spans such a place, whatever surrounds it, so the tokens outside the window are those of
the whole text. Decoding is the concatenation of the parts' bytes.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: How the vocabulary's text is split before its merges apply.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
LEAF = 1 << 15
_STABLE = re.compile(r"\w(?=[ \n])")


class Tokenizer:
    """A byte-level BPE vocabulary read from a file of ranks."""

    def __init__(self, ranks_path: str):
        with open(ranks_path, "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self.bpe = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.n_bytes = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, rank in ranks.items():
            self.n_bytes[rank] = len(token)

    def encode(self, text: str, leaf: int = LEAF) -> np.ndarray:
        """The ids of a whole text, the same for every leaf size."""
        if len(text) <= leaf:
            return np.array(self.bpe.encode_ordinary(text), np.int32)
        cut = len(text) // 2
        left, right = self.encode(text[:cut], leaf), self.encode(text[cut:], leaf)
        start, end = stable_window(text, cut)
        keep = len(left) - self._covering(left[::-1], text[start:cut])
        skip = self._covering(right, text[cut:end])
        joined = self.encode(text[start:end], max(leaf, end - start))
        return np.concatenate([left[:keep], joined, right[skip:]])

    def _covering(self, ids: np.ndarray, text: str) -> int:
        """How many of the first ids stand for ``text``."""
        size = len(text.encode("utf-8"))
        return int(np.searchsorted(np.cumsum(self.n_bytes[ids[:size]]), size)) + 1 if size else 0

    def decode(self, ids: np.ndarray) -> bytes:
        if len(ids) <= LEAF:
            return self.bpe.decode_bytes(ids.tolist())
        half = len(ids) // 2
        return self.decode(ids[:half]) + self.decode(ids[half:])


def stable_window(text: str, cut: int) -> tuple[int, int]:
    """The ends of the smallest window around ``cut`` that is tried and has stable ends."""
    start, size = 0, 32
    while size < cut:
        if found := _STABLE.search(text, cut - size, cut):
            start = found.end()
            break
        size *= 2
    found = _STABLE.search(text, cut)
    return start, found.end() if found else len(text)


@lru_cache(maxsize=2)
def tokenizer(ranks_path: str) -> Tokenizer:
    return Tokenizer(ranks_path)


def ranks_path(path: str | None = None) -> str:
    """``path``, or the default vocabulary in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)


def encode(text: Column, path: str | None = None) -> Column:
    """The token ids of a text column; a null text is empty. Every executor must have the ranks file."""
    ranks = ranks_path(path)

    @F.pandas_udf("array<int>")
    def ids(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: tokenizer(ranks).encode(t or ""))

    return ids(text)


def decode(ids: Column, path: str | None = None) -> Column:
    """The bytes that token ids stand for; null ids give no bytes."""
    ranks = ranks_path(path)

    @F.pandas_udf("binary")
    def data(tokens: pd.Series) -> pd.Series:
        return tokens.map(lambda t: b"" if t is None else tokenizer(ranks).decode(np.asarray(t)))

    return data(ids)


def token_digests(docs: DataFrame, path: str | None = None, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256`` of every document, through ids and back.

    A null text is empty and has no tokens. Repeated rows are returned as they come; of the other columns
    only those in ``keep`` are returned.
    """
    ranks = ranks_path(path)

    @F.pandas_udf("n_tokens bigint, ids_sha256 string, decoded_sha256 string")
    def digests(texts: pd.Series) -> pd.DataFrame:
        bpe, rows = tokenizer(ranks), []
        for text in texts:
            ids = bpe.encode(text or "")
            data = hashlib.sha256(bpe.decode(ids)).hexdigest()
            rows.append((len(ids), hashlib.sha256(ids.astype("<u4").tobytes()).hexdigest(), data))
        return pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select(*keep, digests("text").alias("d")).select(*keep, "d.*")


def tokenized_documents(spark, sf_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to."""
    return token_digests(spark.read.parquet(f"{sf_dir}/documents.parquet"))
