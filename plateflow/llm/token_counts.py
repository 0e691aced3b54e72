"""Counts the tokens of texts with a SentencePiece vocabulary.

Texts are encoded in batches inside Arrow functions, and only lengths come
back. A text is split at safe boundaries first: at a single space between two
other characters. No vocabulary piece holds a space after another character,
and the encoder puts one space before what it is given, so the parts have the
same tokens alone as in the whole text. Parts that a batch repeats are encoded
once. Very long texts therefore cost no more memory than short ones.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LIMIT = 4096
BATCH_BYTES = 1 << 20
_SAFE = re.compile("(?<=[^ ▁]) (?=[^ ▁])")
_SPACE = "▁"


def split_safely(text: str) -> list[str]:
    """Parts of a text whose token counts add up to that of the whole."""
    if not text:
        return []
    if "  " in text or _SPACE in text or text[0] == " " or text[-1] == " ":
        return _SAFE.split(text)
    return text.split(" ")


def boundaries_are_safe(encoder: sentencepiece.SentencePieceProcessor) -> bool:
    """Whether the vocabulary has no piece with a space after another character."""
    return not any(_SPACE in encoder.id_to_piece(i).lstrip(_SPACE) for i in range(encoder.get_piece_size()))


class _Counter:
    """Token counts of text parts; remembers up to `keep` of them."""

    def __init__(self, model: bytes, keep: int = 500_000):
        self.encoder = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.split = split_safely if boundaries_are_safe(self.encoder) else lambda text: [text]
        self.known: dict[str, int] = {}
        self.keep = keep

    def count(self, texts: list[str]) -> list[int]:
        parts = [self.split(x) for x in texts]
        if len(self.known) > self.keep:
            self.known = {}
        new = list({p for x in parts for p in x if p not in self.known})
        self.known.update(zip(new, map(len, self.encoder.encode(new, num_threads=1)), strict=True))
        return [int(np.fromiter(map(self.known.__getitem__, x), np.int64, len(x)).sum()) for x in parts]


def _by_bytes(texts: list[str], most: int) -> Iterator[list[str]]:
    """Consecutive texts in batches of about `most` characters."""
    batch, size = [], 0
    for text in texts:
        batch.append(text)
        size += len(text)
        if size >= most:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def token_counter(model_path: str, batch_bytes: int = BATCH_BYTES) -> Callable[[Column], Column]:
    """A column function that counts the tokens of a text column; null counts 0.

    `model_path` is read here, once; tasks get the vocabulary itself, so the
    file need not exist on other machines.
    """
    with open(model_path, "rb") as file:
        model = file.read()

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = _Counter(model)
        for texts in batches:
            whole = texts.fillna("").tolist()
            yield pd.Series([n for batch in _by_bytes(whole, batch_bytes) for n in counter.count(batch)], dtype="int64")

    return count


def count_tokens(docs: DataFrame, model_path: str, text: str = "text", limit: int = LIMIT) -> DataFrame:
    """`docs` with n_bytes (UTF-8), n_tokens and over_limit (more than `limit` tokens).

    Begin, end and special tokens are not added, and their names inside a text
    are ordinary text. Null and empty texts have 0 bytes and 0 tokens. Columns
    of those three names in `docs` are replaced.
    """
    counted = docs.withColumns({
        "n_bytes": F.coalesce(F.octet_length(F.col(text)), F.lit(0)).cast("long"),
        "n_tokens": token_counter(model_path)(F.col(text)),
    })
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def run_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of each document, and whether it is beyond a context of 4,096 tokens."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    counted = count_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return counted.select("doc_id", "n_bytes", "n_tokens", "over_limit")
