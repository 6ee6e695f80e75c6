"""Byte-level BPE ids of whole corpora.

The words of all texts are counted first.  Frequent ones are encoded once and
shared with every task; rare ones are encoded where they stand, so no text and
no word list has to be stored or sent between tasks.
"""

from __future__ import annotations

import base64
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linewise.llm.steps import sliced, written

#: How published byte-level vocabularies of this kind split text into words.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ids from a rank file (base64, blank, id a line)."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(maxsize=1)
def _merges(path: str) -> tiktoken.Encoding:
    return tiktoken.Encoding("word", pat_str=r"(?s).+", mergeable_ranks=read_ranks(path), special_tokens={})


@lru_cache(maxsize=1)
def _tokens(path: str) -> pa.Array:
    """The bytes of every id, at its place."""
    tokens = {rank: token for token, rank in read_ranks(path).items()}
    return pa.array([tokens.get(i) for i in range(max(tokens, default=-1) + 1)], pa.binary())


class _Known(dict):
    """Ids of frequent words, as bytes; other words are encoded when asked for."""

    def __init__(self, words: pa.Table, ranks: str):
        super().__init__(zip(words["word"].to_pylist(), words["ids"].to_pylist()))
        self.merges = _merges(ranks).encode_ordinary

    def __missing__(self, word: str) -> bytes:
        return np.array(self.merges(word), "<i4").tobytes()


def frequent_words(docs: DataFrame, ranks: str, pattern: str = PATTERN, share: int = 1 << 20, longest: int = 64) -> DataFrame:
    """(word, ids): the words that make up at least one in ``share`` of all
    counted words, and their ids as bytes.

    There are at most ``share`` of them, so they fit every machine.  Tasks
    count no words that they met once or that are over ``longest`` characters.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, counts = regex.compile(pattern).findall, Counter()

        def met() -> pa.RecordBatch:
            often = {word: n for word, n in counts.items() if n > 1 and len(word) <= longest}
            counts.clear()
            return pa.RecordBatch.from_arrays([pa.array(often.keys(), pa.string()), pa.array(often.values(), pa.int64())], ["word", "n"])

        for batch in sliced(batches):
            for text in batch.column(0):
                counts.update(split(text.as_py()))
                if len(counts) > 1 << 19:
                    yield met()
        yield met()

    @F.arrow_udf("binary")
    def encoded(words: pa.Array) -> pa.Array:
        merges = _merges(ranks).encode_ordinary
        return pa.array([np.array(merges(word), "<i4").tobytes() for word in words.to_pylist()], pa.binary())

    counts = docs.where("text is not null").select("text").mapInArrow(counted, "word string, n long")
    words = written(counts.groupBy("word").agg(F.sum("n").alias("n")), "words")
    total = words.agg(F.sum("n")).first()[0] or 0
    return words.where(F.col("n") * share >= total).select("word", encoded("word").alias("ids"))


def encode(docs: DataFrame, ranks: str, pattern: str = PATTERN) -> DataFrame:
    """(doc_id, ids): the ids of every text, as an array of int.

    ``ranks`` is the path of the rank file on every machine.  Each match of
    ``pattern`` is encoded separately and no text is a special token.  Null
    and empty texts have no ids.  Every row gives one, with a null or
    repeated doc_id too.
    """
    frequent = frequent_words(docs, ranks, pattern).toArrow()

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, ids_of = regex.compile(pattern).findall, _Known(frequent, ranks).__getitem__
        for batch in sliced(batches, 1 << 20):
            ids = [b"".join(map(ids_of, split(text.as_py()))) for text in batch.column(1)]
            ends = np.cumsum([0, *(len(i) // 4 for i in ids)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(ids), "<i4")))], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit(""))).mapInArrow(encoded, "doc_id long, ids array<int>")


def with_decoded(encodings: DataFrame, ranks: str, name: str = "decoded") -> DataFrame:
    """``encodings`` with a binary column ``name``: the bytes of its ``ids``.

    The token-byte table is as small as the vocabulary, so it is joined on
    the map side.  An id that it lacks fails the job; no ids give no bytes.
    """
    @F.arrow_udf("binary")
    def decoded(ids: pa.Array) -> pa.Array:
        tokens = _tokens(ranks).take(ids.flatten())
        if tokens.null_count:
            raise KeyError("an id without a token")
        ends = np.cumsum([0, *pc.list_value_length(ids).to_pylist()]).astype(np.int32)
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(ends), tokens), b"")

    return encodings.withColumn(name, decoded("ids"))
