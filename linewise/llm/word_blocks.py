"""Documents as blocks: the distinct words of many texts, and their places.

A block lets every distinct word be handled once for thousands of documents,
and its documents be put together again from what was found for the words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linewise.llm.steps import written

PLACES = ["doc_ids", "lengths", "bytes", "places"]
WORDS = ["place", "word", "n"]


def split_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """(words in each text, all words): A-Z lower-cased, split at ASCII white space."""
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = lists.flatten()
    real = pc.not_equal(words, "")  # white space at either end of a text leaves an empty part
    before = np.concatenate(([0], np.cumsum(real.to_numpy(zero_copy_only=False))))
    return np.diff(before[lists.offsets.to_numpy()]), words.filter(real)


def word_blocks(docs: DataFrame, counts: Callable[[int | None], bool], documents: int = 20_000,
                size: int = 1 << 23) -> tuple[DataFrame, DataFrame]:
    """(block, doc_ids, lengths, bytes, places) and (block, place, word, n).

    The first has a row per block, of at most ``documents`` texts and about
    ``size`` bytes; null texts are empty.  The second has its distinct words,
    and how often each stands in the texts whose doc_id ``counts``.
    """
    def packed(number: int, batches: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts = (pa.concat_arrays([batch.column(i) for batch in batches]) for i in (0, 1))
        lengths, words = split_words(texts)
        ids, coded = ids.to_pylist(), words.dictionary_encode()
        at, words = coded.indices.to_numpy().astype("<u4"), coded.dictionary
        planes = at.view(np.uint8).reshape(-1, 4).T.tobytes()
        yield pa.RecordBatch.from_pylist([{"block": number, "doc_ids": ids, "lengths": lengths.tolist(), "bytes": len(planes),
                                           "places": pa.compress(planes, "zstd", asbytes=True)}], schema=rows)
        n = np.bincount(at[np.repeat(np.array([counts(doc) for doc in ids], bool), lengths)], minlength=len(words))
        found = {"block": pa.array(np.full(len(words), number)), "place": pa.array(np.arange(len(words), dtype=np.int32)),
                 "word": words, "n": pa.array(n)}
        yield pa.RecordBatch.from_arrays([found.get(f.name, pa.nulls(len(words), f.type)) for f in rows], schema=rows)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, waiting, texts, held = TaskContext.get().partitionId() << 32, [], 0, 0
        for batch in batches:
            begin = 0
            for end, length in enumerate(pc.binary_length(batch.column(1)).to_pylist(), 1):
                texts, held = texts + 1, held + length
                if texts == documents or held > size:
                    yield from packed(number, [*waiting, batch.slice(begin, end - begin)])
                    number, waiting, texts, held, begin = number + 1, [], 0, 0, end
            waiting.append(batch.slice(begin))
        if texts:
            yield from packed(number, waiting)

    rows = pa.schema([("block", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("bytes", pa.int64()),
                      ("places", pa.binary()), ("place", pa.int32()), ("word", pa.string()), ("n", pa.int64())])
    both = written(docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit(""))).mapInArrow(
        cut, "block long, doc_ids array<long>, lengths array<long>, bytes long, places binary, place int, word string, n long"), "blocks")
    return both.where("places is not null").select("block", *PLACES), both.where("word is not null").select("block", *WORDS)


def documents_of(row: dict) -> Iterator[tuple[int | None, np.ndarray]]:
    """(doc_id, places of its words) of a block, from its columns PLACES."""
    planes = np.frombuffer(pa.decompress(row["places"], row["bytes"], "zstd", asbytes=True), np.uint8)
    at = np.ascontiguousarray(planes.reshape(4, -1).T).view("<u4").ravel()
    return zip(row["doc_ids"], np.split(at, np.cumsum(row["lengths"])[:-1]))
