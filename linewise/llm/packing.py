"""Packing tokenised documents into training sequences by vector best fit."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from unicodedata import is_normalized, normalize

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from linewise.llm.steps import sliced, written

END_ID = 0
#: Bytes of words and their ids that a worker remembers, about.
REMEMBERED = 1 << 25
#: Symbols that often close a word; none begins a contraction.
SYMBOLS = ".,;:!?|%&$*#"


class WordEncoder:
    """Ids of whole texts for a tokenizer that drops white space and case.

    Such a tokenizer treats what stands between two spaces on its own, and
    letters apart from symbols after them, so each distinct stretch is
    encoded once and remembered.  Ids are little-endian unsigned 32-bit.
    """

    def __init__(self, path: str) -> None:
        self.tokenizer, self.known, self.held = Tokenizer.from_file(path), {}, 0
        vocabulary = self.tokenizer.get_vocab()
        self.closes = np.zeros(max(vocabulary.values()) + 1, bool)
        self.closes[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        # The same merges for words of letters, with a line feed as word end:
        # ids are in merge order, so they serve as ranks.
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in shown]
        byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
        ranks = {bytes(byte[c] for c in token.removesuffix("</w>")) + b"\n" * token.endswith("</w>"): i
                 for token, i in vocabulary.items() if not token.startswith("<|")}
        self.letters = tiktoken.Encoding("letters", pat_str=r"[^\n]+\n", mergeable_ranks=ranks, special_tokens={})

    def encode(self, texts: list[str]) -> list[bytes]:
        # Only A-Z are folded here; special tokens are matched before folding.
        folded = [text if "<|" in text else text.encode().lower().decode() for text in texts]
        split = [text.replace("\n", " ").split(" ") for text in folded]
        if self.held > REMEMBERED:
            self.known.clear()
            self.held = 0
        new = {word for word in set().union(*split) if word not in self.known}
        ends = {}
        for word in new:
            stem = word.rstrip(SYMBOLS)
            # Some letters are taken apart into one and a mark, which would go with the symbols.
            if len(stem) < len(word) and normalize("NFC", stem[-1:]).lower()[-1:].isalpha():
                ends[word] = stem, word[len(stem):]
        single = [word for word in new.difference(ends).union(*ends.values()) if word not in self.known]
        letters = [w for w in single if w.isalpha() and w == w.lower() and is_normalized("NFC", w)]
        for part in (letters[i:i + 2000] for i in range(0, len(letters), 2000)):
            self.known.update(zip(part, self._encode_letters(part)))
        self.known.update((word, self._encode(word)) for word in single if word not in self.known)
        for word, (stem, end) in ends.items():
            self.known[word] = self.known[stem] + self.known[end]
        self.held += sum(120 + 2 * len(word) for word in new)
        return [b"".join(map(self.known.__getitem__, words)) for words in split]

    def _encode(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _encode_letters(self, words: list[str]) -> list[bytes]:
        """Ids of words of letters alone, each up to the first id that closes one."""
        ids = np.array(self.letters.encode_ordinary("\n".join([*words, ""])), "<u4")
        ends = (4 * (np.flatnonzero(self.closes[ids]) + 1)).tolist()
        data = ids.tobytes()
        return [data[a:b] for a, b in zip([0, *ends], ends)]


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """One encoder per Python worker, so that its tasks share what is remembered."""
    return WordEncoder(path)


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 2048) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32) of every document.

    A document is its text's ids and an end id; only one longer than
    ``capacity`` is cut, and only its last piece is shorter.  A null text
    counts as empty and has the end id alone.
    """
    names = ["doc_id", "piece", "start", "length", "ids_crc32"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task a core
        encoder, step = word_encoder(tokenizer), 4 * capacity
        for part in sliced(batches, 1 << 21):
            rows = []
            for doc, ids in zip(part.column(0).to_pylist(), encoder.encode(part.column(1).to_pylist())):
                ids += END_ID.to_bytes(4, "little")
                rows += [(doc, at // step, at // 4, len(ids[at:at + step]) // 4, zlib.crc32(ids[at:at + step]))
                         for at in range(0, len(ids), step)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int32() if n == "piece" else pa.int64()) for n, c in zip(names, zip(*rows))], names)

    return docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit(""))).mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def best_fit(items: np.ndarray, capacities: np.ndarray, weights: np.ndarray, rule: str = "norm") -> np.ndarray:
    """The bin of each item, none over any of the capacities.

    ``items`` has a row of demands per item, largest first.  Each goes to
    the open bin that holds it and whose room, as shares of the capacities,
    either is left with the smallest weighted ``norm`` or has the largest
    weighted ``dot`` product with the demands; if none holds it, it opens one.
    An item over a capacity by itself stays alone.
    """
    share = items / capacities
    chosen = np.empty(len(items), np.int64)
    room, bins, used, opened = np.empty((len(items) + 1, items.shape[1])), np.empty(len(items) + 1, np.int64), 0, 0
    least = np.minimum.accumulate(share[::-1])[::-1] if len(items) else share
    slack = 1e-12
    for i, need in enumerate(share):
        if i % 256 == 0:  # bins too full for anything still to come are closed
            live = (room[:used] + slack >= least[i]).all(axis=1)
            kept = int(live.sum())
            room[:kept], bins[:kept], used = room[:used][live], bins[:used][live], kept
        left = room[:used] - need
        fits = np.flatnonzero((left >= -slack).all(axis=1))
        if len(fits):
            value = left[fits] ** 2 @ weights if rule == "norm" else -(room[fits] @ (weights * need))
            at = fits[np.argmin(value)]
        else:
            at, room[used], bins[used], used, opened = used, 1.0, opened, used + 1, opened + 1
        room[at] -= need
        chosen[i] = bins[at]
    return chosen


def pack(pieces: DataFrame, capacity: int = 2048, most_documents: int | None = None, most_cost: float | None = None,
         weights: tuple[float, float, float] = (1.0, 0.0, 0.0), rule: str = "norm", shard: int = 40_000) -> DataFrame:
    """``pieces`` with sequence_id and offset: its sequence and place there.

    No sequence holds more than ``capacity`` tokens, ``most_documents``
    pieces or an attention cost (sum of squared lengths) of ``most_cost``.
    Full pieces are sequences of their own.  The rest are packed in shards
    of about ``shard`` pieces drawn alike from all lengths, each at most a
    few sequences worse than packing all at once.
    """
    pieces = written(pieces, "pieces")
    shards = pieces.where(F.col("length") < capacity).count() // shard + 1
    limits = np.array([capacity, most_documents or capacity, most_cost or float(capacity) ** 2])

    def packed(table: pa.Table) -> pa.Table:
        table = table.sort_by([("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")])
        length = table["length"].to_numpy()
        bins = best_fit(np.stack((length, np.ones_like(length), length ** 2), 1).astype(float), limits, np.array(weights), rule)
        order = np.argsort(bins, kind="stable")
        ends = np.cumsum(length[order])
        first = np.concatenate(([True], np.diff(bins[order]) != 0))
        begins = (ends - length[order])[np.maximum.accumulate(np.where(first, np.arange(len(order)), 0))]
        offset = np.empty_like(length)
        offset[order] = ends - length[order] - begins
        number = table["shard"].to_numpy() + bins * (shards + 1)
        return (table.drop_columns(["shard"]).append_column("sequence_id", pa.array(number))
                .append_column("offset", pa.array(offset)))

    columns = ", ".join(f"{name} {kind}" for name, kind in pieces.dtypes)
    short = (pieces.where(F.col("length") < capacity)
             .withColumn("shard", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(shards)))
             .groupBy("shard").applyInArrow(packed, f"{columns}, sequence_id long, offset long"))
    # Packed sequences have numbers from 0 up, full pieces negative ones.
    whole = pieces.where(F.col("length") >= capacity).select(
        "*", (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return short.unionByName(whole)
