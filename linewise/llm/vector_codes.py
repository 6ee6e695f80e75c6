"""Embeddings as a byte per part: the nearest entry of that part's codebook.

Codebooks are fitted by Lloyd's rounds.  Few entries move late in a fit, so a
part whose entry stayed where it was is compared with the moved ones only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linewise.llm.steps import written
from linewise.llm.whole_vectors import binaries, products, rows_of, usable, whole


def distances(x: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distances of every row to every entry."""
    square = lambda rows: (rows.astype(np.int64) ** 2).sum(axis=1)
    return square(x)[:, None] + square(entries) - 2 * products(x, entries)


def assign(x: np.ndarray, entries: np.ndarray, moved: np.ndarray | None = None, code: np.ndarray | None = None,
           error: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """(nearest entry, squared distance to it) of each row, ties to the lower index.

    With ``moved``, the entries that changed since ``code`` and ``error``
    were found, rows of unmoved entries look at the moved ones alone.
    """
    if moved is None:
        found = distances(x, entries)
        code = found.argmin(axis=1)
        return code, found[np.arange(len(x)), code]
    code, error, active = code.copy(), error.copy(), np.flatnonzero(moved)
    lost = moved[code]
    if lost.any():
        code[lost], error[lost] = assign(x[lost], entries)
    rest = np.flatnonzero(~lost)
    if len(active) and len(rest):
        best, gap = assign(x[rest], entries[active])
        best = active[best]
        nearer = (gap < error[rest]) | (gap == error[rest]) & (best < code[rest])
        code[rest[nearer]], error[rest[nearer]] = best[nearer], gap[nearer]
    return code, error


def compress(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2,
             keep: tuple[str, ...] = ()) -> tuple[DataFrame, np.ndarray]:
    """(vec_id, keep..., codes, error) and the codebooks [part, entry, position].

    A component x counts as floor(256 * x), up to 2**27 either way.  Vectors
    that are null or empty or hold null or non-finite components are left
    out; the others have one length, a multiple of ``parts``.  ``codes`` has
    a byte per part, ``error`` is the squared distance to the entries it
    names.  Codebooks start as the parts of the first ``entries`` vec_ids
    (fewer if there are fewer rows; repeated ids count each time).  A round
    moves each entry to the floor of the mean of its parts.
    """
    rows = vectors.where(usable()).select("vec_id", *keep, "embedding")
    first = rows.orderBy("vec_id", "embedding").limit(entries).select("embedding").toArrow()["embedding"].combine_chunks()
    width = whole(first).shape[1] if len(first) else parts
    if width % parts or entries > 256:
        raise ValueError(f"{width} components cannot be cut into {parts} parts, or {entries} entries not be named by a byte")
    books = (whole(first) if len(first) else np.zeros((0, width), np.int32)).reshape(-1, parts, width // parts).swapaxes(0, 1)
    names, types = ["vec_id", *keep], dict(rows.dtypes)
    schema = ", ".join(f"`{name}` {types[name]}" for name in names)

    def assigned(books: np.ndarray, before: np.ndarray | None, last: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if not batch.num_rows:
                    continue
                x = whole(batch["embedding"]) if before is None else rows_of(batch["x"], "<i4")
                code, error = np.empty((len(x), parts), np.uint8), np.empty((len(x), parts), np.int64)
                if before is not None:
                    codes, errors, moved = rows_of(batch["codes"], "u1"), rows_of(batch["errors"], "<i8"), (books != before).any(axis=2)
                for p, part in enumerate(np.split(x, parts, axis=1)):
                    known = () if before is None else (moved[p], codes[:, p].astype(np.int64), errors[:, p])
                    code[:, p], error[:, p] = assign(part, books[p], *known)
                out = [batch[name] for name in names] + [binaries(code)]
                out += [pa.array(error.sum(axis=1))] if last else [binaries(error), binaries(x)]
                yield pa.RecordBatch.from_arrays(out, [*names, "codes", *(["error"] if last else ["errors", "x"])])

        return run

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((parts, books.shape[1], width // parts + 1), np.int64)  # the last column counts
        for batch in batches:
            if batch.num_rows:
                code, x = rows_of(batch["codes"], "u1"), rows_of(batch["x"], "<i4")
                for p, part in enumerate(np.split(x, parts, axis=1)):
                    order = np.argsort(code[:, p], kind="stable")
                    used, begin = np.unique(code[order, p], return_index=True)
                    ones = np.ones((len(x), 1), np.int64)
                    total[p, used] += np.add.reduceat(np.concatenate((part, ones), axis=1)[order].astype(np.int64), begin)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total.ravel()[at])], ["at", "total"])

    before, state = None, rows
    for _ in range(rounds):
        state = written(state.mapInArrow(assigned(books, before, False), f"{schema}, codes binary, errors binary, x binary"), "codes")
        sums = state.select("codes", "x").mapInArrow(summed, "at long, total long").groupBy("at").agg(F.sum("total").alias("total")).toArrow()
        total = np.zeros(parts * books.shape[1] * (width // parts + 1), np.int64)
        total[sums["at"].to_numpy()] = sums["total"].to_numpy()
        total = total.reshape(parts, books.shape[1], width // parts + 1)
        count = total[:, :, -1:]
        before, books = books, np.where(count > 0, total[:, :, :-1] // np.maximum(count, 1), books).astype(np.int32)
    return written(state.mapInArrow(assigned(books, before, True), f"{schema}, codes binary, error long"), "codes"), books
