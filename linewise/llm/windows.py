"""Repeated fixed-length windows across a corpus, found shard by shard.

A window is ``size`` consecutive symbols (bytes or words) of one text.  To
compare all windows without comparing all texts, every window is sent to a
shard chosen by its own content: the smallest hash among the short grams
inside it, its anchor.  Equal windows have equal anchors.  Neighbouring
windows mostly share one, so they travel together as one segment of text,
and only segments whose anchor occurs more than once travel at all.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linewise.llm.steps import sliced, written

#: Symbols hashed at a time; longer texts are read in overlapping pieces.
PIECE = 1 << 22
#: Anchors in more texts than this send every window by its own hash.
COMMON = 5000
LAST_ID = (1 << 63) - 1


@dataclass(frozen=True)
class Unit:
    """What a window is made of, and how long it and its grams are."""
    words: bool
    size: int
    gram: int  # a power of two below size
    within: bool  # whether a repeat inside one document counts

    def split(self, text: bytes) -> bytes | list[bytes]:
        return text.split() if self.words else text

    def join(self, parts: bytes | list[bytes]) -> bytes:
        return b" ".join(parts) if self.words else parts

    def symbols(self, parts: bytes | list[bytes]) -> np.ndarray:
        if not self.words:
            return np.frombuffer(parts, np.uint8)
        known = {word: xxhash.xxh64_intdigest(word) for word in set(parts)}
        return np.fromiter(map(known.__getitem__, parts), np.uint64, len(parts))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def anchor_runs(symbols: np.ndarray, unit: Unit) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(anchor, first window, windows) of each run of windows with one anchor."""
    found = []
    for base in range(0, max(len(symbols) - unit.size + 1, 0), PIECE):
        grams = _mixed(symbols[base:base + PIECE + unit.size - 1].astype(np.uint64) + np.uint64(1))
        width, factor = 1, np.uint64(0xD6E8FEB86659FD93)
        while width < unit.gram:
            grams = grams[:-width] * factor + grams[width:]
            width, factor = 2 * width, np.uint64(int(factor) ** 2 % (1 << 64))
        grams = _mixed(grams)
        # The smallest hash with its place: of equal ones the first counts.
        least = (grams & ~np.uint64((1 << 24) - 1)) | np.arange(len(grams), dtype=np.uint64)
        reach, width = unit.size - unit.gram + 1, 1
        while 2 * width <= reach:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        if width < reach:
            least = np.minimum(least[:width - reach], least[reach - width:])
        starts = np.concatenate(([0], np.flatnonzero(least[1:] != least[:-1]) + 1))
        places = (least[starts] & np.uint64((1 << 24) - 1)).astype(np.int64)
        found.append((grams[places].view(np.int64), starts + base, np.diff(starts, append=len(least))))
    if not found:
        return (np.zeros(0, np.int64),) * 3
    return tuple(np.concatenate(x) for x in zip(*found))


def _arrow(fields: dict[str, tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in fields.values()], list(fields))


def _anchors(texts: DataFrame, unit: Unit) -> DataFrame:
    """(anchor, text_key, runs): how often each text has each anchor."""
    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in sliced(batches):
            anchors, keys, runs = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                if key not in seen:
                    seen.add(key)
                    found, n = np.unique(anchor_runs(unit.symbols(unit.split(text.as_py())), unit)[0], return_counts=True)
                    anchors.append(found)
                    keys.append(np.full(len(found), key))
                    runs.append(n if unit.within else np.ones(len(found), np.int64))
            yield _arrow({"anchor": (np.concatenate(anchors), pa.int64()), "text_key": (np.concatenate(keys), pa.int64()),
                          "runs": (np.concatenate(runs), pa.int64())})

    return texts.select("text_key", "bytes").mapInArrow(listed, "anchor long, text_key long, runs long")


def _segments(texts: DataFrame, unit: Unit) -> DataFrame:
    """(shard_key, segment, id, text_key, starts): the text of every run
    with a listed anchor; a segment repeated within its text comes once."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            rows: list[tuple] = []
            for row in batch.to_pylist():
                parts = unit.split(row["bytes"])
                anchors, starts, windows = anchor_runs(unit.symbols(parts), unit)
                own: dict[tuple, list[int]] = {}
                common = set(row["common"])
                wanted = np.flatnonzero(np.isin(anchors, np.array(row["rare"] + row["common"], np.int64)))
                for a, s, n in zip(anchors[wanted].tolist(), starts[wanted].tolist(), windows[wanted].tolist()):
                    if a not in common:
                        own.setdefault((a, unit.join(parts[s:s + n + unit.size - 1])), []).append(s)
                        continue
                    for i in range(s, s + n):
                        window = unit.join(parts[i:i + unit.size])
                        own.setdefault((xxhash.xxh64_intdigest(window) >> 1, window), []).append(i)
                rows += [(*k, row["id"], row["text_key"], v) for k, v in own.items()]
                if len(rows) > 50_000:
                    yield packed(rows)
                    rows = []
            yield packed(rows)

    def packed(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows)) or [[]] * 5
        kinds = (pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.list_(pa.int64()))
        return _arrow(dict(zip(("shard_key", "segment", "id", "text_key", "starts"), zip(columns, kinds))))

    return texts.mapInArrow(cut, "shard_key long, segment binary, id long, text_key long, starts array<long>")


def merged(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Touching and overlapping spans joined, in order."""
    if not len(starts):
        return starts, ends
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    new = np.concatenate(([True], starts[1:] > reach[:-1]))
    return starts[new], reach[np.append(np.flatnonzero(new)[1:] - 1, len(reach) - 1)]


def remove_repeats(docs: DataFrame, unit: Unit, later: Callable[[list[bytes], np.ndarray, np.ndarray], list[np.ndarray]],
                   shard_bytes: int = 1 << 20) -> DataFrame:
    """Remove what is covered by windows that also start earlier.

    Returns a row for every input row: doc_id, text_key (xxhash64 of the
    text), n_symbols, n_removed, spans (array of removed [start, end)) and
    kept (binary).  Earlier means in a row with a smaller doc_id or, where
    the unit says so, at a smaller place of the same document; windows are
    judged on the input.  Null texts are empty, null ids come last, and rows
    repeated with one id and text are one document.

    ``later(segments, ids, starts)`` is the index over one shard: for each
    segment it returns the windows, by number, that also start earlier.
    Only the first holder of a segment is indexed; for all others every
    window of it is a repeat, so widely shared passages cost one row a task.
    """
    text = F.coalesce("text", F.lit(""))
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_ID)).alias("id"),
                        F.xxhash64(text).alias("text_key"), text.cast("binary").alias("bytes"))
    known = texts.select("id", "text_key", F.sha2("bytes", 256).alias("sha")).distinct()
    known = written(known, "texts")
    firsts = known.groupBy("sha").agg(F.min("id").alias("first"), F.first("text_key").alias("text_key"))
    anchors = written(_anchors(texts, unit), "anchors")
    shared = anchors.groupBy("anchor").agg(F.sum("runs").alias("runs")).where("runs > 1")
    wanted = (anchors.join(shared.withColumnRenamed("runs", "all"), "anchor")
              .groupBy("text_key").agg(F.collect_set(F.expr(f"if(all <= {COMMON}, anchor, null)")).alias("rare"),
                                       F.collect_set(F.expr(f"if(all > {COMMON}, anchor, null)")).alias("common"))
              .join(firsts.select(F.col("first").alias("id"), "text_key"), "text_key"))
    segments = written(_segments(texts.join(written(wanted, "wanted"), ["id", "text_key"]), unit), "segments")

    holders = written(segments.groupBy("shard_key", "segment")
                      .agg(F.min(F.struct("id", "text_key", "starts")).alias("holder"))
                      .select("shard_key", "segment", "holder.*"), "holders")
    volume = holders.agg(F.sum(F.length("segment"))).first()[0] or 0
    shards = int(volume // shard_bytes) + 1

    def indexed(table: pa.Table) -> pa.Table:
        # Equal windows have equal anchors, so a segment alone under its
        # anchor shares no window with any other.
        _, at, n = np.unique(table["shard_key"].to_numpy(), return_inverse=True, return_counts=True)
        table = table.filter(pa.array(n[at] > 1))
        pieces, starts = table["segment"].to_pylist(), table["starts"].to_pylist()
        found = later(pieces, table["id"].to_numpy(), np.array([s[0] for s in starts], np.int64))
        rows = []
        for i, windows in enumerate(found):
            if len(windows):
                begin, end = merged(windows, windows + unit.size)
                rows += [(i, s + b, s + e) for s in starts[i] for b, e in zip(begin.tolist(), end.tolist())]
        at, begin, end = np.array(rows, np.int64).reshape(-1, 3).T
        return pa.table({"id": table["id"].take(pa.array(at)), "text_key": table["text_key"].take(pa.array(at)),
                         "start": begin, "end": end})

    spans = "id long, text_key long, start long, end long"
    partial = (holders.groupBy(F.pmod(F.xxhash64("shard_key"), F.lit(shards)).alias("shard"))
               .applyInArrow(indexed, spans))
    length = F.size(F.split(F.col("segment").cast("string"), " ")) if unit.words else F.length("segment")
    place = ["shard_key", "id", "text_key", F.col("starts")[0].alias("at")]
    repeats = (segments.select(*place, "starts", length.alias("n"))
               .join(holders.select(*place), ["shard_key", "id", "text_key", "at"], "left_anti"))
    if unit.within:
        again = holders.where("size(starts) > 1").select(*place, F.expr("slice(starts, 2, size(starts))").alias("starts"), length.alias("n"))
        repeats = repeats.unionByName(again)
    found = partial.unionByName(repeats.select("id", "text_key", F.explode("starts").alias("start"), "n")
                                .selectExpr("id", "text_key", "start", "start + n as end"))
    spans_of = written(found.groupBy("id", "text_key").agg(
        F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends")), "spans")
    marks = (known.join(firsts.select("sha", "first"), "sha")
             .select("id", "text_key", (F.col("id") > F.col("first")).alias("copy"))
             .join(spans_of, ["id", "text_key"], "left"))

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            rows = []
            for row in batch.to_pylist():
                parts = unit.split(row["bytes"])
                if row["copy"] and len(parts) >= unit.size:
                    begin, end = np.array([0]), np.array([len(parts)])
                else:
                    begin, end = merged(np.array(row["starts"] or [], np.int64), np.array(row["ends"] or [], np.int64))
                begin, end = begin.tolist(), end.tolist()
                left = [parts[a:b] for a, b in zip([0, *end], [*begin, len(parts)])]
                kept = b" ".join(w for x in left for w in x) if unit.words else b"".join(left)
                rows.append({"id": row["id"], "text_key": row["text_key"], "n_symbols": len(parts),
                             "n_removed": sum(end) - sum(begin), "kept": kept,
                             "spans": [{"start": a, "end": b} for a, b in zip(begin, end)]})
            yield pa.RecordBatch.from_pylist(rows, schema=schema)

    schema = pa.schema([("id", pa.int64()), ("text_key", pa.int64()), ("n_symbols", pa.int64()), ("n_removed", pa.int64()),
                        ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), ("kept", pa.binary())])
    result = texts.join(marks, ["id", "text_key"]).mapInArrow(
        strip, "id long, text_key long, n_symbols long, n_removed long, spans array<struct<start:long,end:long>>, kept binary")
    return result.select(F.expr(f"nullif(id, {LAST_ID})").alias("doc_id"), "text_key", "n_symbols", "n_removed", "spans", "kept")
