"""Near duplicates by SimHash fingerprints and BK-trees.

A document's fingerprint is the bitwise majority of its shingles' hashes.
Fingerprints within a few differing bits are linked, and linked documents
form one component.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linewise.llm.components import component_labels
from linewise.session import ensure_checkpoint_dir

BITS = 64
#: Fingerprints that one tree holds at most; larger shards are split again.
TREE_SIZE = 2000


def fingerprint(text: bytes, shingle: int = 3, seed: int = 42) -> int:
    """Majority of the XXH64 bits of all word shingles, repeats included.

    A-Z are lower-cased and words are separated by ASCII white space.  Fewer
    words than a shingle are hashed as one; no words give zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    digest = xxhash.xxh64_intdigest
    shingles = (zip(*(islice(words, i, None) for i in range(shingle))) if len(words) >= shingle else [words])
    hashes = np.fromiter((digest(s, seed) for s in map(b" ".join, shingles)), dtype="<u8")
    counts = np.zeros(BITS, np.int64)
    for part in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[part:part + (1 << 16)].view(np.uint8), bitorder="little").reshape(-1, BITS)
        counts += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """(doc_id, fp): the fingerprint of every whole text as a signed long; ids are of any type that sorts."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t.as_py() or b"", shingle) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.array(prints, "<u8").view("<i8"))], ["doc_id", "fp"])

    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(hashed, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, fp long")


class BKTree:
    """Integers under Hamming distance: a child hangs on its parent by the
    distance between the two, so a search follows only the edges whose
    distance lies within the radius of the query's own."""

    def __init__(self) -> None:
        self.root: tuple[int, dict] | None = None

    def add(self, value: int) -> None:
        if self.root is None:
            self.root = (value, {})
            return
        node = self.root
        while (distance := (node[0] ^ value).bit_count()):
            child = node[1].get(distance)
            if child is None:
                node[1][distance] = (value, {})
                return
            node = child

    def within(self, value: int, radius: int) -> list[int]:
        found, waiting = [], [self.root] if self.root else []
        while waiting:
            held, children = waiting.pop()
            distance = (held ^ value).bit_count()
            if distance <= radius:
                found.append(held)
            for edge, child in children.items():
                if distance - radius <= edge <= distance + radius:
                    waiting.append(child)
        return found


def shard_links(values: list[int], radius: int) -> list[tuple[int, int]]:
    """Links (value, other) that join everything within ``radius`` in one
    shard: each value links to one earlier value of every group it touches,
    so copies of a passage give links in proportion to their number."""
    tree, parent, links = BKTree(), {}, []

    def top(x: int) -> int:
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    for value in values:
        parent[value] = value
        for other in tree.within(value, radius):
            if (a := top(value)) != (b := top(other)):
                parent[a] = b
                links.append((value, other))
        tree.add(value)
    return links


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _finer(mask: int, parts: int) -> list[int]:
    """The mask widened by each of ``parts`` even shares of its free bits."""
    free = [b for b in range(BITS) if not mask >> b & 1]
    return [mask | sum(1 << b for b in free[i::parts]) for i in range(parts)]


def fingerprint_links(prints: DataFrame, radius: int, tree_size: int = TREE_SIZE) -> DataFrame:
    """(src, dst): links joining all distinct ``fp`` within ``radius`` bits.

    Two fingerprints that differ in at most r bits agree on one of r + 1
    shares of the bits, so they meet in a shard that agrees on that share.
    A shard too large for one tree is split again by shares of its free
    bits, which keeps every pair together somewhere; once fewer than r + 1
    bits are free it has at most 2^r members.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [pair for shard in batch.column(0)
                     for pair in shard_links([v % (1 << BITS) for v in sorted(shard.as_py())], radius)]
            ends = np.array(found, "<u8").reshape(-1, 2).view("<i8")
            yield pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], ["src", "dst"])

    links, masks, waiting = None, [0], prints.select("fp", F.lit(0).cast("long").alias("mask"))
    while waiting is not None:
        finer = F.create_map(*[x for m in masks for x in (
            F.lit(_signed(m)).cast("long"), F.array(*[F.lit(_signed(f)).cast("long") for f in _finer(m, radius + 1)]))])
        masks = sorted({f for m in masks for f in _finer(m, radius + 1)})
        members = (waiting.select("fp", F.explode(finer[F.col("mask")]).alias("mask"))
                   .withColumn("shard", F.col("fp").bitwiseAND(F.col("mask"))))
        sizes = members.groupBy("mask", "shard").agg(F.count("*").alias("size")).where("size > 1")
        shared = members.join(sizes, ["mask", "shard"]).checkpoint()
        last = all(BITS - m.bit_count() <= max(radius, 10) for m in masks)
        fits = shared if last else shared.where(F.col("size") <= tree_size)
        found = (fits.groupBy("mask", "shard").agg(F.collect_set("fp").alias("values"))
                 .select("values").mapInArrow(search, "src long, dst long"))
        links = found if links is None else links.unionByName(found)
        rest = shared.where(F.col("size") > tree_size).select("fp", "mask")
        waiting = None if last or rest.isEmpty() else rest
    return links.distinct()


def simhash_components(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs``.

    Fingerprints (16 lowercase hex digits) with at most ``radius`` differing
    bits are linked; component_id is the smallest doc_id reachable by links.
    Null and empty texts have fingerprint zero and are linked like others.
    Copies share a fingerprint and take part in the search once.  A null
    doc_id belongs to its component but never names it while another id can.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    prints = fingerprints(docs, shingle).checkpoint()
    distinct = prints.groupBy("fp").agg(F.min("doc_id").alias("first")).checkpoint()
    links = fingerprint_links(distinct, radius)
    labels = component_labels(distinct.select(F.col("fp").alias("id"), F.col("first").alias("label")), links)
    return prints.join(labels.withColumnRenamed("id", "fp"), "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), F.col("label").alias("component_id"))
