"""Near-duplicate embeddings by hierarchical navigable small-world graphs."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.dataset as ds
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linewise.llm.components import component_labels
from linewise.llm.steps import written
from linewise.session import ensure_checkpoint_dir

TOP, LAYER = 256, 16


def _unit(x: np.ndarray) -> np.ndarray:
    return (x / np.linalg.norm(x.astype(float), axis=1, keepdims=True)).astype(np.float32)


class SmallWorld:
    """Vectors linked to near and to far neighbours, for greedy search.

    Vectors are inserted in the given order, which should be random.  Layers
    are the graph as it stood when it had a fraction of them: a search looks
    through the first few vectors, then follows links layer by layer.
    """

    def __init__(self, vectors: np.ndarray, degree: int = 24) -> None:
        self.x, self.degree = _unit(vectors), degree
        self.links = np.full((len(vectors), degree), -1, np.int32)
        self.layers: list[np.ndarray] = []
        size = min(TOP, len(vectors))
        self._insert(0, size)
        while size < len(vectors):
            if size >= TOP * LAYER ** len(self.layers):
                self.layers.append(self._reachable(self.links[:size]))
            end = min(len(vectors), size + min(1024, size // 2))
            self._insert(size, end)
            size = end
        self.links = self._reachable(self.links)
        self.layers.append(self.links)

    @staticmethod
    def _reachable(links: np.ndarray) -> np.ndarray:
        """``links`` with one more column, which leads to vectors that no path
        from the first ones reaches: each hangs on a neighbour, or on the last one hung there."""
        reached = np.zeros(len(links), bool)

        def reach(new: np.ndarray) -> None:
            while len(new):
                reached[new] = True
                near = np.unique(links[new])
                new = near[(near >= 0) & ~reached[near]]

        reach(np.arange(min(TOP, len(links))))
        more = np.full(len(links), -1, np.int32)
        for vector in np.flatnonzero(~reached):
            if reached[vector]:
                continue
            near = links[vector][links[vector] >= 0]
            at = next((n for n in near.tolist() if reached[n]), 0)
            while more[at] >= 0:
                at = more[at]
            more[at] = vector
            reach(np.array([vector]))
        return np.concatenate((links, more[:, None]), 1)

    def _choose(self, own: np.ndarray, near: np.ndarray, sims: np.ndarray) -> np.ndarray:
        """The links to keep: neighbours nearer to the vector than to those
        kept before them, then the nearest others."""
        order = np.argsort(-sims, axis=1, kind="stable")
        near, sims = np.take_along_axis(near, order, 1), np.take_along_axis(sims, order, 1)
        between = self.x[near] @ self.x[near].transpose(0, 2, 1)
        kept = np.zeros(near.shape, bool)
        for j in range(near.shape[1]):
            kept[:, j] = ~(kept & (between[:, j] > sims[:, j, None])).any(axis=1)
        rank = np.argsort(~kept + 2 * (sims <= -2), axis=1, kind="stable")[:, :self.degree]
        chosen = np.where(np.take_along_axis(sims, rank, 1) > -2, np.take_along_axis(near, rank, 1), -1)
        return np.pad(chosen, ((0, 0), (0, self.degree - chosen.shape[1])), constant_values=-1)

    def _insert(self, begin: int, end: int) -> None:
        new = np.arange(begin, end)
        mates = self.x[new] @ self.x[new].T
        np.fill_diagonal(mates, -3)
        best = np.argsort(-mates, axis=1)[:, :self.degree]
        near, sims = new[best], np.take_along_axis(mates, best, 1)
        if begin:
            found, alike = self.search(self.x[new], 2 * self.degree, begin)
            near, sims = np.concatenate((near, found), 1), np.concatenate((sims, alike), 1)
        self.links[new] = self._choose(new, np.maximum(near, 0), sims)
        # Links back, a few to each vector at a time.
        source, target = np.repeat(new, self.degree), self.links[new].ravel()
        source, target = source[target >= 0], target[target >= 0]
        order = np.argsort(target, kind="stable")
        source, target = source[order], target[order]
        owners, first, count = np.unique(target, return_index=True, return_counts=True)
        more = np.full((len(owners), 8), -1)
        for j in range(8):
            has = count > j
            more[has, j] = source[first[has] + j * np.maximum(count[has] // 8, 1) * (count[has] >= 8) + j * (count[has] < 8)]
        both = np.concatenate((self.links[owners], more), 1)
        twice = (both[:, :, None] == both[:, None, :]) & np.tri(both.shape[1], k=-1, dtype=bool)
        alike = np.einsum("nd,nmd->nm", self.x[owners], self.x[both])
        alike[(both < 0) | twice.any(axis=2)] = -3
        self.links[owners] = self._choose(owners, np.maximum(both, 0), alike)

    def search(self, queries: np.ndarray, beam: int, size: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """(vectors, cosines) of the ``beam`` best found for each query, best first."""
        size = size or len(self.x)
        top = queries @ self.x[:min(TOP, size)].T
        ids = np.argsort(-top, axis=1)[:, :beam]
        sims = np.take_along_axis(top, ids, 1)
        layers = [layer for layer in self.layers if len(layer) < size] + [self.links[:size]]
        for links in layers:
            ids, sims = self._walk(queries, links, ids, sims, beam if links is layers[-1] else min(beam, 32))
        return ids, sims

    def _walk(self, queries, links, ids, sims, beam) -> tuple[np.ndarray, np.ndarray]:
        rows, step = np.arange(len(queries))[:, None], 4
        seen = np.zeros((len(queries), len(links)), bool)
        ids, sims = (np.pad(a[:, :beam], ((0, 0), (0, max(beam - a.shape[1], 0))), constant_values=v) for a, v in ((ids, 0), (sims, -3)))
        np.put_along_axis(seen, np.where(sims > -3, ids, ids[:, :1]), True, 1)
        open_, live = sims > -3, np.arange(len(queries))
        while len(live):
            pick = np.argsort(~open_[live], axis=1, kind="stable")[:, :step]  # beams are sorted, so the best open ones
            valid = np.take_along_axis(open_[live], pick, 1)
            open_[live[:, None], pick] = False
            near = np.where(valid[:, :, None], links[np.take_along_axis(ids[live], pick, 1)], -1).reshape(len(live), -1)
            near = np.sort(near, axis=1)
            fresh = (near >= 0) & ~seen[live[:, None], near] & (np.diff(near, axis=1, prepend=-2) != 0)
            seen[np.broadcast_to(live[:, None], near.shape)[fresh], near[fresh]] = True
            alike = np.full(near.shape, -3, np.float32)
            at, place = np.nonzero(fresh)
            alike[at, place] = np.einsum("nd,nd->n", queries[live[at]], self.x[near[at, place]])
            all_sims = np.concatenate((sims[live], alike), 1)
            order = np.argsort(-all_sims, axis=1, kind="stable")[:, :beam]
            sims[live] = np.take_along_axis(all_sims, order, 1)
            ids[live] = np.take_along_axis(np.concatenate((ids[live], near), 1), order, 1)
            open_[live] = np.take_along_axis(np.concatenate((open_[live], fresh), 1), order, 1)
            live = live[open_[live].any(axis=1)]
        return ids, sims


def _alike(vector: np.ndarray, others: np.ndarray, cosine: float) -> np.ndarray:
    """Which of the others have a cosine of ``cosine`` or more with the vector."""
    a, b = vector.astype(float), others.astype(float)
    return b @ a / np.linalg.norm(a) / np.linalg.norm(b, axis=1) >= cosine


def linked(graph: SmallWorld, vectors: np.ndarray, queries: np.ndarray, cosine: float, beam: int) -> Iterator[tuple[int, np.ndarray]]:
    """(query, vectors linked to it); beams full of links are widened."""
    waiting = np.arange(len(queries))
    unit = _unit(queries)
    while len(waiting):
        beam = min(beam, len(vectors))
        full = []
        for part in np.array_split(waiting, len(waiting) * max(beam, 64) // 100_000 + 1):
            ids, sims = graph.search(unit[part], beam)
            more = (sims[:, -1] >= cosine - 1e-3) & (beam < len(vectors))
            full.append(part[more])
            for q, near, alike in zip(part[~more], ids[~more], sims[~more]):
                near = near[alike >= cosine - 1e-3]
                yield int(q), near[_alike(queries[q], vectors[near], cosine)]
        waiting, beam = np.concatenate(full), 4 * beam


def _true_links(vectors: DataFrame, cosine: float, audit: int, at_once: int = 4096) -> tuple[pa.Table | None, np.ndarray]:
    """Vectors picked by a hash that have links to others, at least ``audit``
    of them if there are so many, and the number of links of each, by brute force."""
    parts = vectors.count() // at_once + 1
    picked, links = [], []
    for part in range(parts):
        sample = vectors.where(F.pmod(F.xxhash64("id", F.lit("audit")), F.lit(parts)) == part).select("id", "embedding").toArrow()
        if not sample.num_rows:
            continue
        ids, x = sample["id"].to_numpy(), np.array(sample["embedding"].to_pylist(), np.float32)

        def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            n, unit = np.zeros(len(x), np.int64), _unit(x)
            for batch in batches:
                for begin in range(0, batch.num_rows, 1024):
                    some = batch.slice(begin, 1024)
                    names, others = some.column(0).to_numpy(), np.array(some.column(1).to_pylist(), np.float32)
                    near = (unit @ _unit(others).T >= cosine - 1e-3) & (ids[:, None] != names)
                    for i in np.flatnonzero(near.any(axis=1)):
                        n[i] += _alike(x[i], others[near[i]], cosine).sum()
            at = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(n[at])], ["at", "n"])

        found = vectors.select("id", "embedding").mapInArrow(counted, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).toArrow()
        picked.append(sample.take(found["at"]))
        links.append(found["n"].to_numpy())
        if sum(map(len, links)) >= audit:
            break
    return (pa.concat_tables(picked), np.concatenate(links)) if picked else (None, np.zeros(0, np.int64))


def _recall(found: np.ndarray, true: np.ndarray) -> float:
    """The share of links found: of all, or that of the average vector if lower,
    so that a large group does not outweigh the others."""
    return min(found.sum() / true.sum(), (found / true).mean())


@lru_cache(maxsize=1)
def _shard(folder: str, shard: int) -> tuple[SmallWorld, np.ndarray, np.ndarray, np.ndarray]:
    store, path = fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", folder if "://" in folder or folder.startswith("file:") else f"file://{folder}"))
    row = ds.dataset(path, filesystem=store, format="parquet").to_table(filter=ds.field("shard") == shard).to_pylist()[0]
    graph = SmallWorld.__new__(SmallWorld)
    ids = np.frombuffer(row["ids"], np.int64)
    vectors = np.frombuffer(row["vectors"], np.float32).reshape(len(ids), -1)
    graph.x, graph.degree = _unit(vectors), row["degree"]
    graph.layers = [np.frombuffer(layer, np.int32).reshape(-1, row["degree"]) for layer in row["layers"]]
    graph.links = graph.layers[-1]
    return graph, vectors, ids, np.frombuffer(row["copies"], np.int64)


def embedding_components(vectors: DataFrame, cosine: float = 0.9, shard_size: int = 60_000, beam: int = 48,
                         recall: float = 0.99, audit: int = 256) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors``.

    Vectors (``embedding``, all of one length) with a cosine of ``cosine`` or
    more are linked; component_id is the smallest vec_id reachable, and kept
    marks its row.  Null and zero vectors and those with null or non-finite
    components link with nothing.  Equal vectors take part once.

    Every vector searches the graph of every shard.  The links of ``audit``
    vectors that have some, picked by a hash, are first counted by brute
    force, and beams are doubled until the search finds a share ``recall`` of
    them; a beam as wide as a shard visits all its vectors.  Copies do not
    count there.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    good = F.expr("embedding is not null and forall(embedding, v -> v is not null and v = v and abs(v) < double('inf')) and exists(embedding, v -> v != 0)")
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<float>"), F.coalesce(good, F.lit(False)).alias("good"))
    distinct = written(rows.where("good").groupBy("embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")), "vectors")
    shards = distinct.count() // shard_size + 1

    def built(table: pa.Table) -> pa.Table:
        order = np.random.default_rng(0).permutation(table.num_rows)
        x = np.array(table["embedding"].to_pylist(), np.float32)[order]
        graph = SmallWorld(x)
        return pa.table({"shard": table["shard"][:1].cast(pa.int32()), "degree": pa.array([graph.links.shape[1]], pa.int32()), "vectors": [x.tobytes()],
                         "ids": [table["id"].to_numpy()[order].tobytes()], "copies": [table["copies"].to_numpy()[order].tobytes()],
                         "layers": [[layer.tobytes() for layer in graph.layers]]})

    graphs = written(distinct.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int")).groupBy("shard").applyInArrow(
        built, "shard int, degree int, vectors binary, ids binary, copies binary, layers array<binary>"), "graphs")
    sizes = {r.shard: r.n for r in graphs.select("shard", F.expr("octet_length(ids) div 8").alias("n")).collect()}
    found_shards = list(sizes)
    folder = graphs.inputFiles()[0].rpartition("/")[0] if found_shards else ""

    def searched(queries: DataFrame, beam: int) -> DataFrame:
        """(src, dst, n, others): links that join what each block of queries touches,
        and the number of rows and of different vectors that each links to, its own left out."""
        def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids, x = batch.column(0).to_numpy(), np.array(batch.column(1).to_pylist(), np.float32)
                for shard in found_shards:
                    graph, vectors, names, copies = _shard(folder, shard)
                    joined: dict[int, int] = {}

                    def head(a: int) -> int:
                        while joined.setdefault(a, a) != a:
                            joined[a] = a = joined[joined[a]]
                        return a

                    out = []
                    for q, near in linked(graph, vectors, x, cosine, beam):
                        own = int(ids[q])
                        near = near[names[near] != own]
                        out.append((own, own, int(copies[near].sum()), len(near)))
                        for other in names[near].tolist():
                            if (a := head(own)) != (b := head(other)):
                                joined[a] = b
                                out.append((own, other, 0, 0))
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in np.array(out, np.int64).reshape(-1, 4).T], ["src", "dst", "n", "others"])

        return queries.select("id", "embedding").mapInArrow(walk, "src long, dst long, n long, others long")

    picked, true = _true_links(distinct, cosine, audit)
    if len(true):
        audited = vectors.sparkSession.createDataFrame(picked).repartition(4)

        def share(beam: int) -> float:
            found = {r.src: r.n for r in searched(audited, beam).groupBy("src").agg(F.sum("others").alias("n")).collect()}
            return _recall(np.array([found[i] for i in picked["id"].to_pylist()]), true)

        while beam < max(sizes.values()) and share(beam) < recall:
            beam *= 2
    links = written(searched(distinct.repartition("id"), beam), "links")
    labels = component_labels(distinct.select("id", F.col("id").alias("label")), links.where("src != dst").select("src", "dst"))
    totals = links.groupBy(F.col("src").alias("id")).agg(F.sum("n").alias("n"))
    named = distinct.join(totals, "id").join(labels, "id").select("embedding", F.expr("n + copies - 1").alias("n_links"), "label")
    known = rows.where("good").join(named, "embedding").select("vec_id", "n_links", F.col("label").alias("component_id"))
    alone = rows.where("not good").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return known.unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
