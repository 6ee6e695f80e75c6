"""Log-likelihood of whole documents under a model trained on the corpus."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from linewise.llm.recurrent import WORDS, log_likelihoods, new_model, train
from linewise.llm.steps import written
from linewise.llm.word_blocks import PLACES, documents_of, word_blocks

#: Kinds of rare words: by length, by their last character, and by alphabet.
KIND = "least(char_length(word) div 5, 3) + if(word rlike '[a-z]$', 4, 0) + if(char_length(word) = octet_length(word), 8, 0)"
KINDS = 16


def _averaged(weights: DataFrame) -> Row | None:
    """The mean of all rows of weights, 32 at a time."""
    def mean(table: pa.Table) -> pa.Table:
        share = table["n"].to_numpy().astype(float)
        total = sum(np.frombuffer(w, np.float32) * n for w, n in zip(table["weights"].to_pylist(), share)) / share.sum()
        return pa.table({"task": table["task"][:1].cast(pa.int32()), "n": [int(share.sum())], "weights": [total.astype(np.float32).tobytes()]})

    while weights.count() > 1:
        weights = written(weights.withColumn("task", F.expr("cast(task div 32 as int)")).groupBy("task").applyInArrow(mean, weights.schema), "weights")
    return weights.first()


def document_likelihoods(docs: DataFrame, folds: int = 7, fold: int = 2, rounds: int = 3) -> DataFrame:
    """Scores of every text as log10 probabilities.

    Returns doc_id, held_out, n_tokens, n_known, train_tokens, base_score
    (words by their add-one counts) and score (the recurrent model).  Texts
    whose crc32(doc_id) mod ``folds`` is ``fold`` are held out: nothing is
    learnt from them.  Tokens are the words of a text, A-Z lower-cased and
    split at ASCII white space, and one end; null texts have the end alone.
    Every row is scored, with a null or repeated doc_id too.

    Word counts cover all training texts.  The recurrent model reads each of
    them once: they are dealt over ``rounds`` rounds, in each of which every
    task trains on its part, and the weights are averaged.  A rare word is scored by its kind in context, and by its count
    among words of that kind.
    """
    out = lambda doc: zlib.crc32(str(doc).encode()) % folds == fold
    blocks, words = word_blocks(docs, lambda doc: not out(doc))
    totals = written(words.groupBy("word").agg(F.sum("n").alias("c")), "totals")
    held = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(out(None)))
    ends = docs.where(~held).count()
    distinct = totals.where("c > 0")
    common = distinct.orderBy(F.desc("c"), "word").limit(WORDS - 1).select("word", "c").toArrow()
    top = common.append_column("symbol", pa.array(np.arange(1, common.num_rows + 1), pa.int32()))
    top = F.broadcast(docs.sparkSession.createDataFrame(top))
    kinds = (distinct.join(top, "word", "left_anti").groupBy(F.expr(KIND).alias("kind"))
             .agg(F.sum("c").alias("n"), F.count("*").alias("v")).collect())
    tokens = ends + sum(common["c"].to_pylist()) + sum(r.n for r in kinds)
    variety = common.num_rows + sum(r.v for r in kinds) + (ends > 0)
    counts, rare = np.zeros(WORDS + KINDS), np.ones(KINDS)
    counts[0], counts[1:common.num_rows + 1] = ends, common["c"].to_numpy()
    for r in kinds:
        counts[WORDS + r.kind], rare[r.kind] = r.n, r.n + r.v + 1

    symbols = totals.join(top.drop("c"), "word", "left").withColumn("symbol", F.coalesce("symbol", F.expr(f"{WORDS} + {KIND}").cast("int")))
    found = words.join(symbols, "word").groupBy("block").agg(F.collect_list(F.struct("place", "c", "symbol")).alias("found"))

    def spelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base = lambda c: np.log10((c + 1) / (tokens + variety + 1))
        for batch in batches:
            for i in range(batch.num_rows):
                row, found = {name: batch.column(name)[i].as_py() for name in PLACES}, batch.column("found")[i].values
                c = symbol = np.zeros(0, np.int64)
                if found is not None:
                    order = np.argsort(found.field("place").to_numpy())
                    c, symbol = found.field("c").to_numpy()[order], found.field("symbol").to_numpy()[order]
                plain, within = base(c), np.where(symbol < WORDS, 0, np.log10((c + 1) / rare[np.maximum(symbol - WORDS, 0)]))
                rows = [(doc, out(doc), len(at) + 1, int((c[at] > 0).sum()) + (ends > 0), float(plain[at].sum() + base(ends)),
                         float(within[at].sum()), np.append(symbol[at], 0).astype("<u2").tobytes()) for doc, at in documents_of(row)]
                for part in (rows[j:j + 2000] for j in range(0, len(rows), 2000)):
                    yield pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(zip(*part), kinds_of)], names)

    names = ["doc_id", "held_out", "n_tokens", "n_known", "base_score", "rare_score", "symbols"]
    kinds_of = [pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.binary()]
    texts = written(blocks.join(found, "block", "left").select(*PLACES, "found").mapInArrow(
        spelled, "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, rare_score double, symbols binary"), "symbols")

    model = new_model(counts)
    shapes = {name: value.shape for name, value in model.items()}
    unpacked = lambda data: {name: part.reshape(shapes[name]) for (name, part) in zip(shapes, np.split(
        np.frombuffer(data, np.float32), np.cumsum([int(np.prod(s)) for s in shapes.values()])[:-1]))}

    def trained(model: dict) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own, n = model, 0
            for batch in batches:
                if batch.num_rows:
                    part = [np.frombuffer(t.as_py(), "<u2") for t in batch.column(0)]
                    own, n = train(own, part), n + sum(map(len, part))
            if n:
                weights = np.concatenate([own[name].ravel() for name in shapes]).astype(np.float32).tobytes()
                yield pa.RecordBatch.from_arrays([pa.array([TaskContext.get().partitionId()], pa.int32()), pa.array([n], pa.int64()),
                                                  pa.array([weights])], ["task", "n", "weights"])

        return learn

    for turn in range(rounds):
        lesson = texts.where(~F.col("held_out") & (F.pmod(F.xxhash64("doc_id"), F.lit(rounds)) == turn)).select("symbols")
        weights = _averaged(written(lesson.mapInArrow(trained(model), "task int, n long, weights binary"), "weights"))
        model = unpacked(weights.weights) if weights else model

    @F.arrow_udf("double")
    def scored(symbols: pa.Array) -> pa.Array:
        return pa.array(log_likelihoods(model, [np.frombuffer(s.as_buffer(), "<u2") for s in symbols]) / np.log(10))

    return texts.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), "base_score",
                        (scored("symbols") + F.col("rare_score")).alias("score"))
