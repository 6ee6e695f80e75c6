"""The recurrent model's gradients, and its scores of held-out documents."""

from __future__ import annotations

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa

from linewise.llm import language_model, recurrent, word_blocks
from linewise.llm.language_model import document_likelihoods
from linewise.llm.recurrent import HIDDEN, WORDS, gradients, log_likelihoods, new_model, train


def test_gradients_match_differences():
    rng = np.random.default_rng(0)
    model = {k: v.astype(float) + rng.normal(size=v.shape) * 0.1 for k, v in new_model(np.ones(WORDS + 3)).items()}
    flat = rng.choice([0, 5, 70, 4000, WORDS + 1], (7, 3))
    state = rng.normal(size=(3, HIDDEN))
    loss = lambda: gradients(model, flat[:-1], flat[1:], state)[1]
    grads = gradients(model, flat[:-1], flat[1:], state)[0]
    for name, at in (("inputs", (5, 3)), ("inputs", (70, 40)), ("inputs", (4000, 80)), ("state", (2, 9)), ("state", (2, 70)), ("classes", (3, 1)), ("words", (1, 4, 6)), ("word_bias", (0, 5))):
        before = model[name][at]
        model[name][at] = before + 1e-5
        more = loss()
        model[name][at] = before - 1e-5
        slope = (more - loss()) / 2e-5
        model[name][at] = before
        assert abs(slope - grads[name][at]) < 1e-5 * max(1, abs(slope))


def test_state_is_carried_through_whole_texts():
    text = np.array([3, 9] * 400 + [0])
    model = train(new_model(np.bincount(text, minlength=WORDS + 2).astype(float)), [text] * 60)
    one, both = log_likelihoods(model, [text]), log_likelihoods(model, [text[-3:], text, np.zeros(1, int)], held=7)
    assert one[0] > -0.2 * len(text) and abs(both[1] - one[0]) < 0.01 * abs(one[0])


def test_every_symbol_is_learnt(monkeypatch):
    learnt = Counter()

    def noted(model, symbols, targets, state):
        learnt.update(targets.ravel().tolist())
        return gradients(model, symbols, targets, state)

    monkeypatch.setattr(recurrent, "gradients", noted)
    for size in (1, 2, 17, 1100):
        learnt.clear()
        train(new_model(np.ones(WORDS + 2)), [np.append(np.arange(1, size), 0)])
        assert learnt.keys() == set(range(size)) and learnt.total() < size + 64


def test_every_training_text_is_learnt(spark, sf001, monkeypatch):
    learnt, averaged = [], language_model._averaged

    def noted(weights):
        learnt.append(sum(r.n for r in weights.select("n").collect()))
        return averaged(weights)

    monkeypatch.setattr(language_model, "_averaged", noted)
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").limit(300)
    tokens = document_likelihoods(docs).first().train_tokens
    assert sum(learnt) == tokens


def test_words_of_a_block_are_stored_once(spark, monkeypatch):
    stored, written = [], word_blocks.written

    def noted(df, label):
        stored.append(df.columns)
        return written(df, label)

    monkeypatch.setattr(word_blocks, "written", noted)
    monkeypatch.setattr(language_model, "written", noted)
    docs = spark.createDataFrame([(1, "a b"), (2, "b c")], "doc_id long, text string")
    assert document_likelihoods(docs).count() == 2
    assert sum("block" in columns for columns in stored) == 1


def test_words_are_split_at_ascii_white_space_only():
    texts = ["", " \t", " Foo\x0b\x0cbar\n", "\u00c9 a\x1cb\x85c\xa0d A\x00b\r\tq", "x"]
    lengths, words = word_blocks.split_words(pa.array(["cut off", *texts])[1:])
    expected = [text.encode().lower().split() for text in texts]
    assert lengths.tolist() == list(map(len, expected))
    assert [word.encode() for word in words.to_pylist()] == sum(expected, [])


def test_blocks_hold_every_text(spark):
    texts = [(i if i % 5 else None, None if i % 7 == 0 else "B a " * (i % 4) + str(i)) for i in range(50)]
    docs = spark.createDataFrame(texts, "doc_id long, text string").coalesce(1)
    blocks, words = word_blocks.word_blocks(docs, lambda doc: doc is not None, documents=8, size=60)
    names = {(r.block, r.place): r.word for r in words.collect()}
    found = [(doc, [names[r.block, place] for place in at.tolist()]) for r in blocks.collect() for doc, at in word_blocks.documents_of(r.asDict())]
    order = lambda rows: sorted(rows, key=str)
    assert order(found) == order((doc, (text or "").lower().split()) for doc, text in texts)
    assert sum(r.n for r in words.collect()) == sum(len(at) for doc, at in found if doc is not None)


def test_scores_of_the_corpus(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
    docs = docs.unionByName(spark.createDataFrame([(-1, None), (-2, " "), (-4, "a" * 30_000)], docs.schema))
    rows = {r.doc_id: r for r in document_likelihoods(docs).collect()}
    texts = {r.doc_id: [w for w in (r.text or "").encode().lower().split()] + [None] for r in docs.collect()}
    held = {d: zlib.crc32(str(d).encode()) % 7 == 2 for d in texts}
    counts = Counter(w for d, t in texts.items() if not held[d] for w in t)
    n, v = sum(counts.values()), len(counts)
    assert rows.keys() == texts.keys()
    for doc, words in texts.items():
        r = rows[doc]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held[doc], len(words), sum(w in counts for w in words), n)
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in words), rel_tol=1e-9)
    out = [r for r in rows.values() if r.held_out]
    assert sum(r.score for r in out) > sum(r.base_score for r in out)


def test_empty_table(spark):
    assert document_likelihoods(spark.createDataFrame([], "doc_id long, text string")).count() == 0
