"""Distributed BPE ids equal those of the tokenizer library and decode to the text."""

from __future__ import annotations

import os

import pytest
import tiktoken
from pyspark.errors import PySparkException

from linewise.llm.bpe import PATTERN, encode, frequent_words, read_ranks, with_decoded

RANKS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_multi_50k.tiktoken")


def test_ids_equal_the_library_and_round_trip(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
    odd = [(-1, None), (-2, ""), (-3, "  a  b\t\n\n it's 'LL x\x1c\x1dy\x85z   ''s 12³ é́ <|endoftext|> \x00 🙂"), (-4, "a" * 5000), (None, "no id")]
    docs = docs.unionByName(spark.createDataFrame(odd, docs.schema)).repartition(5)
    rows = with_decoded(encode(docs, RANKS), RANKS).collect()
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    library = tiktoken.Encoding("whole", pat_str=PATTERN, mergeable_ranks=read_ranks(RANKS), special_tokens={})
    assert len(rows) == len(texts)
    for r in rows:
        assert list(r.ids) == library.encode_ordinary(texts[r.doc_id]) and bytes(r.decoded) == texts[r.doc_id].encode()


def test_no_words_at_all(spark):
    docs = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    assert sorted((r.doc_id, list(r.ids)) for r in encode(docs, RANKS).collect()) == [(1, []), (2, [])]
    assert encode(docs.limit(0), RANKS).count() == 0


def test_no_text_is_sent_between_tasks(spark):
    docs = spark.createDataFrame([(1, "some words"), (2, "some other words")], "doc_id long, text string")
    assert "Exchange" not in encode(docs, RANKS)._jdf.queryExecution().executedPlan().toString()


def test_only_frequent_words_are_shared(spark):
    texts = ["the the the the rare", "the the " + "ab" * 40 + " " + "ab" * 40, " few few"]  # made up for the test
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    assert {r.word for r in frequent_words(docs, RANKS, share=2).collect()} == {" the"}
    assert {r.word for r in frequent_words(docs, RANKS).collect()} == {"the", " the", " few"}


def test_unknown_ids_fail(spark):
    with pytest.raises(PySparkException):
        with_decoded(spark.createDataFrame([(1, [5, 10_000_000])], "doc_id long, ids array<int>"), RANKS).collect()
