"""Packing keeps every id once and every limit."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from linewise.llm.packing import SYMBOLS, WordEncoder, best_fit, pack, token_pieces

WORDS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_best_fit_keeps_every_limit(rule):
    rng = np.random.default_rng(1)
    length = np.sort(rng.integers(1, 100, 3000))[::-1]
    items = np.stack((length, np.ones(3000), length ** 2), 1).astype(float)
    limits = np.array([100, 4, 9900.0])
    bins = best_fit(items, limits, np.array([1.0, 0.3, 0.5]), rule)
    sums = np.stack([np.bincount(bins, x) for x in items.T], 1)
    assert (sums <= limits).all() and len(sums) < 1.1 * max(items.sum(0) / limits) + 3 + (length > 50).sum()


def test_pieces_tile_documents_and_sequences(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
    odd = spark.createDataFrame([(-1, None), (-2, ""), (-3, " \t\n x\x1cy  <|endoftext|>a é ́z I'LL don't 12345"), (None, "null id")], docs.schema)
    docs = docs.unionByName(odd)
    rows = pack(token_pieces(docs, WORDS), shard=600).collect()
    tokenizer, pieces, sequences = Tokenizer.from_file(WORDS), defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for r in docs.collect():
        ids = np.array([*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 0], "<u4")
        own = sorted(pieces[r.doc_id], key=lambda p: p.piece)
        assert [(p.start, p.length) for p in own] == [(s, min(2048, len(ids) - s)) for s in range(0, len(ids), 2048)]
        assert all(p.ids_crc32 == zlib.crc32(ids[p.start:p.start + p.length].tobytes()) for p in own)
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 2048
    assert len(sequences) <= sum(r.length for r in rows) / 2048 * 1.02 + 3
    assert pack(token_pieces(docs.limit(0), WORDS)).count() == 0


def test_every_letter_before_a_closing_symbol_has_the_librarys_ids():
    letters = [chr(i) for i in range(0x323B0) if chr(i).isalpha()]
    encoder, library = WordEncoder(WORDS), Tokenizer.from_file(WORDS)
    for begin in range(0, len(letters), 5000):
        texts = [" ".join(letter + symbol for letter in letters[begin:begin + 5000]) for symbol in SYMBOLS]
        want = [np.array(e.ids, "<u4").tobytes() for e in library.encode_batch(texts, add_special_tokens=False)]
        assert encoder.encode(texts) == want, begin
