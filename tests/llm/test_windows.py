"""Repeated strings and passages against brute force."""

from __future__ import annotations

import random

import numpy as np
import pytest

from linewise.llm import windows
from linewise.llm.passages import FMIndex, remove_repeated_passages
from linewise.llm.suffixes import common_prefixes, remove_repeated_strings, suffix_array


@pytest.mark.parametrize("symbols,length", [(2, 400), (3, 30), (200, 3000), (5, 5000)])
def test_suffix_array_and_common_prefixes(symbols, length):
    rng = np.random.default_rng(length)
    part = rng.integers(1, symbols + 1, length // 2)
    text = np.concatenate((part, part, [1] * 9, [0]))
    order = suffix_array(text)
    data = text.astype(np.uint8).tobytes()
    assert order.tolist() == sorted(range(len(data)), key=lambda i: data[i:])
    shared = common_prefixes(text, order)
    for a, b in zip(order[:-1].tolist(), order[1:].tolist()):
        n = 0
        while max(a, b) + n < len(data) and data[a + n] == data[b + n]:
            n += 1
        assert shared[b] == n


def test_backward_search_counts_every_pattern():
    rng = np.random.default_rng(3)
    text = np.append(rng.integers(1, 6, 500), 0)
    length, low, high = FMIndex(text).matches(text, np.arange(4, 500), 4)
    assert (length == 4).all()
    joined = [text[i:i + 4].tolist() for i in range(len(text))]
    assert (high - low).tolist() == [joined.count(joined[e - 4]) for e in range(4, 500)]


def corpus(seed: int) -> list[tuple]:
    """Made-up texts with copies, near copies, shared passages and periodic parts."""
    rng = random.Random(seed)
    words = ["a", "bb", "é", "the", "of", "Of", "x1", "zz\x0bq"] + [f"w{i}" for i in range(60)]
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n))
    shared, texts = prose(40), [None, "", "   ", "one two"]
    for _ in range(25):
        texts.append(prose(rng.randrange(60)) + rng.choice(["", " ", "\n"]) + shared[rng.randrange(30):][:rng.randrange(20, 150)] + prose(9))
    texts += [texts[9], texts[9], texts[10][:-5] + "tail", "ab " * 50, "zab " * 60, "ab " * 80 + prose(5)]
    rng.shuffle(texts)
    return [(i * 3, t, "spare") for i, t in enumerate(texts)]


def slow_strings(rows: list[tuple], size: int) -> dict[int, tuple]:
    seen, out = set(), {}
    for i, text, *_ in rows:
        data = (text or "").encode()
        gone = np.zeros(len(data) + 1, bool)
        for at in range(len(data) - size + 1):
            if data[at:at + size] in seen:
                gone[at:at + size] = True
            seen.add(data[at:at + size])
        out[i] = (len(data), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()),
                  bytes(b for b, g in zip(data, gone) if not g))
    return out


def slow_passages(rows: list[tuple], size: int) -> dict[int, tuple]:
    seen, out = set(), {}
    for i, text, *_ in rows:
        data = (text or "").encode().split()
        gone, own = np.zeros(len(data), bool), set()
        for at in range(len(data) - size + 1):
            window = tuple(data[at:at + size])
            if window in seen:
                gone[at:at + size] = True
            own.add(window)
        seen |= own
        out[i] = (len(data), int(gone.sum()), b" ".join(w for w, g in zip(data, gone) if not g))
    return out


@pytest.mark.parametrize("common,piece", [(5000, 1 << 22), (2, 64)])
def test_removal_matches_brute_force(spark, monkeypatch, common, piece):
    monkeypatch.setattr(windows, "COMMON", common)
    monkeypatch.setattr(windows, "PIECE", piece)
    rows = corpus(piece)
    docs = spark.createDataFrame(rows, "doc_id long, text string, id string").repartition(3)
    got = {r.doc_id: (r.n_symbols, r.n_removed, len(r.spans), bytes(r.kept)) for r in remove_repeated_strings(docs, 24).collect()}
    assert got == slow_strings(rows, 24)
    got = {r.doc_id: (r.n_symbols, r.n_removed, bytes(r.kept)) for r in remove_repeated_passages(docs, 5).collect()}
    assert got == slow_passages(rows, 5)


def test_odd_rows(spark):
    long = "".join(chr(97 + i * i % 23) for i in range(150))
    docs = spark.createDataFrame([(None, long), (5, long), (5, long), (5, "x")], "doc_id long, text string")
    got = sorted((r.doc_id or 99, r.n_symbols, r.n_removed) for r in remove_repeated_strings(docs).collect())
    plain = slow_strings([(5, long)], 100)[5][1]
    assert got == [(5, 1, 0), (5, 150, plain), (5, 150, plain), (99, 150, 150)]
    assert remove_repeated_passages(docs.where("doc_id = 0")).count() == 0
