"""Misspellings against comparing all pairs of words."""

from __future__ import annotations

import random
import unicodedata
from collections import Counter

from linewise.operators.vocabulary import file_keywords, misspelled_words

SCHEMA = "line_id long, source_file string, line_no int, line string, ingested_at timestamp_ntz"


def _edits(a: str, b: str) -> bool:
    """Whether the words are one edit apart."""
    if len(a) == len(b):
        off = [i for i in range(len(a)) if a[i] != b[i]]
        return len(off) == 1 or len(off) == 2 and off[1] == off[0] + 1 and a[off[0]] == b[off[1]] and a[off[1]] == b[off[0]]
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_misspellings_match_all_pairs(spark):
    rng = random.Random(1)
    frequent = ["abab", "ab", "été", "баба", "aabb", "\U0001d51e\U0001d51eb", "a", "straße"]
    rare = {"".join(rng.choices("abéбаt", k=rng.randint(1, 5))) for _ in range(400)} | {"strasse", "strabe", "etè"}
    tokens = [word for word in frequent for _ in range(rng.randint(100, 400))] + [w for w in rare for _ in range(rng.randint(1, 3))]
    tokens += ["«Abab!»", "(AB)", "ab1", "a-b", "...", "7ab", "x" * 5000, "x" * 4999 + "y"]
    rng.shuffle(tokens)
    lines = spark.createDataFrame([(i, "f", i + 1, " ".join(tokens[i:i + 20]), None) for i in range(0, len(tokens), 20)], SCHEMA)
    counts: Counter[str] = Counter()
    for token in tokens:
        keep = lambda c: unicodedata.category(c)[0] in "LM" or unicodedata.category(c) == "Nd"
        while token and not keep(token[0]):
            token = token[1:]
        while token and not keep(token[-1]):
            token = token[:-1]
        if token and all(unicodedata.category(c)[0] in "LM" for c in token):
            counts[token.lower()] += 1
    want = set()
    for word, n in counts.items():
        near = [(-m, other) for other, m in counts.items() if m >= 100 * n and _edits(word, other)]
        if near:
            want.add((word, n, min(near)[1], -min(near)[0]))
    assert len(want) > 20 and {tuple(r) for r in misspelled_words(lines).collect()} == want


def test_keywords_are_limited_before_the_shuffle(spark, sf001):
    plan = file_keywords(spark.read.parquet(f"{sf001}/text_lines.parquet"))._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan
