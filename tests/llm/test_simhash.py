"""SimHash fingerprints and BK-tree links against brute force."""

from __future__ import annotations

import random

import xxhash

from linewise.llm.simhash import BKTree, fingerprint, fingerprint_links, simhash_components


def slow_fingerprint(text: str) -> int:
    words = text.encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([b" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_components(values: list[int], radius: int) -> dict[int, int]:
    label = {v: v for v in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            for b in values:
                if (a ^ b).bit_count() <= radius and label[a] < label[b]:
                    label[b], changed = label[a], True
    return label


def test_fingerprint_is_the_majority_of_shingle_bits():
    for text in ("", " \t\x0b ", "One", "one TWO", "a b c d e f g", "É é A a " * 40):
        assert fingerprint(text.encode()) == slow_fingerprint(text)


def test_tree_search_finds_all_within_the_radius():
    rng = random.Random(1)
    values = [rng.getrandbits(10) for _ in range(300)]
    tree = BKTree()
    for v in values:
        tree.add(v)
    for q in range(50):
        assert sorted(tree.within(q, 2)) == sorted({v for v in values if (v ^ q).bit_count() <= 2})


def test_links_join_what_brute_force_joins_also_in_split_shards(spark):
    rng = random.Random(2)
    values = {rng.getrandbits(64) for _ in range(60)}
    for v in list(values)[:20]:
        values |= {v ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64) for _ in range(6)}
    signed = [(v - (1 << 64) if v >> 63 else v,) for v in values]
    links = fingerprint_links(spark.createDataFrame(signed, "fp long"), 2, tree_size=3).collect()
    got = {v: v for v in values}
    for _ in values:
        for link in links:
            a, b = link.src % (1 << 64), link.dst % (1 << 64)
            assert (a ^ b).bit_count() <= 2
            got[a] = got[b] = min(got[a], got[b])
    assert got == slow_components(sorted(values), 2)


def test_components_of_documents(spark):
    base = " ".join(f"w{i}" for i in range(400))
    rows = [(9, base), (4, base), (7, base + " tail"), (3, None), (5, ""), (6, "alone here now then"), (None, "\x0b")]
    got = simhash_components(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    label = {r.doc_id: r.component_id for r in got}
    near = (slow_fingerprint(base) ^ slow_fingerprint(base + " tail")).bit_count() <= 2
    assert label == {9: 4, 4: 4, 7: 4 if near else 7, 3: 3, 5: 3, 6: 6, None: 3}
    assert {r.fingerprint for r in got if r.doc_id in (3, 5)} == {"0" * 16}
    assert simhash_components(spark.createDataFrame([], "doc_id long, text string")).count() == 0
