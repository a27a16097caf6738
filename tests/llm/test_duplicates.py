"""Near-duplicates, repeated passages and repeated lines against brute force on made-up texts."""

from __future__ import annotations

import random
import struct
import tracemalloc
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash

from tillsight.llm import near_duplicates, passages
from tillsight.llm.bitfields import FIELD_BITS
from tillsight.llm.components import connected_components

SCHEMA = "spans string, doc_id long, text string, component_id string"


def made_up_texts(seed: int) -> list[str | None]:
    """Random words with copies, near copies, a shared passage, odd rows and one very long text."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randrange(1, 7)))
    texts: list[str | None] = [" ".join(word() for _ in range(rng.randrange(5, 90))) for _ in range(40)]
    shared = " ".join(word() for _ in range(20))
    for k in range(0, 40, 4):
        texts.append(f"{texts[k]} {shared}\n{texts[k + 1]}")
        texts.append(texts[k])
        texts.append(texts[k] + " end")
    return texts + [None, "", "  \n", "one", " ".join(word() for _ in range(20_000))]


def frame(spark, texts):
    return spark.createDataFrame([("x", k, t, "y") for k, t in enumerate(texts)], SCHEMA).repartition(3)


def classes(nodes, links):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            if root[a] != low or root[b] != low:
                root[a] = root[b] = low
                changed = True
    return root


def test_components_of_a_chain_and_a_star(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, 100 + k) for k in range(1, 30)] + [(7, 7), (7, None)]
    got = connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()
    assert {r.node: r.component for r in got} == {**{k: 0 for k in range(1, 41)}, **{100 + k: 100 for k in range(1, 30)}}


def fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
    shingles = [" ".join(words[k : k + 3]) for k in range(len(words) - 2)] or [" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_duplicate_groups(spark):
    texts = made_up_texts(1)
    prints = [fingerprint(t) for t in texts]
    close = [(a, b) for a, b in combinations(range(len(texts)), 2) if (prints[a] ^ prints[b]).bit_count() <= 2]
    got = near_duplicates.near_duplicate_groups(frame(spark, texts)).collect()
    assert {r.doc_id: r.component_id for r in got} == classes(range(len(texts)), close)
    assert {r.doc_id: r.fingerprint % (1 << 64) for r in got} == dict(enumerate(prints))


def test_pigeonring_finds_every_close_pair(spark):
    rng = random.Random(3)
    values = {0}
    while len(values) < 400:
        values.add(rng.choice(sorted(values)) ^ (1 << rng.randrange(64)))
    signed = sorted(v - (1 << 64) if v >> 63 else v for v in values)
    for distance in (1, 2, 3):
        pairs = near_duplicates.close_pairs(spark.createDataFrame([(v,) for v in signed], "fingerprint long"), distance)
        want = {(a, b) for a, b in combinations(signed, 2) if ((a ^ b) % (1 << 64)).bit_count() <= distance}
        assert {tuple(r) for r in pairs.collect()} == want


def test_one_document_of_each_group_stays(spark):
    kept = near_duplicates.one_per_group(frame(spark, ["same text here now", "same text here now", None]))
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2]
    assert near_duplicates.one_per_group(frame(spark, ["a"]).limit(0)).count() == 0


def test_repeated_passages_are_removed(spark):
    texts = made_up_texts(2)
    words = [(t or "").split() for t in texts]
    first: dict[tuple, int] = {}
    for k, w in enumerate(words):
        for at in range(len(w) - 12):
            first.setdefault(tuple(w[at : at + 13]), k)
    want = {}
    for k, w in enumerate(words):
        gone = {at + n for at in range(len(w) - 12) if first[tuple(w[at : at + 13])] < k for n in range(13)}
        want[k] = (len(w), len(gone), " ".join(x for at, x in enumerate(w) if at not in gone))
    for slice_bytes in (500, passages.SLICE_BYTES):
        got = passages.remove_repeats(frame(spark, texts), slice_bytes).collect()
        assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in got} == want


def test_rows_of_one_document_keep_their_own_words(spark):
    word = lambda kind, count: " ".join(f"{kind}{k}" for k in range(count))
    shared, own, other = word("s", 20), word("o", 40), word("p", 60)
    texts = [(1, shared), (7, f"{shared} {own}"), (7, f"{shared} {own}"), (7, f"{shared} {other}"), (7, f"{other} {own}")]
    want = sorted([(1, shared), (7, own), (7, own), (7, other), (7, f"{other} {own}")])
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    for parts, slice_bytes in ((1, passages.SLICE_BYTES), (5, 1)):  # settled in one slice, and across slices
        got = passages.remove_repeats(docs.repartition(parts), slice_bytes).collect()
        assert sorted((r.doc_id, r.text) for r in got) == want


def test_reading_windows_needs_little_memory_beside_the_text():
    texts = pa.array([" ".join(f"w{k * n % 9973}" for k in range(40_000)) for n in range(1, 21)])
    tracemalloc.start()
    found = passages._runs(np.arange(20), texts, np.zeros(FIELD_BITS // 64, np.uint64))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found is None  # no anchor is marked as shared
    assert peak < 20 * texts.nbytes


def test_passages_of_an_empty_table(spark):
    assert passages.remove_repeats(frame(spark, ["a"]).limit(0)).count() == 0
