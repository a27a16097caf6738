"""Similarity join by signature trees against all pairs in plain Python."""

from __future__ import annotations

import random
from itertools import combinations

from tillsight.llm import set_joins
from test_duplicates import classes

SCHEMA = "component string, doc_id long, text string, size long"


def made_up_texts(seed: int) -> list[str | None]:
    """Originals with near copies around the threshold, a passage most texts share, and odd rows."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randrange(1, 7)))
    passage = " ".join(word() for _ in range(12))
    texts: list[str | None] = []
    for size in [6, 9, 30, 60, 90, 120, 400] * 3:
        words = [word() for _ in range(size)] + passage.split()
        texts.append(" ".join(words))
        for _ in range(rng.randrange(12)):
            copy = list(words)
            for _ in range(rng.randrange(1, 2 + size // 25)):
                copy[rng.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
    return texts + [None, "", " \n", "one", "One", "one two three", "ONE two  three", "É a b", "é a b", texts[0], " ".join(word() for _ in range(20_000))]


def shingles(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
    return {tuple(words[k : k + 4]) for k in range(max(len(words) - 3, 1))} if words else set()


def similar(a, b):
    return bool(a and b) and 100 * len(a & b) >= 85 * len(a | b)


def test_groups_equal_all_pairs(spark, monkeypatch):
    texts = made_up_texts(1)
    sets = [shingles(t) for t in texts]
    links = [(a, b) for a, b in combinations(range(len(texts)), 2) if similar(sets[a], sets[b])]
    assert len(links) > 30
    docs = spark.createDataFrame([("x", k, t, 1) for k, t in enumerate(texts)], SCHEMA).repartition(3)
    want = classes(range(len(texts)), links)
    got = set_joins.similar_documents(docs).collect()
    assert {r.doc_id: r.component_id for r in got} == want
    assert {r.doc_id: r.n_shingles for r in got} == {k: len(s) for k, s in enumerate(sets)}


def test_trees_alone_find_every_pair():
    """All sets in one tree and each its own component: no similar pair may be ruled out, and most others are."""
    texts = [t for t in made_up_texts(2) if t and t.split()]
    known = {}
    for text, hashes in zip(texts, set_joins.shingle_sets(set_joins.pa.array(texts))):
        known[set_joins.set_key(hashes)] = (shingles(text), set_joins.leaf(set_joins.set_key(hashes), len(known), len(hashes), set_joins.signature(hashes)))
    found = set(set_joins.walk(set_joins.tree(node for _, node in known.values()), 85))
    pairs = set(combinations(sorted(known), 2))
    assert {(a, b) for a, b in pairs if similar(known[a][0], known[b][0])} <= found <= pairs
    assert len(found) < len(pairs) / 10


def test_large_trees_are_walked_in_cells(spark, monkeypatch):
    monkeypatch.setattr(set_joins, "CELL_SETS", 3)
    texts = made_up_texts(3)[:60]
    keys, rows = {}, []
    for text, hashes in zip(texts, set_joins.shingle_sets(set_joins.pa.array(texts))):
        keys[set_joins.set_key(hashes)] = shingles(text)
        rows.append((set_joins.set_key(hashes), len(hashes), bytearray(set_joins.signature(hashes))))
    sets = spark.createDataFrame(rows, "key long, size long, bitmap binary").dropDuplicates(["key"])
    shared = sets.selectExpr("7L as start", "key", "key as component")
    found = {tuple(r) for r in set_joins.tree_pairs(shared, sets, 85).collect()}
    assert {(a, b) for a, b in combinations(sorted(keys), 2) if similar(keys[a], keys[b])} <= found


def test_documents_that_only_share_a_passage_meet_in_no_tree(spark):
    words = lambda kind: " ".join(f"{kind}{k}" for k in range(100))
    docs = spark.createDataFrame([(k, f"{words(own)} {words('s')}") for k, own in enumerate("abc")], "doc_id long, text string")
    starts = [start for row in set_joins.set_table(docs.coalesce(1), 85).collect() for start in row.starts]
    assert len(starts) == len(set(starts)) > 0


def test_an_empty_table_has_no_groups(spark):
    assert set_joins.similar_documents(spark.createDataFrame([], SCHEMA)).count() == 0
