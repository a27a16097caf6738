"""Collocations against counts in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from tillsight.llm import phrases
from tillsight.llm.bitfields import FIELD_BITS

SCHEMA = "phrase string, text string, lang string, n long"


def made_up_texts(seed: int) -> list[tuple[str | None, str | None]]:
    """Few words, so that phrases repeat, with set phrases, odd rows, copies and one very long text."""
    rng = random.Random(seed)
    parts = ["a", "B", "c", "É", "é", "new york", "in spite of", "one two three four", "x\ty", "  ", "stop. go", "\n", ";"]
    text = lambda n: " ".join(rng.choice(parts) for _ in range(n))
    rows: list[tuple[str | None, str | None]] = [(text(rng.randrange(1, 60)), rng.choice(["en", "fr", None])) for _ in range(80)]
    return rows + [(None, "en"), ("", "de"), (" .\n", None), (text(6000), "en"), ("und one", "und")] + rows[:10]


def expected(rows, least, top):
    counts, words = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\n\v\f\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            found = re.findall("[^ \t]+", piece)
            words[lang] += len(found)
            for size in range(1, 5):
                counts[lang].update(tuple(found[k : k + size]) for k in range(len(found) - size + 1))
    out = []
    for lang, f in counts.items():
        frequent = [p for p, a in f.items() if a >= least and len(p) > 1]
        inside = Counter()
        for p in frequent:
            for size in range(2, len(p)):
                for k in range(len(p) - size + 1):
                    inside[p[k : k + size]] = max(inside[p[k : k + size]], f[p])
        rows = []
        for p in frequent:
            if 100 * inside[p] >= 80 * f[p]:
                continue
            score, _, l, r = min((2_000_000 * f[p] // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            rows.append((-score, -f[p], " ".join(p).encode(), l, r))
        out += [(lang, k, p.decode(), -a, l, r, words[lang], -score) for k, (score, a, p, l, r) in enumerate(sorted(rows)[:top], 1)]
    return sorted(out)


def test_collocations_equal_plain_counts(spark):
    rows = made_up_texts(1)
    docs = spark.createDataFrame([("x", *row, 1) for row in rows], SCHEMA).repartition(3)
    for least, top in ((30, 2000), (5, 20)):
        want = expected(rows, least, top)
        assert sorted(tuple(r) for r in phrases.collocations(docs, least, top).collect()) == want and len(want) > 10


def test_phrases_that_share_a_fingerprint_come_apart(spark, monkeypatch):
    """With all word hashes equal, every sequence of one length has the same fingerprint."""
    plain = phrases.split_words
    monkeypatch.setattr(phrases, "split_words", lambda *a: (w := plain(*a))._replace(hashes=np.ones_like(w.hashes)))
    batch = phrases.pa.RecordBatch.from_pydict({"text": ["a b a b c", "b a"], "lang": ["en", "en"]})
    (part, languages), = phrases.read_slices(batch)
    every = [np.full(FIELD_BITS // 64, (1 << 64) - 1, np.uint64)] * 2
    found = Counter()
    for rows in phrases._texts(part, languages, every):
        for row in rows.to_pylist():
            found[row["phrase"]] += row["times"]
    assert found == {None: 7, "a": 3, "b": 3, "c": 1, "a b": 2, "b a": 2, "b c": 1}


def test_an_empty_corpus_has_no_collocations(spark):
    assert phrases.collocations(spark.createDataFrame([], SCHEMA)).count() == 0
