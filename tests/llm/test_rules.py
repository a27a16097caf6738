"""Quality rules, decontamination, mixing, URL rules and licence scans on made-up rows."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from tillsight.llm import contamination, licences, mixing, quality, urls
from tillsight.llm.licence_texts import FULL_TEXTS, MIT

SCHEMA = "hash string, doc_id long, text string, n_words string"
GOOD = "the quick brown fox runs over green hills while seven small birds sing about rain".split()


def made_up_documents(count: int = 60) -> list[str | None]:
    rng = random.Random(5)
    good = [" ".join(rng.choices(GOOD, k=60)) for _ in range(count)]
    junk = [" ".join(f"buy{rng.randrange(9)}$$ now!!{rng.randrange(9)}" for _ in range(40)) for _ in range(count // 3)]
    repeats = "one two three four five six seven eight nine\n" * 3 + " ".join(good[0].split()[:30])
    return good + junk + [None, "", " \n\t", "short", repeats, " ".join(rng.choices(GOOD, k=20_000))]


def frame(spark, texts):
    return spark.createDataFrame([("x", k, t, "y") for k, t in enumerate(texts)], SCHEMA)


def test_quality_counts_and_verdicts(spark):
    texts = made_up_documents()
    labels = spark.createDataFrame([(k, 1 if k < 60 else 0) for k in range(0, 80, 2)], "doc_id long, quality int")
    docs = frame(spark, texts)
    rows = {r.doc_id: r for r in quality.judge_documents(docs.drop("n_words"), labels).collect()}
    for k, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[at : at + 8]) for at in range(len(words) - 7)]
        seen = Counter(windows)
        covered = {at + n for at, w in enumerate(windows) if seen[w] > 1 for n in range(8)}
        lines = [line for line in (text or "").split("\n") if line.strip(" \t\r\f\v")]
        want = (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(covered))
        assert (rows[k].n_words, rows[k].word_chars, rows[k].n_symbols, rows[k].n_dup_lines, rows[k].n_repeat_words) == want
    clean, junk = [rows[k].quality_score for k in range(60)], [rows[k].quality_score for k in range(60, 80)]
    assert min(clean) > max(junk)
    assert {r.doc_id for r in quality.keep_good(docs, labels).collect()} >= set(range(60))
    assert quality.keep_good(docs.limit(0), labels).count() == 0


def test_contamination_matches_brute_force(spark):
    texts = made_up_documents()
    items = [" ".join(texts[3].split()[5:30]), texts[3].upper().split(" ", 40)[2], None, "", "Short!", " ".join(texts[4].split()[:20]) + " other words here now", " ".join(texts[3].split()[5:30])]

    def shingles(text):
        words = re.findall(r"[a-z0-9]+", (text or "").lower())
        return {tuple(words[k : k + 5]) for k in range(len(words) - 4)} if len(words) > 4 else {tuple(words)} - {()}

    want = set()
    for item_id, item in enumerate(items[:-1]):
        parts = shingles(item)
        want |= {(k, item_id) for k, t in enumerate(texts) if parts and len(parts & shingles(t)) >= 0.8 * len(parts)}
    table = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    docs = frame(spark, texts)
    found = {(r.doc_id, r.item_id) for r in contamination.find_contamination(docs, table).collect()}
    assert found == want and (3, 0) in found
    assert contamination.drop_contaminated(docs, table).columns == docs.columns
    assert contamination.find_contamination(docs.limit(0), table).count() == 0


def test_rates_meet_their_targets(spark):
    rows = [(k, 100, [0.95, 0.05] if k % 2 else [0.1, 0.9]) for k in range(200)]
    rated = mixing.fit_rates(spark.createDataFrame(rows, "doc_id long, n_tokens long, posterior array<double>"), {"a": 0.8, "b": 0.2}, most=4.0)
    a, b = rated.agg(*(F.sum(F.col("rate") * F.col("n_tokens") * F.get("posterior", F.lit(k))) for k in (0, 1))).first()
    assert abs(a / (a + b) - 0.8) < 0.02 and rated.agg(F.min("rate")).first()[0] >= 0


def test_the_mix_recognises_unlabelled_text(spark):
    """Toxic texts share a few words that stand for abuse; half of all texts have no label. The input has odd columns."""
    rng = random.Random(8)
    text = lambda k: " ".join(rng.choices(GOOD, k=40) + (["abuse1", "abuse2"] if k % 4 == 1 else ["$$$", "!!!"] * 9 if k % 4 == 2 else []))
    rows = [("x", k, text(k), k) for k in range(400)] + [("x", None, None, 0), ("x", 400, "", 0), ("x", 3, text(3), 3)]
    docs = spark.createDataFrame(rows, "copies string, doc_id long, text string, _copies long")
    labels = spark.createDataFrame([(k, int(k % 4 != 2), int(k % 4 == 1)) for k in range(200)], "doc_id long, quality int, toxic int")
    kept = mixing.apply_mix(docs, labels)
    ids = [r.doc_id for r in kept.collect() if r.doc_id is not None]
    share = lambda kinds: sum(k % 4 in kinds for k in ids if 200 <= k < 400) / (50 * len(kinds))
    assert kept.columns == docs.columns and share([0, 3]) > 0.95 and share([1]) < 0.3 and share([2]) < 0.3
    assert mixing.apply_mix(docs, labels.limit(0)).count() == docs.count()
    assert mixing.apply_mix(docs.limit(0), labels).count() == 0


def test_url_parts_and_rules(spark):
    cases = {
        "HTTP://A.Example.ORG/es/x?y": ("a.example.org", "/es/x", "example.org/es/", "block"),
        "http://example.org": ("example.org", "", None, "allow"),
        "https://x.com/fr/1#z": ("x.com", "/fr/1", "com/fr/", "allow"),
        "no address": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame(list(enumerate(cases)), "page_id long, url string")
    none = spark.createDataFrame([], "url string, blocked int")
    assert [tuple(r)[1:] for r in urls.judge_urls(pages, none).orderBy("page_id").collect()] == list(cases.values())


def test_url_verdicts_on_held_out_hosts(spark):
    def made_up(kind, k):
        return f"http://{'casino-bets' if kind else 'garden-news'}{k}.example.net/page/{k * 7}"

    known = spark.createDataFrame([(made_up(kind, k), kind) for k in range(40) for kind in (0, 1)], "url string, blocked int")
    pages = spark.createDataFrame([(k, made_up(k % 2, k)) for k in range(100, 140)], "page_id long, url string")
    assert all(r.verdict == ("block" if r.page_id % 2 else "allow") for r in urls.judge_urls(pages, known).collect())


def test_url_character_runs_of_short_odd_and_long_addresses(spark):
    cases = ["http://a", None, "http://ü😀.de/é", "http://a.de/" + "xyz/" * 50_000]
    rows = urls.with_grams(urls.with_parts(spark.createDataFrame([(k, u) for k, u in enumerate(cases)], "page_id long, url string"))).orderBy("page_id").collect()
    for row in rows:
        address = f"^{row.host}{row.path}$"
        assert row.grams == [address[i : i + n] for n in urls.GRAMS for i in range(max(len(address) - n + 1, 1))]
    empty = spark.createDataFrame([], "page_id long, url string")
    assert urls.judge_urls(empty, spark.createDataFrame([], "url string, blocked int")).collect() == []


def test_licences_in_other_spellings(spark):
    texts = ["Copyright (c) 2020 A. Person\n" + MIT.upper().replace("SUBLICENSE", "SUB-LICENSE"), "text\nReleased under the MIT Licence!", None, "", MIT + " and more words"]
    found = licences.find_licences(frame(spark, texts)).collect()
    assert {(r.doc_id, r.line, r.licence) for r in found} == {(0, 0, "MIT"), (1, 2, "MIT")}


def test_licences_with_titles_and_usual_wrapping(spark):
    isc = FULL_TEXTS["ISC"].replace("\n", " ").replace("above copyright notice", "above\ncopyright notice")
    texts = ["The MIT License (MIT)\n\nCopyright (c) 2020 A. Person\n" + MIT, "Copyright 2020 A. Person\n" + isc, "ISC License"]
    found = licences.find_licences(frame(spark, texts)).collect()
    assert {(r.doc_id, r.line, r.licence) for r in found} == {(0, 0, "MIT"), (0, 1, "MIT"), (1, 0, "ISC"), (2, 0, "ISC"), (2, 1, "ISC")}
