"""Tokenizer alignment against both libraries and a plain byte-by-byte comparison."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tillsight.llm import alignment
from tillsight.llm.tokenizer import default_vocabulary

SCHEMA = "pairs string, doc_id long, text string, n_a long"
#: Texts made up for these tests; "longer" stands for a very long document.
TEXTS = [
    None, "", " ", "one", "Hello, worldly   neighbours\n\nthis is\ta test.", "<|endoftext|> and <s> are text </s>", "▁ is not a space",
    " leading and trailing ", "naïve café ﬁ 東京 🙂!", "the cat sat on the mat, the cat sat", "longer text of unusualness, " * 3000, "one", "a\0b",
]


def expected(texts):
    left = Tokenizer.from_file(default_vocabulary())
    left.encode_special_tokens = True
    right = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], alignment.DEFAULT_PARTNER))
    value = alignment.byte_values()
    rows, counts = [], Counter()
    for text in texts:
        a = left.encode(" " + text, add_special_tokens=False).ids if text else []
        b = right.encode(text) if text else []
        spell_a = [bytes(value[c] for c in left.id_to_token(k)) for k in a]
        spell_b = [bytes([int(right.id_to_piece(k)[3:-1], 16)]) if right.is_byte(k) else right.id_to_piece(k).replace("▁", " ").encode() for k in b]
        if not text or b"".join(spell_a) != (" " + text).encode() or b"".join(spell_b) != (" " + text).encode():
            rows.append((0, 0, [], []))
            continue
        ends_b, total = {}, 0
        for place, piece in enumerate(spell_b):
            total += len(piece)
            ends_b[total] = place
        groups, links, total, from_a, from_b = [], [], 0, 0, 0
        for place, piece in enumerate(spell_a):
            total += len(piece)
            if total in ends_b:
                groups.append(",".join(map(str, a[from_a : place + 1])) + "|" + ",".join(map(str, b[from_b : ends_b[total] + 1])))
                links.append((a[place], b[ends_b[total]]))
                from_a, from_b = place + 1, ends_b[total] + 1
        counts.update(links)
        rows.append((len(a), len(b), groups, links))
    most = Counter()
    for (_, second), times in counts.items():
        most[second] = max(most[second], times)
    documents = [
        (k, n_a, n_b, len(groups), len(links), sum(counts[link] == most[link[1]] for link in links), sum(counts[link] for link in links),
         hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
        for k, (n_a, n_b, groups, links) in enumerate(rows)
    ]
    return documents, {(*link, times, times == most[link[1]]) for link, times in counts.items()}


def test_alignment_equals_the_libraries(spark):
    rows = [("x", k, text, -1) for k, text in enumerate(TEXTS)]
    documents, pairs = alignment.align_tokenizers(spark.createDataFrame(rows, SCHEMA).repartition(3))
    want, want_pairs = expected(TEXTS)
    assert sorted(tuple(r) for r in documents.collect()) == want
    assert {tuple(r) for r in pairs.collect()} == want_pairs
    assert want[4][3] > 5 and want[6][1] == 0


def test_an_empty_corpus_gives_empty_tables(spark):
    documents, pairs = alignment.align_tokenizers(spark.createDataFrame([], SCHEMA))
    assert documents.count() == 0 and pairs.count() == 0
