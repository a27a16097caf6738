"""Token files and token counts against the tokenizer library itself."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tillsight.llm import token_counts, token_files
from tillsight.llm.tokenizer import default_vocabulary, encoder, read_vocabulary

SCHEMA = "source string, doc_id long, text string"
#: Texts made up for these tests; "longer" stands for a very long document.
TEXTS = [None, "", "one", "two  spaces\n\n\nand lines ", "a<|endoftext|> b", "longer text, " * 5000, "one"]


def library_ids(text: str | None) -> list[int]:
    return Tokenizer.from_file(default_vocabulary()).encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, max_examples=300)
@given(st.text(alphabet=st.sampled_from("ab'sl.1 \n\t\xa0é!"), max_size=30))
def test_pieces_encode_like_the_library(text):
    ids = encoder(*read_vocabulary(default_vocabulary())).encode(text)
    assert np.frombuffer(ids, "<u4").tolist() == library_ids(text)


@pytest.mark.parametrize("bits", [1, 5, 8, 13, 16, 17, 31, 32])
def test_packing_is_reversible(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 1001, dtype=np.uint64).astype("<u4")
    packed = token_files.pack(ids, bits)
    assert len(packed) == -(-1001 * bits // 8)
    assert (token_files.unpack(packed, bits, 1001) == ids).all()


def test_files_give_back_every_document(spark, tmp_path):
    rows = [("x", 10 - k, text) for k, text in enumerate(TEXTS)] + [("x", None, "no id")]
    folder = str(tmp_path / "ids")
    token_files.write_token_files(spark.createDataFrame(rows, SCHEMA).repartition(3), folder)
    got = sorted(tuple(r) for r in token_files.read_token_files(spark, folder).collect())
    start, want = 0, []
    for _, doc_id, text in sorted(r for r in rows if r[1] is not None):
        ids = [*library_ids(text), 0]
        want.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert got == want


def test_positions_can_be_read_on_their_own(tmp_path):
    ids = np.arange(200_000, dtype="<u4") % 50_000
    token_files.write_file(str(tmp_path), "x.ids", [7], [len(ids)], ids, 17)
    assert (token_files.open_file(str(tmp_path), "x.ids").read(65_000, 132_000) == ids[65_000:132_000]).all()


def test_an_empty_table_gives_no_files(spark, tmp_path):
    folder = str(tmp_path / "none")
    assert token_files.write_token_files(spark.createDataFrame([], SCHEMA), folder).count() == 0
    assert token_files.read_token_files(spark, folder).count() == 0


@pytest.mark.parametrize("common", [1, 1 << 18])
def test_counts_match_the_library(spark, common):
    rows = [("x", k, text) for k, text in enumerate(TEXTS)]
    counts = token_counts.token_counts(spark.createDataFrame(rows, SCHEMA), common=common).collect()
    assert {r.doc_id: (r.n_bytes, r.n_tokens) for r in counts} == {k: (len((t or "").encode()), len(library_ids(t))) for _, k, t in rows}


def test_counts_with_sentencepiece(spark):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = SentencePieceProcessor(model_file=path)
    rows = [("x", k, text) for k, text in enumerate(TEXTS)]
    counts = token_counts.token_counts(spark.createDataFrame(rows, SCHEMA), path).collect()
    assert {r.doc_id: r.n_tokens for r in counts} == {k: len(model.encode(t or "")) for _, k, t in rows}


def test_repeated_ids_add_up_and_no_rows_give_none(spark):
    rows = [("x", 1, "one"), ("x", 1, "one"), ("x", None, "one")]
    counts = {r.doc_id: r.n_bytes for r in token_counts.token_counts(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert counts == {1: 6, None: 3}
    assert token_counts.token_counts(spark.createDataFrame([], SCHEMA)).count() == 0
