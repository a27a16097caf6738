"""Tokenizer files, and splitting texts into pieces that encode independently.

Corpora repeat their words, so encoding each distinct piece once costs far less
than encoding every text. A byte-level tokenizer never merges across the space
before a word; such texts are cut there. Texts in which that could differ from
the tokenizer's own splitting, and all texts of other tokenizers, stay whole.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable
from functools import lru_cache

import numpy as np

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
CACHED_PIECES = 800_000

#: White space of the tokenizers' split pattern besides space and line feed.
OTHER_SPACE = re.compile(r"[\t\v\f\r\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)


def read_vocabulary(path: str) -> tuple[str, bytes]:
    """Kind and content of a tokenizer file, to send to tasks; they need no copy of the file."""
    with open(path, "rb") as file:
        return os.path.splitext(path)[1], file.read()


def id_bytes(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


class PieceIds(dict):
    """Ids of the pieces met so far; a new piece is encoded when first asked for."""

    def __init__(self, encode_all: Callable[[list[str]], list[list[int]]]):
        self.encode_all = encode_all

    def __missing__(self, piece: str) -> bytes:
        ids = self[piece] = id_bytes(self.encode_all([piece])[0])
        return ids


class PieceEncoder:
    """Encodes texts with one tokenizer, remembering recent pieces."""

    def __init__(self, kind: str, content: bytes):
        self.pieces = False
        self.special: list[str] = []
        if kind == ".model":
            from sentencepiece import SentencePieceProcessor

            model = SentencePieceProcessor(model_proto=content)
            self.size = model.vocab_size()
            self.encode_all = lambda texts: model.encode(texts, num_threads=1)
        else:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already uses every core
            from tokenizers import Tokenizer

            model = Tokenizer.from_str(content.decode())
            model.no_truncation()
            model.no_padding()
            self.size = model.get_vocab_size()
            self.encode_all = lambda texts: [e.ids for e in model.encode_batch_fast(texts, add_special_tokens=False)]
            spec = json.loads(content)
            rule = spec.get("pre_tokenizer") or {}
            self.special = [t["content"] for t in spec.get("added_tokens", [])]
            self.pieces = (
                rule.get("type") == "ByteLevel"
                and rule.get("use_regex", True)
                and not rule.get("add_prefix_space")
                and not spec.get("normalizer")
            )
        self.known = PieceIds(self.encode_all)

    def split(self, text: str) -> list[str] | None:
        """Pieces whose encodings, one after the other, are the encoding of the text; None if it must stay whole."""
        if (
            not self.pieces
            or "  " in text
            or "\n\n" in text
            or " \n" in text
            or "\n " in text
            or "\0" in text
            or any(s in text for s in self.special)
            or OTHER_SPACE.search(text)
        ):
            return None
        return [p for p in text.replace(" ", "\0 ").replace("\n", "\0\n\0").split("\0") if p]

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit integers."""
        pieces = self.split(text)
        if pieces is None:
            return id_bytes(self.encode_all([text])[0])
        if len(self.known) > CACHED_PIECES:
            self.known.clear()
        return b"".join(map(self.known.__getitem__, pieces))


@lru_cache(maxsize=1)
def encoder(kind: str, content: bytes) -> PieceEncoder:
    """The encoder of this Python worker, kept from task to task."""
    return PieceEncoder(kind, content)
