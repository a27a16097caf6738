"""Alignment of two tokenizers over a corpus: which tokens of one end where tokens of the other end.

Every text is tokenized in full by both tokenizers. Where both have a token that
starts with a space at the same byte, the tokens before it end together too; such
anchors cut a text into windows of token ids. Most windows are words that occur
again and again, so the alignment of a window is remembered by its ids.

A linked pair of tokens ends together over the same bytes, so the bytes of the
shorter token end the longer one. A token has no more such partners than bytes,
apart from ids that spell the same bytes: that bounds the table of all pairs,
whatever the size of the corpus, and makes it safe to send to every task.
"""

from __future__ import annotations

import hashlib
import json
import os
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm.corpus import id_and_text, read_corpus
from tillsight.llm.tokenizer import default_vocabulary, read_vocabulary
from tillsight.sources.shipping import ship_package
from tillsight.sources.storage import cut_lineage

DEFAULT_PARTNER = "piece_bpe_32k.model"
CACHED_WORDS = 1 << 19
SPACE_MARK = "▁"
#: How byte-level vocabularies split texts before merging.
BYTE_LEVEL_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_values() -> dict[str, int]:
    """The byte behind each character of a byte-level vocabulary: printable ones stand for themselves, others count on from 256."""
    plain = [b for b in range(256) if b != 32 and chr(b).isprintable()]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


def json_encoder(content: bytes) -> Callable[[str], list[int]]:
    """Encodes texts with a .json vocabulary, special strings as plain text.

    Vocabularies whose ids follow the order of their merges, as they usually do, are
    handed to tiktoken, which encodes new words several times faster.
    """
    spec = json.loads(content)
    vocabulary, rule, value = spec["model"]["vocab"], spec.get("pre_tokenizer") or {}, byte_values()
    special = {token["content"] for token in spec.get("added_tokens", [])}
    merges = ("".join(m) if isinstance(m, list) else m.replace(" ", "") for m in spec["model"]["merges"])
    usual = rule.get("type") == "ByteLevel" and rule.get("use_regex", True) and not rule.get("add_prefix_space") and not spec.get("normalizer")
    if usual and all(vocabulary[merged] == k for k, merged in enumerate(merges, len(value))):
        from tiktoken import Encoding

        ranks = {bytes(map(value.__getitem__, piece)): k for piece, k in vocabulary.items() if piece not in special}
        return Encoding("own", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
    from tokenizers import Tokenizer

    model = Tokenizer.from_str(content.decode())
    model.no_truncation()
    model.no_padding()
    model.encode_special_tokens = True
    return lambda text: model.encode(text, add_special_tokens=False).ids


class Known(dict):
    """Results of a function, remembered by its argument."""

    def __init__(self, function: Callable):
        self.function = function

    def __missing__(self, key):
        found = self[key] = self.function(key)
        return found


class Spelling:
    """One tokenizer of a pair: the ids of a text, and the bytes of each id."""

    def __init__(self, kind: str, content: bytes):
        self.own_space = kind == ".model"  # adds the space before the text itself
        if self.own_space:
            from sentencepiece import SentencePieceProcessor

            model = SentencePieceProcessor(model_proto=content)
            pieces = map(model.id_to_piece, range(model.vocab_size()))
            self.bytes = [bytes([int(p[1:-1], 16)]) if model.is_byte(k) else p.replace(SPACE_MARK, " ").encode() for k, p in enumerate(pieces)]
            self.encode_text = model.encode
        else:
            from tokenizers import Tokenizer

            value = byte_values()
            vocabulary = Tokenizer.from_str(content.decode()).get_vocab()
            self.bytes = [b""] * (max(vocabulary.values()) + 1)
            for piece, k in vocabulary.items():
                self.bytes[k] = bytes(value[c] for c in piece) if all(c in value for c in piece) else piece.encode()
            self.encode_text = json_encoder(content)
        self.lengths = np.array([len(b) for b in self.bytes], np.int64)
        self.spaced = np.array([b.startswith(b" ") for b in self.bytes])
        self.words = Known(self._checked)

    def _checked(self, text: str) -> bytes | None:
        """Ids of a text with a space before it; None if their bytes don't spell that."""
        spaced = " " + text
        ids = self.encode_text(text if self.own_space else spaced)
        return array("I", ids).tobytes() if b"".join(map(self.bytes.__getitem__, ids)) == spaced.encode() else None

    def encode(self, text: str) -> np.ndarray | None:
        """Ids of a text with a space before it, as ``_checked`` gives them; words are remembered where no piece reaches across a space."""
        if not self.own_space or "  " in text or text[0] == " " or text[-1] == " " or SPACE_MARK in text:
            ids = self._checked(text)
        else:
            if len(self.words) > CACHED_WORDS:
                self.words.clear()
            parts = list(map(self.words.__getitem__, text.split(" ")))
            ids = None if None in parts else b"".join(parts)
        return None if ids is None else np.frombuffer(ids, "<u4")


class Windows:
    """Two tokenizers, and the alignments of the windows met so far by the ids of both sides."""

    def __init__(self, a: Spelling, b: Spelling):
        self.known = Known(self._align)
        self.a, self.b = a, b
        self.lengths = a.lengths.tolist(), b.lengths.tolist()
        self.names = [f",{k}" for k in range(max(len(a.bytes), len(b.bytes)))]
        self.pair_type = "I" if len(a.bytes) * len(b.bytes) <= 1 << 32 else "Q"  # of 4 and 8 bytes

    def _align(self, window: tuple[bytes, bytes]) -> tuple[str, bytes]:
        """The groups of a window as text, and its linked pairs as codes."""
        names, size_b = self.names, len(self.b.bytes)
        length_a, length_b = self.lengths
        others = iter(array("I", window[1]))
        groups, pairs = [], []
        left = right = ""
        ahead = other = 0  # ahead: bytes by which the second side is further than the first
        for k in array("I", window[0]):
            left += names[k]
            ahead -= length_a[k]
            while ahead < 0:
                other = next(others)
                right += names[other]
                ahead += length_b[other]
            if not ahead:
                groups.append(f"{left[1:]}|{right[1:]}")
                pairs.append(k * size_b + other)
                left = right = ""
        return ";".join(groups), array(self.pair_type, pairs).tobytes()

    def align(self, a: np.ndarray, b: np.ndarray) -> tuple[str, bytes]:
        """Groups and pairs of a whole text, from those of its windows."""
        starts_a = self.a.lengths[a].cumsum() - self.a.lengths[a]
        starts_b = self.b.lengths[b].cumsum() - self.b.lengths[b]
        marked_a, marked_b = np.flatnonzero(self.a.spaced[a]), np.flatnonzero(self.b.spaced[b])
        at_a = marked_a[np.isin(starts_a[marked_a], starts_b[marked_b], assume_unique=True)]
        at_b = marked_b[np.isin(starts_b[marked_b], starts_a[marked_a], assume_unique=True)]
        cuts_a, cuts_b = (4 * np.r_[at_a, len(a)]).tolist(), (4 * np.r_[at_b, len(b)]).tolist()  # both start with a space
        a_bytes, b_bytes = a.tobytes(), b.tobytes()
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        windows = zip([a_bytes[i:j] for i, j in zip(cuts_a, cuts_a[1:])], [b_bytes[i:j] for i, j in zip(cuts_b, cuts_b[1:])])
        groups, pairs = zip(*map(self.known.__getitem__, windows))
        return ";".join(groups), b"".join(pairs)


@lru_cache(maxsize=1)
def windows(a: tuple[str, bytes], b: tuple[str, bytes]) -> Windows:
    """The tokenizers and known windows of this Python worker, kept from task to task."""
    return Windows(Spelling(*a), Spelling(*b))


def aligned(docs: DataFrame, a: tuple[str, bytes], b: tuple[str, bytes]) -> DataFrame:
    """(doc_id, n_a, n_b, n_groups, groups_sha256, pairs) per row; pairs holds the code of each linked pair, in text order."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = windows(a, b)
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                text = text.as_py()
                left = known.a.encode(text) if text else None
                right = known.b.encode(text) if left is not None else None
                if right is None:
                    rows.append((0, 0, 0, "", b""))
                    continue
                groups, pairs = known.align(left, right)
                digest = hashlib.sha256(groups.encode()).hexdigest()
                rows.append((len(left), len(right), len(pairs) // np.dtype(known.pair_type).itemsize, digest, pairs))
            kinds = pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()
            columns = [pa.array(column, kind) for column, kind in zip(zip(*rows) if rows else [()] * 5, kinds)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "pairs"])

    return id_and_text(docs).mapInArrow(run, "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, pairs binary")


def pair_counts(rows: DataFrame, pair_type: str, size_b: int) -> DataFrame:
    """(pair, a_id, b_id, links, best) of every linked pair; best marks the most frequent partners of a b_id."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs, times = np.unique(np.frombuffer(b"".join(batch.column("pairs").to_pylist()), pair_type), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pairs.astype(np.int64)), pa.array(times.astype(np.int64))], ["pair", "links"])

    counts = rows.select("pairs").mapInArrow(count, "pair long, links long").groupBy("pair").agg(F.sum("links").alias("links"))
    named = cut_lineage(counts.select("pair", F.floor(F.col("pair") / size_b).alias("a_id"), (F.col("pair") % size_b).alias("b_id"), "links"))
    most = named.groupBy("b_id").agg(F.max("links").alias("most"))
    return named.join(most, "b_id").select("pair", "a_id", "b_id", "links", (F.col("links") == F.col("most")).alias("best"))


def align_tokenizers(docs: DataFrame, vocabulary_a: str | None = None, vocabulary_b: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Align two tokenizers over all texts: one table of documents, and one of linked token pairs.

    Documents: (doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256)
    for every row, repeated ones too. A group is a shortest run of tokens of both
    sides over the same bytes; n_best counts the links to the most frequent partner
    of their second token, ties included, and count_sum adds up how often the pair
    of each link occurs in the corpus. Null and empty texts, and texts that a
    tokenizer changes, have zeros and an empty digest. Special tokens inside a text
    are plain text. A task holds one batch of rows, with its longest text in full.

    Pairs: (a_id, b_id, links, best). An empty corpus gives two empty tables.
    """
    spark = docs.sparkSession
    a = read_vocabulary(vocabulary_a or default_vocabulary())
    b = read_vocabulary(vocabulary_b or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_PARTNER))
    known = windows(a, b)
    pair_type, size_b = known.pair_type, len(known.b.bytes)
    rows = cut_lineage(aligned(docs, a, b))
    pairs = cut_lineage(pair_counts(rows, pair_type, size_b))
    table = pairs.orderBy("pair").toArrow()  # bounded by the two vocabularies
    columns = [table.column(name).to_numpy() for name in ("pair", "links", "best")]
    sent = spark.sparkContext.broadcast((columns[0].astype(pair_type), columns[1], columns[2].astype(bool)))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, links, best = sent.value
        for batch in batches:
            places = [np.searchsorted(codes, np.frombuffer(pairs.as_py(), pair_type)) for pairs in batch.column("pairs")]
            columns = {name: batch.column(name) for name in ("doc_id", "n_a", "n_b", "n_groups")}
            columns["n_links"] = pa.array(map(len, places), pa.int64())
            columns["n_best"] = pa.array((int(best[at].sum()) for at in places), pa.int64())
            columns["count_sum"] = pa.array((int(links[at].sum()) for at in places), pa.int64())
            yield pa.RecordBatch.from_pydict(columns | {"groups_sha256": batch.column("groups_sha256")})

    numbers = ("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
    documents = rows.mapInArrow(judge, ", ".join(f"{name} long" for name in numbers) + ", groups_sha256 string")
    return documents, pairs.drop("pair")


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the byte-level and the word-piece vocabulary align over every document."""
    documents, _ = align_tokenizers(read_corpus(spark, data_dir))
    return documents
