"""Byte-pair encoding and decoding with a published vocabulary file.

The vocabulary is a ``tokenizers`` JSON file of the BPE kind with a word-end suffix: text
is NFC-normalised and lower-cased, white space is dropped, and each piece of the split
pattern is merged on its own. Merging keeps a priority queue of merge ranks over a doubly
linked list of symbols and skips queue entries that an earlier merge has made stale, so a
piece of n bytes costs O(n log n). Decoding joins the vocabulary strings of the ids.

Null text encodes like empty text: no tokens, and it decodes to an empty string. Special
tokens written out in a text become their ids, as in the ``tokenizers`` library.
"""

from __future__ import annotations

import heapq
import json
import os
import unicodedata
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from blotter.sources.tables import load_table

VOCABULARY_FILE = "word_bpe_49k.json"
#: A character outside these ranges may be newer than one of the Unicode tables in use, so
#: texts that hold one are normalised and split by the ``tokenizers`` library itself.
OUTSIDE_SETTLED_UNICODE = regex.compile(r"[^\x00-\u0557\u2010-\u2027\u3041-\u3096\u30a1-\u30fa\u4e00-\u9fa5\uac00-\ud7a3]")
#: Encoded pieces that one Python worker keeps; they take about 50 MB when full.
CACHED_PIECES = 250_000
#: Marks for pieces that came before. A piece is kept from its second time on, so that the many
#: pieces that come only once take no room. Two pieces may share a mark.
SEEN_MARKS = 2**23
LONGEST_CACHED = 64


def _byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


class PieceCodec(dict):
    """Maps a piece of text to its ids as packed little-endian uint32, encoding on first use."""

    def __init__(self, definition: str):
        super().__init__()
        self.seen = bytearray(SEEN_MARKS)
        spec = json.loads(definition)
        model = spec["model"]
        vocab: dict[str, int] = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.pieces = regex.compile(pattern).findall
        self.special = special
        self.special_split = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None
        self.strings = [""] * (1 + max([*vocab.values(), *special.values()]))
        for token, i in [*vocab.items(), *special.items()]:
            self.strings[i] = token
        symbols = _byte_symbols()
        self.bytes_of = {s: b for b, s in enumerate(symbols)}
        self.library = Tokenizer.from_str(definition)
        self.inner = [vocab[s] for s in symbols]
        self.last = [vocab[s + suffix] for s in symbols]
        self.merges = {}
        for rank, pair in enumerate(model["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            self.merges[vocab[left], vocab[right]] = (rank, vocab[left + right])

    def __missing__(self, piece: str) -> bytes:
        packed = array("I", self.merge(piece.encode())).tobytes()
        if len(piece) <= LONGEST_CACHED:
            mark = hash(piece) % SEEN_MARKS
            if not self.seen[mark]:
                self.seen[mark] = 1
                return packed
            if len(self) >= CACHED_PIECES:
                self.clear()
                self.seen = bytearray(SEEN_MARKS)
            self[piece] = packed
        return packed

    def merge(self, piece: bytes) -> list[int]:
        """Ids of one piece: merge the adjacent pair of lowest rank until none is left."""
        ids = [self.inner[b] for b in piece]
        ids[-1] = self.last[piece[-1]]
        n, merges = len(ids), self.merges
        before, after = list(range(-1, n - 1)), [*range(1, n), -1]
        # Entries are (rank, merged id, position).
        queue = [(*found, i) for i in range(n - 1) if (found := merges.get((ids[i], ids[i + 1])))]
        heapq.heapify(queue)
        while queue:
            _, merged, i = heapq.heappop(queue)
            right = after[i]
            if ids[i] < 0 or right < 0 or merges.get((ids[i], ids[right]), (0, -1))[1] != merged:
                continue
            ids[i], ids[right] = merged, -1
            after[i] = after[right]
            if after[i] >= 0:
                before[after[i]] = i
                if found := merges.get((merged, ids[after[i]])):
                    heapq.heappush(queue, (*found, i))
            if before[i] >= 0 and (found := merges.get((ids[before[i]], merged))):
                heapq.heappush(queue, (*found, before[i]))
        return [x for x in ids if x >= 0]

    def encode(self, text: str) -> bytes:
        if self.special_split and "<|" in text:
            parts = self.special_split.split(text)
            return b"".join(
                array("I", [self.special[p]]).tobytes() if p in self.special else self._encode_plain(p) for p in parts
            )
        return self._encode_plain(text)

    def _encode_plain(self, text: str) -> bytes:
        if OUTSIDE_SETTLED_UNICODE.search(text):
            split = self.library.pre_tokenizer.pre_tokenize_str(self.library.normalizer.normalize_str(text))
            return b"".join([self[bytes(map(self.bytes_of.get, symbols)).decode()] for symbols, _ in split])
        # Capital sigma has a lower-case form of its own at the end of a word; the vocabulary
        # was built with the plain form everywhere.
        plain = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        return b"".join([self[p] for p in self.pieces(plain)])

    def decode(self, packed: bytes) -> str:
        return " ".join([self.strings[i] for i in np.frombuffer(packed, "<u4").tolist()])


@lru_cache(maxsize=2)
def _codec(definition: str) -> PieceCodec:
    return PieceCodec(definition)


def vocabulary_text(path: str | None = None) -> str:
    """The vocabulary file's contents; ``path`` defaults to the file in ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), encoding="utf-8") as f:
        return f.read()


def encode_documents(docs: DataFrame, vocabulary: str | None = None, text: str = "text") -> DataFrame:
    """``docs`` with ``token_ids`` (packed little-endian uint32) and ``n_tokens``.

    Columns of those names are replaced; every other column stays on the JVM side.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary_text(vocabulary))

    @F.arrow_udf("binary")
    def ids(texts: pa.Array) -> pa.Array:
        encode = _codec(shared.value).encode
        return pa.array([encode(t.as_py() or "") for t in texts], pa.binary())

    encoded = docs.withColumn("token_ids", ids(F.col(text)))
    return encoded.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


def decode_documents(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``docs`` with ``decoded_text``: the vocabulary strings of ``token_ids``, space-joined."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary_text(vocabulary))

    @F.arrow_udf("string")
    def strings(packed: pa.Array) -> pa.Array:
        decode = _codec(shared.value).decode
        return pa.array([decode(p.as_py() or b"") for p in packed], pa.string())

    return docs.withColumn("decoded_text", strings(F.col("token_ids")))


def bpe_round_trip_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text, for every document."""
    docs = load_table(spark, tables_dir, "documents").select("doc_id", "text")
    coded = decode_documents(encode_documents(docs))
    return coded.select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"),
    )
