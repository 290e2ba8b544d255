"""Encode texts with a byte-pair vocabulary, and decode them.

A text is split into pieces, and each piece into tokens. The encoder stores, for every prefix of a piece, the last token
of the prefix's encoding. Only one token can stand there: it must end the prefix, and it must be what the merges make
of it next to the last token of the shorter prefix before it. So a piece is encoded in one pass from left to right, more
bytes can be appended without touching what is stored, and after a change only places near it are computed again.

``vocabulary`` is a rank file as tiktoken reads it: one base64 token and its rank a line.

Defined results: a null text is empty and has no tokens. Special tokens are ordinary text. Repeated rows and ids are encoded
one by one; other columns are ignored.
"""

from __future__ import annotations

import hashlib
import os
from base64 import b64decode
from collections.abc import Iterator
from itertools import pairwise
from math import inf

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The pattern that the rank files were made for.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_multi_50k.tiktoken"
CACHED_PIECES, CACHED_BYTES, CACHED_PAIRS = 1 << 19, 64, 1 << 20  # what a task remembers
STEM_BYTES = 6


class Vocabulary:
    """Tokens and their ranks, and which tokens may follow each other."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks))
        sizes: dict[bytes, set[int]] = {}
        for token in ranks:
            for ending in {token[-3:], token[-2:], token[-1:]}:
                sizes.setdefault(ending, set()).add(len(token))
        # Lengths of the tokens that have an ending of one to three bytes, or are a part of it; longest first.
        self.sizes = {ending: sorted(found | {n for k in range(1, len(ending)) for n in sizes.get(ending[k:], ())
                                              if n <= len(ending) - k}, reverse=True) for ending, found in sizes.items()}
        self._merging: dict[bytes, list[tuple[float, bytes, bytes]]] = {}
        self.pairs: dict[tuple[bytes, bytes], bool] = {}  # pairs of tokens that were asked for, and the answers

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        with open(path, "rb") as file:
            return cls({b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, file))})

    def merging(self, token: bytes) -> list[tuple[float, bytes, bytes]]:
        """The merges that build a token from its bytes: the rank of each, and the first and last part before it.

        The last entry, of infinite rank, has what no merge joins any more: the token, unless merges never reach it."""
        steps = self._merging.get(token)
        if steps is None:
            steps, parts = [], [token[k:k + 1] for k in range(len(token))]
            while True:
                rank, k = min(((self.ranks.get(a + b, inf), k) for k, (a, b) in enumerate(pairwise(parts))), default=(inf, 0))
                steps.append((rank, parts[0], parts[-1]))
                if rank == inf:
                    break
                parts[k:k + 2] = [parts[k] + parts[k + 1]]
            self._merging[token] = steps
        return steps

    def reached(self, token: bytes) -> bool:
        """Whether merges build the token from its bytes."""
        return self.merging(token)[-1][1] == token

    def together(self, left: bytes, right: bytes) -> bool:
        """Whether two tokens stay as they are side by side: no merge joins them while each is being built.

        The lowest rank merges first, and the leftmost of equal ones."""
        before, after, i, j = self.merging(left), self.merging(right), 0, 0
        while True:
            (rank_left, _, edge_left), (rank_right, edge_right, _) = before[i], after[j]
            across = self.ranks.get(edge_left + edge_right, inf)
            if across < rank_left and across <= rank_right:
                return False
            if rank_left <= rank_right:
                if rank_left == inf:
                    return edge_left == left and edge_right == right
                i += 1
            else:
                j += 1


class Prefixes:
    """A byte string with the length of the last token of each of its prefixes."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self.vocabulary, self.data, self.last = vocabulary, b"", [0]
        self.append(data)

    def copy(self) -> Prefixes:
        other = Prefixes(self.vocabulary)
        other.data, other.last = self.data, self.last.copy()
        return other

    def append(self, data: bytes) -> None:
        """Add bytes at the end; what is stored stays as it is."""
        start, self.data = len(self.data), self.data + data
        for end in range(start + 1, len(self.data) + 1):
            self.last.append(self._last_token(end))

    def _last_token(self, end: int) -> int:
        vocabulary, data, last = self.vocabulary, self.data, self.last
        ranks, pairs = vocabulary.ranks, vocabulary.pairs
        sizes = vocabulary.sizes.get(data[max(0, end - 3):end])
        for size in sizes or (2, 1):  # no token has this ending of three bytes
            start = end - size
            if start < 0:
                continue
            token = data[start:end]
            if token not in ranks:
                continue
            pair = data[start - last[start]:start], token
            fits = pairs.get(pair)
            if fits is None:
                if len(pairs) >= CACHED_PAIRS:
                    pairs.clear()
                fits = pairs[pair] = vocabulary.together(*pair) if start else vocabulary.reached(token)
            if fits:
                return size
        raise ValueError(f"the vocabulary has no token for byte {data[end - 1]}")

    def replace(self, start: int, end: int, data: bytes) -> int:
        """Put other bytes in place of ``start:end``. Returns how many prefixes were computed again."""
        after = self.last[end + 1:]
        self.data = self.data[:start] + data + self.data[end:]
        del self.last[start + 1:]
        changed, same = start + len(data), 0
        for place in range(start + 1, len(self.data) + 1):
            self.last.append(self._last_token(place))
            if place > changed:
                # A last token depends on no more than the longest token's length of entries before it.
                same = same + 1 if self.last[place] == after[place - changed - 1] else 0
                if same >= 2 * self.vocabulary.longest:
                    self.last += after[place - changed:]
                    return place - start
        return len(self.data) - start

    def tokens(self) -> list[int]:
        """The encoding, read off from the end."""
        found, end = [], len(self.data)
        while end:
            start = end - self.last[end]
            found.append(self.vocabulary.ranks[self.data[start:end]])
            end = start
        return found[::-1]


class _Pieces(dict):
    """Tokens of each piece as little-endian 32-bit numbers, computed when first asked for."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.vocabulary = vocabulary
        self.stems: dict[bytes, Prefixes] = {}  # pieces with the same first bytes share what is stored for them

    def __missing__(self, piece: str) -> bytes:
        data = piece.encode()
        rank = self.vocabulary.ranks.get(data)
        ids = [rank] if rank is not None else self._encoded(data).tokens()
        packed = b"".join(token.to_bytes(4, "little") for token in ids)
        if len(data) <= CACHED_BYTES:
            if len(self) >= CACHED_PIECES:
                self.clear()
            self[piece] = packed
        return packed


    def _encoded(self, data: bytes) -> Prefixes:
        stem = data[:STEM_BYTES]
        start = self.stems.get(stem)
        if start is None:
            if len(self.stems) >= CACHED_PIECES:
                self.stems.clear()
            start = self.stems[stem] = Prefixes(self.vocabulary, stem)
        prefixes = start.copy()
        prefixes.append(data[STEM_BYTES:])
        return prefixes


def encoded_texts(docs: DataFrame, vocabulary: Vocabulary, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id and ``ids``, the text's tokens as little-endian unsigned 32-bit numbers, of each document."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary.ranks)  # tens of thousands of tokens
    id_type = docs.schema[id_column].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, split = _Pieces(Vocabulary(shared.value)), regex.compile(SPLIT).findall
        for batch in batches:
            ids = [b"".join(map(pieces.__getitem__, split(text.as_py() or ""))) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary())], [id_column, "ids"])

    return docs.select(id_column, text_column).mapInArrow(encode, f"`{id_column}` {id_type}, ids binary")


def token_digests(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """In place of ``ids``: ``n_tokens``, and the SHA-256 of the ids and of the bytes that they decode to."""
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary.tokens)
    others = [field for field in encoded.schema if field.name != "ids"]

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = shared.value.__getitem__
        for batch in batches:
            ids = [value.as_buffer() for value in batch.column("ids")]
            columns = [batch.column(field.name) for field in others]
            columns += [pa.array([len(data) // 4 for data in ids], pa.int64()),
                        pa.array([hashlib.sha256(data).hexdigest() for data in ids]),
                        pa.array([hashlib.sha256(b"".join(map(token, memoryview(data).cast("B").cast("I")))).hexdigest()
                                  for data in ids])]
            yield pa.RecordBatch.from_arrays(columns, [*(field.name for field in others), "n_tokens", "ids_sha256",
                                                       "decoded_sha256"])

    kept = "".join(f"`{field.name}` {field.dataType.simpleString()}, " for field in others)
    return encoded.mapInArrow(digest, kept + "n_tokens long, ids_sha256 string, decoded_sha256 string")


def decoded_texts(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``encoded`` with the bytes of the text, ``decoded``, in place of ``ids``."""
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary.tokens)

    @F.pandas_udf("binary")
    def decode(ids):
        token = shared.value.__getitem__
        return ids.map(lambda data: b"".join(map(token, memoryview(data).cast("I"))), na_action="ignore")

    return encoded.select(*(c for c in encoded.columns if c != "ids"), decode("ids").alias("decoded"))


def document_tokens(spark: SparkSession, store: str, tokenizers: str | None = None) -> DataFrame:
    """Token counts and digests of all ``documents``. ``tokenizers``: the vocabulary's folder, by default $TOKENIZER_DIR."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    vocabulary = Vocabulary.read(os.path.join(folder, VOCABULARY))
    return token_digests(encoded_texts(spark.read.parquet(f"{store}/documents.parquet"), vocabulary), vocabulary)
