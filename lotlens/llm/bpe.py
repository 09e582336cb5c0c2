"""Byte-level BPE encoding and decoding with a rank file.

A text is cut by the vocabulary's split pattern. A piece that is a token itself is
resolved by a minimal perfect hash over the vocabulary. Any other piece starts as linked
bytes, and a heap gives the neighbours whose joined bytes have the lowest rank, until no
neighbours join. Each worker keeps the pieces it has seen up to a bound in bytes.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotlens.llm.common import read

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
# The split pattern that the rank files were made with.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Bytes of pieces and ids a worker keeps; beyond them, it starts anew.
KEPT_BYTES = 48 << 20
#: Bytes that Python needs for an entry besides its text and ids.
ENTRY_BYTES = 180


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a file with lines of base64 and rank."""
    lines = open(path, "rb").read().splitlines() if os.path.exists(path) else [
        r["value"].encode() for r in spark.read.text(path).collect()]
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(None, lines))}


class PerfectHash:
    """Minimal perfect hash of the vocabulary: each token has its own slot of ``len(ranks)``.

    Tokens are dealt into small groups; the largest group first, each gets the first
    displacement that puts its tokens on free slots. Groups of one take what is left.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.size = len(ranks)
        self.groups = max(1, self.size // 2)
        self.moves = [0] * self.groups
        self.tokens: list[bytes] = [b""] * self.size
        self.ranks = [-1] * self.size
        dealt: dict[int, list[tuple[int, bytes]]] = {}
        for token in ranks:
            h = xxhash.xxh3_64_intdigest(token)
            dealt.setdefault(h % self.groups, []).append((h, token))
        free = [True] * self.size
        order = sorted(dealt, key=lambda g: -len(dealt[g]))
        for g in order:
            if len(dealt[g]) == 1:
                break
            move = 1
            while True:
                slots = {self._slot(h, move) for h, _ in dealt[g]}
                if len(slots) == len(dealt[g]) and all(free[s] for s in slots):
                    break
                move += 1
            self._place(dealt[g], g, move, free, ranks)
        rest = (s for s in range(self.size) if free[s])
        for g in order:
            if len(dealt[g]) == 1:
                self._place(dealt[g], g, -next(rest) - 1, free, ranks)

    def _slot(self, h: int, move: int) -> int:
        return -move - 1 if move < 0 else ((h >> 20) ^ (move * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)) % self.size

    def _place(self, tokens, group, move, free, ranks) -> None:
        self.moves[group] = move
        for h, token in tokens:
            slot = self._slot(h, move)
            free[slot], self.tokens[slot], self.ranks[slot] = False, token, ranks[token]

    def get(self, piece: bytes) -> int | None:
        """Rank of ``piece``, or None if it isn't a token."""
        if not self.size:
            return None
        h = xxhash.xxh3_64_intdigest(piece)
        slot = self._slot(h, self.moves[h % self.groups])
        return self.ranks[slot] if self.tokens[slot] == piece else None


def merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of a piece that isn't a token itself."""
    n = len(piece)
    end = list(range(1, n + 1))  # of the part that starts at each place; 0 once it is joined to another
    before = list(range(-1, n))
    heap = [(r, i, i + 2) for i in range(n - 1) if (r := ranks.get(piece[i:i + 2])) is not None]
    heapq.heapify(heap)
    while heap:
        _, i, stop = heapq.heappop(heap)
        middle = end[i]
        if not middle or middle >= n or end[middle] != stop:
            continue
        end[i], end[middle], before[stop] = stop, 0, i
        if stop < n and (r := ranks.get(piece[i:end[stop]])) is not None:
            heapq.heappush(heap, (r, i, end[stop]))
        if i and (r := ranks.get(piece[before[i]:stop])) is not None:
            heapq.heappush(heap, (r, before[i], stop))
    ids, i = [], 0
    while i < n:
        ids.append(ranks[piece[i:end[i]]])
        i = end[i]
    return ids


class Encoder(dict):
    """Pieces seen so far with their packed ids; finds the ids of new ones."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.vocabulary, self.lookup = ranks, PerfectHash(ranks)
        self.token = {rank: raw for raw, rank in ranks.items()}.__getitem__
        self.pattern = regex.compile(PATTERN)
        self.room = KEPT_BYTES

    def __missing__(self, piece: str) -> bytes:
        raw = piece.encode()
        rank = self.lookup.get(raw)
        packed = np.array(merge(raw, self.vocabulary) if rank is None else [rank], "<u4").tobytes()
        self.room -= ENTRY_BYTES + len(raw) + len(packed)
        if self.room < 0:
            self.clear()
            self.room = KEPT_BYTES
        self[piece] = packed
        return packed

    def encode(self, text: str | None) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit integers; none for NULL."""
        return b"".join(map(self.__getitem__, self.pattern.findall(text or "")))

    def decode(self, packed: bytes) -> bytes:
        """The bytes that packed ids stand for."""
        return b"".join(map(self.token, np.frombuffer(packed, "<u4").tolist()))


_ENCODERS: dict[int, Encoder] = {}


def _encoder(ranks: dict[bytes, int]) -> Encoder:
    """The encoder that this worker keeps from task to task."""
    key = hash(frozenset(ranks.items()))
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = Encoder(ranks)
    return _ENCODERS[key]


def encode_and_decode(text: Column, ranks: dict[bytes, int]) -> Column:
    """``ids`` of a text column (packed, little-endian unsigned 32-bit) and the bytes they ``decoded`` to."""

    @F.pandas_udf("ids binary, decoded binary")
    def batches(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(ranks)
        for batch in texts:
            ids = [encoder.encode(t) for t in batch]
            yield pd.DataFrame({"ids": ids, "decoded": [encoder.decode(i) for i in ids]}, dtype="object")

    return batches(text)


def tokenize(docs: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col``, n_tokens, ids (packed) and decoded (bytes).

    NULL and empty texts have no ids; repeated rows each get a row; an empty table has none.
    """
    done = docs.select(F.col(id_col), encode_and_decode(F.col(text_col), ranks).alias("_done"))
    return done.select(id_col, (F.length("_done.ids") / 4).cast("long").alias("n_tokens"), "_done.ids", "_done.decoded")


def tokenize_documents(spark: SparkSession, tables: str, vocabulary: str | None = None) -> DataFrame:
    """Number and digests of every document's token ids and of the bytes they decode to."""
    ranks = read_ranks(spark, vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
    return tokenize(read(spark, tables, "documents"), ranks).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
