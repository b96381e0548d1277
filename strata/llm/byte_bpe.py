"""Byte-level BPE encoding and decoding of whole texts.

A text is cut by the vocabulary's split pattern, and each piece is merged by
rank. The next merge comes from a queue with one bucket for each rank, whose
non-empty buckets are marked in a bitmap of two levels, so that finding the
lowest rank takes two find-first-set steps however long the piece is. Buckets
hold positions in a linked list; entries that a merge made stale are skipped.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from array import array
from collections.abc import Iterator
from heapq import heappop, heappush

import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from strata.llm.text import KEPT, limit_batches, release_memory

#: How the rank files' vocabularies cut a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: The split pattern always cuts before a single space between two other characters,
#: and on both sides of such a line break.
_CUT = re.compile(r"(?<=\S)(?=[ \n]\S)|(?<=\S\n)(?=\S)")

#: Encoded pieces that a task's process remembers: those of late, and at most as many older
#: ones. Pieces are short, so that both together take about 200 MB at most.
REMEMBERED = 500_000

#: Texts whose ids a task holds at a time. A batch of short ones has up to ten times as many.
RETURNED = 1000


def load_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file: a line for each token, its bytes in base64 and its rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def default_ranks(name: str = "byte_bpe_multi_50k.tiktoken") -> dict[bytes, int]:
    """The rank file of that name in the folder that TOKENIZER_DIR names."""
    return load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], name))


def merge_piece(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The token ids of one piece, whose single bytes must all have a rank.

    Of equal ranks, the leftmost pair merges first. The queue's steps stand in
    the loop itself, which runs once for every merge of a corpus.
    """
    whole = ranks.get(piece)
    if whole is not None:
        return [whole]
    size = len(piece)
    rank_of = ranks.get
    after, before = list(range(1, size + 2)), list(range(-1, size))
    pair = [rank_of(piece[i : i + 2], -1) for i in range(size - 1)]
    pair.append(-1)
    buckets: dict[int, list[int]] = {}  # positions by rank, as heaps
    marks: dict[int, int] = {}  # which ranks of a block of 64 have a bucket
    blocks = 0  # which blocks have marks
    fresh = [(place, rank) for place, rank in enumerate(pair) if rank >= 0]
    while fresh or blocks:
        for place, rank in fresh:
            if rank in buckets:
                heappush(buckets[rank], place)
            else:
                buckets[rank] = [place]
                block = rank >> 6
                marks[block] = marks.get(block, 0) | 1 << (rank & 63)
                blocks |= 1 << block
        block = (blocks & -blocks).bit_length() - 1
        marked = marks[block]
        lowest = (block << 6) + (marked & -marked).bit_length() - 1
        bucket = buckets[lowest]
        if len(bucket) > 1:
            place = heappop(bucket)
        else:
            place = bucket[0]
            del buckets[lowest]
            marks[block] = marked = marked & (marked - 1)
            if not marked:
                blocks &= blocks - 1
        fresh = []
        if pair[place] != lowest:
            continue  # a merge has changed this pair since it was queued
        gone = after[place]
        end = after[place] = after[gone]
        pair[gone] = pair[place] = -1
        if end < size:
            before[end] = place
            rank = rank_of(piece[place : after[end]])
            if rank is not None:
                pair[place] = rank
                fresh.append((place, rank))
        left = before[place]
        if left >= 0:
            rank = rank_of(piece[left:end])
            if rank is None:
                pair[left] = -1
            else:
                pair[left] = rank
                fresh.append((left, rank))
    ids, place = [], 0
    while place < size:
        ids.append(ranks[piece[place : after[place]]])
        place = after[place]
    return ids


class ByteBpe:
    """Encodes texts to ids, packed as little-endian unsigned 32-bit integers, and back."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> None:
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.pieces = regex.compile(pattern).findall
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _chunk(self, chunk: str) -> bytes:
        """The ids of a part of a text that the pattern cuts alike when it stands alone."""
        ids = self.known.get(chunk) or self.older.pop(chunk, None)
        if ids is None:
            pieces = self.pieces(chunk)
            if len(pieces) > 1:
                ids = b"".join([self.known.get(piece) or self._chunk(piece) for piece in pieces])
            else:
                ids = array("I", merge_piece(chunk.encode(), self.ranks)).tobytes()
        if len(chunk) <= 64:
            if len(self.known) >= REMEMBERED:
                self.older, self.known = self.known, {}
            self.known[chunk] = ids
        return ids

    def encode(self, text: str) -> bytes:
        known, chunk = self.known.get, self._chunk  # stays right, if slower, when the pieces grow old meanwhile
        return b"".join([known(part) or chunk(part) for part in _CUT.split(text) if part])

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, array("I", ids)))


def _encoder(key: str, ranks: dict[bytes, int], pattern: str) -> ByteBpe:
    """One encoder for each vocabulary and process, so that tasks share what it remembers."""
    if key not in KEPT:
        KEPT.clear()
        release_memory()  # what it remembers takes the place of what earlier tasks left
        KEPT[key] = ByteBpe(ranks, pattern)
    return KEPT[key]


def encode_texts(
    spark: SparkSession, text: Column, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN, decoded: bool = False
) -> Column:
    """The token ids of each whole text, as packed little-endian unsigned 32-bit integers.

    Null is read as the empty text, which has no ids. Special tokens are
    ordinary text. With ``decoded`` the result is a struct of ``ids`` and the
    bytes decoded from them again.
    """
    limit_batches(spark)
    shared = spark.sparkContext.broadcast(ranks)
    key = hashlib.sha256(repr((sorted(ranks.items()), pattern)).encode()).hexdigest()

    def encode(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoder(key, shared.value, pattern)
        for column in texts:
            for first in range(0, len(column), RETURNED):
                ids = [encoder.encode(value.as_py() or "") for value in column.slice(first, RETURNED)]
                if decoded:
                    back = pa.array(map(encoder.decode, ids), pa.binary())
                    yield pa.StructArray.from_arrays([pa.array(ids, pa.binary()), back], ["ids", "decoded"])
                else:
                    yield pa.array(ids, pa.binary())
                del ids
                release_memory()

    encode.__annotations__ = {"texts": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(encode, "struct<ids:binary,decoded:binary>" if decoded else "binary")(text)


def decode_ids(spark: SparkSession, ids: Column, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> Column:
    """The bytes that packed ids stand for; null for null."""
    shared = spark.sparkContext.broadcast({rank: token for token, rank in ranks.items()})

    def decode(column: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = shared.value
        for packed in column:
            texts = (None if x is None else b"".join(map(tokens.__getitem__, array("I", x))) for x in packed.to_pylist())
            yield pa.array(texts, pa.binary())

    decode.__annotations__ = {"column": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(decode, "binary")(ids)
