"""Byte-level BPE encoding and decoding in numpy batches.

Texts are split by the tokenizer's pattern, and every distinct piece is encoded
once. Pieces of like length share a padded matrix of token ids; in each round
every row merges its leftmost pair of lowest rank, until no row has a pair left.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import whole_text

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NO_RANK = np.int32(2**31 - 1)
#: Pieces of more bytes are merged one by one with a heap, as their matrix rows would take quadratic time.
MATRIX_BYTES = 256
#: Pieces remembered by a Python worker before it starts afresh.
REMEMBERED = 400_000
#: Characters of text encoded at a time.
CHARS_AT_ONCE = 2_000_000


class PairTable:
    """Hash table from a pair of token ids to the merged token, with linear probing."""

    def __init__(self, pairs: dict[tuple[int, int], int]):
        self.bits = max(4, (4 * len(pairs)).bit_length())
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.merged = np.full(1 << self.bits, NO_RANK, np.int32)
        keys = np.array([a << 32 | b for a, b in pairs], np.int64)
        merged = np.array(list(pairs.values()), np.int32)
        at, self.probes = self.slot(keys), 0
        while len(keys):
            free = self.keys[at] < 0
            _, first = np.unique(np.where(free, at, -1), return_index=True)
            placed = np.zeros(len(keys), bool)
            placed[first] = free[first]
            self.keys[at[placed]], self.merged[at[placed]] = keys[placed], merged[placed]
            keys, merged, at = keys[~placed], merged[~placed], (at[~placed] + 1) & (len(self.keys) - 1)
            self.probes += 1

    def slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def lookup(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merged token for every pair, or NO_RANK."""
        keys = (left.astype(np.int64) << 32 | right).ravel()
        at = self.slot(keys)
        found = np.where(self.keys[at] == keys, self.merged[at], NO_RANK)
        open_ = np.flatnonzero((self.keys[at] != keys) & (self.keys[at] >= 0))
        for step in range(1, self.probes):
            if not len(open_):
                break
            there = (at[open_] + step) & (len(self.keys) - 1)
            hit = self.keys[there] == keys[open_]
            found[open_[hit]] = self.merged[there[hit]]
            open_ = open_[~hit & (self.keys[there] >= 0)]
        return found.reshape(left.shape)


class ByteBpe:
    """Encoder and decoder for a rank file, where a token's rank is its id."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.single = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.pairs = {(ranks[token[:i]], ranks[token[i:]]): rank for token, rank in ranks.items()
                      for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks}
        self.table = PairTable(self.pairs)
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.token_bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.token_ends = np.cumsum([len(t) for t in tokens])
        self.token_sizes = np.diff(self.token_ends, prepend=0)
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids = np.empty(0, np.int32)
        self.starts = np.zeros(1, np.int64)

    def merge_rows(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode rows of equally many single-byte ids; returns the padded matrix and each row's length."""
        n, width = ids.shape
        out, sizes, rows = np.zeros_like(ids), np.full(n, width), np.arange(n)
        while len(rows):
            ranks = self.table.lookup(ids[:, :-1], ids[:, 1:])
            best = ranks.argmin(1) if ranks.shape[1] else np.zeros(len(rows), np.int64)
            low = ranks[np.arange(len(rows)), best] if ranks.shape[1] else np.full(len(rows), NO_RANK)
            done = low == NO_RANK
            out[rows[done], :ids.shape[1]] = ids[done]
            rows, ids, best, low = rows[~done], ids[~done], best[~done], low[~done]
            if not len(rows):
                break
            ids[np.arange(len(rows)), best] = low
            keep = np.arange(ids.shape[1]) != best[:, None] + 1
            ids = ids[keep].reshape(len(rows), -1)
            sizes[rows] -= 1
        return out, sizes

    def merge_long(self, piece: bytes) -> list[int]:
        """Encode one long piece: the same merges, taken from a heap of (rank, place)."""
        ids = self.single[np.frombuffer(piece, np.uint8)].tolist()
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        heap = [(r, i, ids[i], ids[i + 1]) for i in range(len(ids) - 1) if (r := self.pairs.get((ids[i], ids[i + 1]))) is not None]
        heapq.heapify(heap)
        while heap:
            rank, i, left, right = heapq.heappop(heap)
            j = after[i]
            if ids[i] != left or j >= len(ids) or ids[j] != right:
                continue
            ids[i], ids[j], after[i] = rank, -1, after[j]
            if after[i] < len(ids):
                before[after[i]] = i
            for a in (before[i], i):
                b = after[a] if a >= 0 else len(ids)
                if b < len(ids) and (r := self.pairs.get((ids[a], ids[b]))) is not None:
                    heapq.heappush(heap, (r, a, ids[a], ids[b]))
        return [x for x in ids if x >= 0]

    def learn(self, pieces: list[str]) -> None:
        """Encode pieces that are not known yet."""
        data = [p.encode("utf-8", "replace") for p in pieces]
        sizes = np.array([len(d) for d in data])
        parts, lengths, order = [], [], []
        for size in np.unique(sizes):
            here = np.flatnonzero(sizes == size)
            if size > MATRIX_BYTES:
                encoded = [self.merge_long(data[i]) for i in here]
                parts += [np.array(e, np.int32) for e in encoded]
                lengths.append(np.array([len(e) for e in encoded]))
            else:
                raw = np.frombuffer(b"".join(data[i] for i in here), np.uint8).reshape(len(here), size)
                matrix, used = self.merge_rows(self.single[raw])
                parts.append(matrix[np.arange(size) < used[:, None]])
                lengths.append(used)
            order.append(here)
        self.known.update(zip((pieces[i] for i in np.concatenate(order)), range(len(self.starts) - 1, len(self.starts) - 1 + len(pieces))))
        self.ids = np.concatenate([self.ids, *parts])
        self.starts = np.append(self.starts, self.starts[-1] + np.cumsum(np.concatenate(lengths)))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in one array, and the number of ids of each text."""
        pieces = [self.split(t) for t in texts]
        distinct = set().union(*pieces)
        if len(self.known) + len(distinct) > REMEMBERED:
            self.forget()
        if new := [p for p in distinct if p not in self.known]:
            self.learn(new)
        which = np.fromiter((self.known[p] for part in pieces for p in part), np.int64)
        firsts = self.starts[which]
        counts = self.starts[which + 1] - firsts
        ends = np.append(0, np.cumsum(counts))
        at = np.arange(ends[-1]) + np.repeat(firsts - ends[:-1], counts)
        text_ends = ends[np.cumsum([len(p) for p in pieces], dtype=np.int64)]
        return self.ids[at], np.diff(text_ends, prepend=0)

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """The bytes that the ids stand for."""
        sizes = self.token_sizes[ids]
        ends = np.cumsum(sizes)
        at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.token_ends[ids] - ends, sizes)
        return self.token_bytes[at]


@lru_cache(maxsize=2)
def load(path: str) -> ByteBpe:
    return ByteBpe(path)


def slices(sizes: list[int], most: int) -> Iterator[tuple[int, int]]:
    """Cut consecutive items into ranges of about ``most`` in all; a larger item has a range of its own."""
    start = total = 0
    for i, size in enumerate(sizes):
        if total and total + size > most:
            yield start, i
            start, total = i, 0
        total += size
    if start < len(sizes):
        yield start, len(sizes)


def encode_texts(docs: DataFrame, ranks_path: str) -> DataFrame:
    """doc_id and ``ids`` (array of int) of every whole text, without special tokens.

    A null text counts as empty and has no ids. Every input row gives one row;
    doc_id may be null or repeated. ``ranks_path`` is a rank file that every
    executor can open.
    """
    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(ranks_path)
        for batch in batches:
            sizes = [len(x) for x in batch.column(1).to_pylist()]
            for a, b in slices(sizes, CHARS_AT_ONCE):
                ids, counts = bpe.encode(batch.column(1).slice(a, b - a).to_pylist())
                offsets = pa.array(np.append(0, np.cumsum(counts)).astype(np.int32))
                yield pa.record_batch({"doc_id": batch.column(0).slice(a, b - a), "ids": pa.ListArray.from_arrays(offsets, pa.array(ids))})

    return docs.select(F.col("doc_id").cast("long"), whole_text().alias("text")).mapInArrow(encoded, "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """doc_id, ids and ``decoded``, the bytes that the ids stand for."""
    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(ranks_path)
        for batch in batches:
            counts = np.diff(batch.column(1).offsets.to_numpy())
            for a, b in slices(counts.tolist(), CHARS_AT_ONCE):
                part = batch.slice(a, b - a)
                ids = part.column(1).flatten().to_numpy()
                ends = np.append(0, np.cumsum(counts[a:b]))
                byte_ends = np.append(0, np.cumsum(bpe.token_sizes[ids]))[ends]
                data = bpe.decode(ids)
                column = pa.Array.from_buffers(pa.binary(), b - a, [None, pa.py_buffer(byte_ends.astype(np.int32).tobytes()), pa.py_buffer(data.tobytes())])
                yield pa.record_batch({"doc_id": part.column(0), "ids": part.column(1), "decoded": column})

    return encoded.select("doc_id", "ids").mapInArrow(decoded, "doc_id long, ids array<int>, decoded binary")
