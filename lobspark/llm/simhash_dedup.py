"""Near-duplicate texts by SimHash, compared at the anchors of a covering code.

The 63-bit Hamming code serves as anchors: every 63-bit word lies within one
bit of exactly one codeword. Two fingerprints that differ in at most ``d`` bits
have a midpoint within ``ceil(d / 2)`` bits of both, so both lie within
``1 + ceil(d / 2)`` bits of the midpoint's codeword. Each distinct fingerprint
is sent to all codewords that near (32 for d = 2), and fingerprints are compared
only where they meet. The fingerprint's last bit takes no part in the code.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .common import attach_groups, whole_text
from .components import connected_components

HASH_SEED = 42
#: Shingle hashes whose bits are counted at a time.
HASHES_AT_ONCE = 100_000


def shingle_hashes(text: str, words: int) -> list[int]:
    """Hashes of all runs of so many words, repeats included; of the whole text if it has fewer, none if it has no word."""
    parts = text.encode("utf-8", "replace").lower().split()
    if not parts:
        return []
    joined = b" ".join(parts)
    ends = list(accumulate(len(p) + 1 for p in parts))
    starts = [0, *ends]
    digest = xxhash.xxh64_intdigest
    return [digest(joined[a:b - 1], HASH_SEED) for a, b in zip(starts, ends[words - 1:] or ends[-1:])]


def simhash(texts: list[str], words: int) -> np.ndarray:
    """A 64-bit fingerprint for each text: a bit is set if it is set in over half of the shingle hashes."""
    out = np.zeros(len(texts), np.uint64)
    for i, text in enumerate(texts):
        hashes = np.array(shingle_hashes(text, words), dtype="<u8")
        if not len(hashes):
            continue
        votes = np.zeros(64, np.int64)
        for at in range(0, len(hashes), HASHES_AT_ONCE):
            part = hashes[at:at + HASHES_AT_ONCE]
            votes += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
        out[i] = np.packbits(votes * 2 > len(hashes), bitorder="little").view("<u8")[0]
    return out


def text_fingerprints(docs: DataFrame, words: int) -> DataFrame:
    """doc_id and the fingerprint ``fp`` (long) of every whole text."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                fps = simhash(part.column(1).to_pylist(), words)
                yield pa.record_batch({"doc_id": part.column(0), "fp": pa.array(fps.view(np.int64))})

    return docs.select(F.col("doc_id").cast("long"), whole_text().alias("text")).mapInArrow(hashed, "doc_id long, fp long")


@lru_cache
def anchor_flips(reach: int) -> list[np.ndarray]:
    """By a word's parity sum (0 to 63), the bit flips, ``reach`` at most, that lead to codewords.

    A 63-bit word is a codeword when the numbers 1 to 63 of its set bits have
    the exclusive-or sum 0.
    """
    flips = [[] for _ in range(64)]
    for k in range(reach + 1):
        for places in combinations(range(1, 64), k):
            total = mask = 0
            for p in places:
                total ^= p
                mask |= 1 << (p - 1)
            flips[total].append(mask)
    return [np.array(x, np.uint64) for x in flips]


def anchors(fps: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """Index of the fingerprint and the anchor, for all anchors within ``reach`` bits."""
    words = fps & np.uint64((1 << 63) - 1)
    sums = np.zeros(len(fps), np.int64)
    for p in range(1, 64):
        sums ^= ((words >> np.uint64(p - 1)) & np.uint64(1)).astype(np.int64) * p
    flips = anchor_flips(reach)
    which = [np.flatnonzero(sums == s) for s in range(64)]
    return (np.concatenate([np.repeat(w, len(f)) for w, f in zip(which, flips)]),
            np.concatenate([(words[w][:, None] ^ f).ravel() for w, f in zip(which, flips)]))


def nearby_links(fps: np.ndarray, bits: int) -> list[tuple[int, int]]:
    """Links that join exactly the fingerprints connected by steps of at most ``bits`` bits; fewer than there are fingerprints."""
    left, links = np.unique(fps), []
    while len(left):
        reached, left = left[:1], left[1:]
        while len(reached) and len(left):
            here, reached = reached[0], reached[1:]
            near = np.bitwise_count(left ^ here) <= bits
            links += [(int(here), int(x)) for x in left[near]]
            reached, left = np.append(reached, left[near]), left[~near]
    return links


def fingerprint_links(distinct: DataFrame, bits: int) -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints that differ in at most ``bits`` bits, enough to connect them all."""
    reach = 1 + (bits + 1) // 2

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            for at in range(0, len(fps), 10_000):
                part = fps[at:at + 10_000]
                which, anchor = anchors(part, reach)
                yield pa.record_batch({"anchor": anchor.view(np.int64), "fp": part[which].view(np.int64)})

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = [x for met in batch.column(0).to_pylist() for x in nearby_links(np.array(met, np.int64).view(np.uint64), bits)]
            pairs = np.array(links, np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.record_batch({"a": pairs[:, 0].copy(), "b": pairs[:, 1].copy()})

    # An anchor's ball holds at most a few thousand distinct fingerprints for two bits, whatever the corpus.
    met = (distinct.select("fp").mapInArrow(dealt, "anchor long, fp long")
           .groupBy("anchor").agg(F.collect_list("fp").alias("met")).where(F.size("met") > 1))
    return met.select("met").mapInArrow(compared, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, words: int = 3, bits: int = 2) -> DataFrame:
    """Near-duplicate groups of whole texts: doc_id, fingerprint, component_id.

    Fingerprints link at ``bits`` or fewer differing bits; component_id is the
    smallest doc_id reachable over links. A null text counts as empty; texts
    without words have fingerprint zero and link like any other. Every input row
    gives one row, repeated ids included; a null doc_id never names a group unless
    all its ids are null. An empty table gives an empty result.
    """
    prints = materialize(text_fingerprints(docs, words), "fingerprints")
    distinct = materialize(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("copies")),
                           "distinct-fingerprints")
    roots = connected_components(fingerprint_links(distinct, bits))
    # The links' smaller end is a root too, but has no row of its own.
    members = roots.union(roots.select(F.col("root").alias("node"), "root").distinct()).withColumnRenamed("node", "fp")
    placed = distinct.join(members, "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    smallest = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    classes = materialize(placed.join(smallest, "root").select("fp", "copies", "component_id"), "fingerprint-classes")
    return attach_groups(prints, classes, "fp", "copies", "doc_id", prints.count()).select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")
