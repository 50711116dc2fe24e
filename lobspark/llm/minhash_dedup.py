"""Near-duplicate texts by circulant MinHash, confirmed by exact Jaccard similarity.

A signature needs two permutations only: one scatters a text's shingles, the
other is applied after adding 0, 1, 2, ... to the scattered values, and the
smallest result of each shift is one coordinate. Runs of coordinates (bands)
deal texts into buckets. Every bucket names its most central text as pivot, and
the texts that share a pivot are compared on their full shingle sets in one
place. So two texts that share a bucket always meet, while a text travels to
the few pivots of its buckets instead of to every bucket.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .common import attach_groups, whole_text
from .components import connected_components

#: Bands and coordinates a band. Texts at a similarity of 0.85 share no bucket once in 13 million pairs.
BANDS, ROWS = 28, 5
#: Odd factors of the two permutations of the 32-bit numbers.
SCATTER, CIRCULATE = (0x7FEB352D, 0x846CA68B), (0x9E3779B1, 0x85EBCA77)
MIX = np.uint64(0x9FB21C651E98DF25)
#: Shingles that are permuted at a time, so that they stay in the processor's cache.
AT_ONCE = 60_000
#: Shingles of the texts that are compared in one place; a larger group is split.
TOGETHER = 1_000_000


class WordHashes(dict):
    """Hash of every word seen; forgets all of them when it has grown large."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 1_000_000:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


def shingle_set(text: bytes, words: int, known: WordHashes) -> np.ndarray:
    """Sorted distinct hashes of all runs of so many words; of the whole text if it has fewer, none if it has no word."""
    hashes = np.array([known[w] for w in text.lower().split()], np.uint64)
    if not len(hashes):
        return hashes
    run = min(words, len(hashes))
    out = np.full(len(hashes) - run + 1, run, np.uint64)
    for i in range(run):
        out = (out ^ hashes[i:i + len(out)]) * MIX
        out ^= out >> np.uint64(32)
    return np.unique(out)


def permute(x: np.ndarray, factors: tuple[int, int]) -> np.ndarray:
    """A permutation of the 32-bit numbers: every step can be undone."""
    x = x ^ (x >> np.uint32(16))
    x *= np.uint32(factors[0])
    x ^= x >> np.uint32(15)
    x *= np.uint32(factors[1])
    x ^= x >> np.uint32(16)
    return x


def signatures(sets: list[np.ndarray], size: int) -> np.ndarray:
    """``size`` coordinates (rows) for each of the sets (columns), none of which may be empty."""
    out = np.empty((size, len(sets)), np.uint32)
    ends = np.cumsum([len(s) for s in sets])
    first = 0
    while first < len(sets):
        done = int(ends[first - 1]) if first else 0
        last = max(first + 1, int(np.searchsorted(ends, done + AT_ONCE, "right")))
        values = permute((np.concatenate(sets[first:last]) >> np.uint64(32)).astype(np.uint32), SCATTER)
        starts = np.append(0, ends[first:last - 1] - done)
        for shift in range(size):
            out[shift, first:last] = np.minimum.reduceat(permute(values + np.uint32(shift), CIRCULATE), starts)
        first = last
    return out


def band_keys(coordinates: np.ndarray, rows: int) -> np.ndarray:
    """One 64-bit key for each text (row) and band (column)."""
    bands = coordinates.reshape(-1, rows, coordinates.shape[1])
    keys = np.repeat(np.arange(len(bands), dtype=np.uint64)[:, None], coordinates.shape[1], 1)
    for i in range(rows):
        keys = (keys ^ bands[:, i]) * MIX
        keys ^= keys >> np.uint64(32)
    return keys.T


def text_bands(docs: DataFrame, words: int) -> DataFrame:
    """doc_id, text_hash, number of shingles, digest ``set_key`` of the shingle set and band keys of every whole text."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                sets = [shingle_set(t.as_py(), words, known) for t in part.column(2)]
                filled = [i for i, s in enumerate(sets) if len(s)]
                bands = [None] * len(sets)
                if filled:
                    keys = band_keys(signatures([sets[i] for i in filled], BANDS * ROWS), ROWS).view(np.int64)
                    for i, k in zip(filled, keys):
                        bands[i] = k
                yield pa.record_batch({
                    "doc_id": part.column(0), "text_hash": part.column(1),
                    "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                    "set_key": pa.array([xxhash.xxh3_128_digest(s) for s in sets], pa.binary()),
                    "bands": pa.array(bands, pa.list_(pa.int64()))})

    return docs.select(F.col("doc_id").cast("long"), F.xxhash64(whole_text()).alias("text_hash"), whole_text().cast("binary").alias("text")) \
        .mapInArrow(hashed, "doc_id long, text_hash long, n_shingles long, set_key binary, bands array<long>")


def pivots(classes: DataFrame) -> DataFrame:
    """Pairs ``pivot``, ``node``: for every bucket with several texts, its most central text and all of its texts.

    The text that shares most buckets with others is the most central one, which
    for edited copies is mostly the text that they were made from.
    """
    members = classes.select("node", F.explode("bands").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    members = materialize(members.join(shared, "bucket"), "buckets")
    reach = members.groupBy("node").agg(F.sum("size").alias("reach"))
    central = members.join(reach, "node").groupBy("bucket").agg(F.max(F.struct("reach", "node"))["node"].alias("pivot"))
    return members.join(central, "bucket").select("pivot", "node").distinct()


def similar_links(nodes: list[int], sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that join exactly the sets connected by steps of at least so many percent similarity; fewer than there are sets."""
    sizes = np.array([len(s) for s in sets])
    values, places = np.unique(np.concatenate(sets), return_inverse=True)
    parts = np.split(places, np.cumsum(sizes)[:-1])
    present = np.zeros(len(values), np.int64)
    left, links = np.arange(len(sets)), []
    while len(left) > 1:
        reached, left = [left[0]], left[1:]
        flat = np.concatenate([parts[i] for i in left])
        while reached and len(left):
            here = reached.pop()
            present[parts[here]] = 1
            starts = np.append(0, np.cumsum(sizes[left])[:-1])
            both = np.add.reduceat(present[flat], starts)
            present[parts[here]] = 0
            near = 100 * both >= percent * (sizes[left] + sizes[here] - both)
            if near.any():
                links += [(nodes[here], nodes[i]) for i in left[near]]
                reached += left[near].tolist()
                flat = flat[np.repeat(~near, sizes[left])]
                left = left[~near]
    return links


def confirmed_links(docs: DataFrame, classes: DataFrame, groups: DataFrame, words: int, percent: int) -> DataFrame:
    """Links ``a``, ``b`` between texts of one group whose full shingle sets are similar enough.

    The texts are read again for those that have a possible partner. A group with
    many shingles is split into pieces, and every two pieces meet in one task, so
    no task holds more than a bounded part of a group.
    """
    groups = materialize(groups, "pivots")
    wanted = classes.join(groups.select("node").distinct(), "node", "left_semi").select("node", "n_shingles", "first.*")
    hashed = docs.select(F.col("doc_id").cast("long"), F.xxhash64(whole_text()).alias("text_hash"), whole_text().alias("text"))
    same_id = F.col("d.doc_id").eqNullSafe(F.col("w.doc_id"))
    texts = (hashed.alias("d").join(wanted.alias("w"), (F.col("d.text_hash") == F.col("w.text_hash")) & same_id)
             .groupBy("node").agg(F.first("text").alias("text")))
    sizes = (groups.join(wanted.select("node", "n_shingles"), "node").groupBy("pivot")
             .agg(F.ceil(F.sum("n_shingles") / TOGETHER).cast("int").alias("pieces")))
    own = F.pmod(F.xxhash64("node"), F.col("pieces")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("pieces") - 1), lambda i: (i != F.col("own")) | (F.col("pieces") == 1))
    dealt = (groups.join(sizes, "pivot").withColumn("own", own).withColumn("other", F.explode(others))
             .select("pivot", "node", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")))

    def compared(group: pa.Table) -> pa.Table:
        known = WordHashes()
        sets = [shingle_set(t.as_py(), words, known) for t in group.column("text")]
        links = np.array(similar_links(group.column("node").to_pylist(), sets, percent), np.int64).reshape(-1, 2)
        return pa.table({"a": links[:, 0].copy(), "b": links[:, 1].copy()})

    return (dealt.join(texts, "node").select("pivot", "i", "j", "node", F.col("text").cast("binary").alias("text"))
            .groupBy("pivot", "i", "j").applyInArrow(compared, "a long, b long").distinct())


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 85) -> DataFrame:
    """Near-duplicate groups of whole texts: doc_id, n_shingles, component_id, kept.

    Texts link when the sets of their runs of ``words`` words (A-Z in lower case)
    share at least ``percent`` percent of the runs that either has; component_id
    is the smallest doc_id reachable over links, and the document with that id is
    kept. A text with fewer words is one run. Texts that are null, empty or
    without words have no runs and link with nothing: each is its own component.
    Every input row gives one row, repeated ids included; a null doc_id names a
    group only if all its ids are null, and such a row is kept. Other columns are
    left out. An empty table gives an empty result.
    """
    prints = materialize(text_bands(docs, words), "bands")
    first = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "text_hash")
    classes = materialize(
        prints.where("n_shingles > 0").groupBy("set_key")
        .agg(F.min(first).alias("first"), F.count(F.lit(1)).alias("copies"), F.first("n_shingles").alias("n_shingles"),
             F.first("bands").alias("bands")).withColumn("node", F.monotonically_increasing_id()), "shingle-sets")
    roots = connected_components(confirmed_links(docs, classes, pivots(classes), words, percent))
    members = roots.union(roots.select(F.col("root").alias("node"), "root").distinct())
    placed = classes.select("set_key", "copies", "node", "first").join(members, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = placed.groupBy("root").agg(F.min("first")["doc_id"].alias("component_id"))
    named = materialize(placed.join(smallest, "root").select("set_key", "copies", "component_id"), "shingle-classes")
    out = attach_groups(prints.drop("bands"), named, "set_key", "copies", "doc_id", prints.count(), how="left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return out.select("doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept"))
