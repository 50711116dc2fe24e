"""Removal of repeated passages: bytes covered by a string of 200 bytes that starts at least twice.

Every string of that length belongs to the segment around its anchor, the part of
it with the smallest hash, so equal strings lie in segments with equal anchors.
Segments that repeat as a whole are settled by their hashes. Segments that share
an anchor but differ are brought together, and a suffix array of their words puts
equal strings side by side. An anchor with very many different segments is dealt
over several tasks, whose strings are then merged by their hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .common import attach_groups, whole_text

LENGTH = 200
#: Bytes of an anchor, a power of two under LENGTH.
ANCHOR = 64
#: Bytes covered by one suffix array.
BLOCK = 500_000
#: Different segments of one anchor that a task compares at a time.
TOGETHER = 20_000


def suffix_array(data: np.ndarray) -> list[int]:
    """Starts of all suffixes of an array of numbers in order, by grouping them by their longest Lyndon prefix.

    Groups start as equal first numbers and are visited from the largest down. Each
    suffix of the visited group extends the prefix of the nearest suffix before it
    that belongs to a smaller group, which moves to a larger group of its own.
    When all prefixes are complete, a group's suffixes are ordered by what follows
    the prefix, and that is known when the array is filled from the smallest.
    """
    n = len(data)
    place = np.argsort(data, kind="stable")
    firsts = data[place]
    starts = np.flatnonzero(np.append(True, firsts[1:] != firsts[:-1])) if n else np.empty(0, int)
    group_of = np.empty(n, np.int64)
    group_of[place] = np.repeat(starts, np.diff(np.append(starts, n)))
    order, group = place.tolist(), group_of.tolist()
    at = np.argsort(place, kind="stable").tolist()
    end, size, before = [0] * n, [1] * n, [-1] * n
    for a, b in zip(starts.tolist(), [*starts[1:].tolist(), n]):
        end[a] = b
    top = n
    while top:
        here = group[order[top - 1]]
        extended: dict[int, int] = {}
        for i in sorted(order[here:top]):
            p = i - 1
            while p >= 0 and group[p] >= here:
                p = before[p]
            before[i] = p
            if p >= 0:
                extended[p] = extended.get(p, 0) + 1
        moves: dict[tuple[int, int], list[int]] = {}
        for p, times in extended.items():
            moves.setdefault((-times, group[p]), []).append(p)
        for (times, old), members in sorted(moves.items()):
            new = end[old] - len(members)
            for to, p in enumerate(members, new):
                other, was = order[to], at[p]
                order[was], at[other] = other, was
                order[to], at[p] = p, to
            for p in members:
                group[p] = new
            size[new] = size[old] - times * size[here]
            end[new] = end[old]
            if new != old:
                end[old] = new
        top = here
    ending: list[list[int]] = [[] for _ in range(n + 1)]
    for i in range(n):
        ending[i + size[group[i]]].append(i)
    out, free = [-1] * n, list(range(n))
    for rank in range(-1, n):
        for i in ending[out[rank] if rank >= 0 else n]:
            out[free[group[i]]] = i
            free[group[i]] += 1
    return out


def segments(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor hash, start and length of each run of LENGTH-byte strings with one anchor."""
    count = len(data) - LENGTH + 1
    if count <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    hashes, width = np.frombuffer(data, np.uint8).astype(np.uint64) + np.uint64(1), 1
    while width < ANCHOR:
        hashes = (hashes[:-width] * np.uint64(0x9E3779B97F4A7C15 + 2 * width)) ^ (hashes[width:] + (hashes[width:] >> np.uint64(29)))
        width *= 2
    mixed = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    # The place in the low bits makes the first of equal anchors the smallest.
    keys = (mixed >> np.uint64(30) << np.uint64(30)) | np.arange(len(mixed), dtype=np.uint64)
    span = LENGTH - ANCHOR + 1
    padded = np.append(keys, np.full(-len(keys) % span, 2**64 - 1, np.uint64)).reshape(-1, span)
    left = np.minimum.accumulate(padded, axis=1).ravel()
    right = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    anchor = (np.minimum(right[:count], left[span - 1:span - 1 + count]) & np.uint64((1 << 30) - 1)).astype(np.int64)
    starts = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
    return hashes[anchor[starts]], starts, np.diff(np.append(starts, count)) + LENGTH - 1


def text_segments(docs: DataFrame) -> DataFrame:
    """Segments of every text: key, anchor, segment (hash of its bytes), start, size."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                keys, columns, wholes = [], [], []
                for key, text in zip(*(c.slice(at, 200) for c in batch.columns)):
                    data = text.as_py().encode("utf-8", "replace")
                    anchors, starts, sizes = segments(data)
                    keys.append(np.full(len(starts), key.as_py(), np.int64))
                    columns.append((anchors.view(np.int64), starts, sizes))
                    wholes += [xxhash.xxh64_intdigest(data[a:a + n]) for a, n in zip(starts.tolist(), sizes.tolist())]
                anchors, starts, sizes = map(np.concatenate, zip(*columns))
                yield pa.record_batch({"key": np.concatenate(keys), "anchor": anchors, "segment": np.array(wholes, np.uint64).view(np.int64),
                                       "start": starts, "size": sizes.astype(np.int32)})

    return docs.select("key", "text").mapInArrow(cut, "key long, anchor long, segment long, start long, size int")


@lru_cache(maxsize=1)
def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to n - 1 of an odd number and of its inverse, modulo 2 ** 64."""
    base = 0x9E3779B97F4A7C15
    return tuple(np.cumprod(np.append(np.uint64(1), np.full(n - 1, x, np.uint64)), dtype=np.uint64) for x in (base, pow(base, -1, 2**64)))


def equal_strings(parts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Starts in the joined parts of their LENGTH-byte strings, equal ones side by side, and the strings' hashes.

    The suffix array is built over words. A string that starts inside a word is
    placed by the rest of that word and then by the suffix after it.
    """
    data = b"".join(parts)
    values = np.frombuffer(data, np.uint8)
    sizes = np.array([len(p) for p in parts])
    first = np.cumsum(sizes) - sizes
    spaces = np.flatnonzero(values == ord(" "))
    cuts = np.union1d(spaces, first)
    ends = np.append(cuts[1:], len(data))
    words = [data[a:b] for a, b in zip(cuts.tolist(), ends.tolist())]
    numbers = {w: i for i, w in enumerate(sorted(set(words)))}
    rank = np.zeros(len(words), np.int64)
    rank[suffix_array(np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)))] = np.arange(len(words))

    up, down = (p[:len(data)] for p in powers(1 << len(data).bit_length()))
    letters = (np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93)) ^ np.uint64(0x2545F4914F6CDD1D)
    sums = np.append(np.uint64(0), np.cumsum(letters[values] * up, dtype=np.uint64))
    starts = np.arange(len(data))[np.arange(len(data)) + LENGTH <= np.repeat(first + sizes, sizes)]
    strings = (sums[starts + LENGTH] - sums[starts]) * down[starts]
    after = np.searchsorted(spaces, starts)
    rest = np.minimum(np.append(spaces, len(data))[after], starts + LENGTH)
    rank = np.append(rank[np.searchsorted(cuts, spaces)], 0)
    tails = (sums[rest] - sums[starts]) * down[starts]
    order = np.lexsort((np.where(rest < starts + LENGTH, rank[after], 0), tails))
    return starts[order], strings[order]


def compared_segments(pieces: DataFrame) -> DataFrame:
    """What repeats among segments with one anchor: ``key``, ``start``, ``size``, and ``string`` where other tasks must be asked.

    ``pieces`` has the columns anchor, part, parts, key, start and data. Rows with
    a null ``string`` repeat for sure. The others, from anchors of several parts,
    stand for one string each and repeat if another part has it too.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found() -> pa.RecordBatch:
            anchors, parts, keys, starts, data = zip(*block)
            sizes = np.array([len(d) for d in data])
            at, strings = equal_strings(data)
            segment = np.repeat(np.arange(len(data)), sizes)
            key, anchor = np.array(keys, np.int64), np.array(anchors, np.int64)
            start = np.array(starts, np.int64) - (np.cumsum(sizes) - sizes)
            same = np.append(False, strings[1:] == strings[:-1])
            again = np.sort(at[same | np.append(same[1:], False)])
            new = np.append(True, (np.diff(again) > 1) | (np.diff(segment[again]) > 0))[:len(again)]
            runs = again[new]
            lengths = np.diff(np.append(np.flatnonzero(new), len(again))) + LENGTH - 1
            ask = ~same & (np.array(parts)[segment[at]] > 1)
            at = np.append(runs, at[ask])
            which = segment[at]
            return pa.record_batch({
                "key": key[which], "start": at + start[which], "size": np.append(lengths, np.full(ask.sum(), LENGTH)).astype(np.int32),
                "anchor": anchor[which], "string": pa.array(np.append(np.zeros(len(runs), np.int64), strings[ask].view(np.int64)),
                                                            mask=np.arange(len(at)) < len(runs))})

        block, size, last = [], 0, None
        for batch in batches:
            for anchor, part, *row in zip(*(c.to_pylist() for c in batch.columns)):
                if size >= BLOCK and (anchor, part) != last:
                    yield found()
                    block, size = [], 0
                block.append((anchor, *row))
                size += len(row[-1])
                last = anchor, part
        if block:
            yield found()

    return (pieces.repartition("anchor", "part").sortWithinPartitions("anchor", "part")
            .select("anchor", "part", "parts", "key", "start", "data")
            .mapInArrow(compare, "key long, start long, size int, anchor long, string long"))


def repeated_ranges(docs: DataFrame) -> DataFrame:
    """``key`` and ``ranges`` (start and size in bytes, overlapping) of what repeats in texts with the columns key and text."""
    total = docs.count()
    found = materialize(text_segments(docs).withColumn("whole", F.xxhash64("anchor", "segment", "size")), "segments")
    wholes = found.groupBy("anchor", "whole").agg(F.count(F.lit(1)).alias("n"), F.min(F.xxhash64("key", "start")).alias("chosen"))
    kinds = wholes.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds"), F.sum("n").alias("places")).where("places > 1")
    shared = materialize(wholes.join(kinds, "anchor").select("anchor", "whole", "n", "chosen", "kinds"), "shared-anchors")
    marked = attach_groups(found.select("key", "start", "size", "whole"), shared, "whole", "n", "start", max(total, found.count()))
    marked = materialize(marked.select("key", "start", "size", "anchor", "kinds", (F.col("n") > 1).alias("gone"),
                                       ((F.col("kinds") > 1) & (F.xxhash64("key", "start") == F.col("chosen"))).alias("look")), "marked")
    look = marked.where("look").groupBy("key").agg(F.collect_list(F.struct("anchor", "kinds", "start", "size")).alias("look"))
    cut = F.transform("look", lambda x: F.struct(x["anchor"].alias("anchor"), F.ceil(x["kinds"] / TOGETHER).alias("parts"), x["start"].alias("start"),
                                                 F.substring(F.col("text").cast("binary"), x["start"].cast("int") + 1, x["size"]).alias("data")))
    pieces = (docs.join(look, "key").select("key", F.explode(cut).alias("x")).select("key", "x.*")
              .withColumn("part", F.pmod(F.xxhash64("key", "start"), F.col("parts"))))
    compared = materialize(compared_segments(pieces), "compared")
    asked = compared.where("string IS NOT NULL").withColumn("string", F.xxhash64("anchor", "string"))
    again = materialize(asked.groupBy("string").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "strings")
    ranges = [marked.where("gone"), compared.where("string IS NULL"), asked.join(again, "string")]
    return (reduce(DataFrame.union, [r.select("key", "start", "size") for r in ranges])
            .groupBy("key").agg(F.collect_set(F.struct("start", "size")).alias("ranges")))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Every document without its repeated passages: doc_id, n_bytes, n_removed, n_spans, kept, kept_sha256.

    A byte goes if a string of LENGTH bytes that covers it also starts elsewhere in
    any text, its own included; all copies go. ``kept`` holds the remaining bytes.
    A null text counts as empty. A doc_id stands for one text: rows that repeat
    both count as copies of each other, and rows without an id are told apart by
    their text. An empty table gives an empty result.
    """
    texts = docs.select("doc_id", whole_text().alias("text")).withColumn("key", F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                rows = []
                for doc_id, text, ranges in zip(*(c.slice(at, 200) for c in batch.columns)):
                    data, kept, end, removed, spans = text.as_py().encode("utf-8", "replace"), [], 0, 0, 0
                    for a, n in sorted((x["start"], x["size"]) for x in ranges.as_py() or ()):
                        if a > end or not spans:
                            kept.append(data[end:a])
                            spans += 1
                            end = a
                        removed += max(0, a + n - end)
                        end = max(end, a + n)
                    rest = b"".join([*kept, data[end:]])
                    rows.append((doc_id.as_py(), len(data), removed, spans, rest, hashlib.sha256(rest).hexdigest()))
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)

    names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"]
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.string()]
    return texts.join(repeated_ranges(texts), "key", "left").select(F.col("doc_id").cast("long"), "text", "ranges").mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string")
