"""Fill-in-the-middle training texts, cut at line ends found through a compressed boundary set.

A text's possible cuts are the byte offsets of its line ends. They are kept as a
set in the manner of Roaring bitmaps: offsets with the same upper bits share a
container, which is a sorted array, a bitmap or a list of runs, whichever is
smallest, and the containers carry their cumulative sizes. The k-th boundary is
found by a search over those sizes and a selection inside one container.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import whole_text

CONTAINER_BITS = 16
BITMAP_WORDS = (1 << CONTAINER_BITS) // 64
#: Markers before the prefix, the suffix and the middle.
MARKERS = ("<P>", "<S>", "<M>")


class ArrayContainer:
    """The sorted offsets themselves."""

    def __init__(self, low: np.ndarray):
        self.low = low.astype(np.uint16)

    def select(self, k: int) -> int:
        return int(self.low[k])


class BitmapContainer:
    """One bit for each possible offset; the set bits before each word lead to the word that holds a rank."""

    def __init__(self, low: np.ndarray):
        bits = np.zeros(1 << CONTAINER_BITS, np.uint8)
        bits[low] = 1
        self.words = np.packbits(bits, bitorder="little").view("<u8")
        self.until = np.cumsum(np.bitwise_count(self.words), dtype=np.int64)

    def select(self, k: int) -> int:
        at = int(np.searchsorted(self.until, k, "right"))
        before = int(self.until[at - 1]) if at else 0
        bits = np.unpackbits(self.words[at:at + 1].view(np.uint8), bitorder="little")
        return at * 64 + int(np.flatnonzero(bits)[k - before])


class RunContainer:
    """First offset of each run of neighbouring offsets, and the offsets held up to its end."""

    def __init__(self, first: np.ndarray, lengths: np.ndarray):
        self.first, self.until = first.astype(np.uint16), np.cumsum(lengths)

    def select(self, k: int) -> int:
        at = int(np.searchsorted(self.until, k, "right"))
        return int(self.first[at]) + k - (int(self.until[at - 1]) if at else 0)


def container(low: np.ndarray) -> ArrayContainer | BitmapContainer | RunContainer:
    """The smallest container for sorted distinct 16-bit offsets."""
    starts = np.flatnonzero(np.diff(low, prepend=-2) != 1)
    if 4 * len(starts) < min(2 * len(low), 8 * BITMAP_WORDS):
        return RunContainer(low[starts], np.diff(starts, append=len(low)))
    return ArrayContainer(low) if 2 * len(low) <= 8 * BITMAP_WORDS else BitmapContainer(low)


class BoundarySet:
    """A set of offsets that gives the k-th smallest one."""

    def __init__(self, offsets: np.ndarray):
        """``offsets`` are sorted and distinct."""
        high = offsets >> CONTAINER_BITS
        starts = np.flatnonzero(np.diff(high, prepend=-1))
        self.keys = high[starts]
        self.containers = [container(part & ((1 << CONTAINER_BITS) - 1)) for part in np.split(offsets, starts[1:])]
        self.until = np.append(starts[1:], len(offsets))

    def __len__(self) -> int:
        return int(self.until[-1])

    def select(self, k: int) -> int:
        at = int(np.searchsorted(self.until, k, "right"))
        before = int(self.until[at - 1]) if at else 0
        return (int(self.keys[at]) << CONTAINER_BITS) + self.containers[at].select(k - before)


def line_boundaries(text: bytes) -> BoundarySet:
    """Offset 0 and the end of every line; a line ends with its newline, the last one with the text."""
    ends = np.flatnonzero(np.frombuffer(text, np.uint8) == 10) + 1
    tail = [] if text.endswith(b"\n") or not text else [len(text)]
    return BoundarySet(np.concatenate([[0], ends, tail]).astype(np.int64))


def draws(doc_id: int | None, seed: int) -> list[int]:
    """Four 32-bit numbers that depend on the seed and the document's id only."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(digest[i:i + 4], "big") for i in range(0, 16, 4)]


def cut_offsets(text: bytes, first: int, second: int) -> tuple[int, int, int]:
    """Number of lines, and the byte offsets at which two drawn numbers cut the text."""
    lines = line_boundaries(text)
    low, high = sorted((first % len(lines), second % len(lines)))
    return len(lines) - 1, lines.select(low), lines.select(high)


def check_markers(markers: tuple[str, str, str]) -> None:
    """Markers must not overlap each other, or text beside a marker could look like another one."""
    for a in markers:
        for b in markers:
            overlap = any(a[-k:] == b[:k] for k in range(1, min(len(a), len(b)) + (a != b)))
            if not a or a != b and a in b or overlap:
                raise ValueError(f"markers {a!r} and {b!r} overlap")


def infill_texts(docs: DataFrame, seed: int = 7, percent: int = 100, suffix_first: int = 50,
                 markers: tuple[str, str, str] = MARKERS) -> DataFrame:
    """Each text cut at two line ends and rearranged, so that a model learns to fill in the middle.

    Adds to doc_id: n (lines), form, prefix_chars, middle_chars and output. Form
    ``psm`` is prefix, suffix, middle with a marker before each; ``spm``, taken by
    ``suffix_first`` percent of the rearranged texts, has the suffix first;
    ``plain`` is the text as it was: texts that are empty or already contain a
    marker, and all but ``percent`` percent of the others. Cuts and form depend on
    the seed and the id alone, so repeated rows agree. A null text counts as
    empty; a null id draws like an empty one; other columns are left out; an empty
    table gives an empty result.
    """
    check_markers(markers)

    @F.arrow_udf("n long, low long, high long, form string")
    def cuts(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for ids, texts in batches:
            rows = []
            for doc_id, text in zip(ids.to_pylist(), texts):
                h1, h2, h3, h4 = draws(doc_id, seed)
                form = "plain" if h3 % 100 >= percent else "spm" if h4 % 100 < suffix_first else "psm"
                rows.append((*cut_offsets(text.as_py(), h1, h2), form))
            yield pa.StructArray.from_arrays(
                [pa.array([r[i] for r in rows], pa.string() if i == 3 else pa.int64()) for i in range(4)],
                names=["n", "low", "high", "form"])

    prefix, suffix, middle = (F.lit(m) for m in markers)
    marked = F.col("text").contains(prefix) | F.col("text").contains(suffix) | F.col("text").contains(middle)
    cut = docs.select(F.col("doc_id").cast("long"), whole_text().alias("text")).select(
        "doc_id", "text", cuts("doc_id", F.col("text").cast("binary")).alias("cut"))

    def piece(start: Column, end: Column | None = None) -> Column:
        data = F.col("text").cast("binary")
        return F.substring(data, start + 1, F.octet_length("text") if end is None else end - start).cast("string")

    low, high = F.col("cut.low").cast("int"), F.col("cut.high").cast("int")
    parts = cut.select(
        "doc_id", "text", F.col("cut.n").alias("n"),
        F.when((F.col("text") == "") | marked, "plain").otherwise(F.col("cut.form")).alias("form"),
        piece(F.lit(0), low).alias("prefix"), piece(low, high).alias("middle"), piece(high).alias("suffix"))
    moved = F.col("form") != "plain"
    output = (F.when(F.col("form") == "psm", F.concat(prefix, "prefix", suffix, "suffix", middle, "middle"))
              .when(F.col("form") == "spm", F.concat(suffix, "suffix", prefix, "prefix", middle, "middle"))
              .otherwise(F.col("text")))
    return parts.select("doc_id", "n", "form", F.when(moved, F.length("prefix")).cast("long").alias("prefix_chars"),
                        F.when(moved, F.length("middle")).cast("long").alias("middle_chars"), output.alias("output"))


def restored_text(output: str = "output", form: str = "form", markers: tuple[str, str, str] = MARKERS) -> Column:
    """The original text of a rearranged one, from nothing but the text and its form."""
    prefix, suffix, middle = markers
    head, last = F.substring_index(output, middle, 1), F.substring_index(output, middle, -1)

    def two(first: str, second: str) -> tuple[Column, Column]:
        opened = F.substring_index(head, second, 1)
        return F.substring(opened, F.lit(len(first) + 1), F.length(opened)), F.substring_index(head, second, -1)

    before, after = two(prefix, suffix)
    late, early = two(suffix, prefix)
    return (F.when(F.col(form) == "psm", F.concat(before, last, after))
            .when(F.col(form) == "spm", F.concat(early, last, late)).otherwise(F.col(output)))
