"""Best-fit packing of tokenized documents into training sequences by bin completion.

Token counts are whole numbers up to the sequence length, so the whole corpus is
described by how many pieces there are of each length. Bin completion runs on
those counts: around the largest piece left, a branch-and-bound search looks for
the filling that wastes least, and the filling is repeated as long as its
lengths last. Spark then gives every piece its place by its number among the
pieces of its length.
"""

from __future__ import annotations

import json
import unicodedata
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from ..session import materialize
from .common import whole_text

SEQUENCE_TOKENS = 4096
END_ID = 1
#: Fillings that the search tries around one largest piece before it takes the best found.
SEARCH_STEPS = 500
#: How the tokenizer splits a text.
PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
#: Words remembered by a Python worker before it starts afresh.
REMEMBERED = 1_000_000
#: Characters of text whose new words are encoded together.
LEARNED_AT_ONCE = 1_000_000


class WordEncoder:
    """Encodes every distinct word once, as the tokenizer never joins across white space.

    The tokenizer lower-cases a text, splits it by PIECE and encodes each piece
    alone; a piece's last token ends in the end-of-word mark.
    """

    def __init__(self, path: str):
        self.full = Tokenizer.from_file(path)
        settings = json.loads(self.full.to_str())
        mark = settings["model"]["end_of_word_suffix"]
        self.plain = Tokenizer.from_str(json.dumps(settings | {"normalizer": None, "added_tokens": []}))
        self.last = np.zeros(self.full.get_vocab_size(), bool)
        self.last[[i for token, i in self.plain.get_vocab(with_added_tokens=False).items() if token.endswith(mark)]] = True
        self.words: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {}

    def lower(self, text: str) -> str:
        # Python alone turns a capital sigma at a word's end into another letter.
        return self.full.normalizer.normalize_str(text) if "\u03a3" in text else unicodedata.normalize("NFC", text).lower()

    def learn(self, words: list[str]) -> None:
        """Encode new words: split them into pieces, and tokenize the new ones among these."""
        whole = [w for w in words if w.isascii() and w.isalpha()]
        mixed = [w for w in words if not (w.isascii() and w.isalpha())]
        split = [PIECE.findall(w) for w in mixed]
        pieces = list(set(whole).union(*split).difference(self.pieces))
        groups = [pieces[i:i + 1000] for i in range(0, len(pieces), 1000)]
        for group, encoded in zip(groups, self.plain.encode_batch_fast([" ".join(g) for g in groups], add_special_tokens=False)):
            ids = np.array(encoded.ids, "<u4")
            ends = (4 * (np.flatnonzero(self.last[ids]) + 1)).tolist()
            data = ids.tobytes()
            self.pieces.update(zip(group, map(data.__getitem__, map(slice, [0, *ends], ends)), strict=True))
        self.words.update(zip(whole, map(self.pieces.__getitem__, whole)))
        self.words.update(zip(mixed, (b"".join(map(self.pieces.__getitem__, p)) for p in split)))

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """Ids of each text as little-endian 32-bit numbers."""
        split, size = [], 0
        for at, text in enumerate(texts, 1):
            split.append(self.lower(text).replace("\n", " ").replace("\t", " ").split(" "))
            size += len(text)
            if size >= LEARNED_AT_ONCE or at == len(texts):
                if len(self.words) > REMEMBERED:
                    self.words, self.pieces = {}, {}
                self.learn(list(set().union(*split).difference(self.words)))
                for words in split:
                    yield b"".join(map(self.words.__getitem__, words))
                split, size = [], 0


@lru_cache(maxsize=2)
def load(path: str) -> WordEncoder:
    return WordEncoder(path)


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Every document's ids and a closing END_ID, cut into pieces of ``capacity`` where longer.

    Columns: doc_id, piece, start, length, ids_crc32, ids (little-endian 32-bit
    numbers). A null text counts as empty and has the closing id alone.
    """
    end = np.array([END_ID], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load(tokenizer_path)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = []
                ids_of, texts = (batch.column(i).slice(at, 500).to_pylist() for i in (0, 1))
                for doc_id, ids in zip(ids_of, encoder.encode(texts)):
                    ids += end
                    for piece, a in enumerate(range(0, len(ids), 4 * capacity)):
                        part = ids[a:a + 4 * capacity]
                        rows.append((doc_id, piece, a // 4, len(part) // 4, zlib.crc32(part), part))
                columns = zip(*rows)
                yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, kinds)], names)

    names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
    return docs.select(F.col("doc_id").cast("long"), whole_text().alias("text")).mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary")


def greedy_filling(room: int, counts: np.ndarray) -> list[int]:
    """The largest length that fits, again and again."""
    chosen = []
    for size in np.flatnonzero(counts[:room + 1])[::-1].tolist():
        times = min(room // size, int(counts[size]))
        chosen += [size] * times
        room -= times * size
        if not room:
            break
    return chosen


def best_filling(room: int, counts: np.ndarray) -> list[int]:
    """Lengths that fill ``room`` with the least waste, as far as SEARCH_STEPS reach.

    The best-fit filling is the first incumbent. Fillings that leave room for
    another piece are dominated and not considered. A branch is pruned when even
    all smaller pieces together would waste as much as the incumbent.
    """
    best = greedy_filling(room, counts)
    least = room - sum(best)
    if not least:
        return best
    sizes = np.flatnonzero(counts[:room + 1])[::-1].tolist()
    stock = [int(counts[s]) for s in sizes]
    mass = np.append(np.cumsum((np.array(sizes) * stock)[::-1])[::-1], 0).tolist()
    # Each entry is the room left, a length, how many pieces of it to try next, and the larger ones chosen.
    stack, steps = [(room, 0, min(room // sizes[0], stock[0]), ())] if sizes else [], SEARCH_STEPS
    while stack and steps and least:
        room, at, times, chosen = stack.pop()
        left = room - times * sizes[at]
        if left - mass[at + 1] >= least:
            continue  # fewer pieces would waste even more
        steps -= 1
        if times:
            stack.append((room, at, times - 1, chosen))
            chosen = (*chosen, (sizes[at], times))
        if left < least:
            best, least = [s for s, n in chosen for _ in range(n)], left
        at += 1
        while at < len(sizes) and sizes[at] > left:
            at += 1
        if at < len(sizes):
            stack.append((left, at, min(left // sizes[at], stock[at]), chosen))
    return best


def complete_bins(counts: np.ndarray, capacity: int) -> list[tuple[int, list[int]]]:
    """How often to make each sequence, and the lengths in it, until no piece is left."""
    counts, patterns = counts.copy(), []
    while counts.any():
        largest = int(np.flatnonzero(counts)[-1])
        counts[largest] -= 1
        filling = [largest, *best_filling(capacity - largest, counts)]
        counts[largest] += 1
        lengths, used = np.unique(filling, return_counts=True)
        times = int((counts[lengths] // used).min())
        counts[lengths] -= times * used
        patterns.append((times, filling))
    return patterns


def sequence_places(patterns: list[tuple[int, list[int]]]) -> list[tuple[int, int, int, int, int, int]]:
    """Rows (length, first, last, each, sequence, offset): pieces numbered first to last of a length go ``each`` to a sequence."""
    taken: dict[int, int] = {}
    rows, sequence = [], 0
    for times, lengths in patterns:
        offset = 0
        for length in sorted(set(lengths), reverse=True):
            each, first = lengths.count(length), taken.get(length, 0)
            rows.append((length, first, first + times * each - 1, each, sequence, offset))
            taken[length] = first + times * each
            offset += each * length
        sequence += times
    return rows


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Give every piece (row with a ``length`` of 1 to ``capacity``) its ``sequence_id`` and ``offset``.

    The driver gets one count for each length, however many pieces there are,
    and sends back at most one row for each length of each kind of sequence.
    ``pieces`` must be stored, as it is read twice, and have the columns doc_id and piece.
    """
    spark = pieces.sparkSession
    counts = np.zeros(capacity + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():
        counts[row["length"]] = row["count"]
    places = spark.createDataFrame(sequence_places(complete_bins(counts, capacity)) or [(0, 0, -1, 1, 0, 0)],
                                   "length long, first long, last long, each long, sequence long, place long")
    parts = max(1, int(counts.max()) // 100_000, int(spark.conf.get("spark.sql.shuffle.partitions")) // 4)
    dealt = pieces.withColumn("_part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(parts)))
    sums = dealt.groupBy("length", "_part").agg(F.count(F.lit(1)).alias("_n"))
    before = sums.withColumn("_before", F.sum("_n").over(Window.partitionBy("length").orderBy("_part")) - F.col("_n")).drop("_n")
    number = F.row_number().over(Window.partitionBy("length", "_part").orderBy("doc_id", "piece")) - 1
    numbered = dealt.withColumn("_number", number).join(before, ["length", "_part"]).withColumn("_number", F.col("_number") + F.col("_before"))
    inside = F.col("_number") - F.col("first")
    return (numbered.join(F.broadcast(places), "length").where("_number between first and last")
            .withColumn("sequence_id", F.col("sequence") + F.floor(inside / F.col("each")))
            .withColumn("offset", F.col("place") + (inside % F.col("each")) * F.col("length"))
            .select(*pieces.columns, "sequence_id", "offset"))


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack whole documents into as few sequences of ``capacity`` tokens as the search finds.

    One row for each piece: doc_id, piece, start, length, ids_crc32, sequence_id,
    offset. Only documents longer than a sequence are cut. Null or empty texts
    take one token; repeated rows are packed once each; an empty table gives an
    empty result.
    """
    return pack(materialize(token_pieces(docs, tokenizer_path, capacity).drop("ids"), "pieces"), capacity)
