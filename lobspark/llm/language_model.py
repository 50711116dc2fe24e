"""Log probabilities of texts under a class-factored maximum-entropy model.

Every word belongs to a class and has a place in it: each of the most frequent
words has a place of its own, and the others share places by their ending. A
word's probability is that of its class after the words before it, times that of
its place within the class after the same words, times its own share of the place.
The softmax over classes and the one within each class have the same features:
the previous word with the outcome (a word pair), and the word before that with
the outcome (a pair that skips a word). Rarer words share features by a hash.

All counts are taken over all training documents. The weights of a softmax depend
on them only through how often its contexts and features occur, so these are
counted once over the whole corpus, and Spark fits each softmax in a task of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .common import whole_text

#: Classes, and places in each of them.
CLASSES = 64
#: Words with a place of their own; the other places are shared.
OWN = 3072
#: Kinds of previous words, and of words before those, that features tell apart. The last of each is the start of a text.
PREVIOUS, SKIPPED = 2048, 32
#: Counts of one softmax: its contexts, then its word pairs, then its pairs that skip a word.
PAIRS, SKIPS = PREVIOUS * SKIPPED, PREVIOUS * (SKIPPED + CLASSES)
COUNTS = SKIPS + SKIPPED * CLASSES
#: Counts that are added up together.
BLOCK = 2048
#: Steps of the fit, and the tokens' worth of weight that a softmax without context has in each feature.
TRAINING_STEPS, PRIOR_TOKENS = 10, 20.0
#: Words that make up more than one in so many tokens are few enough to send to every task; the rest are joined.
FREQUENT = 400_000
#: Bytes of text whose words a Python worker looks up together.
TOGETHER = 4_000_000


def text_slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch in pieces of about TOGETHER bytes of its column ``text``."""
    size = np.cumsum(pc.binary_length(batch.column("text")).to_numpy(), dtype=np.int64)
    cuts = [0, *(np.flatnonzero(np.diff(size // TOGETHER)) + 1), len(size)]
    for start, end in zip(cuts, cuts[1:]):
        if end > start:
            yield batch.slice(start, end - start)


def tokens(texts: pa.Array) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """The distinct words of some texts, the place of each token among them, and where each text starts.

    The empty word ends every text.
    """
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    ended = pc.if_else(pc.equal(trimmed, ""), "", pc.binary_join_element_wise(trimmed, "", " "))
    split = pc.ascii_split_whitespace(ended)
    coded = split.flatten().dictionary_encode()
    return coded.dictionary.cast(pa.binary()).to_pylist(), coded.indices.to_numpy(), split.offsets.to_numpy()[:-1]


def hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words)).view(np.int64)


@lru_cache(1 << 16)
def ending(last: bytes) -> int:
    return OWN + xxhash.xxh32_intdigest(last) % (CLASSES * CLASSES - OWN)


def endings(words: list[bytes]) -> np.ndarray:
    """Shared place by the last three bytes, after those of single words."""
    return np.fromiter((ending(w[-3:]) for w in words), np.int16, len(words))


def word_counts(texts: DataFrame) -> DataFrame:
    """``word`` (a 64-bit hash), its shared place by ``ending`` and count ``n`` over all texts."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                words, at, _ = tokens(part.column("text"))
                yield pa.record_batch({"word": hashes(words), "ending": endings(words), "n": np.bincount(at)})

    return (texts.select("text").mapInArrow(counted, "word long, ending short, n long")
            .groupBy("word").agg(F.min("ending").alias("ending"), F.sum("n").alias("n")))


class Words:
    """What a task knows of words: their place and, for frequent ones, their count."""

    def __init__(self, frequent: np.ndarray, counts: np.ndarray):
        order, ranks = np.argsort(frequent), np.empty(len(frequent), np.int64)
        ranks[np.lexsort((frequent, -counts))] = np.arange(len(frequent))
        # The greatest number stands at the end, so every search finds a row.
        self.frequent = np.append(frequent[order], np.iinfo(np.int64).max)
        self.counts, self.ranks = np.append(counts[order], -1), np.append(ranks[order], OWN)

    def find(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hash, place and count (-1: not a frequent word) of each word."""
        found = hashes(words)
        at = np.searchsorted(self.frequent, found)
        known = self.frequent[at] == found
        return (found, np.where(known & (self.ranks[at] < OWN), self.ranks[at], endings(words)),
                np.where(known, self.counts[at], -1))


def contexts(places: np.ndarray, starts: np.ndarray = np.zeros(1, np.int64)) -> np.ndarray:
    """For each token the number of its context: the kind of the word before it, and of the one before that.

    ``starts`` are the places where texts begin; no context reaches into the text before.
    """
    number = np.zeros(len(places), np.int64)
    for back, kinds in ((1, PREVIOUS), (2, SKIPPED)):
        own = kinds * 3 // 4
        kind = np.where(places < own, places, own + places % (kinds - 1 - own))
        before = np.append(np.full(back, kinds - 1), kind)[:len(places)]
        for i in range(back):
            before[starts[starts + i < len(places)] + i] = kinds - 1
        number = number * kinds + before
    return number


def features(context: np.ndarray, outcome: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the two features of each context and outcome stand among a softmax's counts."""
    previous, skipped = np.divmod(context, SKIPPED)
    return PAIRS + previous * CLASSES + outcome, SKIPS + skipped * CLASSES + outcome


def fit(counts: np.ndarray) -> np.ndarray:
    """Weights of the features of one softmax from its counts, as factors of the probability.

    Each step moves the weights of one kind of feature until the model expects
    each about as often as it was seen, and then those of the other kind.
    """
    seen = counts[:PAIRS].reshape(PREVIOUS, SKIPPED)
    pairs, skips = counts[PAIRS:SKIPS].reshape(-1, CLASSES), counts[SKIPS:].reshape(-1, CLASSES)
    share = (pairs.sum(0) + 1) / (pairs.sum() + CLASSES)
    prior = PRIOR_TOKENS * share
    pair, skip = np.ones(pairs.shape), np.ones(skips.shape)
    for _ in range(TRAINING_STEPS):
        pair = (pairs + prior) / (seen / (share * pair @ skip.T) @ skip * share + prior)
        skip = (skips + prior) / ((seen / (share * pair @ skip.T)).T @ (share * pair) + prior)
    return np.concatenate([share * pair, skip]).ravel()


def train(counted: DataFrame) -> np.ndarray:
    """Weights of the softmax within each class and, last, of the one over classes.

    ``counted`` has parts of the counts of all softmaxes, in blocks: the number of
    the ``block``, and the places ``cells`` in it of the counts ``n``. Parts of a block
    are added up as they come in, and each softmax is fitted in one task from its
    blocks, so tasks and the driver hold tables of fixed size.
    """
    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, cells, n in zip(*batch.columns):
                sums.setdefault(block.as_py(), np.zeros(BLOCK))[cells.values.to_numpy()] += n.values.to_numpy()
        for block, n in sums.items():
            yield pa.record_batch([pa.array([block]), pa.array([n])], ["block", "n"])

    def fitted(blocks: pa.Table) -> pa.Table:
        counts = np.zeros((COUNTS // BLOCK, BLOCK))
        node, at = np.divmod(blocks["block"].to_numpy(), len(counts))
        counts[at] = blocks["n"].combine_chunks().flatten().to_numpy().reshape(-1, BLOCK)
        return pa.table({"node": node[:1], "weights": pa.array([fit(counts.ravel()).astype(np.float32)])})

    blocks = counted.repartition("block").mapInArrow(added, "block long, n array<double>")
    found = blocks.groupBy(F.floor(F.col("block") / (COUNTS // BLOCK))).applyInArrow(fitted, "node long, weights array<float>").toArrow()
    weights = np.ones((CLASSES + 1, (PREVIOUS + SKIPPED) * CLASSES), np.float32)
    for node, row in zip(found["node"], found["weights"]):
        weights[node.as_py()] = row.values.to_numpy()
    return weights


class Model:
    """Probabilities of places after contexts."""

    def __init__(self, weights: np.ndarray):
        split = PREVIOUS * CLASSES
        pair, skip = weights[:, :split].reshape(-1, PREVIOUS, CLASSES), weights[:, split:].reshape(-1, SKIPPED, CLASSES)
        self.weights, self.sums = np.log10(weights), np.log10(pair @ skip.transpose(0, 2, 1)).reshape(len(weights), PAIRS)

    def chances(self, context: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Base-10 logarithm of the probability of each place after its context."""
        kind, place = np.divmod(places, CLASSES)
        total = np.zeros(len(places))
        for node, outcome in ((CLASSES, kind), (kind, place)):
            pair, skip = features(context, outcome)
            total += self.weights[node, pair - PAIRS] + self.weights[node, skip - PAIRS] - self.sums[node, context]
        return total


def held_out(doc_id: str = "doc_id") -> Column:
    """Documents kept out of training: a seventh, by the checksum of the id. Rows without an id are trained on."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 7 == 2, F.lit(False))


def score_texts(docs: DataFrame) -> DataFrame:
    """Scores of every whole text, under the model and under plain word frequencies.

    Columns: doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score;
    scores are sums of base-10 logarithms. The model learns from the rows that are
    not held out. A null or empty text is its end token alone; every input row
    gives one row; an empty table gives an empty result.
    """
    rows = docs.select(F.col("doc_id").cast("long"), held_out().alias("held_out"), whole_text().alias("text"))
    counts = materialize(word_counts(rows.where("NOT held_out")), "word-counts")
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count(F.lit(1)).alias("words")).first()
    frequent = counts.where(F.col("n") * FREQUENT > total["tokens"]).select("word", "ending", "n").toArrow()
    word, n = frequent["word"].to_numpy(), frequent["n"].to_numpy()

    def following(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, table = Words(word, n), np.zeros((CLASSES + 1) * COUNTS, np.int32)
        for batch in batches:
            for part in text_slices(batch):
                words, at, starts = tokens(part.column("text"))
                places = known.find(words)[1][at]
                context, (kind, place) = contexts(places, starts), np.divmod(places, CLASSES)
                for node, outcome in ((CLASSES, kind), (kind, place)):
                    for cell in (context, *features(context, outcome)):
                        np.add.at(table, node * COUNTS + cell, 1)
        blocks = table.reshape(-1, BLOCK)
        for block in np.flatnonzero(blocks.any(1)):
            cells = np.flatnonzero(blocks[block]).astype(np.int16)
            yield pa.record_batch([pa.array([block]), pa.array([cells]), pa.array([blocks[block, cells]])], ["block", "cells", "n"])

    model = Model(train(rows.where("NOT held_out").select("text").mapInArrow(following, "block long, cells array<short>, n array<int>")))
    inside = np.ones(CLASSES * CLASSES)
    for row in counts.groupBy("ending").agg((F.sum("n") + F.count(F.lit(1))).alias("size")).collect():
        inside[row["ending"]] += row["size"]
    own = np.lexsort((word, -n))[:OWN]
    np.subtract.at(inside, frequent["ending"].to_numpy()[own], n[own] + 1)
    inside[:len(own)] = n[own] + 1
    inside = np.log10(inside)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Words(word, n)
        for batch in batches:
            for part in text_slices(batch):
                words, at, starts = tokens(part.column("text"))
                found, places, count = known.find(words)
                common, lengths = count > 0, np.diff(starts, append=len(at))
                plain = np.log10(np.where(common, count, 0) + 1.0)
                places = places[at]
                chance = model.chances(contexts(places, starts), places) - inside[places]
                # Rare words are listed once a text, with how often they occur there.
                rare = np.flatnonzero(~common[at])
                pairs, times = np.unique(np.repeat(np.arange(len(starts)), lengths)[rare] * len(words) + at[rare], return_counts=True)
                ends = pa.array(np.searchsorted(pairs, np.arange(len(starts) + 1) * len(words)), pa.int32())
                yield pa.record_batch(
                    [part.column("doc_id"), part.column("held_out"), lengths.astype(np.int64), np.add.reduceat(common[at], starts, dtype=np.int64),
                     np.add.reduceat(plain[at], starts), np.add.reduceat(chance, starts),
                     pa.ListArray.from_arrays(ends, found[pairs % len(words)]), pa.ListArray.from_arrays(ends, times)],
                    ["doc_id", "held_out", "n_tokens", "common", "common_score", "class_score", "rare", "times"])

    scores = materialize(rows.mapInArrow(scored, "doc_id long, held_out boolean, n_tokens long, common long, common_score double, "
                                                 "class_score double, rare array<long>, times array<long>")
                         .withColumn("row", F.monotonically_increasing_id()), "scores")
    rare = (scores.select("row", F.explode(F.arrays_zip("rare", "times")).alias("x")).select("row", F.col("x.rare").alias("word"), "x.times")
            .join(counts.select("word", "n"), "word").groupBy("row")
            .agg(F.sum("times").alias("rare_known"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("rare_score")))
    known = F.col("common_score") + F.coalesce("rare_score", F.lit(0.0))
    return scores.drop("rare", "times").join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("common") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(total["tokens"]).cast("long").alias("train_tokens"),
        (known - F.col("n_tokens") * F.log10(F.lit(float(total["tokens"] + total["words"] + 1)))).alias("base_score"),
        (known + F.col("class_score")).alias("score"))
