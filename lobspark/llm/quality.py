"""Document quality by hierarchical empirical Bayes.

A document's words and the look of its words give evidence for or against it,
as the log odds of a logistic regression on labelled documents. Its site and
the section of the site it comes from give the prior: their shares of good
documents, where a site with few documents is drawn towards the global share
and a section with few documents towards its site.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .common import attach_groups, whole_text

#: Most features kept in the model; the ones with the strongest evidence stay.
MODEL_FEATURES = 3_000
#: Labelled documents of one class that must have a feature before it counts.
LEAST_SUPPORT = 5
#: Standard errors that a feature's log odds must lie from zero.
LEAST_ERRORS = 3.0
#: Documents' worth of weight that the wider level's share has in a narrower one.
PRIOR_DOCS = 50.0
#: Labelled documents, more or less, that the weights are fitted to, the steps of the fit, and its penalty on large weights.
TRAINING_DOCS = 10_000
TRAINING_STEPS = 250
PENALTY = 0.1
#: Bits that tell, by a hash of the id, which documents have a label and what it says.
ID_BITS = 1 << 25

_LETTERS, _DIGITS, _REPEATS = regex.compile(r"\p{L}+"), regex.compile(r"\p{N}+"), regex.compile(r"(.)\1+")


def look(word: str) -> str:
    """A word's look: letters as a, A or Aa, digits as 0, and each run of another character once."""
    letters = "A" if len(word) > 1 and word.isupper() else "a"
    return _REPEATS.sub(r"\1", _DIGITS.sub("0", _LETTERS.sub(letters, word)))


def hashed(feature: str) -> int:
    """A feature as a signed 32-bit number."""
    return xxhash.xxh32_intdigest(feature) - 2**31


class WordFeatures(dict[str, int]):
    """The feature of each word: its lower-case form without punctuation, hashed. Short words are remembered."""

    def __missing__(self, word: str) -> int:
        feature = hashed(word.strip(".,;:!?").lower())
        if len(word) <= 50:
            if len(self) >= 500_000:
                self.clear()
            self[word] = feature
        return feature


def features(text: str, known: WordFeatures) -> set[int]:
    """Distinct words, and for each look of words and for words said twice in a row, their share of the text in powers of two."""
    words = text.split()
    if not words:
        return {hashed("no words")}
    looks: dict[str, int] = {}
    for w in words:
        if not w.isalpha() or w.isupper():
            kind = look(w)
            looks[kind] = looks.get(kind, 0) + 1
    shares = {hashed(f"look {k} {int(math.log2(len(words) / n))}") for k, n in looks.items()}
    if again := sum(map(str.__eq__, words, words[1:])):
        shares.add(hashed(f"repeats {int(math.log2(len(words) / again))}"))
    return shares.union(map(known.__getitem__, set(words)))


def id_bit() -> Column:
    return F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(ID_BITS))


def id_bits(ids: DataFrame) -> np.ndarray:
    """Bytes with the bit of every ``doc_id`` set."""
    parts = (ids.groupBy(F.shiftright(id_bit(), 15).alias("part"))
             .agg(F.bitmap_construct_agg(id_bit().bitwiseAND(F.lit((1 << 15) - 1))).alias("bits")).toArrow())
    found = np.zeros((ID_BITS >> 15, 1 << 12), np.uint8)
    for part, bits in zip(parts["part"], parts["bits"]):
        found[part.as_py()] = np.frombuffer(bits.as_py(), np.uint8)
    return found.ravel()


def unclear_ids(docs: DataFrame, marks: DataFrame) -> DataFrame:
    """One id for each bit that does not tell a document's label: another id has the same bit, or there are several labels."""
    ids = [df.select(F.col("doc_id").cast("long"), F.lit(n).alias("n")) for df, n in ((docs, 0), (marks, 1))]
    return (ids[0].union(ids[1]).where("doc_id IS NOT NULL").groupBy(id_bit())
            .agg(F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("last"), F.sum("n").alias("n"))
            .where("n > 1 OR n = 1 AND doc_id < last"))


def read_features(docs: DataFrame, marked: np.ndarray, **others: np.ndarray) -> DataFrame:
    """The documents with the hashed features of their text, ``found``, in its place.

    ``marked`` is true for all documents with a bit in the array of that name, and
    so is a column for each of ``others``.
    """
    known_bits = {"marked": marked} | others

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordFeatures()
        for batch in batches:
            found = [np.fromiter(features(t.as_py(), known), np.int32) for t in batch.column("text")]
            bit = batch.column("bit").to_numpy()
            told = {name: pa.array((bits[bit >> 3] >> (bit & 7)) & 1 == 1) for name, bits in known_bits.items()}
            yield pa.record_batch({c: batch.column(c) for c in ("doc_id", "site", "section")} | {"found": pa.array(found, pa.list_(pa.int32()))} | told)

    return (docs.select(F.col("doc_id").cast("long"), "site", "section", "text", id_bit().alias("bit"))
            .mapInArrow(read, ", ".join(["doc_id long, site string, section string, found array<int>", *(f"{name} boolean" for name in known_bits)])))


def read_with_labels(docs: DataFrame, marks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The features of all documents, and those of labelled ones with each of their labels: doc_id, found, toxic, junk.

    Features are large, so labels are sent to the documents as bits. Only
    documents whose bit leaves their label open are moved to be joined with it.
    """
    marks = marks.where("doc_id IS NOT NULL")
    read = materialize(read_features(docs, id_bits(marks), toxic=id_bits(marks.where("toxic = 1")), junk=id_bits(marks.where("junk = 1")),
                                     unclear=id_bits(unclear_ids(docs, marks))), "features")
    told = read.where("marked AND NOT unclear AND doc_id IS NOT NULL").select("doc_id", "found", F.col("toxic").cast("long"), F.col("junk").cast("long"))
    joined = read.where("marked AND unclear").select("doc_id", "found").join(marks, "doc_id")
    return read, materialize(told.unionByName(joined), "labelled")


def surest_features(labelled: DataFrame, total: dict[str, int]) -> np.ndarray:
    """The MODEL_FEATURES features that most surely speak for a fault, counted over all labelled documents, in ascending order.

    Features of good documents are left out, so a text without any evidence has
    the share of good documents among its like, however short it is.
    """
    errors = []
    for fault in ("toxic", "junk"):
        having = total[fault] + 1
        bad, fine = F.col(fault) + 0.5, F.col("n") - F.col(fault) + 0.5
        odds = F.log(bad / having) - F.log(fine / (total["n"] + 2 - having))
        errors.append(odds / F.sqrt(1 / bad + 1 / fine))
    counts = (labelled.select(F.explode("found").alias("feature"), "toxic", "junk").groupBy("feature")
              .agg(F.count(F.lit(1)).alias("n"), F.sum("toxic").alias("toxic"), F.sum("junk").alias("junk")))
    surest = counts.where(F.col("n") >= LEAST_SUPPORT).select("feature", F.greatest(*errors).alias("errors")).where(F.col("errors") >= LEAST_ERRORS)
    return np.sort(surest.orderBy(F.desc("errors"), "feature").limit(MODEL_FEATURES).toArrow()["feature"].to_numpy())


def places(found: np.ndarray, names: np.ndarray) -> np.ndarray:
    """Where each feature stands in the ascending ``names``; their number for one that is not there."""
    at = np.searchsorted(names, found)
    return np.where(np.append(names, 0)[at] == found, at, len(names)) if len(names) else np.zeros(len(found), np.int64)


def train(which: np.ndarray, counts: np.ndarray, good: np.ndarray, size: int) -> np.ndarray:
    """Weights of a logistic regression, the constant last, from the places of each document's features and how many it has."""
    starts = np.cumsum(counts) - counts
    weights, mean, spread = np.zeros(size + 1), np.zeros(size + 1), np.zeros(size + 1)
    for step in range(1, TRAINING_STEPS + 1):
        guess = 1 / (1 + np.exp(-np.add.reduceat(weights[which], starts).clip(-50, 50)))
        slope = np.bincount(which, np.repeat(guess - good, counts), size + 1) + PENALTY * weights
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        weights -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-9)
    return weights


def fit(labelled: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The model's features in ascending order, and the log odds each adds for a good document, with the constant last.

    The features come from all labelled documents. Their weights are fitted on
    the driver to about TRAINING_DOCS of them, chosen by a hash of the id, and
    never to more than twice as many.
    """
    total = labelled.agg(F.count(F.lit(1)).alias("n"), *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("toxic", "junk"))).first().asDict()
    names = surest_features(labelled, total)

    def present(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.append(at[at < len(names)], len(names)) for at in (places(f.values.to_numpy(), names) for f in batch.column("found"))]
            yield pa.record_batch({"good": batch.column("good"), "which": pa.array(found, pa.list_(pa.int32()))})

    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) * total["n"] < F.lit(TRAINING_DOCS << 30)
    rows = (labelled.where(chosen).limit(2 * TRAINING_DOCS).selectExpr("found", "toxic + junk = 0 AS good")
            .mapInArrow(present, "good boolean, which array<int>").toArrow().combine_chunks())
    if not rows.num_rows:
        return names[:0], np.zeros(1)
    which = rows["which"].combine_chunks()
    return names, train(which.flatten().to_numpy(), which.value_lengths().to_numpy(), rows["good"].to_numpy().astype(float), len(names))


def judge(read: DataFrame, names: np.ndarray, weights: np.ndarray) -> DataFrame:
    """The probability that each document is good, before its site is looked at: ``evidence``."""
    constant, adds = weights[-1], np.append(weights[:-1], 0.0)

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = batch.column("found")
                counts = found.value_lengths().to_numpy()
                odds = constant + np.add.reduceat(adds[places(found.flatten().to_numpy(), names)], np.cumsum(counts) - counts)
                yield pa.record_batch([*(batch.column(c) for c in ("doc_id", "site", "section")), pa.array(1 / (1 + np.exp(-odds.clip(-500, 500))))],
                                      ["doc_id", "site", "section", "evidence"])

    return read.mapInArrow(judged, "doc_id long, site string, section string, evidence double")


def logit(share: Column) -> Column:
    inside = F.greatest(F.least(share, F.lit(1 - 1e-9)), F.lit(1e-9))
    return F.log(inside / (1 - inside))


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Quality of every document: doc_id, evidence, site_share, section_share, score, accepted.

    A document's site is its ``source``, and a section is the site's documents of
    one ``lang``; nulls form a site or section of their own. ``score`` is the
    posterior probability that the document is good, and ``accepted`` says that
    it is a half or more. ``labels`` has doc_id, quality and toxic (0 or 1; null
    is no fault). A null text counts as empty; every input row gives one row, and
    repeated rows score alike. Without labels all evidence is even, and an empty
    table gives an empty result.
    """
    whole = docs.select("doc_id", whole_text().alias("text"), F.coalesce("source", F.lit("")).alias("site"),
                        F.coalesce("lang", F.lit("")).alias("section"))
    marks = labels.select("doc_id", (F.coalesce("toxic", F.lit(0)) > 0).cast("long").alias("toxic"),
                          (F.coalesce("quality", F.lit(1)) <= 0).cast("long").alias("junk"))
    read, labelled = read_with_labels(whole, marks)
    scored = materialize(judge(read, *fit(labelled)), "evidence")
    total = scored.agg(F.count(F.lit(1)).alias("n"), F.avg("evidence").alias("share")).first()
    overall = F.lit(total["share"] if total["n"] else 0.5)
    sections = scored.groupBy("site", "section").agg(F.count(F.lit(1)).alias("size"), F.sum("evidence").alias("fine"))
    sites = sections.groupBy("site").agg(((F.sum("fine") + PRIOR_DOCS * overall) / (F.sum("size") + PRIOR_DOCS)).alias("site_share"))
    priors = sections.join(sites, "site").select(
        F.xxhash64("site", "section").alias("place"), "size", "site_share",
        ((F.col("fine") + PRIOR_DOCS * F.col("site_share")) / (F.col("size") + PRIOR_DOCS)).alias("section_share"))
    placed = scored.select("doc_id", "evidence", F.xxhash64("site", "section").alias("place"))
    odds = logit(F.col("evidence")) - logit(overall) + logit(F.col("section_share"))
    return (attach_groups(placed, priors, "place", "size", "doc_id", total["n"])
            .withColumn("score", 1 / (1 + F.exp(-odds)))
            .select("doc_id", "evidence", "site_share", "section_share", "score", (F.col("score") >= 0.5).alias("accepted")))
