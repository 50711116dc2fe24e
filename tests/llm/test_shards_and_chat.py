"""Sharding, fingerprints, quality and chat views on made-up rows."""

import hashlib
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lobspark.llm import quality
from lobspark.llm.fingerprints import edited_fingerprints, sample
from lobspark.llm.quality import id_bits, read_features, read_with_labels, score_documents
from lobspark.llm.sharding import balanced_shards

from .conftest import ODD_TEXTS


@pytest.mark.parametrize("copies", [3, 40, 400])
def test_shards(spark, copies):
    rows = [(i, i // 3 if i < 300 else None) for i in range(1000 - copies)] + [(i, -1) for i in range(1000 - copies, 1000)]
    got = balanced_shards(spark.createDataFrame(rows, "doc_id long, group long"), 10).collect()
    shards = {}
    for r in got:
        shards.setdefault(r.shard, []).append(r.slot)
    assert sorted(shards) == list(range(10)) and all(sorted(s) == list(range(100)) for s in shards.values())
    assert sorted(r.doc_id for r in got) == list(range(1000))
    together = {}
    for r in got:
        if r.group is not None:
            together.setdefault(r.group, set()).add(r.shard)
    assert len(together[-1]) <= -(-copies // 45)
    assert sum(len(s) == 1 for g, s in together.items() if g >= 0) >= 95


@pytest.mark.parametrize("partitions", [2, 8, 31])
def test_linked_pairs_beside_a_large_group(spark, partitions):
    row = "CASE WHEN id < 33333 THEN -1 WHEN id < 63333 THEN id div 2 END"
    docs = spark.range(0, 100_000, 1, partitions).selectExpr("id AS doc_id", f"{row} AS group")
    got = balanced_shards(docs, 40)
    assert {r["count"] for r in got.groupBy("shard").count().collect()} == {2500}
    pairs = got.where("group >= 0").groupBy("group").agg(F.count_distinct("shard").alias("shards"), F.count(F.lit(1)).alias("n"))
    assert pairs.where("n = 2 AND shards > 1").count() == 0


def test_shards_of_few_rows(spark):
    few = spark.createDataFrame([(1, None, 7), (1, 5, 7), (None, 5, 7)], "doc_id long, group long, size long")
    assert sorted(r.shard for r in balanced_shards(few, 10).collect()) == [0, 1, 2]
    assert balanced_shards(few.limit(0), 10).count() == 0


def jaccard(a, b):
    a, b = Counter(a.split()), Counter(b.split())
    return sum((a & b).values()) / max(1, sum((a | b).values()))


def test_fingerprints(make_docs):
    rng = random.Random(1)
    texts = [*ODD_TEXTS, *(" ".join(rng.choices(["a", "b", "c", *map(str, range(60))], k=200)) for _ in range(30))]
    got = {r.doc_id: r for r in edited_fingerprints(make_docs(texts), samples=64).collect()}
    assert len(got) == len(texts)
    errors = []
    for i, text in enumerate(texts):
        text, after = text or "", texts[(i + 1) % len(texts)] or ""
        k = len(text) // 4
        edited = text[:len(text) - k] + after[:k]
        assert got[i].n_chars == len(text) and got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        if i >= len(ODD_TEXTS) - 1:
            errors += [got[i].near_edited - jaccard(text, edited), got[i].near_next - jaccard(text, after)]
    assert max(map(abs, errors)) < 0.25 and abs(sum(errors) / len(errors)) < 0.04
    assert got[3].fingerprint == got[4].fingerprint != got[11].fingerprint and got[0].fingerprint == ""
    assert edited_fingerprints(make_docs([])).count() == 0


def test_samples_of_words_with_large_hashes(spark):
    words = spark.createDataFrame([(2**63 - 1000,), (-(2**63),)], "word long")
    drawn = words.crossJoin(spark.range(200)).select(sample(F.col("word"), F.log(F.lit(1000)), F.col("id")).alias("s"))
    assert drawn.where("s IS NOT NULL").count() == 400


def test_quality(spark, odd_docs):
    # Made-up insults and shouting stand in for faulty documents.
    rng = random.Random(2)
    words = [f"word{c}" for c in "abcdefghijklmnopqrstuvwxyz"]
    rows, labels = [], []
    for i in range(600):
        text = " ".join(rng.choices(words, k=80))
        toxic, junk = i % 6 == 0, i % 6 == 1
        text = text.replace("worda", "insult") + " insult" if toxic else text.upper().replace(" ", "!! ") if junk else text
        rows.append((i, text, "a" if i % 3 else None, "en"))
        labels.append((i, int(not junk), int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    marks = spark.createDataFrame(labels, "doc_id long, quality long, toxic long")
    got = {r.doc_id: r.accepted for r in score_documents(docs, marks.where("doc_id < 300")).collect()}
    assert len(got) == 600 and sum(got[i] == (i % 6 > 1) for i in range(300, 600)) >= 295
    odd = odd_docs.withColumn("source", F.lit(None).cast("string")).withColumn("lang", F.lit(None).cast("string"))
    assert score_documents(odd, marks).count() == len(ODD_TEXTS) == score_documents(odd, marks.limit(0)).count()
    assert score_documents(odd.limit(0), marks).count() == 0


def test_only_labelled_documents_are_marked(spark):
    docs = spark.range(-500, 2500).selectExpr("id AS doc_id", "'' AS site", "'' AS section", "'a' AS text")
    read = read_features(docs, id_bits(spark.range(-500, 1000, 3).withColumnRenamed("id", "doc_id")))
    marked = {r.doc_id for r in read.where("marked").collect()}
    labelled = set(range(-500, 1000, 3))
    assert labelled <= marked and len(marked - labelled) <= 3


def test_labels_reach_their_documents(spark, monkeypatch):
    ids = [*range(3000), 5, None]
    docs = spark.createDataFrame([(i, "", "", f"word{i}") for i in ids], "doc_id long, site string, section string, text string")
    labels = [(i, i % 5 // 4, i % 7 // 6) for i in range(0, 4000, 2)] + [(8, 1, 0), (8, 1, 0), (5, 0, 1), (None, 1, 1)]
    marks = spark.createDataFrame(labels, "doc_id long, toxic long, junk long")
    wanted = sorted(mark for i in ids for mark in labels if i == mark[0] and i is not None)
    for bits in (quality.ID_BITS, 1 << 15):
        monkeypatch.setattr(quality, "ID_BITS", bits)
        read, labelled = read_with_labels(docs, marks)
        assert sorted((r.doc_id, r.toxic, r.junk) for r in labelled.collect()) == wanted
        # Hardly any features are moved while there are many more bits than ids.
        assert read.where("marked AND unclear").count() <= (5 if bits > 1 << 15 else 600)
