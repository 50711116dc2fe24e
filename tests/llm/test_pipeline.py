"""The corpus pipeline over a small folder: every stage's decisions take effect."""

import os
import random
from collections import Counter

import corpus_pipeline
from pyspark.sql import functions as F


def test_stages(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    docs = start = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet"))
    kept = []
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.materialize(stage(spark, docs, folder))
        kept.append(docs.select("doc_id").distinct().count())
        if name != "packing":
            assert docs.columns == start.columns and dict(docs.dtypes) == dict(start.dtypes)
        if name == "quality":
            clean = labels.where("quality = 1 AND toxic = 0")
            assert docs.join(clean, "doc_id").count() >= 0.95 * clean.count()
        if name == "exact duplicates":
            assert docs.select(F.coalesce("text", F.lit(""))).distinct().count() == docs.count()
    assert start.count() > kept[0] > kept[1] >= kept[2] >= kept[3] == kept[4] > 0


def test_shared_and_missing_ids(spark, data_root, tmp_path):
    # Made-up documents: good prose and shouting, with repeated rows, shared ids and null ids.
    rng = random.Random(6)
    words = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(3000)]
    prose = [" ".join(rng.choices(words, k=80)) for _ in range(406)]
    shouts = [" ".join(rng.choices(words, k=80)).upper().replace(" ", "!! ") for _ in range(203)]
    labelled = [*((i, t) for i, t in enumerate(prose[:400], 1)), *((1000 + i, t) for i, t in enumerate(shouts[:200]))]
    odd = [(5000, prose[400]), (5000, prose[400]), (5001, prose[401]), (5001, shouts[200]), (5002, prose[402]), (5002, prose[403]),
           (None, prose[404]), (None, prose[404]), (None, prose[405]), (None, shouts[201]), (None, shouts[202])]
    folder, columns = str(tmp_path), "doc_id long, text string, source string, lang string, n_chars long"
    docs = spark.createDataFrame([(i, t, "site", "en", len(t)) for i, t in labelled + odd], columns)
    spark.createDataFrame([(i, int(i < 1000), 0) for i, _ in labelled], "doc_id long, quality long, toxic long").write.parquet(f"{folder}/labels.parquet")
    good = sorted((i or -1, t) for i, t in odd if t in prose)
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.materialize(stage(spark, docs, folder))
        if name == "exact duplicates":
            good = sorted(set(good))
        if name == "packing":
            assert Counter(r.doc_id or -1 for r in docs.collect() if (r.doc_id or 5000) >= 5000) == Counter(i for i, _ in good)
        else:
            assert sorted((r.doc_id or -1, r.text) for r in docs.collect() if (r.doc_id or 5000) >= 5000) == good, name
