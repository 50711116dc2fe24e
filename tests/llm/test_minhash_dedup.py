"""MinHash near-duplicates against exact similarities of all pairs on made-up rows."""

import random
import re

import numpy as np

from lobspark.llm import minhash_dedup
from lobspark.llm.minhash_dedup import CIRCULATE, SCATTER, near_duplicates, permute, signatures, similar_links

from .conftest import ODD_TEXTS


def slow_sets(texts):
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    return sets


def slow_components(sets):
    root = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 85 * len(a | b) and root[i] != root[j]:
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = [new if r == old else r for r in root]
    return root


def edited_texts(rng, copies):
    """Copies of one text with 1 to 6 words changed: many lie near the limit of similarity."""
    base = [f"w{rng.randrange(400)}" for _ in range(150)]
    for _ in range(copies):
        words = list(base)
        for _ in range(rng.randrange(1, 7)):
            words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
        yield " ".join(words)


def test_permutations_and_signatures():
    x = np.random.default_rng(2).choice(2**32, 200_000, replace=False).astype(np.uint32)
    for factors in (SCATTER, CIRCULATE):
        assert len(np.unique(permute(x, factors))) == len(x)
    rng = np.random.default_rng(3)
    shared, a, b = (rng.integers(0, 2**64, n, dtype=np.uint64) for n in (600, 200, 200))
    one, other = signatures([np.append(shared, a), np.append(shared, b)], 2000).T
    assert abs((one == other).mean() - 0.6) < 0.04


def test_near_duplicates(make_docs):
    rng = random.Random(5)
    texts = list(ODD_TEXTS)
    for copies in (1, 3, 8, 60):
        texts += edited_texts(rng, copies)
    texts += texts[20:24]
    sets = slow_sets(texts)
    root = slow_components(sets)
    got = {r.doc_id: r for r in near_duplicates(make_docs(texts)).collect()}
    assert [got[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    assert [got[i].component_id for i in range(len(texts))] == root
    assert all(r.kept == (r.doc_id == r.component_id) for r in got.values())
    assert near_duplicates(make_docs([])).count() == 0


def test_large_groups_are_split(make_docs, monkeypatch):
    texts = list(edited_texts(random.Random(6), 120))
    monkeypatch.setattr(minhash_dedup, "TOGETHER", 4000)
    got = {r.doc_id: r.component_id for r in near_duplicates(make_docs(texts)).collect()}
    assert [got[i] for i in range(len(texts))] == slow_components(slow_sets(texts))


def test_links_join_chains():
    sets = [np.arange(i, i + 100, dtype=np.uint64) for i in range(0, 60, 6)]
    assert len(similar_links(list(range(10)), sets, 85)) == 9
    assert not similar_links(list(range(10)), sets, 95)


def test_missing_and_repeated_ids(spark):
    text = "one two three four five six seven"
    rows = [(None, text), (3, text), (3, text), (3, "other"), (None, "alone"), (None, None)]
    got = sorted((tuple(r) for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()), key=str)
    assert got == sorted([(None, 3, 3, False), (3, 3, 3, True), (3, 3, 3, True), (3, 1, 3, True), (None, 1, None, True),
                          (None, 0, None, True)], key=str)
