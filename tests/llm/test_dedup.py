"""Exact and SimHash duplicates against direct versions on made-up rows."""

import hashlib
import random

import numpy as np
import xxhash

from lobspark.llm.components import connected_components
from lobspark.llm.exact_dedup import exact_duplicates, merge_counts, pack_filter, unpack_block
from lobspark.llm.simhash_dedup import anchors, near_duplicates

from .conftest import ODD_TEXTS


def test_quotient_filter_round_trip():
    keys = np.unique(np.random.default_rng(1).integers(0, 2**64, 5000, dtype=np.uint64))
    counts = np.arange(1, len(keys) + 1)
    parts = [unpack_block(*row.values(), 5) for row in pack_filter(keys, counts, 5).to_pylist()]
    assert (np.concatenate([k for k, _ in parts]) == keys).all()
    assert (np.concatenate([c for _, c in parts]) == counts).all()
    both = merge_counts(np.append(keys, keys[:10]), np.append(counts, counts[:10]))
    assert (both[0] == keys).all() and (both[1][:10] == 2 * counts[:10]).all()


def test_exact_duplicates(odd_docs, make_docs):
    groups = {}
    for i, t in enumerate(ODD_TEXTS):
        groups.setdefault(t or "", []).append(i)
    got = {r.doc_id: r for r in exact_duplicates(odd_docs).collect()}
    assert len(got) == len(ODD_TEXTS)
    for text, ids in groups.items():
        for i in ids:
            assert (got[i].keep_id, got[i].group_size, got[i].kept) == (max(ids), len(ids), i == max(ids))
            assert got[i].text_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert exact_duplicates(make_docs([])).count() == 0


def test_one_text_in_most_rows(make_docs):
    got = exact_duplicates(make_docs(["same text"] * 700 + [f"text {i}" for i in range(300)])).collect()
    assert len(got) == 1000 and sum(r.kept for r in got) == 301
    assert {r.group_size for r in got if r.doc_id < 700} == {700}


def slow_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def test_close_words_share_an_anchor():
    rng = random.Random(3)
    for _ in range(300):
        x = rng.getrandbits(64)
        y = x ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64))
        which, anchor = anchors(np.array([x, y], np.uint64), 2)
        assert set(anchor[which == 0].tolist()) & set(anchor[which == 1].tolist())


def test_near_duplicates(make_docs):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(500)]
    texts = list(ODD_TEXTS)
    for _ in range(30):
        base = [rng.choice(words) for _ in range(400)]
        texts.append(" ".join(base))
        for _ in range(4):
            base[rng.randrange(400)] = rng.choice(words)
            texts.append(" ".join(base))
    prints = [slow_simhash(t) for t in texts]
    root = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(prints):
            root[i] = min(root[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 2)
    got = {r.doc_id: r for r in near_duplicates(make_docs(texts)).collect()}
    assert [got[i].fingerprint for i in range(len(texts))] == [f"{p:016x}" for p in prints]
    assert [got[i].component_id for i in range(len(texts))] == root
    assert len(set(root)) < len(set(prints))
    assert near_duplicates(make_docs([])).count() == 0


def test_components_of_paths_and_stars(spark):
    edges = [(i, i + 1) for i in range(60)] + [(200, i) for i in range(201, 300)] + [(400, 400)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert all(got[i] == 0 for i in range(1, 61)) and all(got[i] == 200 for i in range(201, 300))
