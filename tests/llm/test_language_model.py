"""Base scores against a direct count, and held-out gain, word order and normalisation of the class model."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa

from lobspark.llm import language_model as lm

from .conftest import ODD_TEXTS


def test_scores(make_docs):
    rng = random.Random(4)
    vocab = [[f"{a}{b}{end}" for a in "abcdefgh" for b in range(20)] for end in ("ing", "ung", "eux")]
    texts = [*ODD_TEXTS, *(" ".join(rng.choices(v := rng.choice(vocab), weights=[1 / (i + 1) for i in range(len(v))], k=rng.randrange(200)))
                           for _ in range(300))]
    words = [[*(t or "").encode().lower().split(), b""] for t in texts]
    out = [zlib.crc32(str(i).encode()) % 7 == 2 for i in range(len(texts))]
    counts = Counter(w for ws, o in zip(words, out) if not o for w in ws)
    total = sum(counts.values())
    got = {r.doc_id: r for r in lm.score_texts(make_docs(texts)).collect()}
    for i, ws in enumerate(words):
        assert (got[i].held_out, got[i].n_tokens, got[i].train_tokens) == (out[i], len(ws), total)
        assert got[i].n_known == sum(w in counts for w in ws)
        assert math.isclose(got[i].base_score, sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in ws), rel_tol=1e-9)
    fresh = [r for r in got.values() if r.held_out and r.doc_id >= len(ODD_TEXTS)]
    assert sum(r.score for r in fresh) > 0.9 * sum(r.base_score for r in fresh)
    assert lm.score_texts(make_docs([])).count() == 0
    assert lm.score_texts(make_docs([None])).count() == 1


def test_rare_words_are_joined(make_docs, monkeypatch):
    texts = ["a a a a b c", "a a b d", "a e e", "f"] * 5
    whole = {r.doc_id: r for r in lm.score_texts(make_docs(texts)).collect()}
    monkeypatch.setattr(lm, "FREQUENT", 3)
    for r in lm.score_texts(make_docs(texts)).collect():
        assert r.n_known == whole[r.doc_id].n_known and math.isclose(r.base_score, whole[r.doc_id].base_score)


def test_contexts():
    kinds = np.array([3, 40, 41, 5, 42])
    skip, start = lm.SKIPPED, lm.SKIPPED - 1
    # Words 40 and 41 are told apart right before a word, and share kinds 24 to 30 further back.
    assert lm.contexts(kinds).tolist() == [(lm.PREVIOUS - 1) * skip + start, 3 * skip + start, 40 * skip + 3, 41 * skip + 24 + 40 % 7, 5 * skip + 24 + 41 % 7]


def test_word_pairs_are_learned(make_docs):
    # Made-up words with one ending; each first word is always followed by the same second one.
    rng = random.Random(5)
    pairs = [(f"a{i}nen", f"b{i}nen") for i in range(300)]
    texts = [" ".join(w for p in rng.choices(pairs, k=40) for w in p) for _ in range(200)]
    swapped = [" ".join(w for a, b in zip(ws[::2], ws[3::2] + ws[1:2]) for w in (a, b)) for ws in map(str.split, texts)]
    out = [i for i in range(200) if zlib.crc32(str(i).encode()) % 7 == 2]
    right = {r.doc_id: r for r in lm.score_texts(make_docs(texts)).collect()}
    wrong = {r.doc_id: r for r in lm.score_texts(make_docs([swapped[i] if i in out else t for i, t in enumerate(texts)])).collect()}
    for i in out:
        assert math.isclose(right[i].base_score, wrong[i].base_score)
        assert right[i].score > wrong[i].score + 20


def test_probabilities_sum_to_one():
    rng = np.random.default_rng(2)
    weights = np.stack([lm.fit(rng.poisson(0.05, lm.COUNTS).astype(float)) for _ in range(2)])[np.arange(lm.CLASSES + 1) % 2]
    places = np.arange(lm.CLASSES**2)
    for context in (0, 777, lm.PAIRS - 1):
        assert math.isclose((10 ** lm.Model(weights).chances(np.full(len(places), context), places)).sum(), 1, rel_tol=1e-9)


def test_texts_split_together():
    # Made-up text with all kinds of spaces.
    texts = [t or "" for t in ODD_TEXTS] + [" a\x0bB\x0cc\x1f \r\n\tÄ\x85\u2003d ", "\n", "x"]
    words, at, starts = lm.tokens(pa.array(texts))
    found = [[words[i] for i in part] for part in np.split(at, starts[1:])]
    assert found == [[*t.encode().lower().split(), b""] for t in texts]
    kinds = np.random.default_rng(1).integers(0, lm.CLASSES, len(at))
    alone = [lm.contexts(part) for part in np.split(kinds, starts[1:])]
    assert lm.contexts(kinds, starts).tolist() == np.concatenate(alone).tolist()
