"""Suffix arrays and removed passages against direct versions."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from lobspark.llm import passages
from lobspark.llm.passages import remove_repeats, suffix_array

from .conftest import ODD_TEXTS


def test_suffix_array():
    rng = random.Random(1)
    for alphabet in (b"a", b"ab", b"abcd", bytes(range(256))):
        for _ in range(150):
            data = bytes(rng.choices(alphabet, k=rng.randrange(60)))
            assert suffix_array(np.frombuffer(data, np.uint8)) == sorted(range(len(data)), key=lambda i: data[i:])


@pytest.mark.parametrize("together", [2, 1000])
def test_remove_repeats(make_docs, monkeypatch, together):
    monkeypatch.setattr(passages, "TOGETHER", together)
    rng = random.Random(2)
    def prose(n):
        return " ".join("".join(rng.choices("abcdefghijklmné", k=rng.randrange(1, 9))) for _ in range(n))
    shared = prose(60)
    texts = [*ODD_TEXTS, "x" * 450, "ab" * 130 + shared, shared[:199], shared[1:201], shared, prose(9) + shared + prose(5), shared[50:] + prose(50) + shared[50:]]
    for _ in range(12):
        words = (copy := prose(150)).split()
        words[rng.randrange(150)] = "edit"
        texts += [copy, " ".join(words), copy[rng.randrange(300):] + shared[rng.randrange(100):]]
    data = [(t or "").encode() for t in texts]
    starts = Counter(d[i:i + 200] for d in data for i in range(len(d) - 199))
    got = {r.doc_id: r for r in remove_repeats(make_docs(texts)).collect()}
    for i, d in enumerate(data):
        gone = bytearray(len(d))
        for at in range(len(d) - 199):
            if starts[d[at:at + 200]] > 1:
                gone[at:at + 200] = b"\1" * 200
        kept = bytes(b for b, g in zip(d, gone) if not g)
        spans = sum(g and (j == 0 or not gone[j - 1]) for j, g in enumerate(gone))
        assert (got[i].n_bytes, got[i].n_removed, got[i].n_spans) == (len(d), sum(gone), spans), i
        assert bytes(got[i].kept) == kept and got[i].kept_sha256 == hashlib.sha256(kept).hexdigest()
    assert remove_repeats(make_docs([])).count() == 0
