"""Fill-in-the-middle texts and source divergence against direct versions on made-up rows."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from lobspark.llm.divergence import source_divergence
from lobspark.llm.infill import ArrayContainer, BitmapContainer, BoundarySet, RunContainer, check_markers, infill_texts, restored_text

from .conftest import ODD_TEXTS


def test_boundary_set_selects_from_every_container():
    rng = np.random.default_rng(4)
    parts = [np.arange(100, 60_000), np.sort(rng.choice(1 << 16, 300, replace=False)), np.sort(rng.choice(1 << 16, 30_000, replace=False))]
    offsets = np.concatenate([p + (k << 16) for k, p in zip((0, 2, 9), parts)])
    held = BoundarySet(offsets)
    assert [type(c) for c in held.containers] == [RunContainer, ArrayContainer, BitmapContainer]
    assert len(held) == len(offsets)
    ranks = [0, len(offsets) - 1, *rng.integers(0, len(offsets), 3000).tolist()]
    assert [held.select(k) for k in ranks] == offsets[ranks].tolist()


def slow_infill(doc_id, text):
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted((h[0] % (len(lines) + 1), h[1] % (len(lines) + 1)))
    prefix, middle, suffix = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")):
        return len(lines), "plain", None, None, text
    if h[3] % 100 < 50:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_infill_texts(make_docs):
    texts = ODD_TEXTS + ["\n", "\n\n\n", "no newline", "été\r\n你好\n\U0001F600", "has <S> inside\nand more", "<P", "M>\n<\n>",
                         "line\n" * 40_000, "x\n" * 20 + "<S", *["\n".join("abc"[:i % 4] for i in range(n)) for n in range(30)]]
    got = infill_texts(make_docs(texts)).withColumn("restored", restored_text()).collect()
    assert len(got) == len(texts)
    for r in got:
        text = texts[r.doc_id] or ""
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == slow_infill(r.doc_id, text)
        assert r.restored == text
    assert {r.form for r in got} == {"plain", "psm", "spm"}
    assert infill_texts(make_docs([])).count() == 0
    assert {r.form for r in infill_texts(make_docs(texts), percent=0).collect()} == {"plain"}


def test_overlapping_markers_are_refused():
    check_markers(("<P>", "<S>", "<M>"))
    for markers in (("<a<", "<b", "c"), ("ab", "bc", "x"), ("", "b", "c"), ("abc", "b", "x"), ("aba", "x", "y")):
        with pytest.raises(ValueError):
            check_markers(markers)


def slow_divergence(rows, min_documents):
    found, used, out = defaultdict(Counter), defaultdict(Counter), []
    sources = defaultdict(set)
    for lang, source, text in rows:
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        lang, source = lang or "", source or ""
        sources[lang].add(source)
        found[lang].update(set(terms))
        used[lang, source].update(terms)
        used[lang, None].update(terms)
    for lang, names in sources.items():
        kept = [t for t, n in found[lang].items() if n >= min_documents]

        def shares(counts):
            whole = sum(counts[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10**9 * (counts[t] + 2) // whole for t in kept}

        p = {s: shares(used[lang, s]) for s in [*names, None]}
        for s in names:
            pairs = [(sum((p[s][t] - p[o][t]) ** 2 // (p[s][t] + p[o][t]) for t in kept), o) for o in names - {s}]
            terms = [((p[s][t] - p[None][t]) ** 2 // (p[s][t] + p[None][t]), t) for t in kept
                     if used[lang, s][t] and p[s][t] > p[None][t]]
            for part, items, most in (("pair", pairs, None), ("term", terms, 10)):
                ranked = sorted(items, key=lambda x: (-x[0], x[1].encode()))[:most]
                out += [(lang, s, part, item, value, i + 1) for i, (value, item) in enumerate(ranked)]
    return sorted(out)


def test_source_divergence(spark):
    rng = random.Random(8)
    words = [f"{a}{b}" for a in ("été", "Abc", "x", "你", "Q") for b in "abcdefgh"]
    rows = [(rng.choice(["en", "fr", None]), rng.choice(["a", "b", "é", None]),
             " ".join(rng.choice(words[:rng.randrange(1, 40)]) + rng.choice(["", "1", "-z", "."]) for _ in range(rng.randrange(60))))
            for _ in range(300)]
    rows += [("en", "empty", None), ("de", "alone", "one two"), ("it", "x", "few"), ("it", "y", ""), *[("en", "a", "tie tie other")] * 30]
    schema = "lang string, source string, text string, term string, n string"
    docs = spark.createDataFrame([(*r, "x", "y") for r in rows], schema)
    assert sorted(tuple(r) for r in source_divergence(docs).collect()) == slow_divergence(rows, 10)
    assert source_divergence(docs.limit(0)).count() == 0
