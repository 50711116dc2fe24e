"""Byte-level BPE against tiktoken, and packing against the tokenizer's own ids."""

import base64
import os
import zlib

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from lobspark.llm.byte_bpe import SPLIT_PATTERN, decode_ids, encode_texts
from lobspark.llm.packing import complete_bins, pack_documents

from .conftest import ODD_TEXTS

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_byte_bpe(odd_docs, make_docs):
    with open(RANKS, "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    encoder = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    got = {r.doc_id: r for r in decode_ids(encode_texts(odd_docs, RANKS), RANKS).collect()}
    for i, text in enumerate(ODD_TEXTS):
        assert got[i].ids == encoder.encode_ordinary(text or "")
        assert bytes(got[i].decoded) == (text or "").encode()
    assert decode_ids(encode_texts(make_docs([]), RANKS), RANKS).count() == 0


def test_pack_documents(odd_docs, make_docs):
    tokenizer = Tokenizer.from_file(WORDS)
    tokenizer.encode_special_tokens = True
    rows = pack_documents(odd_docs, WORDS).collect()
    assert len(set(rows)) == len(rows)
    for i, text in enumerate(ODD_TEXTS):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        mine = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert [r.start for r in mine] == list(range(0, len(ids), 4096)) and sum(r.length for r in mine) == len(ids)
        assert [r.ids_crc32 for r in mine] == [zlib.crc32(ids[r.start:r.start + r.length].tobytes()) for r in mine]
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        ends = np.cumsum([0] + [n for _, n in sorted(places)])
        assert [at for at, _ in sorted(places)] == ends[:-1].tolist() and ends[-1] <= 4096
    assert len(sequences) == -(-sum(r.length for r in rows) // 4096)
    assert pack_documents(make_docs([]), WORDS).count() == 0


def test_bins_reach_the_least_number():
    rng = np.random.default_rng(2)
    counts = np.bincount(rng.integers(1, 500, 5000), minlength=1001)
    patterns = complete_bins(counts, 1000)
    used = np.zeros_like(counts)
    for times, lengths in patterns:
        assert sum(lengths) <= 1000
        np.add.at(used, lengths, times)
    assert (used == counts).all()
    assert sum(t for t, _ in patterns) <= -(-(counts * np.arange(1001)).sum() // 1000) + 1
    # Greedy filling would need three sequences here; the search finds two.
    assert sum(t for t, _ in complete_bins(np.bincount([6, 5, 5, 4], minlength=11), 10)) == 2
    # Here every sequence is full only with far fewer pieces of 130 than would fit.
    counts = np.zeros(4097, np.int64)
    counts[[3000, 130, 76]] = 3000, 6000, 33_000
    assert sum(t for t, _ in complete_bins(counts, 4096)) == 3000
