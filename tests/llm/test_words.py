"""Vectorised words and shingles against plain Python."""

import re

import numpy as np
import pyarrow as pa

from peerlytics.llm.near_duplicates import shingle_sets, similar_sets
from peerlytics.llm.words import slices, words

# Made-up texts with odd white space, capitals, empty rows and a very long word.
TEXTS = ["", None, "  ", "one", " Two\twords ", "a b c a b c a b c", "É é E e", "x" * 5000 + "\n\x0b\x0cend", "a\u00a0b c", "one"]


def plain_words(text):
    upper = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(upper))


def test_words_are_equal_where_their_hashes_are():
    hashes, counts = words(pa.array(TEXTS))
    plain = [w for t in TEXTS for w in plain_words(t)]
    assert counts.tolist() == [len(plain_words(t)) for t in TEXTS]
    assert len(set(plain)) == len(set(hashes.tolist())) == len(set(zip(plain, hashes.tolist())))


def test_shingle_sets_have_the_size_and_overlap_of_plain_sets():
    for size in (1, 4, 5):
        found, counts = shingle_sets(pa.array(TEXTS), size)
        sets = np.split(found, np.cumsum(counts)[:-1])
        plain = []
        for text in TEXTS:
            w = plain_words(text)
            plain.append({tuple(w[i : i + size]) for i in range(len(w) - size + 1)} or ({tuple(w)} if w else set()))
        assert [len(s) for s in sets] == [len(p) for p in plain]
        for a, b in [(a, b) for a in range(len(TEXTS)) for b in range(a)]:
            assert len(np.intersect1d(sets[a], sets[b])) == len(plain[a] & plain[b])


def test_similar_sets_are_decided_exactly_at_the_threshold():
    rng = np.random.default_rng(4)
    sets = [np.arange(9, dtype=np.uint64), np.arange(1, 10, dtype=np.uint64), np.arange(10, dtype=np.uint64)]
    sets += [np.unique(rng.integers(0, 12, 10, dtype=np.uint64)) for _ in range(40)]
    near = similar_sets(sets, 0.8, columns=5)
    for i, a in enumerate(sets):
        for j, b in enumerate(sets):
            both = len(np.intersect1d(a, b))
            assert near[i, j] == (100 * both >= 80 * (len(a) + len(b) - both))


def test_slices_keep_all_rows_in_order():
    batch = pa.RecordBatch.from_pydict({"id": list(range(len(TEXTS))), "text": TEXTS})
    pieces = list(slices(batch, "text", 4))
    assert len(pieces) > 1 and [i for p in pieces for i in p.column("id").to_pylist()] == list(range(len(TEXTS)))
