"""SimHash fingerprints and groups against brute force."""

import random

import numpy as np
import pytest
import xxhash

from peerlytics.llm import sim_hash
from tests.llm.test_words import plain_words


def made_up_rows():
    """Texts invented for the tests: near copies, short, blank, null and repeated ones, and a very long one."""
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdEFé", k=rng.randint(1, 6))) for _ in range(300)]
    texts = [None, "", " \t\n", "One", "one", "one\u000btwo", "a b c d", "A  b\tc d", "x" * 3000]
    for _ in range(30):
        long = rng.choices(words, k=rng.randint(3, 400))
        for _ in range(rng.randint(1, 12)):
            near = list(long)
            for _ in range(rng.randint(0, 4)):
                near[rng.randrange(len(near))] = rng.choice(words)
            texts.append(" ".join(near))
    texts.append(" ".join(rng.choices(words, k=400_000)))
    return [(7 * i + 3, t, "extra") for i, t in enumerate(texts)]


def plain_fingerprint(text, size):
    w = plain_words(text)
    runs = [" ".join(w[i : i + size]) for i in range(len(w) - size + 1)] or ([" ".join(w)] if w else [])
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def groups(ids, prints, distance):
    """Smallest id reachable over fingerprints that are near, by comparing all with all."""
    near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= distance
    low = np.array(ids)
    while True:
        lower = np.where(near, low[None, :], low.max()).min(axis=1)
        if (lower == low).all():
            return low.tolist()
        low = lower


@pytest.mark.parametrize("size", [4, 5])
def test_groups_equal_brute_force(spark, size):
    rows = made_up_rows()
    documents = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string").repartition(4)
    found = {r.doc_id: r for r in sim_hash.similar_fingerprints(documents, size).collect()}
    prints = np.array([plain_fingerprint(t, size) for _, t, _ in rows], dtype=np.uint64)
    wanted = groups([i for i, _, _ in rows], prints, 4)
    assert len(set(wanted)) < len(rows) - 50
    assert [tuple(found[i]) for i, _, _ in rows] == [(i, f"{int(p):016x}", g) for (i, _, _), p, g in zip(rows, prints, wanted)]
    assert sim_hash.similar_fingerprints(documents.limit(0), size).count() == 0


@pytest.mark.parametrize("distance", [0, 1, 4, 7])
def test_parts_leave_no_near_pair_out(distance):
    rng = np.random.default_rng(distance)
    for rows in (1, 1000, 10**7, 10**11):
        parts = sim_hash.allocate(np.full((16, 16), rows / 16), distance)
        assert sum(p.threshold + 1 for p in parts) > distance
        assert all(a.end <= b.start for a, b in zip(parts, parts[1:]))
        for _ in range(200):
            apart = sum(1 << int(b) for b in rng.choice(64, distance, replace=False))
            assert any(apart & p.mask() in p.flips() for p in parts)


def test_links_cross_any_choice_of_parts(spark):
    rng = np.random.default_rng(1)
    centres = rng.integers(0, 2**63, 40, dtype=np.uint64) * np.uint64(2)
    prints = [int(c) ^ sum(1 << int(b) for b in rng.choice(64, rng.integers(0, 6), replace=False)) for c in centres for _ in range(25)]
    prints = np.unique(np.array([*prints, 0, 1, 2**64 - 1], dtype=np.uint64))
    nodes = spark.createDataFrame([(i, int(p)) for i, p in enumerate(prints.view(np.int64))], "node long, fingerprint long")
    links = {(min(r), max(r)) for r in sim_hash._links(nodes, 4).collect()}
    a, b = np.nonzero(np.triu(np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 4, 1))
    assert links == set(zip(a.tolist(), b.tolist()))
