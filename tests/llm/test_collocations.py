"""Collocations and their tries against plain counting."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from peerlytics.llm import collocations as module
from peerlytics.llm.collocations import collocations
from peerlytics.llm.tries import build

FOLD = {i: i + 32 for i in range(65, 91)}


def plain_collocations(rows, minimum, top):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(FOLD)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, 6):
                counts[lang].update(zip(*[words[i:] for i in range(size)]))
    found = []
    for lang, f in counts.items():
        frequent = {p for p, a in f.items() if len(p) > 1 and a >= minimum}
        inner = {p[i:j] for p in frequent for i in range(len(p)) for j in range(i + 2, len(p) + 1) if p[i:j] != p and f[p] >= f[p[i:j]]}
        best = []
        for p in frequent - inner:
            score, k = min((1000 * f[p] * totals[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            best.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(best)[:top], 1):
            found.append((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return sorted(found)


def made_up_rows():
    """Sentences invented for the tests, with set phrases, odd separators, and null, empty and repeated texts."""
    rng = random.Random(9)
    words = ["der", "Ein", "été", "x-1", " ", "a", "b", "c", "😀"] + [f"w{i}" for i in range(60)]
    sets = ["in spite of the", "a a a", "New York", "b c d e f g", "c d e"]
    rows = [(None, None), ("", "a a"), ("en", ""), ("en", " \t,,.\n"), ("und", "New York new york")]
    for i in range(900):
        parts = [rng.choice(sets) if rng.random() < 0.3 else rng.choice(words) for _ in range(rng.randint(1, 40))]
        text = "".join(p + rng.choice([" ", " ", " ", "\t ", ", ", ".", "\n", "?! "]) for p in parts)
        rows.append((["en", "en", "de", None][i % 4], text))
    return rows + rows[50:90]


def test_collocations_equal_plain_counting(spark):
    rows = made_up_rows()
    table = spark.createDataFrame([(i, *r, 1) for i, r in enumerate(rows)], "doc_id long, lang string, text string, n int").repartition(3)
    for minimum, top, held in ((5, 2000, 400_000), (5, 20, 40), (100, 2000, 400_000)):
        wanted = plain_collocations(rows, minimum, top)
        assert len(wanted) >= 5
        assert sorted(map(tuple, collocations(table, minimum=minimum, top=top, trie_phrases=held).collect())) == wanted
    assert collocations(table.limit(0)).count() == 0


def test_batches_of_texts_and_counts_are_bounded(spark, monkeypatch):
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    count = module._word_counts

    def recorded(batches):
        for batch in batches:
            assert batch.num_rows <= 2000
            yield from count(iter([batch]))

    monkeypatch.setattr(module, "_word_counts", recorded)
    table = spark.range(0, 5000, 1, 1).selectExpr("'en' AS lang", "'a b' AS text")
    assert [tuple(r) for r in collocations(table).collect()] == [("en", 1, "a b", 5000, 5000, 5000, 10000, 2000)]
    assert spark.conf.get(name) == before
    ids = np.arange(200_000)
    seen = list(module._rows(ids, pa.nulls(len(ids), pa.int64()), ids))
    assert max(b.num_rows for b in seen) <= 1 << 16 and pa.Table.from_batches(seen).column("n").to_pylist() == ids.tolist()


def test_tries_accept_their_phrases_only():
    rng = np.random.default_rng(0)
    for size, symbols in ((1, 5000), (2, 80), (3, 3000), (5, 4)):
        phrases = np.unique(rng.integers(1, symbols, (3000, size), dtype=np.uint64) * np.uint64(2**40 + 1), axis=0)
        rest = phrases[::3]
        trie = build(np.delete(phrases, np.s_[::3], axis=0))
        kept = {tuple(p): i for i, p in enumerate(np.delete(phrases, np.s_[::3], axis=0).tolist())}
        for some in (phrases, rest, rest + np.uint64(1)):
            states = np.zeros(len(some), dtype=np.int64)
            for column in some.T:
                states = trie.step(states, trie.numbers(column))
            assert trie.accepts[states].tolist() == [kept.get(tuple(p), -1) for p in some.tolist()]
