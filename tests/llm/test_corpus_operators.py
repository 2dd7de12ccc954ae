"""Corpus operators on small tables with odd rows, against brute force, round trips or held-out accuracy."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

import corpus_pipeline
from peerlytics.llm import jobs, language_model, mixing, quality, sentence_pieces, sharding, templates, url_filter
from peerlytics.llm.chats import digests, formatted
from peerlytics.llm.exact_duplicates import exact_duplicates, keep_first_copies
from peerlytics.operators.components import components
from peerlytics.llm.near_duplicates import keep_one_of_each, near_duplicates
from peerlytics.llm.nearest import nearest
from tests.llm.test_words import plain_words

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, rows int, hash string"


def made_up_texts():
    """Texts invented for the tests: copies, near copies of one long text, odd white space, empty and long ones."""
    rng = random.Random(11)
    vocabulary = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(400)]
    long = rng.choices(vocabulary, k=300)
    texts = [None, "", " ", "\n", "one", "one", "ONE", "two words", "two  words", "two\twords", "été 北京 😀", "a\\b </s>"]
    for i in range(40):
        near = list(long)
        for _ in range(i // 4):
            near[rng.randrange(len(near))] = rng.choice(vocabulary)
        texts.append(" ".join(near))
    texts += [" ".join(rng.choices(vocabulary, k=n)) for n in (3, 4, 5, 50, 80, 30_000)]
    return texts + texts[20:30]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(3 * i + 1, t, None if i % 5 == 0 else "en", None if i % 7 == 0 else f"s{i % 3}", None, 0.5, i, "x") for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def texts(documents):
    return {r.doc_id: r.text for r in documents.collect()}


def by_id(df, key="doc_id"):
    rows = df.collect()
    found = {r[key]: r for r in rows}
    assert len(found) == len(rows)
    return found


def test_components(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, 90), (90, 95), (7, 7), (None, 3), (60, 61), (61, 60)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 1 for i in range(1, 41)} | {90: 90, 95: 90, 100: 90, 60: 60, 61: 60}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_exact_duplicates(documents, texts):
    same = {i: re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for i, t in texts.items()}
    groups = defaultdict(list)
    for i, t in same.items():
        groups[t].append(i)
    weak = exact_duplicates(documents, lambda text: F.length(text).cast("string"))  # equal hashes for other texts
    for found in (by_id(exact_duplicates(documents)), by_id(weak)):
        for i, t in same.items():
            sha = hashlib.sha256(t.encode()).hexdigest()
            assert tuple(found[i]) == (i, min(groups[t]), len(groups[t]), i == min(groups[t]), sha)
    kept = keep_first_copies(documents)
    assert kept.columns == documents.columns and {r.doc_id for r in kept.collect()} == {min(g) for g in groups.values()}
    assert exact_duplicates(documents.limit(0)).count() == 0


@pytest.mark.parametrize("size", [4, 5])
def test_near_duplicates(documents, texts, size):
    sets = {}
    for i, t in texts.items():
        w = plain_words(t)
        sets[i] = {tuple(w[k : k + size]) for k in range(len(w) - size + 1)} or ({tuple(w)} if w else set())
    smallest = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and smallest[b] < smallest[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    smallest[a], changed = smallest[b], True
    found = by_id(near_duplicates(documents, size=size))
    assert {i: tuple(r) for i, r in found.items()} == {i: (i, len(sets[i]), smallest[i], smallest[i] == i) for i in sets}
    if size == 5:
        assert {r.doc_id for r in keep_one_of_each(documents).collect()} == set(smallest.values())
        assert near_duplicates(documents.limit(0)).count() == 0


def test_shards(documents, texts):
    found = by_id(sharding.sharded(documents))
    slots = defaultdict(list)
    for i, r in found.items():
        data = (texts[i] or "").encode()
        assert (r["size"], r.text_crc32) == (len(data) + 1, zlib.crc32(data))
        assert r.grown_shard in (r.shard, 8)
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_more_weight_moves_rows_only_into_its_subtree(spark):
    keys = spark.range(20_000).withColumnRenamed("id", "key")
    tree = {"a": {"x": {0: 1.0, 1: 1.0}, "y": {2: 2.0}}, "b": {"x": {3: 4.0}}}
    heavier = {"a": {"x": {0: 1.0, 1: 1.0}, "y": {2: 4.0}}, "b": {"x": {3: 4.0}}}
    both = sharding.with_shard(sharding.with_shard(keys, "key", tree), "key", heavier, "later")
    moved = {(r.shard, r.later): r["count"] for r in both.groupBy("shard", "later").count().collect()}
    share = sum(n for (_, late), n in moved.items() if late == 2) / 20_000
    assert abs(share - 0.4) < 0.02
    assert all(late != 3 or early == 3 for early, late in moved)  # nothing moves into the lighter region
    assert (0, 1) not in moved and (1, 0) not in moved


def test_language_model(documents, texts):
    learned = {i: plain_words(t) for i, t in texts.items() if zlib.crc32(str(i).encode()) % 10}
    runs = lambda w: list(zip(["<start>", "<start>", *w], ["<start>", *w], [*w, "<end>"]))
    every = Counter(p for w in learned.values() for p in runs(w))
    single = Counter(c for (_, _, c), n in every.items() for _ in range(n))
    triples = {p: n for p, n in every.items() if p[1] != "<start>"}
    pairs = Counter()
    for (_, b, c), n in every.items():
        pairs[b, c] += n if b == "<start>" else 1
    followed = Counter(b for _, b in pairs)
    def discounts(counts):
        n = Counter(counts.values())
        if not all(n[k] for k in (1, 2, 3, 4)):
            return [0, 0.5, 1.0, 1.5]
        y = n[1] / (n[1] + 2 * n[2])
        return [0] + [min(max(k - (k + 1) * y * n[k + 1] / n[k], 0.05), k) for k in (1, 2, 3)]

    d, e, f = discounts(pairs), discounts(followed), discounts(triples)
    after = defaultdict(list)
    for (a, _), n in pairs.items():
        after[a].append(n)
    for (a, b, _), n in triples.items():
        after[a, b].append(n)
    spare = sum(e[min(n, 3)] for n in followed.values()) / len(pairs)

    def chance(a, b):
        n = followed[b]
        word = (n - e[min(n, 3)]) / len(pairs) + spare / (len(followed) + 1)
        if a not in after:
            return word
        n, total = pairs[a, b], sum(after[a])
        return (n - d[min(n, 3)]) / total + sum(d[min(k, 3)] for k in after[a]) / total * word

    def longer(a, b, c):
        if (a, b) not in after:
            return chance(b, c)
        n, total = triples.get((a, b, c), 0), sum(after[a, b])
        return (n - f[min(n, 3)]) / total + sum(f[min(k, 3)] for k in after[a, b]) / total * chance(b, c)

    a, b = next(p[:2] for p in triples)
    assert math.isclose(sum(longer(a, b, c) for c in [*followed, "<new>"]), 1, abs_tol=1e-9)
    assert math.isclose(sum(chance("one", b) for b in [*followed, "<new>"]), 1, abs_tol=1e-9)
    total = sum(single.values())
    found = by_id(language_model.cross_scored(documents))
    for i, t in texts.items():
        w = plain_words(t)
        r, tokens = found[i], [*w, "<end>"]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (i not in learned, len(tokens), sum(x in single for x in tokens), total)
        assert math.isclose(r.base_score, sum(math.log10((single[x] + 0.1) / (total + 0.1 * (len(single) + 1))) for x in tokens), rel_tol=1e-9)
        assert math.isclose(r.score, sum(math.log10(longer(*p)) for p in runs(w)), rel_tol=1e-9)
    assert language_model.cross_scored(documents.limit(0)).count() == 0


def test_language_model_needs_little_room(documents, texts, monkeypatch, tmp_path):
    """Counts of triples aren't kept, and a frequent word's tokens may go to several tasks without changing a score."""
    used, materialize = [], language_model.materialize

    def measured(df):
        used.append(sum(f.stat().st_size for f in (tmp_path / "model").rglob("*") if f.is_file()))
        return materialize(df)

    whole = by_id(language_model.cross_scored(documents))
    monkeypatch.setattr(language_model, "materialize", measured)
    monkeypatch.setattr(language_model, "new_run_folder", lambda *_: f"file://{tmp_path}/model")
    assert by_id(language_model.cross_scored(documents)).keys() == whole.keys()
    assert max(used) < sum(len(t or "") for t in texts.values())
    spread = by_id(language_model.cross_scored(documents, frequent=20))
    for i, r in whole.items():
        assert all(math.isclose(a, b, rel_tol=1e-9) for a, b in zip(r[2:], spread[i][2:]))


def test_sources_stay_within_one_block_of_their_weights(spark):
    weights = {"a": 500, "b": 333, "": 166, "c": 1}
    rows = [(i, (["a"] * 5 + ["b"] * 3 + [None] * 2)[i % 10] if i % 400 else "c") for i in range(6_000)]
    found = mixing.mixed(spark.createDataFrame(rows, "doc_id long, source string"), weights, block=4).collect()
    assert sorted(r.doc_id for r in found) == list(range(6_000))
    assert len({(r.slot, r.place) for r in found}) == 6_000
    blocks = {r.slot: r.source for r in found if r.balanced}
    assert sorted(blocks) == list(range(len(blocks))) and len(blocks) > 500
    order = np.array([blocks[i] for i in range(len(blocks))])
    for source, weight in weights.items():
        assert np.abs(np.cumsum(order == source) - np.arange(1, len(order) + 1) * weight / 1000).max() < 1


def test_mixing_keeps_documents(documents):
    weights = mixing.evened_weights(documents)
    assert sum(weights.values()) == 1000 and set(weights) == {"", "s0", "s1", "s2"}
    assert sorted(map(str, mixing.in_mixed_order(documents, weights).collect())) == sorted(map(str, documents.collect()))
    assert mixing.mixed(documents.limit(0), mixing.evened_weights(documents.limit(0))).count() == 0


def test_tokens_come_in_mixed_order(spark, tmp_path):
    rng = random.Random(3)  # made-up texts; one source fills the first files
    rows = [(i, " ".join(f"w{rng.randrange(10**6)}" for _ in range(20 + i % 90)), "ab"[i >= 300]) for i in range(400)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    documents.repartitionByRange(6, "doc_id").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    order = mixing.mixed(documents, mixing.evened_weights(documents)).orderBy("slot", "place").collect()
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert [(r.doc_id, r.slot, r.place) for r in found] == [(r.doc_id, r.slot, r.place) for r in order]


def test_urls(spark):
    # Made-up addresses.
    urls = {
        "http://News.Example.org/en/7?x=1": ("news.example.org", "/en/7", "org/", "allow"),
        "https://example.org/en/12": ("example.org", "/en/12", "example.org/en/1", "block"),
        "https://badexample.org/en/12": ("badexample.org", "/en/12", "org/", "allow"),
        "x://a.com/de/#top": ("a.com", "/de/", "com/de/", "block"),
        "http://a.org": ("a.org", "", None, None), "http://É.net?q=/fr/": ("É.net", "", None, None),
        "no scheme": ("", "", None, None), "": ("", "", None, None), None: ("", "", None, None),
    }
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = by_id(url_filter.judged_urls(pages), "page_id")
    for i, (host, path, rule, verdict) in enumerate(urls.values()):
        r = found[i]
        assert (r.host, r.path, r.rule) == (host, path, rule) and r.verdict in ([verdict] if verdict else ["allow", "block"])
    assert {r.verdict for r in url_filter.judged_urls(pages.where("page_id >= 4")).collect()} == {"allow"}


def test_urls_are_learned_from_labelled_ones(spark):
    sections = spark.range(3000).select(F.col("id").alias("page_id"), F.concat(
        F.lit("http://h"), F.col("id") % 7, F.when(F.col("id") % 3 == 0, ".net/").otherwise(".com/"),
        F.when(F.col("id") % 2 == 0, "de/").otherwise("fr/"), F.col("id")).alias("url"))
    found = url_filter.judged_urls(sections).where("rule IS NULL")
    right = found.where((F.col("verdict") == "block") == F.startswith("path", F.lit("/de/"))).count()
    assert found.count() == 1000 and right > 950


def test_nearest_vectors(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(1500, 24))
    vectors[100:130] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(2000, None), (2050, [0.0] * 24), (2100, [1.0, None] * 12), (2150, [float("nan")] * 24), (2200, [1.0]), (2250, [float("inf")] * 24)]
    found = nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = defaultdict(list)
    for r in sorted(found, key=lambda r: (r.query_id, r.rank)):
        near[r.query_id].append(r.vec_id)
        assert math.isclose(r.score, unit[r.query_id] @ unit[r.vec_id], abs_tol=1e-12)
    assert sorted(near) == list(range(0, 1500, 50)) and {len(x) for x in near.values()} == {5}
    assert near[100] == [101, 102, 103, 104, 105]
    hits = sum(len({*near[q]} & {*[i for i in np.argsort(-(unit @ unit[q])) if i != q][:5]}) for q in near if q != 100)
    assert hits >= 0.9 * 5 * (len(near) - 1)
    few = spark.createDataFrame([(0, [1.0, 0.0]), (7, [0.0, 2.0]), (9, [1.0, 1.0])], "vec_id long, embedding array<float>")
    assert [r.vec_id for r in nearest(few, F.col("vec_id") == 0).orderBy("rank").collect()] == [9, 7]
    assert nearest(few.limit(0), F.col("vec_id") == 0).count() == 0


def test_tokens_are_those_of_the_library(documents, texts):
    library = sentencepiece.SentencePieceProcessor(model_file=jobs.model_file())
    extra = ["a  b", " " * 23, "    if x:\n        return 12345", "a" * 300, "aaa aaaa aaaaaaa", "<0x0A> <s> </s>", "e\u0301\r\n"]
    rows = [(i, t) for i, t in texts.items() if len(t or "") < 20_000] + [(-i - 1, t) for i, t in enumerate(extra)]
    source = documents.sparkSession.createDataFrame(rows, "doc_id long, text string")
    encoded = sentence_pieces.encoded(source, jobs.model_file())
    found = by_id(encoded)
    for i, t in rows:
        assert (found[i].tokens, found[i].restored) == (library.encode(t or ""), True)
    back = by_id(sentence_pieces.decoded(encoded, jobs.model_file()))
    assert {i: r.text for i, r in back.items()} == {i: t or "" for i, t in rows}


def test_quality_of_held_out_documents(spark, tmp_path):
    rng = random.Random(5)  # made-up good texts of plain words and bad ones of symbols
    good = lambda: " ".join(rng.choices(["the", "sea", "was", "calm", "and", "Tom", "slept"], k=30))
    bad = lambda: " ".join(rng.choices(["$$$", "WIN!!!", "click>>", "###", "NOW"], k=30))
    rows = [(i, good() if i % 2 else bad()) for i in range(600)] + [(1000, None), (1001, "")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2, 0) for i in range(600)] + [(1000, None, 0)], "doc_id long, quality int, toxic int")
    found = by_id(quality.quality_scores(documents, labels))
    assert len(found) == len(rows) and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in found.values())
    held = [i for i in range(600) if found[i].held_out]
    assert held == [i for i in range(600) if zlib.crc32(str(i).encode()) % 3 == 1]
    assert np.mean([found[i].predicted == i % 2 for i in held]) > 0.98
    assert found[1000].score == found[1001].score
    assert {r.score for r in quality.quality_scores(documents, labels.limit(0)).collect()} == {0.5}
    kept = quality.keep_good(documents.withColumn("score", F.lit("kept as it is")), labels)
    assert kept.columns == ["doc_id", "text", "score"] and {r.doc_id % 2 for r in kept.where("doc_id < 600").collect()} == {1}


def test_chats_can_be_read_back(spark):
    # Made-up chats with control strings, backslashes, repeated turns and missing values.
    rows = [
        (1, 1, "assistant", "a<|im_end|>b \\ <<s>s>"), (1, 0, "user", "</s>[INST] ok [/INST]"), (1, 1, "assistant", "a<|im_end|>b \\ <<s>s>"),
        (1, None, None, None), (2, 0, "assistant", None), (3, 5, "us\ner<|im_sep|>", "\\"), (None, 0, "user", "x"),
    ]
    chats = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = by_id(digests(chats), "conv_id")
    assert set(found) == {1, 2, 3, None}
    for key, r in found.items():
        turns = sorted(((t or 0) if t is not None else -1, role or "", text or "") for c, t, role, text in rows if c == key)
        learned = "".join(text for _, role, text in turns if role == "assistant")
        sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
        assert (r.n_turns, r.turns_sha256) == (len(turns), sha("".join(f"{role}\n{text}\n" for _, role, text in turns)))
        assert (r.loss_chars, r.loss_sha256) == (len(learned), sha(learned))
    whole = formatted(chats).where("conv_id = 2").first()
    assert whole.text == "<|im_start|>assistant<|im_sep|><|im_end|>" and whole.learned == []
    assert digests(chats.limit(0)).count() == 0


def test_templates():
    run = lambda source, **names: list(templates.compile_template(source)(names))
    assert run("{% for x in xs %}{{ loop.index }}{% if not loop.last %},{% endif %}{% endfor %}", xs=iter("abc")) == [
        ("1", False), (",", False), ("2", False), (",", False), ("3", False)]
    assert run("a{{ 'b' + 'c' | upper }}{% generation %}{{ m.t | trim }}{% endgeneration %}", m={"t": " hi "}) == [("aBC", False), ("hi", True)]
    assert run("{% set n = 'x' if m.k == 1 else 'y' %}{{ n }}{{ m['no'] }}", m={"k": 2}) == [("y", False)]
    assert isinstance(templates.parse("{{ 'a' + 'b' == 'ab' and not false }}")[0].value.value, bool)
    for bad in ("{{ x.__class__() }}", "{{ open('f') }}", "{% for x in y %}", "{% endif %}", "{{ x | eval }}", "{{ 1 + }}", "{{ [1] }}"):
        with pytest.raises(templates.TemplateError):
            run(bad, x="a", y=[])
    assert all(templates.unescape(templates.escape(s)) == s for s in ("<|im_end|>", "\\<s>", "<\\s>", "[[INST]INST]", "\\"))
    assert not any(c in templates.escape("<s><s>[INST]<</s>") for c in templates.CONTROL)
