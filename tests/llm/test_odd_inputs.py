"""Corpus operators on crowded regions, unseen hosts, clashing column names and empty tables."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from peerlytics.llm import near_duplicates, quality, sharding, url_filter


def test_documents_that_share_a_passage(spark, monkeypatch):
    """Many texts share a long passage, so all are alike in most trees; groups still equal brute force."""
    monkeypatch.setattr(near_duplicates, "DENSE_REGION", 30)
    rng = random.Random(2)  # made-up texts
    word = lambda: f"w{rng.randrange(3000)}"
    passage = [word() for _ in range(120)]
    texts = []
    for _ in range(150):
        own = [word() for _ in range(rng.randint(25, 60))]
        texts += [" ".join([*passage, *own]), " ".join([*passage, *own[:-1], word()])]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sets = [{tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in map(str.split, texts)]
    smallest = list(range(len(sets)))
    while True:
        before = list(smallest)
        for a in range(len(sets)):
            for b in range(a):
                if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    smallest[a] = smallest[b] = min(smallest[a], smallest[b])
        if before == smallest:
            break
    found = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(documents).collect()}
    assert found == dict(enumerate(smallest)) and 1 < len(set(smallest)) < 300


def test_urls_of_hosts_that_no_rule_has_seen(spark):
    """Each made-up address has a host of its own, so only the path's first section can tell."""
    urls = spark.range(6000).select(F.col("id").alias("page_id"), F.concat(
        F.lit("http://h"), "id", F.when(F.col("id") % 3 == 0, ".net/").otherwise(".com/"),
        F.when(F.col("id") % 2 == 0, "de/").otherwise("fr/"), F.col("id")).alias("url"))
    found = url_filter.judged_urls(urls).where("rule IS NULL")
    right = found.where((F.col("verdict") == "block") == F.startswith("path", F.lit("/de/"))).count()
    assert found.count() == 2000 and right > 1900


def test_empty_tables(spark):
    documents = spark.createDataFrame([], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert sharding.sharded(documents).count() == quality.quality_scores(documents, labels).count() == 0
    assert url_filter.judged_urls(spark.createDataFrame([], "page_id long, url string")).count() == 0


def test_shards_leave_other_columns_alone(spark, tmp_path):
    rows = spark.createDataFrame([(i, "r", "k", "s") for i in range(50)], "doc_id long, region string, _rack string, shard string")
    name = sharding.write_shards(rows, f"{tmp_path}/shards")
    back = spark.read.parquet(f"{tmp_path}/shards")
    assert sorted(back.drop(name).select(*rows.columns).collect()) == sorted(rows.collect())
    assert 1 < back.select(name).distinct().count() <= 8


@pytest.mark.parametrize("empty", [False, True])
def test_pipeline_with_labels_copies_nulls_and_clashing_names(spark, tmp_path, empty):
    rng = random.Random(7)  # made-up good texts of plain words, bad ones of symbols, copies and a null
    good = lambda: " ".join(rng.choices(["the", "sea", "was", "calm", "and", "Tom", "slept"] + [f"w{rng.randrange(9999)}" for _ in range(9)], k=40))
    texts = [good() if i % 2 else " ".join(rng.choices(["$$$", "WIN!!!", "click>>", "###"], k=30)) for i in range(400)]
    texts += [texts[1], texts[1].replace(" ", "  "), texts[3] + " end", None]
    rows = [(i, t, ["a", "b", None][i % 3], i, "x", 0.5, "s") for i, t in enumerate(texts)]
    schema = "doc_id long, text string, source string, slot int, place string, _quality double, score string"
    spark.createDataFrame([] if empty else rows, schema).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [] if empty else [(i, i % 2, 0) for i in range(0, 400)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = {r.doc_id for r in found}
    assert len(kept) == len(found) and len({(r.slot, r.place) for r in found}) == len(found)
    if empty:
        assert not found
    else:
        assert {i for i in kept if i < 400} == set(range(1, 400, 2)) and not kept & {400, 401, 402}
