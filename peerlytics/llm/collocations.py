"""Collocations: phrases whose words occur together far more often than apart.

A phrase can only be frequent if its beginning is. So phrases grow word by word: the frequent ones of
one length form double-array tries, which are broadcast; from all places of a batch of texts numpy steps
through a trie at once. The states reached are counted, and so are the words that come next: what is
seen often enough there is a candidate for the next length. A trie holds a bounded number of phrases;
more phrases make more tries, and texts are read again for each.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from peerlytics.llm.tries import build
from peerlytics.llm.words import mix, slices, span_hashes, text_bytes
from peerlytics.session import materialize, setting

TRIE_PHRASES = 400_000
BATCH_TEXTS = 2000  # texts handed to Python at once, and
BATCH_COUNTS = 1 << 16  # counts handed back at once: either side holds a batch whole
_KIND = np.zeros(256, dtype=np.int8)
_KIND[[9, 32]] = 1  # between words
_KIND[[*b".,;:!?\n\v\f\r"]] = 2  # between pieces


def collocations(
    documents: DataFrame, longest: int = 5, minimum: int = 100, top: int = 2000, trie_phrases: int = TRIE_PHRASES
) -> DataFrame:
    """The `top` phrases of each language: `lang`, `rank`, `phrase`, `a`, `l`, `r`, `n` and `score`.

    Texts, with A-Z in lower case, are cut at `. , ; : ! ?` and line breaks; phrases of 2 to `longest`
    words lie within such a piece. `a` counts a phrase's occurrences, overlaps included, and `n` all words
    of the language. A phrase of `minimum` occurrences or more is cut in two where that gives the lowest
    score: floor(1000 a n / (l r)), with the parts' own counts `l` and `r`; the first such cut counts. A
    phrase is left out if a longer one that contains it is as frequent. Equal scores are ordered by `a`,
    falling, then by phrase.

    A null language is `und`. Null, empty or blank texts have no words, repeated rows count each time,
    texts may have any length, and other columns aren't looked at. Without documents there are no rows.
    Two words are taken for one with a chance of about 2^-60.
    """
    with setting(documents.sparkSession, "spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_TEXTS)):
        counted, totals = _counted(documents, longest, minimum, trie_phrases)
    return _ranked(counted, totals, top)


def _counted(documents: DataFrame, longest: int, minimum: int, trie_phrases: int) -> tuple[DataFrame, DataFrame]:
    """All frequent phrases (`lang`, `phrase`, `size`, `a`), single words included, and each language's `n`."""
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    every = texts.mapInArrow(_word_counts, "symbol long, lang string, word string, n long")
    every = every.groupBy("symbol", F.when(F.col("word").isNull(), F.col("lang")).alias("total")).agg(F.min("lang").alias("lang"), F.min("word").alias("word"), F.sum("n").alias("n"))
    words = materialize(every.where(F.col("word").isNull() | (F.col("n") >= minimum)))
    names = words.where("word IS NOT NULL").select("symbol", "lang", "word")
    phrases = names.select(F.xxhash64("symbol").alias("id"), "lang", F.col("word").alias("phrase"), F.array("symbol").alias("symbols"))
    counted = []
    for size in range(1, longest + 1):
        seen = _seen(texts, phrases, size, size < longest, trie_phrases).where(F.col("n") >= minimum)
        seen = materialize(seen.join(phrases, "id"))
        counted.append(seen.where("next IS NULL").select("lang", "phrase", F.lit(size).alias("size"), F.col("n").alias("a")))
        phrases = seen.where("next IS NOT NULL").join(names.select(F.col("symbol").alias("next"), "word"), "next").select(
            F.xxhash64("id", "next").alias("id"), "lang", F.concat_ws(" ", "phrase", "word").alias("phrase"),
            F.concat("symbols", F.array("next")).alias("symbols"),
        )
    return reduce(DataFrame.unionByName, counted), words.where("word IS NULL").select("lang", "n")


def _seen(texts: DataFrame, phrases: DataFrame, size: int, extend: bool, trie_phrases: int) -> DataFrame:
    """`n` for each phrase `id` of `size` words (`next` is null), and for each one followed by the word `next`."""
    tries = -(-phrases.count() // trie_phrases)
    columns = "id long, next long, n long"
    seen = [texts.sparkSession.createDataFrame([], columns)]
    for number in range(tries):
        some = phrases.where(F.pmod("id", F.lit(tries)) == number).select("id", "symbols").toArrow().combine_chunks()
        symbols = np.asarray(some.column("symbols").combine_chunks().flatten()).view(np.uint64).reshape(-1, size)
        shared = texts.sparkSession.sparkContext.broadcast((build(symbols), np.asarray(some.column("id"))))
        seen.append(texts.mapInArrow(_walker(shared, size, extend), columns))
    return reduce(DataFrame.unionByName, seen).groupBy("id", "next").agg(F.sum("n").alias("n"))


def text_words(piece: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All words of the texts: symbols, pieces they lie in, rows, where they start and end, and the bytes.

    A symbol is a hash of the word and its text's language; pieces are numbered in order.
    """
    data, offsets = text_bytes(piece.column("text"))
    kinds = _KIND[data]
    edges = np.zeros(len(data) + 1, dtype=bool)
    edges[offsets] = True
    inside = kinds == 0
    starts = np.flatnonzero(inside & (edges[:-1] | ~np.concatenate([[False], inside[:-1]])))
    ends = np.flatnonzero(inside & (edges[1:] | ~np.concatenate([inside[1:], [False]]))) + 1
    rows = np.searchsorted(offsets, starts, side="right") - 1
    names, places = text_bytes(piece.column("lang"))
    langs = np.zeros(piece.num_rows, dtype=np.uint64)
    filled = np.diff(places) > 0
    langs[filled] = span_hashes(names, places[:-1][filled], places[1:][filled], fold_case=False)
    symbols = mix(span_hashes(data, starts, ends) ^ mix(langs)[rows])
    return symbols, np.searchsorted(np.flatnonzero(kinds == 2), starts) + rows, rows, starts, ends, data


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each word's count; rows without a word count all words of the language."""
    for batch in batches:
        for piece in slices(batch, "text"):
            symbols, _, rows, starts, ends, data = text_words(piece)
            found, firsts, counts = np.unique(symbols, return_index=True, return_counts=True)
            langs = piece.column("lang")
            text = data.tobytes().lower()
            words = [text[a:b].decode() for a, b in zip(starts[firsts].tolist(), ends[firsts].tolist())]
            totals = langs.dictionary_encode()
            sums = np.bincount(np.asarray(totals.indices)[rows], minlength=len(totals.dictionary))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.concat_arrays([pa.array(found.view(np.int64)), pa.nulls(len(sums), pa.int64())]),
                    pa.concat_arrays([langs.take(pa.array(rows[firsts])), totals.dictionary]),
                    pa.array([*words, *[None] * len(sums)], pa.string()),
                    pa.array(np.concatenate([counts, sums])),
                ],
                ["symbol", "lang", "word", "n"],
            )


def _walker(shared: Broadcast, size: int, extend: bool):
    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, ids = shared.value
        reached = np.zeros(len(ids), dtype=np.int64)
        for batch in batches:
            for piece in slices(batch, "text"):
                symbols, pieces = text_words(piece)[:2]
                numbers = trie.numbers(symbols)
                places, states = np.arange(len(symbols)), np.zeros(len(symbols), dtype=np.int64)
                for length in range(size):
                    if length:
                        places, states = _within(places, states, pieces, length)
                    states = trie.step(states, numbers[places + length])
                    alive = states < len(trie.base) - 1
                    places, states = places[alive], states[alive]
                accepted = trie.accepts[states]
                reached += np.bincount(accepted, minlength=len(ids))
                if extend:
                    places, accepted = _within(places, accepted, pieces, size)
                    after = symbols[places + size]
                    _, firsts, counts = np.unique(mix(after + mix(accepted)), return_index=True, return_counts=True)
                    yield from _rows(ids[accepted[firsts]], pa.array(after[firsts].view(np.int64)), counts)
        some = np.flatnonzero(reached)
        yield from _rows(ids[some], pa.nulls(len(some), pa.int64()), reached[some])

    return walk


def _within(places: np.ndarray, values: np.ndarray, pieces: np.ndarray, ahead: int) -> tuple[np.ndarray, np.ndarray]:
    """The places, with their values, whose piece still has a word `ahead` words later."""
    there = np.minimum(places + ahead, len(pieces) - 1)
    inside = (there == places + ahead) & (pieces[there] == pieces[places])
    return places[inside], values[inside]


def _rows(ids: np.ndarray, after: pa.Array, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
    rows = pa.RecordBatch.from_arrays([pa.array(ids), after, pa.array(counts)], ["id", "next", "n"])
    for start in range(0, len(ids), BATCH_COUNTS):
        yield rows.slice(start, BATCH_COUNTS)


def _ranked(counted: DataFrame, totals: DataFrame, top: int) -> DataFrame:
    phrases = counted.where("size > 1")
    words = F.split("phrase", " ")
    cuts = F.transform(F.sequence(F.lit(1), F.col("size") - 1), lambda k: F.struct(
        k.alias("k"), F.array_join(F.slice(words, 1, k), " ").alias("first"), F.array_join(F.slice(words, k + 1, F.col("size") - k), " ").alias("rest")
    ))
    parts = counted.select("lang", "phrase", "a")
    exact = lambda name: F.col(name).cast("decimal(38,0)")
    scored = (
        phrases.select("lang", "phrase", "a", F.explode(cuts).alias("cut"))
        .select("lang", "phrase", "a", "cut.*")
        .join(parts.select("lang", F.col("phrase").alias("first"), F.col("a").alias("l")), ["lang", "first"])
        .join(parts.select("lang", F.col("phrase").alias("rest"), F.col("a").alias("r")), ["lang", "rest"])
        .join(totals, "lang")
        .withColumn("score", F.call_function("div", exact("a") * exact("n") * 1000, exact("l") * exact("r")))
        .groupBy("lang", "phrase", "a", "n")
        .agg(F.min(F.struct("score", "k", "l", "r")).alias("best"))
        .select("lang", "phrase", "a", "n", "best.*")
    )
    shorter = F.array(F.array_join(F.slice(words, 1, F.col("size") - 1), " "), F.array_join(F.slice(words, 2, F.col("size") - 1), " "))
    covered = phrases.where("size > 2").select("lang", F.explode(shorter).alias("phrase"), "a").distinct()
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    return (
        scored.join(covered, ["lang", "phrase", "a"], "left_anti")
        .withColumn("rank", place.cast("long"))
        .where(F.col("rank") <= top)
        .select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
    )
