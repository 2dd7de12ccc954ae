"""An interpolated modified Kneser-Ney model of word triples, counted and applied in Spark.

Counting deals word triples out by their first two words, and then word pairs by their first word. A
pair counts once for each word met before it; at the start of a text, where no word is, it counts as
often as it occurs. Only what is few is stored: how many words each word follows, and the pairs of
very frequent words.

Scoring deals the tokens of all texts out by the word before them, so that a task has all triples and
pairs that its tokens need, and counts them again there. A very frequent word's tokens go to several
tasks, which look its pairs up. Both steps take the words before in parts, one after the other, and
drop a part's shuffle files before the next, so that disk use stays at a small multiple of the texts.
"""

from __future__ import annotations

import functools
import json
import tempfile
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, LocalFileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerlytics.llm.words import mix, slices, words
from peerlytics.session import materialize, new_run_folder, store

PAIRS_AT_ONCE = 1_200_000
SHARD_BYTES = 8_000_000
COUNTING_PARTS, SCORING_PARTS = 2, 3
FREQUENT = 500_000
_U = np.uint64
_START, _END = mix(np.array([1 << 60, 1 << 61], dtype=np.uint64))
_HIGH = _U(0xFFFFF00000000000)


class Discounts(NamedTuple):
    """What is taken off a count of one, of two, and of three or more."""

    one: float
    two: float
    more: float

    @classmethod
    def of(cls, n1: int, n2: int, n3: int, n4: int) -> Discounts:
        """From how many counts are 1, 2, 3 and 4; where one of these is missing, half, one and one and a half."""
        if not (n1 and n2 and n3 and n4):
            return cls(0.5, 1.0, 1.5)
        y = n1 / (n1 + 2 * n2)
        return cls(*(min(max(k - (k + 1) * y * b / a, 0.05), k) for k, (a, b) in enumerate(((n1, n2), (n2, n3), (n3, n4)), 1)))

    def taken(self, counts: np.ndarray) -> np.ndarray:
        return np.array([0.0, *self])[np.minimum(counts, 3)]


class Model(NamedTuple):
    """Where the model's files are, and the totals that scores need."""

    folder: str
    shards: int
    tokens: int
    documents: int
    vocabulary: int
    triple_discounts: Discounts
    pair_discounts: Discounts
    word_discounts: Discounts
    pair_kinds: int
    spare: float
    many_uses: int
    frequent: np.ndarray
    frequent_uses: np.ndarray


def trained(documents: DataFrame, folder: str, size: int, frequent: int = FREQUENT) -> Model:
    """Counts the words, word pairs and word triples of every text, writes the model's files to `folder` and returns it.

    A null text counts as an empty one. The folder must be one that all executors and the driver reach.
    `size` is about how many bytes of text there are. Words with `frequent` uses or more have their pairs stored.
    """
    shards = 1 << max(4, int(size // SHARD_BYTES).bit_length())
    filesystem, path = FileSystem.from_uri(folder)
    filesystem.create_dir(path)
    for part in range(COUNTING_PARTS):
        triples = documents.select("text").mapInArrow(_triple_counter(shards, part), _RUNS)
        pairs = triples.repartition("shard").sortWithinPartitions("shard").mapInArrow(_triple_merger(shards), _RUNS)
        merged = pairs.repartition("shard").sortWithinPartitions("shard").mapInArrow(_pair_merger(folder, shards, frequent), _WORDS)
        store(merged, f"{folder}/counted/part={part}")
    merged = documents.sparkSession.read.schema(_WORDS).parquet(*(f"{folder}/counted/part={part}" for part in range(COUNTING_PARTS)))
    ends = merged.where("shard IS NOT NULL").repartition("shard").sortWithinPartitions("shard")
    kinds = store(ends.mapInArrow(_word_merger(folder), "facts string"), f"{folder}/kinds")
    total = lambda rows: np.sum([json.loads(r["facts"]) for r in rows] or [[0] * 11], axis=0).tolist()
    facts = merged.where("shard IS NULL").collect()  # one row of eleven sums for each shard
    counted, followed = total(facts), total(kinds.collect())
    triple_discounts, pair_discounts, word_discounts = (Discounts.of(*x[:4]) for x in (counted[6:], counted, followed))
    ones, twos, vocabulary = followed[0], followed[1], followed[4]
    taken = word_discounts.one * ones + word_discounts.two * twos + word_discounts.more * (vocabulary - ones - twos)
    spare = taken / max(counted[4], 1) if vocabulary else 1.0
    often, uses = (np.frombuffer(b"".join(r[c] or b"" for r in facts), dtype=np.uint64) for c in ("words", "counts"))
    order = np.argsort(often)
    discounts = triple_discounts, pair_discounts, word_discounts
    return Model(folder, shards, counted[10], counted[5], vocabulary, *discounts, counted[4], spare, frequent, often[order], uses[order])


def scored(documents: DataFrame, model: Model) -> DataFrame:
    """For each `key` of the documents `n_tokens`, `n_known`, `base_score` and `score`, summed over its `copies`.

    Tokens are the text's words, A-Z in lower case, and one end; a null text has only the end. `score` is
    the model's log10 probability. `base_score` is that of single words with 0.1 added to each count.
    The model must have been trained on the texts with an odd key, and on no others.
    """
    for part in range(SCORING_PARTS):
        tokens = documents.select("key", "text").mapInArrow(_token_dealer(model, part), _TOKENS)
        sums = tokens.repartition("shard").sortWithinPartitions("shard").mapInArrow(_scorer(model), _PARTIAL)
        store(sums.repartition("shard").sortWithinPartitions("shard").mapInArrow(_adder, _SCORES), f"{model.folder}/scores/part={part}")
    parts = documents.sparkSession.read.parquet(*(f"{model.folder}/scores/part={part}" for part in range(SCORING_PARTS)))
    return parts.groupBy("key").agg(*(F.sum(c).alias(c) for c in _SUMS))


def cross_scored(documents: DataFrame, frequent: int = FREQUENT) -> DataFrame:
    """Scores of all documents by a model of nine tenths of them.

    Returns `doc_id`, `held_out`, `n_tokens`, `n_known`, `train_tokens`, `base_score` and `score`. The checksum
    of a document's id decides whether the model learns from it. The model's files go once all scores are stored.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    learned = F.coalesce(~held_out, F.lit(False)).cast("long")
    key = F.shiftleft(F.xxhash64("doc_id", "text"), 1).bitwiseOR(learned)
    folder = new_run_folder(documents.sparkSession, "language-model")
    listed = store(documents.select("doc_id", held_out.alias("held_out"), key.alias("key"), F.octet_length("text").alias("size")), f"{folder}/documents")
    texts = documents.select(key.alias("key"), "text")
    model = trained(texts.where("key % 2 != 0"), folder, listed.agg(F.sum("size")).first()[0] or 0, frequent)
    each = listed.join(scored(texts, model), "key").select(
        "doc_id",
        "held_out",
        *(F.expr(f"{c} div copies").alias(c) for c in ("n_tokens", "n_known")),
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        *((F.col(c) / F.col("copies")).alias(c) for c in ("base_score", "score")),
    )
    scores = materialize(each)
    filesystem, path = FileSystem.from_uri(folder)
    filesystem.delete_dir(path)
    return scores


_SUMS = ("copies", "n_tokens", "n_known", "base_score", "score")
_SCORES = "key long, copies long, n_tokens long, n_known long, base_score double, score double"
_PARTIAL = "shard int, keys binary, " + ", ".join(f"{c} binary" for c in _SUMS)
_TOKENS = "shard int, earlier binary, before binary, tokens binary, keys binary"
_RUNS = "shard int, firsts binary, beside binary, runs binary, seconds binary, counts binary, facts string"
_WORDS = "shard int, words binary, counts binary, facts string"


def _with_ends(hashes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For every token its text's number, the two tokens before it, and itself; each text ends with an end."""
    rows = np.repeat(np.arange(len(counts)), counts + 1)
    tokens = np.full(len(rows), _END)
    tokens[np.arange(len(hashes)) + np.repeat(np.arange(len(counts)), counts)] = hashes
    before = np.empty_like(tokens)
    before[1:] = tokens[:-1]
    starts = np.cumsum(counts + 1) - counts - 1
    before[starts] = _START
    earlier = np.empty_like(before)
    earlier[1:] = before[:-1]
    earlier[starts] = _START
    return rows, earlier, before, tokens


def _contexts(earlier: np.ndarray, before: np.ndarray) -> np.ndarray:
    """One hash for two words in a row, which then stands as the first word of a pair."""
    return mix(mix(earlier) + before)


def _pair_keys(firsts: np.ndarray, seconds: np.ndarray) -> np.ndarray:
    """A hash of each pair that sorts by the first word's highest 20 bits."""
    return (firsts & _HIGH) | (mix(mix(firsts) + seconds) & ~_HIGH)


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys in order, where each is first met, and the sums of their counts."""
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    firsts = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return ordered[firsts], order[firsts], np.add.reduceat(counts[order], firsts) if len(keys) else counts


def _shard_bounds(shards: int) -> np.ndarray:
    return (np.arange(1, shards, dtype=np.uint64) << _U(64 - (shards.bit_length() - 1)))


def _dealt(firsts: np.ndarray, beside: np.ndarray, seconds: np.ndarray, counts: np.ndarray, shards: int) -> pa.RecordBatch:
    """A row for each shard of distinct pairs, with one number `beside` each first."""
    order = np.argsort(firsts, kind="stable")
    firsts, beside, seconds, counts = (x[order].astype(np.uint64) for x in (firsts, beside, seconds, counts))
    cuts = [0, *np.searchsorted(firsts, _shard_bounds(shards)).tolist(), len(firsts)]
    parts = []
    for shard, (a, b) in enumerate(zip(cuts, cuts[1:])):
        if a < b:
            each, at, runs = np.unique(firsts[a:b], return_index=True, return_counts=True)
            parts.append((shard, *(x.tobytes() for x in (each, beside[a:b][at], runs.astype(np.uint32), seconds[a:b], counts[a:b])), None))
    return _batch(parts, _RUNS)


def _triple_counter(shards: int, part: int):
    def emit(held: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        earlier, before, tokens = (np.concatenate(x) for x in zip(*held))
        contexts = _contexts(earlier, before)
        _, at, counts = _summed(_pair_keys(contexts, tokens), np.ones(len(tokens), dtype=np.int64))
        return _dealt(contexts[at], before[at], tokens[at], counts, shards)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for piece in slices(batch, "text"):
                _, earlier, before, tokens = _with_ends(*words(piece.column("text")))
                chosen = before % _U(COUNTING_PARTS) == part
                held.append((earlier[chosen], before[chosen], tokens[chosen]))
                size += len(held[-1][0])
                if size > PAIRS_AT_ONCE:
                    yield emit(held)
                    held, size = [], 0
        if held:
            yield emit(held)

    return count


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"int": pa.int32(), "binary": pa.binary(), "string": pa.string()}
    fields = [x.split() for x in schema.split(", ")]
    columns = list(zip(*rows)) or [()] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[kind]) for c, (_, kind) in zip(columns, fields)], [name for name, _ in fields])


def _by_shard(batches: Iterator[pa.RecordBatch], names: list[str]) -> Iterator[tuple[int, list[list[bytes]]]]:
    """Each shard's rows, from rows sorted by shard."""
    now, held = None, []
    for batch in batches:
        for row in batch.select(["shard", *names]).to_pylist():
            shard = row.pop("shard")
            if shard != now and held:
                yield now, held
                held = []
            now = shard
            held.append(list(row.values()))
    if held:
        yield now, held


def _joined(rows: list[list[bytes]], column: int, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(row[column] for row in rows), dtype=kind)


def _kinds(counts: np.ndarray) -> list[int]:
    """How many counts are 1, 2, 3 and 4."""
    return np.bincount(np.minimum(counts, 5), minlength=5)[1:5].tolist()


def _triple_merger(shards: int):
    def pairs(held: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        firsts, seconds, kinds, uses = (np.concatenate(x) for x in zip(*held))
        each, which = np.unique(firsts, return_inverse=True)
        used = np.bincount(which, uses, len(each))
        _, at, kinds = _summed(_pair_keys(firsts, seconds), kinds)
        return _dealt(firsts[at], used[which[at]], seconds[at], kinds, shards)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for _, rows in _by_shard(batches, ["firsts", "beside", "runs", "seconds", "counts"]):
            runs = _joined(rows, 2, np.uint32)
            contexts, middles = (np.repeat(_joined(rows, i, np.uint64), runs) for i in (0, 1))
            seconds = _joined(rows, 3, np.uint64)
            keys, at, counts = _summed(_pair_keys(contexts, seconds), _joined(rows, 4, np.uint64).astype(np.int64))
            middles, seconds = middles[at], seconds[at]
            inner = middles != _START
            facts = [0] * 6 + [*_kinds(counts[inner]), int(counts.sum())]
            yield _batch([(-1, None, None, None, None, None, json.dumps(facts))], _RUNS)
            held.append((middles, seconds, np.where(inner, 1, counts), counts))
            size += len(keys)
            if size > PAIRS_AT_ONCE:
                yield pairs(held)
                held, size = [], 0
        if held:
            yield pairs(held)

    return merge


def _pair_merger(folder: str, shards: int, frequent: int):
    def ends(held: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        seconds, _, counts = _summed(*(np.concatenate(x) for x in zip(*held)))
        cuts = [0, *np.searchsorted(seconds, _shard_bounds(shards)).tolist(), len(seconds)]
        parts = [(i, seconds[a:b].tobytes(), counts[a:b].astype(np.uint32).tobytes(), None) for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
        yield _batch(parts, _WORDS)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for shard, rows in _by_shard(batches, ["firsts", "beside", "runs", "seconds", "counts", "facts"]):
            if shard < 0:
                yield _batch([(None, None, None, row[5]) for row in rows], _WORDS)
                continue
            each, uses = _joined(rows, 0, np.uint64), _joined(rows, 1, np.uint64)
            firsts, seconds = np.repeat(each, _joined(rows, 2, np.uint32)), _joined(rows, 3, np.uint64)
            keys, at, counts = _summed(_pair_keys(firsts, seconds), _joined(rows, 4, np.uint64).astype(np.int64))
            firsts, seconds = firsts[at], seconds[at]
            contexts, which = np.unique(each, return_inverse=True)
            used = np.bincount(which, uses, len(contexts)).astype(np.uint64)
            often = used >= frequent
            for word in contexts[often]:
                own = np.flatnonzero(firsts == word)
                own = own[np.argsort(seconds[own])]
                _store(folder, f"after-{word}", seconds[own], counts[own].astype(np.uint64))
            facts = [*_kinds(counts), len(counts), int(used[contexts == _START].sum())] + [0] * 5
            yield _batch([(None, contexts[often].tobytes(), used[often].tobytes(), json.dumps(facts))], _WORDS)
            held.append(_summed(seconds, np.ones(len(seconds), dtype=np.int64))[::2])
            size += len(held[-1][0])
            if size > PAIRS_AT_ONCE:
                yield from ends(held)
                held, size = [], 0
        if held:
            yield from ends(held)

    return merge


def _word_merger(folder: str):
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, rows in _by_shard(batches, ["words", "counts"]):
            seconds, _, counts = _summed(_joined(rows, 0, np.uint64), _joined(rows, 1, np.uint32).astype(np.int64))
            _store(folder, f"words-{shard}", seconds, counts.astype(np.uint64))
            yield _batch([(json.dumps([*_kinds(counts), len(counts)] + [0] * 6),)], "facts string")

    return merge


def _token_dealer(model: Model, part: int):
    def emit(held: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        columns = [np.concatenate(x) for x in zip(*held)]
        shards = _scoring_shards(model, *columns[:3])
        order = np.argsort(shards, kind="stable")
        each, starts = np.unique(shards[order], return_index=True)
        columns = [x[order] for x in columns]
        return _batch([(int(i), *(x[a:b].tobytes() for x in columns)) for i, a, b in zip(each, starts, [*starts[1:], len(order)])], _TOKENS)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for piece in slices(batch, "text"):
                rows, earlier, before, tokens = _with_ends(*words(piece.column("text")))
                chosen = np.flatnonzero(before % _U(SCORING_PARTS) == part)
                keys = piece.column("key").to_numpy().view(np.uint64)
                held.append((earlier[chosen], before[chosen], tokens[chosen], keys[rows[chosen]]))
                size += len(chosen)
                if size > PAIRS_AT_ONCE:
                    yield emit(held)
                    held, size = [], 0
        if held:
            yield emit(held)

    return deal


def _scoring_shards(model: Model, earlier: np.ndarray, before: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """Where tokens are scored: by the word before, and for a frequent one also by the word before that.

    At a text's start no such word differs, and triples don't count, so the token itself decides.
    """
    shards = model.shards // 2
    found = (before >> _U(64 - (shards.bit_length() - 1))).astype(np.int32)
    if len(model.frequent):
        place = np.minimum(np.searchsorted(model.frequent, before), len(model.frequent) - 1)
        often = np.flatnonzero(model.frequent[place] == before)
        spread = mix(np.where(before[often] == _START, tokens[often], earlier[often]) + _U(1))
        found[often] = (found[often] + (spread % (model.frequent_uses[place[often]] // _U(model.many_uses) + _U(1))).astype(np.int64)) % shards
    return found.astype(np.uint16) if shards <= 1 << 16 else found


def _numbered(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every value the number of its kind, and for every kind a place where it stands."""
    kinds = pa.array(values).dictionary_encode()
    numbers = kinds.indices.to_numpy()
    places = np.empty(len(kinds.dictionary), dtype=np.int64)
    places[numbers] = np.arange(len(values))
    return numbers, places


def _shares(d: Discounts, contexts: np.ndarray, n: int, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The chance that each count gives by itself, and what each of `n` contexts leaves to shorter ones: all, if it is new."""
    totals, taken = np.bincount(contexts, counts, n), d.taken(counts)
    left = np.where(totals > 0, np.bincount(contexts, taken, n) / np.maximum(totals, 1), 1.0)
    return (counts - taken) / np.maximum(totals, 1)[contexts], left


def _scorer(model: Model):
    def emit(held: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        keys, *sums = _added(*(np.concatenate(x) for x in zip(*held)))
        order = np.argsort(keys)
        columns = [x[order] for x in (keys, *(x.astype(kind) for x, kind in zip(sums, _SUM_KINDS)))]
        cuts = [0, *np.searchsorted(columns[0], _shard_bounds(model.shards)).tolist(), len(keys)]
        return _batch([(i, *(x[a:b].tobytes() for x in columns)) for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b], _PARTIAL)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, held, size = _mapped(model.folder, model.shards), [], 0
        for _, rows in _by_shard(batches, ["earlier", "before", "tokens", "keys"]):
            earlier, before, tokens, keys = (_joined(rows, i, np.uint64) for i in range(4))
            logs, base, known = _probabilities(model, files, earlier, before, tokens, keys % _U(2))
            held.append(_added(keys, before == _START, np.ones(len(keys)), known, base, logs))
            size += len(held[-1][0])
            if size > PAIRS_AT_ONCE:
                yield emit(held)
                held, size = [], 0
        if held:
            yield emit(held)

    return score


_SUM_KINDS = (np.uint32, np.uint32, np.uint32, np.float64, np.float64)


def _added(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct keys and the sums of their values."""
    which, places = _numbered(keys)
    return keys[places], *(np.bincount(which, x, len(places)) for x in values)


def _adder(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, rows in _by_shard(batches, ["keys", *_SUMS]):
        keys, *sums = _added(*(_joined(rows, i, kind) for i, kind in enumerate((np.uint64, *_SUM_KINDS))))
        values = [keys.view(np.int64), *(x.astype(np.int64) for x in sums[:3]), *sums[3:]]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in values], ["key", *_SUMS])


def _probabilities(
    model: Model, files: dict, earlier: np.ndarray, before: np.ndarray, tokens: np.ndarray, learned: np.ndarray
) -> tuple[np.ndarray, ...]:
    """For every token the model's log10 probability; for the word before, that of single words, and whether it was in training.

    A text's start stands for its end there, so that over a whole text each token comes once.
    """
    triples, at = _numbered(_contexts(_contexts(earlier, before), tokens))
    counts = np.bincount(triples, learned, len(at)).astype(np.int64)
    earlier, before, tokens = earlier[at], before[at], tokens[at]
    inner = before != _START

    pairs, at = _numbered(_contexts(before, tokens))
    kinds = np.bincount(pairs, np.where(inner, counts > 0, counts), len(at)).astype(np.int64)
    firsts, seconds = before[at], tokens[at]
    which, at = _numbered(firsts)
    singles = firsts[at]
    uses = np.bincount(which[pairs], counts, len(at))
    share, left = _shares(model.pair_discounts, which, len(at), kinds)
    for i in np.flatnonzero(np.isin(singles, model.frequent)):
        own = np.flatnonzero(which == i)
        uses[i] = model.frequent_uses[np.searchsorted(model.frequent, singles[i])]
        share[own], left[i] = _stored_shares(model, singles[i], seconds[own])

    ends, at = _numbered(seconds)
    word = _word_chances(model, files, seconds[at])
    chance = (share + left[which] * word[ends])[pairs]

    contexts, at = _numbered(_contexts(earlier, before))
    share, left = _shares(model.triple_discounts, contexts, len(at), np.where(inner, counts, 0))
    logs = np.log10(share + left[contexts] * chance)

    single = np.where(singles == _START, model.documents, uses)
    base = np.log10((single + 0.1) / (model.tokens + 0.1 * (model.vocabulary + 1)))
    which = which[pairs]
    return logs[triples], base[which][triples], (single > 0)[which][triples]


def _stored_shares(model: Model, first: np.uint64, seconds: np.ndarray) -> tuple[np.ndarray, float]:
    """As `_shares`, for pairs of one frequent word, whose triples are spread over several tasks."""
    filesystem, path = FileSystem.from_uri(model.folder)
    keys, counts = _map(filesystem, f"{path}/after-{first}", _WORD_FILE)
    place = np.minimum(np.searchsorted(keys, seconds), len(keys) - 1)
    found = np.where(keys[place] == seconds, counts[place], 0).astype(np.int64)
    total, d = int(counts.sum()), model.pair_discounts
    return (found - d.taken(found)) / total, float(d.taken(counts).sum()) / total


def _word_chances(model: Model, files: dict, seconds: np.ndarray) -> np.ndarray:
    """The chance of each word by how many words it follows."""
    order = np.argsort(seconds)
    kinds = np.zeros(len(seconds), dtype=np.int64)
    kinds[order] = _looked_up(seconds[order], model.shards, files)
    return np.maximum(kinds - model.word_discounts.taken(kinds), 0) / max(model.pair_kinds, 1) + model.spare / (model.vocabulary + 1)


_WORD_FILE = (np.uint64, np.uint64)


def _store(folder: str, name: str, *arrays: np.ndarray) -> None:
    """One file of the arrays' lengths and the arrays, each from a multiple of 8 bytes on.

    A task that runs again, or twice at once, replaces the file by an equal one.
    """
    filesystem, path = FileSystem.from_uri(folder)
    with tempfile.NamedTemporaryFile() as unique:
        part = f"{path}/{name}.{unique.name.rpartition('/')[2]}"
    with filesystem.open_output_stream(part) as file:
        file.write(np.array([len(a) for a in arrays], dtype=np.uint64).tobytes())
        for a in arrays:
            file.write(a.tobytes() + b"\0" * (-a.nbytes % 8))
    filesystem.move(part, f"{path}/{name}")


def _map(filesystem: FileSystem, path: str, kinds: tuple) -> list[np.ndarray]:
    """The arrays of a file, mapped; a file that isn't on a mounted folder is copied to a nameless local one first."""
    if isinstance(filesystem, LocalFileSystem):
        data = np.memmap(path, dtype=np.uint8, mode="r")
    else:
        with tempfile.TemporaryFile() as local, filesystem.open_input_stream(path) as file:
            while block := file.read(1 << 24):
                local.write(block)
            local.flush()
            data = np.memmap(local, dtype=np.uint8, mode="r")
    arrays, at = [], 8 * len(kinds)
    for kind, n in zip(kinds, data[:at].view(np.uint64).tolist()):
        size = n * np.dtype(kind).itemsize
        arrays.append(data[at : at + size].view(kind))
        at += size + -size % 8
    return arrays


@functools.lru_cache(maxsize=1)
def _mapped(folder: str, shards: int) -> dict[int, list[np.ndarray]]:
    filesystem, path = FileSystem.from_uri(folder)
    names = {x.base_name for x in filesystem.get_file_info(FileSelector(path))}
    return {i: _map(filesystem, f"{path}/words-{i}", _WORD_FILE) for i in range(shards) if f"words-{i}" in names}


def _looked_up(keys: np.ndarray, shards: int, files: dict[int, list[np.ndarray]]) -> np.ndarray:
    """For sorted keys, the number stored beside each; 0 where a key is missing."""
    out = np.zeros(len(keys), dtype=np.int64)
    cuts = [0, *np.searchsorted(keys, _shard_bounds(shards)).tolist(), len(keys)]
    for shard, (stored, numbers) in files.items():
        a, b = cuts[shard], cuts[shard + 1]
        if a < b and len(stored):
            place = np.minimum(np.searchsorted(stored, keys[a:b]), len(stored) - 1)
            found = np.flatnonzero(stored[place] == keys[a:b])
            out[a + found] = numbers[place[found]]
    return out
