"""SentencePiece token ids for whole texts, and texts from ids, with numpy over batches of words.

Words of equal length advance together, as in the Viterbi algorithm: at each place, every piece that
may end there is probed by the hash of its characters, and the best is kept with a backpointer. The
models served are byte-pair models, where the best isn't the largest sum of scores but the only
piece that the merge order allows after the one before it (`PieceTable.follow`). Every beginning of
a word has exactly one such path, so the ids are those of the SentencePiece library.
"""

from __future__ import annotations

import functools
import heapq
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import sentencepiece_model_pb2

from peerlytics.llm.words import mix, slices, text_bytes

_U = np.uint64
_STEP = _U(0xD1342543DE82EF95)
SPACE = 0x2581  # what the model writes for a space
LONG_WORD = 48
KNOWN_WORDS = 1_000_000
_NEVER = -np.inf


class PieceTable:
    """A byte-pair model's pieces as arrays: small enough to travel with the tasks."""

    def __init__(self, model: bytes) -> None:
        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(model)
        plain = proto.normalizer_spec
        if proto.trainer_spec.model_type != 2 or plain.precompiled_charsmap or plain.remove_extra_whitespaces or not proto.trainer_spec.byte_fallback:
            raise ValueError("only byte-pair models with byte fallback that leave texts as they are can be used")
        self.prefix = plain.add_dummy_prefix
        self.size = len(proto.pieces)
        self.bytes = np.zeros(256, dtype=np.int32)
        self.scores = np.full(self.size + 1, _NEVER)
        spelled = [b""] * (self.size + 1)
        self.ids: dict[str, int] = {}
        for i, piece in enumerate(proto.pieces):
            if piece.type == 6:
                self.bytes[int(piece.piece[1:-1], 16)] = i
                spelled[i] = bytes([int(piece.piece[1:-1], 16)])
            elif piece.type == 1:
                self.ids[piece.piece] = i
                self.scores[i] = piece.score
                spelled[i] = piece.piece.replace("\u2581", " ").encode()
        self.spelling = np.frombuffer(b"".join(spelled), dtype=np.uint8)
        self.spelled = np.concatenate([[0], np.cumsum([len(x) for x in spelled])]).astype(np.int64)
        self.newline_alone = not any("\n" in x for x in self.ids)
        self.longest = max(map(len, self.ids), default=1)
        self._split_pieces()
        self.pairs = np.full(1 << 21, -1, dtype=np.int64)
        self.known_words()

    def known_words(self) -> None:
        """Forgets the words met so far."""
        self.words, self.word_ends, self.word_ids = np.zeros(0, _U), np.zeros(0, np.int64), np.zeros(0, np.int32)
        self.word_starts = self.word_ends

    def _split_pieces(self) -> None:
        """Each piece's hash, and the chain of parts at its left and right edge as merges built it."""
        self.hashes = np.zeros(self.size + 1, dtype=np.uint64)
        self.lengths = np.zeros(self.size + 1, dtype=np.int64)
        split, reached = {}, []
        for text, i in self.ids.items():
            parts = self.merged(text, keep=2)
            if len(text) == 1 or len(parts) == 2 and parts[0] < self.size > parts[1]:
                split[i] = parts
                reached.append(i)
                self.lengths[i] = len(text)
                self.hashes[i] = _spans(np.array([list(map(ord, text))]), len(text))[0, 0]
        self.edges = np.full((2, self.longest, self.size + 1), -1, dtype=np.int32)
        for i in reached:
            for side in (0, 1):
                at = i
                for depth in range(self.longest):
                    self.edges[side, depth, i] = at
                    if self.lengths[at] < 2:
                        break
                    at = split[at][-side]
        order = np.argsort(self.hashes[reached])
        self.keys, self.key_ids = self.hashes[reached][order], np.array(reached, dtype=np.int32)[order]
        self.maybe = np.zeros(1 << 20, dtype=bool)
        self.maybe[self.keys >> _U(44)] = True

    def merged(self, text: str, keep: int = 1) -> list[int]:
        """Ids of one word by merging step by step, best score first, then leftmost; stops at `keep` parts.

        Characters without a piece are `size` plus their code point.
        """
        parts: list[str | None] = list(text)
        left, right = list(range(-1, len(parts) - 1)), list(range(1, len(parts) + 1))
        queue: list[tuple[float, int, str]] = []

        def offer(a: int, b: int) -> None:
            if a >= 0 and b < len(parts) and (i := self.ids.get(parts[a] + parts[b])) is not None:
                heapq.heappush(queue, (-self.scores[i], a, parts[a] + parts[b]))

        for a in range(len(parts) - 1):
            offer(a, a + 1)
        count = len(parts)
        while queue and count > keep:
            _, a, both = heapq.heappop(queue)
            b = right[a]
            if parts[a] is None or b >= len(parts) or parts[a] + parts[b] != both:
                continue
            parts[a], parts[b], right[a] = both, None, right[b]
            if right[a] < len(parts):
                left[right[a]] = a
            count -= 1
            offer(left[a], a)
            offer(a, right[a])
        return [self.ids.get(x, self.size + ord(x[0])) for x in parts if x is not None]

    def piece_ids(self, hashes: np.ndarray) -> np.ndarray:
        found = np.full(hashes.shape, -1, dtype=np.int32)
        some = np.nonzero(self.maybe[hashes >> _U(44)])
        probe = hashes[some]
        at = np.minimum(np.searchsorted(self.keys, probe), len(self.keys) - 1)
        found[some] = np.where(self.keys[at] == probe, self.key_ids[at], -1)
        return found

    def follow(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether merging leaves piece `b` next to piece `a`.

        It doesn't if, on the way, two parts that meet at the border could merge with a better score
        than the merges that build them into `a` and `b`; on equal scores the leftmost merge is first.
        """
        key = a.astype(np.int64) * (self.size + 1) + b
        slot = (mix(key.astype(np.uint64)) >> _U(43)).astype(np.int64)
        new = self.pairs[slot] >> 1 != key
        if new.any():
            fresh = np.unique(key[new])
            self.pairs[(mix(fresh.astype(np.uint64)) >> _U(43)).astype(np.int64)] = fresh * 2 + self._allowed(
                fresh // (self.size + 1), fresh % (self.size + 1)
            )
            lost = self.pairs[slot] >> 1 != key  # two new pairs shared a slot
            allowed = (self.pairs[slot] & 1).astype(bool)
            if lost.any():
                allowed[lost] = self._allowed(a[lost].astype(np.int64), b[lost].astype(np.int64))
            return allowed
        return (self.pairs[slot] & 1).astype(bool)

    def _allowed(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        allowed = np.ones(len(a), dtype=bool)
        for i in range(self.longest):
            one = self.edges[1, i, a]
            if not (one >= 0).any():
                break
            one_score = self.scores[self.edges[1, i - 1, a]] if i else np.full(len(a), _NEVER)
            for j in range(self.longest):
                two = self.edges[0, j, b]
                test = np.flatnonzero((one >= 0) & (two >= 0) & allowed)
                if not len(test):
                    break
                x, y = one[test], two[test]
                both = self.piece_ids(self.hashes[x] * _POWER[self.lengths[y]] + self.hashes[y])
                score = self.scores[both]
                two_score = self.scores[self.edges[0, j - 1, b[test]]] if j else _NEVER
                allowed[test] = ~((both >= 0) & (score > one_score[test]) & (score >= two_score))
        return allowed

    def segmented(self, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words of one length (a row of code points each), and how many each word has."""
        n, length = letters.shape
        found = [self.piece_ids(_spans(letters, k)) for k in range(1, min(length, self.longest) + 1)]
        last = np.full((n, length + 1), self.size, dtype=np.int32)
        back = np.ones((n, length + 1), dtype=np.int64)
        for end in range(1, length + 1):
            ending = np.stack([found[k - 1][:, end - k] for k in range(1, min(end, self.longest) + 1)])
            k, rows = np.nonzero(ending >= 0)
            piece, k = ending[k, rows], k + 1
            allowed = k == end
            later = np.flatnonzero(~allowed)
            allowed[later] = self.follow(last[rows[later], end - k[later]], piece[later])
            last[rows[allowed], end] = piece[allowed]
            back[rows[allowed], end] = k[allowed]
        ids = np.full((n, length), -1, dtype=np.int32)
        end, rows = np.full(n, length), np.arange(n)
        while len(rows):
            start = end[rows] - back[rows, end[rows]]
            piece = last[rows, end[rows]]
            ids[rows, start] = np.where(piece == self.size, self.size + letters[rows, start], piece)
            end[rows] = start
            rows = rows[start > 0]
        return ids[ids >= 0], (ids >= 0).sum(axis=1)

    def encoded(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one text after another, and how many each has; null is an empty text."""
        strings = [x or "" for x in texts.to_pylist()]
        sizes = np.array([len(x) + self.prefix if x else 0 for x in strings], dtype=np.int64)
        mark = " " if self.prefix else ""
        letters = np.frombuffer("".join(mark + x for x in strings if x).encode("utf-32-le"), dtype=np.uint32).astype(np.int64)
        if not len(letters):
            return np.zeros(0, dtype=np.int32), sizes
        letters[letters == 32] = SPACE
        space = letters == SPACE
        begins = space.copy()
        begins[1:] &= ~space[:-1]
        if self.newline_alone:
            line = letters == 10
            begins |= line
            begins[1:] |= line[:-1]
        text_starts = np.cumsum(sizes) - sizes
        begins[text_starts[sizes > 0]] = True
        starts = np.flatnonzero(begins)
        lengths = np.diff(np.append(starts, len(letters)))
        place = np.arange(len(letters)) - np.repeat(starts, lengths)
        values = mix(letters.astype(np.uint64)) * _powers(int(lengths.max()))[place]
        hashes = mix(np.add.reduceat(values, starts) + lengths.astype(np.uint64))
        words, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.words) > KNOWN_WORDS:
            self.known_words()
        at = np.minimum(np.searchsorted(self.words, words), max(len(self.words) - 1, 0))
        new = self.words[at] != words if len(self.words) else np.ones(len(words), dtype=bool)
        self._learn(letters, starts[first[new]], lengths[first[new]], words[new])
        at = np.searchsorted(self.words, words)[which]
        counts = self.word_ends[at] - self.word_starts[at]
        ids = self.word_ids[_ranges(self.word_starts[at], counts)]
        ends = np.concatenate([[0], np.cumsum(counts)])
        bounds = ends[np.searchsorted(starts, np.append(text_starts, len(letters)))]
        return ids, np.diff(bounds)

    def _learn(self, letters: np.ndarray, starts: np.ndarray, lengths: np.ndarray, words: np.ndarray) -> None:
        if not len(words):
            return
        second = letters[np.minimum(starts + 1, len(letters) - 1)]
        stepwise = (lengths > LONG_WORD) | (lengths > 1) & (second == SPACE)
        ids, counts, order = [], [], []
        for length in np.unique(lengths[~stepwise]).tolist():
            same = np.flatnonzero((lengths == length) & ~stepwise)
            for some in np.array_split(same, -(-len(same) * length // 400_000)):
                found, n = self.segmented(letters[starts[some][:, None] + np.arange(length)])
                ids.append(found)
                counts.append(n)
                order.append(some)
        for i in np.flatnonzero(stepwise).tolist():
            found = self.merged("".join(map(chr, letters[starts[i] : starts[i] + lengths[i]].tolist())), keep=1)
            ids.append(np.array(found, dtype=np.int32))
            counts.append(np.array([len(found)]))
            order.append(np.array([i]))
        ids, counts = self._with_bytes(np.concatenate(ids), np.concatenate(counts))
        words = words[np.concatenate(order)]
        ends = np.cumsum(counts) + len(self.word_ids)
        words, starts, ends = (
            np.concatenate(x) for x in ((self.words, words), (self.word_starts, ends - counts), (self.word_ends, ends))
        )
        order = np.argsort(words)
        self.words, self.word_starts, self.word_ends = words[order], starts[order], ends[order]
        self.word_ids = np.concatenate([self.word_ids, ids])

    def _with_bytes(self, ids: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Characters without a piece become the ids of their UTF-8 bytes."""
        odd = np.flatnonzero(ids >= self.size)
        if not len(odd):
            return ids, counts
        spelled = [chr(x).encode() for x in (ids[odd] - self.size).tolist()]
        repeats = np.ones(len(ids), dtype=np.int64)
        repeats[odd] = [len(x) for x in spelled]
        ends = np.cumsum(repeats)
        wide = np.repeat(ids, repeats)
        wide[_ranges(ends[odd] - repeats[odd], repeats[odd])] = self.bytes[np.frombuffer(b"".join(spelled), dtype=np.uint8)]
        places = np.concatenate([[0], ends])
        return wide, np.diff(places[np.concatenate([[0], np.cumsum(counts)])])

    def decoded(self, ids: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """UTF-8 bytes of all texts, one after another, and where each starts (with the end as last)."""
        sizes = self.spelled[ids + 1] - self.spelled[ids]
        data = self.spelling[_ranges(self.spelled[ids], sizes)]
        bounds = np.concatenate([[0], np.cumsum(sizes)])[np.concatenate([[0], np.cumsum(counts)])]
        if self.prefix:
            firsts = bounds[:-1][np.diff(bounds) > 0]
            firsts = firsts[data[firsts] == 32]
            data = np.delete(data, firsts)
            bounds = bounds - np.searchsorted(firsts, bounds)
        return data, bounds


_POWER = np.cumprod(np.concatenate([[_U(1)], np.full(64, _STEP)]))


@functools.cache
def _powers(n: int) -> np.ndarray:
    return np.cumprod(np.full(n, 0x9E3779B97F4A7C15, dtype=np.uint64)) if n > 64 else _powers(65)[:64]


def _spans(letters: np.ndarray, length: int) -> np.ndarray:
    """Hash of the `length` characters from each place of each row."""
    values = mix(letters.astype(np.uint64))
    width = letters.shape[1] - length + 1
    total = values[:, :width]
    for k in range(1, length):
        total = total * _STEP + values[:, k : k + width]
    return total


def _ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each start, `counts` of them."""
    ends = np.cumsum(counts)
    return np.arange(int(ends[-1]) if len(ends) else 0) + np.repeat(starts - (ends - counts), counts)


@functools.lru_cache(maxsize=4)
def piece_table(model_file: str) -> PieceTable:
    with open(model_file, "rb") as file:
        return PieceTable(file.read())


def encoded(documents: DataFrame, model_file: str, keep: Sequence[str] = ()) -> DataFrame:
    """One row per document: `doc_id`, token ids `tokens`, `n_tokens`, and whether the text comes back from them.

    The driver reads the model file; tasks get its pieces with the job. Null and empty texts have no
    tokens. `restored` is false only for texts with the character U+2581, which the model reads as a
    space. Texts are encoded whole, rows in any number and order; the columns named in `keep` come last, as
    they are, and others aren't looked at.
    """
    table = piece_table(model_file)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, "text", 2_000_000):
                ids, counts = table.encoded(piece.column("text"))
                data, bounds = table.decoded(ids, counts)
                source, offsets = text_bytes(piece.column("text"))
                if np.array_equal(bounds, offsets) and np.array_equal(data, source):
                    same = np.ones(len(counts), dtype=bool)
                else:
                    same = np.array([
                        np.array_equal(data[bounds[i] : bounds[i + 1]], source[offsets[i] : offsets[i + 1]])
                        for i in range(len(counts))
                    ])
                tokens = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32), ids)
                yield pa.RecordBatch.from_arrays(
                    [piece.column("doc_id"), tokens, pa.array(counts), pa.array(same), *(piece.column(c) for c in keep)],
                    ["doc_id", "tokens", "n_tokens", "restored", *keep],
                )

    kept = "".join(f", `{c}` {documents.schema[c].dataType.simpleString()}" for c in keep)
    schema = f"doc_id long, tokens array<int>, n_tokens long, restored boolean{kept}"
    return documents.select("doc_id", "text", *keep).mapInArrow(encode, schema)


def decoded(rows: DataFrame, model_file: str) -> DataFrame:
    """`doc_id` and `text` from rows with `doc_id` and `tokens`; null tokens give a null text.

    Bytes that aren't UTF-8, as wrong ids can give, become U+FFFD.
    """
    table = piece_table(model_file)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                piece = batch.slice(start, 256)
                texts = []
                for tokens in piece.column("tokens").to_pylist():
                    ids = np.array(tokens or [], dtype=np.int64)
                    texts.append(None if tokens is None else table.decoded(ids, np.array([len(ids)]))[0].tobytes().decode(errors="replace"))
                yield pa.RecordBatch.from_arrays([piece.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    return rows.select("doc_id", "tokens").mapInArrow(decode, "doc_id long, text string")
