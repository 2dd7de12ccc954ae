"""Conversations as training texts, with the spans that a model should learn."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerlytics.llm.templates import compile_template, unescape

#: Marks each turn, and has the model learn what assistants say.
TEMPLATE = (
    "{% for turn in turns %}<|im_start|>{{ turn.role | escape }}<|im_sep|>"
    "{% if turn.role == 'assistant' %}{% generation %}{{ turn.text | escape }}{% endgeneration %}"
    "{% else %}{{ turn.text | escape }}{% endif %}<|im_end|>{% endfor %}"
)
PART_CHARS = 1_000_000
_PARTS = "conv_id long, part long, text string, learned array<struct<start: long, end: long>>"


def formatted(conversations: DataFrame, template: str = TEMPLATE) -> DataFrame:
    """The rendered conversations: `conv_id`, `part`, `text` and the spans of the text to be `learned`.

    Rows of a conversation go by turn, and by role and text where turns are equal; repeated rows stay. A
    null turn comes first, a null role or text is empty. The template gets them as `turns`, one after
    another. A text longer than a million characters goes on in further parts, in order within the
    partition, so that no task holds a whole long conversation.
    """
    compile_template(template)  # so that mistakes show here

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run = compile_template(template)
        for conv_id, rows in groupby((row for batch in batches for row in batch.to_pylist()), key=lambda row: row["conv_id"]):
            part, texts, spans, size = 0, [], [], 0
            turns = ({"role": row["role"] or "", "text": row["text"] or ""} for row in rows)
            for text, learned in run({"turns": turns}):
                if size and size + len(text) > PART_CHARS:
                    yield _part(conv_id, part, texts, spans)
                    part, texts, spans, size = part + 1, [], [], 0
                if learned:
                    spans.append({"start": size, "end": size + len(text)})
                texts.append(text)
                size += len(text)
            yield _part(conv_id, part, texts, spans)

    rows = conversations.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", "role", "text")
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.select("conv_id", "role", "text").mapInArrow(_joined(render), _PARTS)


def _part(conv_id: int | None, part: int, texts: list[str], spans: list[dict]) -> dict:
    return {"conv_id": conv_id, "part": part, "text": "".join(texts), "learned": spans}


_ARROW = pa.schema([
    ("conv_id", pa.int64()), ("part", pa.int64()), ("text", pa.string()),
    ("learned", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
])
_DIGESTS = pa.schema([
    ("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
    ("loss_sha256", pa.string()), ("formatted_chars", pa.int64()),
])


def _joined(rows, schema: pa.Schema = _ARROW):
    """The function's rows as batches of about a million characters."""

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for row in rows(source):
            held.append(row)
            size += len(row.get("text", "")) + 100
            if size > PART_CHARS:
                yield pa.RecordBatch.from_pylist(held, schema)
                held, size = [], 0
        yield pa.RecordBatch.from_pylist(held, schema)

    return batches


def digests(conversations: DataFrame) -> DataFrame:
    """What can be read back from the formatted conversations, as one row of counts and checksums each.

    `n_turns` and `turns_sha256` (of role, line feed, text, line feed for each turn) show that turns
    survive; `loss_chars` and `loss_sha256` cover what is to be learned; `formatted_chars` is the length.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        parts = (row for batch in batches for row in batch.to_pylist())
        for conv_id, rows in groupby(parts, key=lambda row: row["conv_id"]):
            turns, loss, rest = hashlib.sha256(), hashlib.sha256(), ""
            n_turns = loss_chars = chars = 0
            for row in rows:
                chars += len(row["text"])
                for span in row["learned"]:
                    learned = unescape(row["text"][span["start"] : span["end"]])
                    loss.update(learned.encode())
                    loss_chars += len(learned)
                *ended, rest = (rest + row["text"]).split("<|im_end|>")
                for turn in ended:
                    role, text = turn.removeprefix("<|im_start|>").split("<|im_sep|>")
                    turns.update(f"{unescape(role)}\n{unescape(text)}\n".encode())
                    n_turns += 1
            yield {
                "conv_id": conv_id, "n_turns": n_turns, "turns_sha256": turns.hexdigest(), "loss_chars": loss_chars,
                "loss_sha256": loss.hexdigest(), "formatted_chars": chars,
            }

    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return formatted(conversations).mapInArrow(_joined(read, _DIGESTS), schema)
