"""Format conversations as token ids with a loss mask, turn by turn.

Each turn becomes ``<turn>`` role ``<says>`` text ``</turn>``, where the three
marks are reserved ids beyond the vocabulary. Roles and texts are encoded apart
from each other, so no text can produce a mark. A text that spells a mark gets
backslashes before it, so the formatted conversation stays unambiguous when it
is shown as a string. The loss mask covers the texts of assistant turns.

Turns are encoded wherever their rows lie; a conversation's rows then meet in
order and are read as a stream, so that one of any length fits in memory.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

TURN, SAYS, END = MARKS = ("<turn>", "<says>", "</turn>")
LEARNED_ROLE = "assistant"
#: Backslashes that stand before a mark or at the end of a text.
BEFORE_MARK = r"(\\*)(<turn>|<says>|</turn>|\Z)"


def escape(text: str) -> str:
    """``text`` with every mark in it preceded by an odd number of backslashes.

    Backslashes before a mark or at the end are doubled, and a mark gets one
    more. A real mark after the text is thus preceded by an even number.
    """
    return re.sub(BEFORE_MARK, lambda found: 2 * found[1] + "\\" * bool(found[2]) + found[2], text)


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return re.sub(BEFORE_MARK, lambda found: found[1][:len(found[1]) // 2] + found[2], text)


class ChatCodec:
    """Encodes turns with a byte-level vocabulary and the reserved ids after it."""

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.marks = self.tokenizer.get_vocab_size() + np.arange(len(MARKS), dtype="<u4")

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(encoded.ids, dtype="<u4") for encoded in
                self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def decode(self, ids: np.ndarray) -> str:
        """The formatted string of ids, marks included."""
        places = np.flatnonzero(ids >= self.marks[0])
        parts, start = [], 0
        for place in places.tolist():
            parts += [self.tokenizer.decode(ids[start:place], skip_special_tokens=False),
                      MARKS[int(ids[place] - self.marks[0])]]
            start = place + 1
        return "".join(parts) + self.tokenizer.decode(ids[start:], skip_special_tokens=False)

    def turn(self, role: np.ndarray, text: np.ndarray, learned: bool) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a turn and its loss mask, the running sum of where the loss begins and ends."""
        turn, says, end = self.marks[:, None]
        ids = np.concatenate([turn, role, says, text, end])
        edges = np.zeros(len(ids) + 1, dtype=np.int8)
        if learned:
            edges[len(role) + 2] += 1
            edges[len(ids) - 1] -= 1
        return ids, np.cumsum(edges[:-1], dtype=np.int8)


@lru_cache(maxsize=2)
def chat_codec(definition: str) -> ChatCodec:
    return ChatCodec(definition)


def format_turns(conversations: DataFrame, tokenizer: str) -> DataFrame:
    """``conv_id, turn, ids, loss_mask`` for rows of ``conv_id, turn, role, text``.

    ``ids`` holds little-endian unsigned 32-bit integers and ``loss_mask`` a
    byte for each. The ids of a conversation are those of its rows in order of
    ``turn``. Null roles and texts are empty; a conversation without an id is
    one of its own; other columns are ignored. ``tokenizer`` is the content of
    a byte-level tokenizer file.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = chat_codec(tokenizer)
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                roles, texts = (column.fill_null("").to_pylist() for column in batch.columns[2:])
                turns = [codec.turn(role, text, name == LEARNED_ROLE) for name, role, text in zip(
                    roles, codec.encode([escape(role) for role in roles]),
                    codec.encode([escape(text) for text in texts]), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(1), pa.array([ids.tobytes() for ids, _ in turns]),
                     pa.array([mask.tobytes() for _, mask in turns])],
                    names=["conv_id", "turn", "ids", "loss_mask"])

    kinds = {field.name: field.dataType.simpleString() for field in conversations.schema}
    return conversations.select("conv_id", "turn", "role", "text").mapInArrow(
        run, f"conv_id {kinds['conv_id']}, turn {kinds['turn']}, ids binary, loss_mask binary")


def read_turns(formatted: DataFrame, tokenizer: str) -> DataFrame:
    """What formatted conversations say, a row each, read from their ids and masks alone.

    ``turns_sha256`` covers role, newline, text, newline of every turn;
    ``loss_chars`` and ``loss_sha256`` all text under the loss mask, without
    escapes; ``formatted_chars`` is the length of the formatted string. Turns
    with the same number are read in the order of their ids.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = chat_codec(tokenizer)
        turn, says, end = codec.marks
        done: list[tuple] = []
        current, turns, loss, counts = None, hashlib.sha256(), hashlib.sha256(), [0, 0, 0]

        def finished() -> tuple:
            return (current[0], counts[0], turns.hexdigest(), counts[1], loss.hexdigest(), counts[2])

        for batch in batches:
            for conv_id, ids, mask in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if current != (conv_id,):
                    if current:
                        done.append(finished())
                    current, turns, loss, counts = (conv_id,), hashlib.sha256(), hashlib.sha256(), [0, 0, 0]
                ids, mask = np.frombuffer(ids, "<u4"), np.frombuffer(mask, np.int8).astype(bool)
                middle = int(np.flatnonzero(ids == says)[0])
                if ids[0] != turn or ids[-1] != end:
                    raise ValueError(f"a turn of conversation {conv_id} is incomplete")
                role, text = (unescape(codec.decode(part)) for part in (ids[1:middle], ids[middle + 1:-1]))
                learned = unescape(codec.decode(ids[mask]))
                turns.update(f"{role}\n{text}\n".encode())
                loss.update(learned.encode())
                counts = [counts[0] + 1, counts[1] + len(learned), counts[2] + len(codec.decode(ids))]
            if done:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column) for column in zip(*done, strict=True)], names=names)
                done = []
        if current:
            yield pa.RecordBatch.from_pydict(
                {name: [value] for name, value in zip(names, finished(), strict=True)})

    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    kind = formatted.schema["conv_id"].dataType.simpleString()
    return (formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "ids")
            .select("conv_id", "ids", "loss_mask")
            .mapInArrow(run, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, "
                        "loss_sha256 string, formatted_chars long"))


def formatted_conversations(conversations: DataFrame, tokenizer: str) -> DataFrame:
    """Conversations formatted and read back, a row each."""
    return read_turns(format_turns(conversations, tokenizer), tokenizer)
