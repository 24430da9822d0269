"""Rebuilds chats from their event log and renders them as training text.

A log holds one event per row. Conversations are partitioned by id and sorted
by sequence number; a fold over the events applies streamed deltas, edits and
regenerations, and the final messages are rendered with turn markers and a loss
mask over what the assistant said.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>"
#: Strings with a meaning to this or other chat templates; inside texts they are escaped.
CONTROL = re.compile("|".join(map(re.escape, (TURN, SAYS, END, "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|im_start|>", "<|im_end|>"))))
LEARNED = "assistant"

FORMATTED = "conv_id long, n_turns long, formatted string, loss array<struct<start:int,end:int>>"


def escape(text: str) -> str:
    """Doubles backslashes and puts a single one into each control string."""
    return CONTROL.sub(lambda m: m[0][0] + "\\" + m[0][1:], text.replace("\\", "\\\\"))


def unescape(text: str) -> str:
    """The inverse of ``escape``."""
    return re.sub(r"\\(\\?)", r"\1", text)


class Chat:
    """One conversation's messages so far, as [turn, role, pieces of text]."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.messages = conv_id, []

    def apply(self, event: str, turn: int | None, role: str | None, text: str | None) -> None:
        if event == "message":
            self.messages.append([turn, role or "", [text or ""]])
            return
        at = next((n for n in reversed(range(len(self.messages))) if self.messages[n][0] == turn), None)
        if at is None:
            self.messages.append([turn, role or "", []])
            at = len(self.messages) - 1
        if event == "delta":
            self.messages[at][2].append(text or "")
        elif event == "edit":
            self.messages[at][2] = [text or ""]
        elif event == "regenerate":
            del self.messages[at + 1:]
            self.messages[at][2] = [text or ""]
        else:
            raise ValueError(f"unknown event {event!r}")

    def render(self) -> dict:
        out, at, loss = [], 0, []
        for _, role, pieces in self.messages:
            head, text = TURN + escape(role) + SAYS, escape("".join(pieces))
            if role == LEARNED:
                loss.append({"start": at + len(head), "end": at + len(head) + len(text)})
            out += [head, text, END]
            at += len(head) + len(text) + len(END)
        return {"conv_id": self.conv_id, "n_turns": len(self.messages), "formatted": "".join(out), "loss": loss}


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """(role, text) of every turn of a rendered chat."""
    turns = [t.split(SAYS) for t in formatted.replace(TURN, "").split(END)[:-1]]
    return [(unescape(role), unescape(text)) for role, text in turns]


def format_chats(events: DataFrame) -> DataFrame:
    """Final chats as training text: conv_id, n_turns, formatted, loss (spans of code points to learn from).

    ``events`` has conv_id, seq, event, turn, role and text; other columns are
    ignored. Events: ``message`` adds a message, ``delta`` appends to the latest
    message of its turn, ``edit`` replaces that message's text, ``regenerate``
    does so and drops all later messages. The last three start a message where
    their turn has none. Null text and role count as empty. Events with equal
    seq apply in order of turn, event, role and text, nulls first; repeated rows
    apply repeatedly. A task holds one conversation's final messages at a time,
    never its events.
    """

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("formatted", pa.string()),
                           ("loss", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))])
        chat, done = None, []
        for batch in batches:
            for conv_id, event, turn, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "event", "turn", "role", "text")), strict=True):
                if chat is None or chat.conv_id != conv_id:
                    done += [chat.render()] if chat else []
                    chat = Chat(conv_id)
                chat.apply(event, turn, role, text)
                if len(done) >= 500:
                    yield pa.RecordBatch.from_pylist(done, schema=kinds)
                    done = []
        if chat:
            yield pa.RecordBatch.from_pylist([*done, chat.render()], schema=kinds)

    order = ["conv_id", "seq", "turn", "event", "role", "text"]
    return events.select(*order).repartition("conv_id").sortWithinPartitions(*order).mapInArrow(fold, FORMATTED)


def chat_digests(turns: DataFrame) -> DataFrame:
    """Formats final chat turns (conv_id, turn, role, text) and returns digests read back from the rendered text.

    Per conversation: n_turns, a digest of all roles and texts, length and digest
    of what the loss mask covers, and the length of the rendered text.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                turns = read_turns(row["formatted"])
                learned = "".join(unescape(row["formatted"][s["start"]:s["end"]]) for s in row["loss"])
                out.append({"conv_id": row["conv_id"], "n_turns": len(turns),
                            "turns_sha256": hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest(),
                            "loss_chars": len(learned), "loss_sha256": hashlib.sha256(learned.encode()).hexdigest(),
                            "formatted_chars": len(row["formatted"])})
            if out:
                yield pa.RecordBatch.from_pylist(out)

    events = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").alias("seq"), F.lit("message").alias("event"), "turn", "role", "text")
    return format_chats(events).mapInArrow(
        digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
