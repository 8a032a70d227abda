"""Format conversations for training with a finite-state machine over roles and a declarative template.

The template says which turn may follow which, which parts a turn is written in, and which of them are
learned. Turns are read in order, a conversation after the other, so memory does not grow with its length.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import ship_library

TEXT = "{text}"
ROLE = "{role}"
SEGMENTS = pa.list_(pa.struct([("text", pa.string()), ("loss", pa.bool_())]))


@dataclass(frozen=True)
class ChatTemplate:
    """How turns are written and in which order they may come.

    ``parts`` are written one after another for each turn; ``learned`` has the parts under the loss for
    each role. ``steps`` maps a state and a role to the next state; a conversation may end in one of the
    ``final`` states. The marks around texts begin with ``<|``, which no escaped text contains.
    """

    parts: tuple[str, ...] = ("<|im_start|>" + ROLE + "\n", TEXT, "<|im_end|>\n")
    learned: Mapping[str, frozenset[int]] = field(default_factory=lambda: {"assistant": frozenset({1})})
    start: str = "start"
    steps: Mapping[tuple[str, str], str] = field(default_factory=lambda: {
        ("start", "system"): "instructed",
        ("start", "user"): "asked",
        ("instructed", "user"): "asked",
        ("asked", "assistant"): "answered",
        ("answered", "user"): "asked",
    })
    final: frozenset[str] = frozenset({"answered"})

    def __post_init__(self) -> None:
        at = self.parts.index(TEXT)
        if not (self.parts[0].startswith("<|") and "".join(self.parts[at + 1 :]).startswith("<|")):
            raise ValueError("the marks before and after a text must begin with <|")

    def segments(self, role: str, text: str) -> list[tuple[str, bool]]:
        """The written parts of one turn, each with its loss flag."""
        learned = self.learned.get(role, frozenset())
        named = escape(role.replace("\\", "\\\\").replace("\n", "\\n"))
        return [(escape(text) if part == TEXT else part.replace(ROLE, named), i in learned) for i, part in enumerate(self.parts)]

    def read(self, formatted: str) -> list[tuple[str, str]]:
        """``(role, text)`` of every turn in ``formatted``, as they were before formatting."""
        groups = {TEXT: "(?P<text>.*?)", ROLE: "(?P<role>[^\n]*?)"}
        pattern = "".join(groups.get(x, re.escape(x)) for part in self.parts for x in re.split(r"(\{role\}|\{text\})", part))
        turns, end = [], 0
        for found in re.finditer(pattern, formatted, re.DOTALL):
            if found.start() != end:
                break
            role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(found["role"]))
            turns.append((role, unescape(found["text"])))
            end = found.end()
        if end != len(formatted):
            raise ValueError(f"no turn at character {end} of a formatted conversation")
        return turns


def escape(text: str) -> str:
    """``text`` without any ``<|``: one more backslash stands between the two signs."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def format_conversations(
    turns: DataFrame, template: ChatTemplate | None = None, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """``id, place, state, segments(text, loss)`` for every turn, those of a conversation together and in order.

    Turns are ordered by ``turn_col`` (NULL last), then role and text, and ``place`` counts them from 0. ``state``
    is the machine's state after the turn, or NULL from the first turn on that its role does not allow; such
    turns are written all the same. A NULL text or role is written as empty, repeated rows are turns of their
    own, rows without an id form one conversation, and an empty table gives no rows.
    """
    template = template or ChatTemplate()
    ship_library(turns.sparkSession)
    key_type = turns.schema[id_col].dataType.simpleString()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, place, state = object(), 0, None
        for batch in batches:
            places, states, written = [], [], []
            for key, role, text in zip(*(batch.column(c).to_pylist() for c in ("_id", "_role", "_text"))):
                if key != current:
                    current, place, state = key, 0, template.start
                state = template.steps.get((state, role))
                places.append(place)
                states.append(state)
                written.append([{"text": t, "loss": loss} for t, loss in template.segments(role, text)])
                place += 1
            yield pa.record_batch([batch.column("_id"), pa.array(places, pa.int64()), pa.array(states, pa.string()), pa.array(written, SEGMENTS)],
                                  names=[id_col, "place", "state", "segments"])

    empty = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    ordered = (
        turns.select(F.col(id_col).alias("_id"), F.col(turn_col).alias("_turn"), empty(role_col).alias("_role"), empty(text_col).alias("_text"))
        .repartition("_id").sortWithinPartitions("_id", F.col("_turn").asc_nulls_last(), "_role", "_text")
    )
    return ordered.mapInArrow(write, f"`{id_col}` {key_type}, place long, state string, segments array<struct<text: string, loss: boolean>>")


def conversation_digests(turns: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """One row per conversation, read back from its formatted text.

    ``turns_sha256`` is over role, line feed, text and line feed of every turn; ``loss_chars`` and ``loss_sha256``
    are over the texts under the loss. ``valid`` tells whether all turns came in an allowed order and
    ``complete`` whether the conversation also ends in a final state.
    """
    template = template or ChatTemplate()
    at = template.parts.index(TEXT)
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "valid", "complete"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.bool_(), pa.bool_()]

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        said, learned = hashlib.sha256(), hashlib.sha256()
        key, turns, loss_chars, chars, state = None, 0, 0, 0, None
        row = lambda: (key, turns, said.hexdigest(), loss_chars, learned.hexdigest(), chars, state is not None, state in template.final)
        for batch in batches:
            rows = []
            for next_key, place, next_state, segments in zip(*(c.to_pylist() for c in batch.columns)):
                if place == 0:
                    if turns:
                        rows.append(row())
                    said, learned = hashlib.sha256(), hashlib.sha256()
                    key, turns, loss_chars, chars = next_key, 0, 0, 0
                state = next_state
                formatted = "".join(s["text"] for s in segments)
                for role, text in template.read(formatted):
                    said.update(f"{role}\n{text}\n".encode())
                    turns += 1
                for i, s in enumerate(segments):
                    if s["loss"]:
                        text = unescape(s["text"]) if i == at else s["text"]
                        learned.update(text.encode())
                        loss_chars += len(text)
                chars += len(formatted)
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * len(names), kinds)], names=names)
        if turns:
            yield pa.record_batch([pa.array([v], t) for v, t in zip(row(), kinds)], names=names)

    return format_conversations(turns, template).mapInArrow(
        digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, valid boolean, complete boolean"
    )
