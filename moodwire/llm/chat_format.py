"""Chat turns as training text that a deterministic parser reads back unchanged.

A turn is its text between control strings that tell its role::

    <<SYS>>be brief<</SYS>>[INST]hello[/INST]<s>hi</s>[ROLE]tool[TEXT]42[/ROLE]

Control strings inside a text get a backslash after their first character, which
the parser takes off again, so that only the template's own ones stand as such. Each
turn is parsed again and compared with its source. A turn's text ends
at its own closing string, so a conversation's text is its turns' texts in order,
and no conversation has to fit in one row or in memory.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FRAMES = {"system": ("<<SYS>>", "<</SYS>>"), "user": ("[INST]", "[/INST]"), "assistant": ("<s>", "</s>")}
OTHER, OTHER_TEXT, OTHER_END = "[ROLE]", "[TEXT]", "[/ROLE]"
_CONTROL = [*(s for frame in FRAMES.values() for s in frame), OTHER, OTHER_TEXT, OTHER_END]
_PLAIN = re.compile("|".join(rf"{re.escape(c[0])}(?=\\*{re.escape(c[1:])})" for c in _CONTROL))
_ESCAPED = re.compile("|".join(rf"(?<={re.escape(c[0])})\\(?=\\*{re.escape(c[1:])})" for c in _CONTROL))
_OPENING = re.compile("|".join(re.escape(s) for s in [*(a for a, _ in FRAMES.values()), OTHER]))
_ROLES = {opening: (role, closing) for role, (opening, closing) in FRAMES.items()}


def escape(text: str) -> str:
    return _PLAIN.sub(lambda m: m.group() + "\\", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub("", text)


def parse(formatted: str) -> list[tuple[str, str]]:
    """The turns ``(role, text)`` of a formatted text; raises ValueError where it breaks the grammar."""
    turns, at = [], 0
    while at < len(formatted):
        opening = _OPENING.match(formatted, at)
        if not opening:
            raise ValueError(f"no turn starts at character {at}")
        at = opening.end()
        role, closing = _ROLES.get(opening.group(), (None, OTHER_END))
        if role is None:
            end = formatted.index(OTHER_TEXT, at)
            role, at = unescape(formatted[at:end]), end + len(OTHER_TEXT)
        end = formatted.index(closing, at)
        turns.append((role, unescape(formatted[at:end])))
        at = end + len(closing)
    return turns


def render(role: str, text: str) -> tuple[str, int, int]:
    """A turn's formatted text, and where the trained part begins and how long it is (0 unless an assistant's)."""
    body = escape(text)
    opening, closing = FRAMES.get(role) or (OTHER + escape(role) + OTHER_TEXT, OTHER_END)
    formatted = opening + body + closing
    if parse(formatted) != [(role, text)]:
        raise ValueError("a turn can't be read back")
    return formatted, len(opening), len(body) if role == "assistant" else 0


def format_turns(turns: DataFrame) -> DataFrame:
    """``turns`` with ``formatted``, ``loss_start`` and ``loss_length`` (characters in ``formatted``).

    A null role or text counts as empty.
    """
    @F.pandas_udf("formatted string, loss_start int, loss_length int")
    def rendered(roles: pd.Series, texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([render(r or "", t or "") for r, t in zip(roles, texts, strict=True)],
                            columns=["formatted", "loss_start", "loss_length"])

    return turns.withColumn("_turn", rendered("role", "text")).select(*turns.columns, "_turn.*")


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reads formatted turns in order, a conversation after the other, and keeps only running digests."""
    state = None

    def row() -> dict:
        return dict(zip(_SUMMARY.names, (state["id"], state["turns"], state["all"].hexdigest(), state["trained"],
                                         state["loss"].hexdigest(), state["chars"]), strict=True))

    for batch in batches:
        done = []
        for conv, formatted, start, length in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if state is None or state["id"] != conv:
                if state:
                    done.append(row())
                state = {"id": conv, "turns": 0, "all": sha256(), "trained": 0, "loss": sha256(), "chars": 0}
            for role, text in parse(formatted):
                state["turns"] += 1
                state["all"].update(f"{role}\n{text}\n".encode())
            trained = unescape(formatted[start:start + length])
            state["trained"] += len(trained)
            state["loss"].update(trained.encode())
            state["chars"] += len(formatted)
        yield pa.RecordBatch.from_pylist(done, _SUMMARY)
    if state:
        yield pa.RecordBatch.from_pylist([row()], _SUMMARY)


_SUMMARY = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
                      ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])


def read_back(formatted: DataFrame) -> DataFrame:
    """Counts and digests of each conversation's turns and trained text, parsed from the formatted text.

    Turns with the same number follow by role and text. Rows without a
    conversation id form a conversation of their own.
    """
    return formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text") \
        .select("conv_id", "formatted", "loss_start", "loss_length").mapInArrow(
            _summaries, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
                        "formatted_chars long")
