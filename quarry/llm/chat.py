"""Conversations as training windows within a token budget.

Running sums of turn tokens choose windows that begin and end with whole turns.
Every window repeats the system turn and a limited stretch of history; only
assistant texts that are new in a window count towards the loss.

A turn is written ``<|im_start|>role<|im_sep|>text<|im_end|>``. Control strings
inside roles and texts get a backslash after their first character, and one more
if they already had some, so that reading back takes exactly one away.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, MIDDLE, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
# Strings that chat models treat as control tokens.
CONTROLS = (START, MIDDLE, END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
_CONTROL = re.compile("|".join(rf"{re.escape(c[0])}(\\*){re.escape(c[1:])}" for c in CONTROLS))
_ESCAPED = re.compile("|".join(rf"{re.escape(c[0])}\\(\\*){re.escape(c[1:])}" for c in CONTROLS))
_TOKEN = re.compile(r"\w{1,6}|[^\w\s]")
_TURN = re.compile(re.escape(START) + "(.*?)" + re.escape(MIDDLE) + "(.*?)" + re.escape(END), re.DOTALL)

WINDOWS = "conv_id long, window int, formatted string, repeated_turns int, loss array<struct<start:int,end:int>>, n_tokens long"


def escape(text: str) -> str:
    return _CONTROL.sub(lambda m: m[0][0] + "\\" + m[0][1:], text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(lambda m: m[0][0] + m[0][2:], text)


def count_tokens(text: str) -> int:
    """An estimate: pieces of up to six letters or digits, and single signs."""
    return sum(1 for _ in _TOKEN.finditer(text))


def _window(conv_id, number: int, repeated: list, new: list) -> tuple:
    parts, loss, at = [], [], 0
    for k, (role, text, _) in enumerate(repeated + new):
        head = START + escape(role) + MIDDLE
        body = escape(text)
        if k >= len(repeated) and role == "assistant":
            loss.append({"start": at + len(head), "end": at + len(head) + len(body)})
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    return conv_id, number, "".join(parts), len(repeated), loss, sum(t[2] for t in repeated + new)


def format_chat(turns: DataFrame, budget: int = 2048, history: int = 512) -> DataFrame:
    """Cut conversations (conv_id, turn, role, text) into formatted windows.

    A window holds at most ``budget`` tokens, of which the repeated system turn
    and at most ``history`` tokens of the latest earlier turns are context; a
    longer single turn still stays whole, without history. Turns go by number,
    then by role and text; null roles and texts are empty, and rows without
    conv_id are one conversation. Turns are read as a sorted stream, so memory
    holds one window, however long a conversation is. ``loss`` gives ranges of
    code points in ``formatted``.
    """

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, number, system, past, new, out = (), 0, [], [], [], []
        for batch in batches:
            for conv_id, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "role", "text"))):
                turn = (role or "", text or "", count_tokens(text or "") + 4)
                if (conv_id,) != current:
                    if new:
                        out.append(_window(*current, number, past, new))
                    current, number, system, past, new = (conv_id,), 0, [], [], []
                elif new and sum(t[2] for t in past + new) + turn[2] > budget:
                    out.append(_window(*current, number, past, new))
                    if not number and new[0][0] == "system":
                        system, new = new[:1], new[1:]
                    room = min(history, budget - turn[2] - sum(t[2] for t in system))
                    recent = past[len(system) if number else 0 :] + new
                    past = []
                    while recent and recent[-1][2] <= room:
                        room -= recent[-1][2]
                        past.insert(0, recent.pop())
                    number, past, new = number + 1, system + past, []
                new.append(turn)
            yield _batch(out)
            out = []
        if new:
            yield _batch([_window(*current, number, past, new)])

    def _batch(rows: list[tuple]) -> pa.RecordBatch:
        span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        kinds = (pa.int64(), pa.int32(), pa.string(), pa.int32(), span, pa.int64())
        return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)], [c.split()[0] for c in WINDOWS.split(", ")])

    columns = turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", "role", "text")
    return columns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(windows, WINDOWS)


def read_back(formatted: DataFrame) -> DataFrame:
    """Parse windows back into conversations and sum them up, each turn once.

    Returns conv_id, n_turns, turns_sha256 (of role, new line, text, new line per
    turn), loss_chars and loss_sha256 (of the unescaped text under the loss
    ranges, joined) and formatted_chars (of all windows).
    """
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, sums, done = (), None, []

        def close() -> None:
            if current:
                n, turns, chars, loss, total = sums
                done.append((*current, n, turns.hexdigest(), chars, loss.hexdigest(), total))

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([r[k] for r in done], kind) for k, kind in enumerate(kinds)], names)

        for batch in batches:
            for conv_id, text, repeated, loss in zip(*(batch[c].to_pylist() for c in ("conv_id", "formatted", "repeated_turns", "loss"))):
                if (conv_id,) != current:
                    close()
                    current, sums = (conv_id,), [0, sha256(), 0, sha256(), 0]
                for k, turn in enumerate(_TURN.finditer(text)):
                    if k >= repeated:
                        sums[0] += 1
                        sums[1].update(f"{unescape(turn[1])}\n{unescape(turn[2])}\n".encode())
                for span in loss:
                    learnt = unescape(text[span["start"] : span["end"]])
                    sums[2] += len(learnt)
                    sums[3].update(learnt.encode())
                sums[4] += len(text)
            yield rows()
            done.clear()
        close()
        yield rows()

    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return formatted.repartition("conv_id").sortWithinPartitions("conv_id", "window").mapInArrow(read, schema)
