"""Conversations cut into training windows of a limited size.

Turns arrive in order, and prefix sums of their tokens tell which turns fit into a
window: a window never cuts a turn. Each window starts with the conversation's
system turn, repeats the last turns before it as far as a limit for history
allows, and goes on with new turns. Only new assistant turns count for the loss;
repeated ones are masked, so each is learnt once.

Control strings inside texts are escaped, so that a text can't end its turn, and
``read_back`` gives the original turns. Rows are streamed in the order of
conversation and turn; a task holds one window and its history, never a whole
conversation.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstar.llm import bpe
from orderstar.llm.words import split_words, with_results

#: What common chat templates use as marks, after its first character and any backslashes.
CONTROL = r"([<\[])(\\*)(/?s>|/?INST\]|<SYS>>|</SYS>>|\|[a-z_]+\|>)"
#: One turn of the template: role and text between marks.
TURN = re.compile(r"<s>(.*?)\n(.*?)</s>\n", re.DOTALL)
SYSTEM, LEARNT = "system", "assistant"


class Turn(NamedTuple):
    role: str
    text: str


def escape(text: str) -> str:
    """Puts one more backslash into each control string."""
    return re.sub(CONTROL, r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return re.sub(CONTROL.replace(r"(\\*)", r"\\(\\*)"), r"\1\2\3", text)


def read_back(formatted: str) -> list[Turn]:
    """The turns of a window, as they were before formatting."""
    plain = lambda role: re.sub(r"\\(.)", lambda mark: "\n" if mark[1] == "n" else mark[1], role)
    return [Turn(plain(role), unescape(text)) for role, text in TURN.findall(formatted)]


def write(turns: list[Turn], repeated: int) -> tuple[str, list[dict[str, int]]]:
    """The formatted window, and where the texts of its new assistant turns lie."""
    formatted, spans, at = [], [], 0
    for i, turn in enumerate(turns):
        head, text = f"<s>{turn.role.replace('\\', '\\\\').replace('\n', '\\n')}\n", escape(turn.text)
        if i >= repeated and turn.role == LEARNT:
            spans.append({"start": at + len(head), "end": at + len(head) + len(text)})
        formatted.append(f"{head}{text}</s>\n")
        at += len(formatted[-1])
    return "".join(formatted), spans


class Cutter:
    """Takes one conversation turn by turn and gives its windows."""

    def __init__(self, budget: int, history: int):
        self.budget, self.history = budget, history
        self.system: list[Turn] = []
        self.turns: list[Turn] = []  # those of the last window that history may repeat, then the new ones
        self.sums = [0]  # tokens before each of them and after the last
        self.old = self.system_tokens = 0

    def add(self, turn: Turn, size: int) -> Iterator[tuple[str, int, list]]:
        if len(self.turns) > self.old and self.system_tokens + self.sums[-1] + size > self.budget:
            yield self.window()
            # History is what still fits of the last turns, and gives way to a long new turn.
            room = min(self.history, self.budget - self.system_tokens - size)
            first = bisect_left(self.sums, self.sums[-1] - max(room, 0))
            self.turns, sums = self.turns[first:], self.sums[first:]
            self.sums, self.old = [s - sums[0] for s in sums], len(self.turns)
        self.turns.append(turn)
        self.sums.append(self.sums[-1] + size)

    def window(self) -> tuple[str, int, list]:
        repeated = len(self.system) + self.old
        result = write(self.system + self.turns, repeated)
        if not self.system and self.turns[0].role == SYSTEM and not self.old:
            self.system, self.system_tokens = self.turns[:1], self.sums[1]
            self.turns, self.sums = self.turns[1:], [s - self.sums[1] for s in self.sums[1:]]
        return result[0], repeated, result[1]


def training_windows(turns: DataFrame, budget: int = 1024, history: int = 256, vocabulary: bpe.Model | None = None) -> DataFrame:
    """Windows of each conversation in ``turns`` (conv_id, turn, role, text).

    Returns ``conv_id``, ``window`` (its number), ``text``, ``repeated`` (how many of
    its turns earlier windows hold) and ``loss`` (spans of characters to learn). A
    window has at most ``budget`` tokens of the vocabulary (words without one) unless
    one turn with the system turn is longer. Null roles and texts are empty; turns with equal numbers are ordered by
    role and text, null numbers come first; repeated rows are turns of their own.
    Only a system turn that comes first is kept in all windows."""
    order = ["conv_id", "turn", "role", "text"]
    rows = turns.select("conv_id", "turn", *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")))
    count = lambda texts: np.diff((bpe.encode(vocabulary, texts).offsets if vocabulary else split_words(texts).starts))
    counted = with_results(rows, lambda texts: [count(texts)], "size long", "text", ("conv_id", "turn", "role", "text"))
    schema = pa.schema([("conv_id", pa.int64()), ("window", pa.int64()), ("text", pa.string()), ("repeated", pa.int64()), ("loss", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, cutter, number, done, size = None, None, 0, [], 0
        batch_of = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

        def windows() -> Iterator[tuple]:
            nonlocal current, cutter, number
            for batch in batches:
                for conversation, role, text, tokens in zip(*(batch.column(i).to_pylist() for i in (0, 2, 3, 4))):
                    if cutter is None or conversation != current:
                        if cutter:
                            yield current, number, *cutter.window()
                        current, cutter, number = conversation, Cutter(budget, history), 0
                    for window in cutter.add(Turn(role, text), tokens):
                        yield current, number, *window
                        number += 1
            if cutter:
                yield current, number, *cutter.window()

        for window in windows():
            done.append(window)
            size += len(window[2])
            if size > 4 << 20:
                yield batch_of(done)
                done, size = [], 0
        if done:
            yield batch_of(done)

    dealt = counted.repartition("conv_id").sortWithinPartitions(*order)
    return dealt.mapInArrow(cut, "conv_id long, window long, text string, repeated long, loss array<struct<start:long,end:long>>")


def conversation_digests(turns: DataFrame, budget: int = 1024, history: int = 256, vocabulary: bpe.Model | None = None) -> DataFrame:
    """For each conversation, digests of its turns and of what counts for the loss, read back from its windows."""
    schema = "conv_id long, window long, n_turns long, turns string, learnt string, chars long"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                new = read_back(row["text"])[row["repeated"] :]
                learnt = "".join(unescape(row["text"][span["start"] : span["end"]]) for span in row["loss"])
                rows.append((row["conv_id"], row["window"], len(new), "".join(f"{t.role}\n{t.text}\n" for t in new), learnt, len(row["text"])))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=["conv_id", "window", "n_turns", "turns", "learnt", "chars"])

    windows = training_windows(turns, budget, history, vocabulary).mapInArrow(read, schema)
    joined = lambda name: F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("window", name))), lambda w: w[name]), "")
    whole = windows.groupBy("conv_id").agg(F.sum("n_turns").alias("n_turns"), joined("turns").alias("turns"), joined("learnt").alias("learnt"), F.sum("chars").alias("formatted_chars"))
    return whole.select(
        "conv_id", "n_turns", F.sha2("turns", 256).alias("turns_sha256"), F.length("learnt").cast("long").alias("loss_chars"),
        F.sha2("learnt", 256).alias("loss_sha256"), "formatted_chars",
    )
