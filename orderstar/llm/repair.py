"""Repairs the turn structure of conversations with the cheapest edits.

A sound conversation is empty, or an optional system turn followed by pairs of a
user and an assistant turn. Turns are kept, given another role, deleted or
inserted, each at a price; blank and repeated turns must go.

What the turns from some place on still cost, for each role that may come before
them, is a short vector, and few vectors exist once their least entry is taken
out. All of them, and what every block of a few turns makes of each, are computed
beforehand. A conversation is then read from its end in blocks, one lookup each,
and afterwards from its start: each block is expanded backward once more, so that
among equally cheap edits the first in the order of their letters is found.
"""

from __future__ import annotations

from functools import cache
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderstar.llm.words import WHITE, with_results
from orderstar.operators.sequence import position_in_sequence
from orderstar.session import stored

#: A turn's letter: the initial of its role (o: another role), as a capital if its
#: text breaks off, or a digit in the same order if it must go. The blank fills blocks.
INITIALS = "suao"
LETTERS = INITIALS + INITIALS.upper() + "1234" + " "
#: What each edit costs: keep, give another role, delete, insert; and a text that breaks off.
KEEP, REROLE, DELETE, INSERT, BROKEN = 0, 2, 3, 2, 1
#: Places in a sound conversation: its start, after a system, a user and an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The place that a turn of each initial leads to, and the user or assistant turn that fits next.
FOLLOWS = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
FITS = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: Turns in a block.
BLOCK = 3
#: Turns that are numbered, and whose letters are gathered, together.
STRETCH = 4096


class Repair(NamedTuple):
    cost: int
    edits: str  # the initials of the edits, in order
    turns: list[tuple[int | None, str | None]]  # what is left: the turn it was and its new role, where there is one


def with_inserts(costs: list[int]) -> tuple[int, ...]:
    """The costs from each place on when turns may be inserted first."""
    for _ in FITS:
        costs = [min(cost, INSERT + costs[FITS[place]]) for place, cost in enumerate(costs)]
    return tuple(costs)


#: What is left to pay after the last turn: a conversation may end at its start or after an assistant turn.
AT_END = with_inserts([0, 99, 99, 0])


def choices(letter: str, place: int) -> list[tuple[str, int, int]]:
    """The edits that deal with a turn at a place: initial, cost and the place they lead to."""
    found = [("D", DELETE, place)]
    if not letter.isdigit():
        broken = BROKEN * letter.isupper()
        if (after := FOLLOWS.get((place, letter.lower()))) is not None:
            found.append(("K", KEEP + broken, after))
        found.append(("R", REROLE + broken, FITS[place]))
    return found


def before(letter: str, costs: tuple[int, ...]) -> tuple[int, ...]:
    """The costs from before a turn on, given those from after it on."""
    if letter == " ":
        return costs
    return with_inserts([min(price + costs[after] for _, price, after in choices(letter, place)) for place in range(4)])


class Tables(NamedTuple):
    vectors: list[tuple[int, ...]]
    blocks: np.ndarray  # by vector and block, the vector before the block
    costs: np.ndarray  # and what was taken out of it


@cache
def tables() -> Tables:
    """Every vector that can occur, less its least entry, and what each block makes of it."""
    vectors, numbers, single = [AT_END], {AT_END: 0}, []
    for vector in vectors:  # grows on the way, up to a few dozen
        row = []
        for letter in LETTERS:
            costs = before(letter, vector)
            rest = tuple(cost - min(costs) for cost in costs)
            if rest not in numbers:
                numbers[rest] = len(vectors)
                vectors.append(rest)
            row.append((numbers[rest], min(costs)))
        single.append(row)
    step, price = np.moveaxis(np.array(single), 2, 0)
    blocks, costs = np.arange(len(vectors))[:, None], np.zeros((len(vectors), 1), int)
    for _ in range(BLOCK):  # one more letter in front of every block
        costs = (costs[:, None, :] + price[blocks].transpose(0, 2, 1)).reshape(len(vectors), -1)
        blocks = step[blocks].transpose(0, 2, 1).reshape(len(vectors), -1)
    return Tables(vectors, blocks, costs)


@cache
def block_numbers() -> dict[str, int]:
    return {"".join(block): i for i, block in enumerate(product(LETTERS, repeat=BLOCK))}


def repair(letters: str) -> Repair:
    """The cheapest edits of a conversation given by its turns' letters; of equally
    cheap ones, those whose initials come first in the alphabet."""
    known, numbers = tables(), block_numbers()
    padded = " " * (-len(letters) % BLOCK) + letters
    blocks = [padded[i : i + BLOCK] for i in range(0, len(padded), BLOCK)]
    vectors, cost = [0], 0
    for block in reversed(blocks):
        number = numbers[block]
        cost += int(known.costs[vectors[-1], number])
        vectors.append(int(known.blocks[vectors[-1], number]))
    cost += known.vectors[vectors.pop()][START]
    edits: list[str] = []
    turns: list[tuple[int | None, str | None]] = []
    place, at = START, 0

    def insert() -> None:
        nonlocal place
        place = FITS[place]
        edits.append("I")
        turns.append((None, ROLES[place]))

    for block in blocks:
        columns = [known.vectors[vectors.pop()]]
        for letter in reversed(block):
            columns.append(before(letter, columns[-1]))
        for letter in block:
            costs, rest = columns.pop(), columns[-1]
            if letter == " ":
                continue
            at += 1
            while True:
                cheapest = [(edit, after) for edit, price, after in choices(letter, place) if price + rest[after] == costs[place]]
                if INSERT + costs[FITS[place]] != costs[place] or cheapest and cheapest[0][0] < "I":
                    break
                insert()
            edit, place = cheapest[0]
            edits.append(edit)
            if edit != "D":
                turns.append((at, ROLES[place] if edit == "R" else None))
    while AT_END[place]:
        insert()
    return Repair(cost, "".join(edits), turns)


def misplaced(letters: str) -> int:
    """Neighbouring turns whose roles don't follow one another in a sound conversation."""
    initials = letters.translate(str.maketrans(LETTERS[4:12], INITIALS * 2))
    return sum(pair not in ("su", "ua", "au") for pair in map("".join, zip(initials, initials[1:])))


def ordered_turns(turns: DataFrame) -> DataFrame:
    """``turns`` (conv_id, turn, role, text) with ``at``, their places from 1 on in each
    conversation, and the first ``fault`` of each: blank, duplicate, truncated or none.

    Null turn numbers come first, equal ones go by role and text. Null roles and texts
    are empty."""
    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
    rows = turns.select("conv_id", F.col("turn").cast("long"), text("role"), text("text"))
    order = [F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")]
    stretch = F.coalesce(F.floor(F.col("turn") / STRETCH), F.lit(-(2**62)))
    placed = stored(position_in_sequence(rows, ["conv_id"], order, stretch, "at"), "turns")
    first = placed.groupBy("conv_id", "role", F.sha2("text", 256).alias("digest")).agg(F.min("at").alias("at")).select("conv_id", "at", F.lit(True).alias("first"))
    end = F.right(F.rtrim("text", F.lit(WHITE)), F.lit(1))
    fault = (
        F.when(end == "", "blank")
        .when(F.col("first").isNull(), "duplicate")
        .when(~end.isin(".", "!", "?"), "truncated")
    )
    return placed.join(first, ["conv_id", "at"], "left").select("conv_id", "at", "turn", "role", "text", fault.alias("fault"))


def letter_of(role: Column, fault: Column) -> Column:
    initial = F.left(role, F.lit(1))
    initial = F.when(initial.isin(*INITIALS[:3]), initial).otherwise(INITIALS[3])
    return F.when(fault == "truncated", F.upper(initial)).when(fault.isNotNull(), F.translate(initial, INITIALS, LETTERS[8:12])).otherwise(initial)


def repairs(ordered: DataFrame) -> DataFrame:
    """The faults of each conversation of ``ordered_turns`` and its cheapest repair.

    Returns ``conv_id``; ``gaps``, turn numbers missing between the first and the last;
    ``blank``, ``duplicate``, ``truncated``, turns by their first fault; ``illegal``, neighbours
    whose roles don't follow one another; ``cost``; ``edits``, their initials in order;
    and ``turns``, what is left: places of turns, null for inserted ones, with their new
    roles, null for kept ones. Texts stay where they are: a task holds a letter for each
    turn of a conversation."""
    letters = lambda part, order: F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(order, part))), lambda x: x[part]), "")
    counts = [F.sum((F.col("fault") == name).cast("long")) for name in ("blank", "duplicate", "truncated")]
    names = ["blank", "duplicate", "truncated"]
    by_stretch = (
        ordered.withColumn("letter", letter_of(F.col("role"), F.col("fault")))
        .groupBy("conv_id", F.floor((F.col("at") - 1) / STRETCH).alias("stretch"))
        .agg(letters("letter", "at").alias("letters"), *(F.coalesce(count, F.lit(0)).alias(name) for count, name in zip(counts, names)))
    )
    whole = by_stretch.groupBy("conv_id").agg(letters("letters", "stretch").alias("letters"), *(F.sum(name).alias(name) for name in names))
    numbered = ordered.where("turn IS NOT NULL").groupBy("conv_id").agg((F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")).alias("gaps"))
    whole = whole.join(numbered, "conv_id", "left").withColumn("gaps", F.coalesce("gaps", F.lit(0)))

    def compute(conversations: pa.Array) -> list[pa.Array]:
        coded = conversations.dictionary_encode()
        found = [(misplaced(letters), *repair(letters)) for letters in coded.dictionary.to_pylist()]
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.list_(pa.struct([("at", pa.int64()), ("role", pa.string())]))]
        columns = list(zip(*found)) or [()] * 4
        columns[3] = [[{"at": at, "role": role} for at, role in turns] for turns in columns[3]]
        return [pa.array(column, kind).take(coded.indices) for column, kind in zip(columns, kinds)]

    results = "illegal long, cost long, edits string, turns array<struct<at:long,role:string>>"
    return with_results(whole, compute, results, "letters", ("conv_id", "gaps", *names))


def repaired_turns(ordered: DataFrame, repaired: DataFrame) -> DataFrame:
    """The turns of every conversation after its repair: ``conv_id``, ``turn`` (from 1 on),
    ``role`` and ``text``; inserted turns are empty."""
    left = repaired.select("conv_id", F.posexplode("turns").alias("turn", "new")).select("conv_id", (F.col("turn") + 1).cast("long").alias("turn"), "new.at", F.col("new.role").alias("new role"))
    old = ordered.select("conv_id", "at", "role", "text")
    return left.join(old, ["conv_id", "at"], "left").select("conv_id", "turn", F.coalesce("new role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))


def repair_report(turns: DataFrame) -> DataFrame:
    """For each conversation its faults, the cost and the edits of its repair, and a digest of what comes out."""
    ordered = ordered_turns(turns)
    found = stored(repairs(ordered), "repairs")
    lines = F.transform(F.array_sort(F.collect_list(F.struct("turn", "role", "text"))), lambda t: F.concat(t["role"], F.lit(":"), t["text"]))
    digests = repaired_turns(ordered, found).groupBy("conv_id").agg(F.sha2(F.array_join(lines, "\n"), 256).alias("repaired_sha256"))
    return found.join(digests, "conv_id", "left").select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", F.col("edits").alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )
