"""SentencePiece encoding and decoding of whole texts, with the source of every piece.

A text is normalised by the model's character map: at each place the longest
entry that starts there is replaced, and every byte that comes out remembers the
byte it came from. Pieces are found in the normalised text and projected back
over that record, so each token names the bytes of the original text it stands for.

Merges never cross two characters that stand side by side in no piece, so a text
falls apart at such places, and chunks that repeat are encoded once.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Iterator
from heapq import heappop, heappush
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from orderstar.llm.words import with_results

#: Stands for a blank in the pieces.
BLANK = "▁"
#: Kinds of pieces in a model file.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
#: Characters of chunks that a task remembers before it starts afresh.
REMEMBERED = 8 << 20
#: Symbols in a run from which it is merged by itself.
LONG = 200
NO_RANK = 2**62

codecs.register_error("each byte", lambda error: ("�", error.start + 1))


def fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """The numbered fields of a protocol buffer message."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(message):
        key = number()
        size = {1: 8, 5: 4}.get(key & 7)
        if key & 7 == 0:
            yield key >> 3, number()
            continue
        size = number() if size is None else size
        yield key >> 3, message[at : at + size]
        at += size


def character_map(compiled: bytes) -> dict[str, str]:
    """The entries of a compiled character map: a double-array trie of UTF-8 keys, then their replacements.

    A unit holds a label in its low byte, a flag for a finished key in bit 8 and the
    distance to its children above; the value of a key is a place among the replacements."""
    if not compiled:
        return {}
    size = int.from_bytes(compiled[:4], "little")
    units, texts = np.frombuffer(compiled, "<u4", size // 4, 4).astype(np.int64), compiled[4 + size :]
    children = lambda at: at ^ ((units[at] >> 10) << ((units[at] & 512) >> 6))
    found, keys, places = {}, [b""], children(np.array([0]))
    while len(keys):
        label = np.arange(1, 256)
        target = places[:, None] ^ label
        parent, byte = np.nonzero((target < len(units)) & (units[np.minimum(target, len(units) - 1)] & (1 << 31 | 255) == label))
        nodes = target[parent, byte]
        keys = [keys[p] + bytes([b + 1]) for p, b in zip(parent, byte)]
        places = children(nodes)
        for i in np.flatnonzero(units[nodes] >> 8 & 1):
            start = int(units[places[i]] & 0x7FFFFFFF)
            found[keys[i].decode()] = texts[start : texts.index(b"\0", start)].decode()
    return found


class Normaliser:
    """Replaces the longest entries of a character map and records where each byte came from."""

    def __init__(self, spec: dict[int, int | bytes]):
        self.entries = character_map(spec.get(2, b""))
        self.prefix, self.squeeze, self.blanks = (bool(spec.get(i, 1)) for i in (3, 4, 5))
        self.longest = max(map(len, self.entries), default=0)
        one, more = ({re.escape(key[i]) for key in self.entries if len(key) > i and (i or len(key) == 1)} for i in (0, 1))
        starts = [f"[{''.join(sorted(one))}]"] * bool(one) + [f"[\\s\\S](?=[{''.join(sorted(more))}])"] * bool(more)
        self.candidate = re.compile("|".join(starts)) if starts else None

    def replaced(self, text: str) -> Iterator[tuple[str, str | None]]:
        """The text in parts: each with its replacement, or with none if it stays."""
        done = at = 0
        while self.candidate and (match := self.candidate.search(text, at)):
            start = match.start()
            key = next((k for n in range(self.longest, 0, -1) if (k := text[start : start + n]) in self.entries), None)
            at = start + len(key or " ")
            if key is not None:
                yield text[done:start], None
                yield key, self.entries[key]
                done = at
        yield text[done:], None

    def __call__(self, text: str) -> tuple[str, np.ndarray]:
        """The normalised text, and for each of its bytes and its end the place in the original text (UTF-8)."""
        written, source, at = [], [], 0
        for part, new in self.replaced(text):
            old = part.encode()
            written.append(old if new is None else new.encode())
            source.append(np.arange(at, at + len(old)) if new is None else np.full(len(written[-1]), at))
            at += len(old)
        octets, source = np.frombuffer(b"".join(written), np.uint8), np.append(np.concatenate(source), at)
        blank = octets == 32
        if self.squeeze:
            stays = ~blank | np.append(False, ~blank[:-1])[: len(blank)]
            last = np.flatnonzero(stays)
            if len(last) and blank[last[-1]]:
                source[-1] = source[last[-1]]
                stays[last[-1]] = False
            octets, source, blank = octets[stays], np.append(source[:-1][stays], source[-1]), blank[stays]
        normal = octets.tobytes().decode()
        if not normal:
            return "", source[-1:]
        if self.blanks:
            normal = normal.replace(" ", BLANK)
            source = np.repeat(source, np.append(np.where(blank, 3, 1), 1))
        if self.prefix:
            mark = BLANK if self.blanks else " "
            normal, source = mark + normal, np.append(np.full(len(mark.encode()), source[0]), source)
        return normal, source


class Model(NamedTuple):
    names: list[str]
    ranks: dict[tuple[int, int], tuple[int, int]]  # pairs of pieces that merge: their rank, equal for equal scores, and what they become
    keys: np.ndarray  # the same pairs, sorted
    values: np.ndarray  # and their ranks and pieces, in the order of keys
    points: np.ndarray  # characters that are pieces, sorted
    singles: np.ndarray  # and the ids of these
    sides: np.ndarray  # characters that stand side by side in some piece
    widths: np.ndarray  # bytes of each piece
    octets: list[int]  # the piece of each byte
    surfaces: pa.Array  # what each piece adds to a decoded text
    begin: int
    end: int
    unknown: int
    normaliser: Normaliser


def both(left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray | int:
    """Two numbers as one, which sorts like the pair."""
    return left << 32 | right


def load(path: str) -> Model:
    """Reads a byte-pair model file of SentencePiece."""
    with open(path, "rb") as file:
        parts = list(fields(file.read()))
    pieces = [dict(fields(value)) for number, value in parts if number == 1]
    trainer, normal = ({k: v for number, value in parts if number == wanted for k, v in fields(value)} for wanted in (2, 3))
    names, kinds = [piece[1].decode() for piece in pieces], [piece.get(3, NORMAL) for piece in pieces]
    if trainer.get(3) != 2 or set(kinds) - {NORMAL, UNKNOWN, CONTROL, BYTE}:
        raise ValueError(f"{path}: not a byte-pair model, or one with pieces of the user or unused ones")
    scores = [-float(np.frombuffer(piece.get(2, bytes(4)), "<f4")[0]) for piece in pieces]
    order = {score: rank for rank, score in enumerate(sorted(set(scores)))}
    ids = {names[i]: i for i, kind in enumerate(kinds) if kind == NORMAL}
    halves = ((name[:cut], name[cut:], i) for name, i in ids.items() for cut in range(1, len(name)))
    ranks = {(ids[a], ids[b]): (order[scores[i]], i) for a, b, i in halves if a in ids and b in ids}
    table = np.array(sorted((both(*pair), *value) for pair, value in ranks.items()), np.int64)
    singles = sorted((ord(name), i) for name, i in ids.items() if len(name) == 1)
    sides = {both(ord(a), ord(b)) for name in ids for a, b in zip(name, name[1:])}
    octets = {int(names[i][3:5], 16): i for i, kind in enumerate(kinds) if kind == BYTE}
    surface = {NORMAL: lambda name: name.replace(BLANK, " ").encode(), UNKNOWN: lambda _: trainer.get(44, " ⁇ ".encode()), CONTROL: lambda _: b"", BYTE: lambda name: bytes([int(name[3:5], 16)])}
    return Model(
        names, ranks, table[:, 0], table[:, 1:], *np.array(singles, np.int64).T, np.array(sorted(sides), np.int64), np.array([len(name.encode()) for name in names]),
        [octets[b] for b in range(256)] if octets else [], pa.array([surface[kind](name) for name, kind in zip(names, kinds)], pa.binary()),
        names.index(trainer.get(46, b"<s>").decode()), names.index(trainer.get(47, b"</s>").decode()), kinds.index(UNKNOWN), Normaliser(normal),
    )


def position(table: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Where each number stands in a sorted table, or -1."""
    at = np.minimum(np.searchsorted(table, wanted), len(table) - 1)
    return np.where(table[at] == wanted, at, -1)


def merge_long(model: Model, symbols: list[int]) -> list[int]:
    """The pieces of one long run: merges by rank, then from the left, taken from a heap."""
    after, before = [*range(1, len(symbols)), -1], [*range(-1, len(symbols) - 1)]
    agenda: list[tuple[int, int, int, int, int, int]] = []

    def offer(left: int, right: int) -> None:
        if left >= 0 and right >= 0 and (pair := (symbols[left], symbols[right])) in model.ranks:
            rank, made = model.ranks[pair]
            heappush(agenda, (rank, left, right, *pair, made))

    for i in range(len(symbols) - 1):
        offer(i, i + 1)
    while agenda:
        _, left, right, a, b, made = heappop(agenda)
        if (symbols[left], symbols[right]) == (a, b) and after[left] == right:
            symbols[left], symbols[right], after[left] = made, -1, after[right]
            if after[left] >= 0:
                before[after[left]] = left
            offer(before[left], left)
            offer(left, after[left])
    return [symbol for symbol in symbols if symbol >= 0]


def merge(model: Model, symbols: np.ndarray, part: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The pieces of many runs at once, and the number of each one's run.

    ``part`` numbers the run of each symbol, in ascending order. Every round merges one
    pair in each run, that of the lowest rank and of these the first."""
    inside = np.append(part[:-1] == part[1:], False)
    value = np.full(len(symbols), -1)
    value[inside] = position(model.keys, both(symbols[:-1], symbols[1:])[inside[:-1]])
    done = []
    while len(symbols):
        rank = np.where(value >= 0, model.values[value, 0], NO_RANK)
        starts = np.flatnonzero(np.diff(part, prepend=-1))
        sizes = np.diff(np.append(starts, len(part)))
        best = np.repeat(np.minimum.reduceat(rank, starts), sizes)
        over = best == NO_RANK
        done.append((symbols[over], part[over]))
        at = np.flatnonzero((rank == best) & ~over)
        at = at[np.diff(part[at], prepend=-1) != 0]
        symbols[at] = model.values[value[at], 1]
        stays = ~over
        stays[at + 1] = False
        moved = np.cumsum(stays) - 1
        symbols, part, value, at = symbols[stays], part[stays], value[stays], moved[at]
        near = np.concatenate((at, at[at > 0] - 1))
        value[near] = -1
        near = near[near + 1 < len(part)]
        near = near[part[near] == part[near + 1]]
        value[near] = position(model.keys, both(symbols[near], symbols[near + 1]))
    symbols, part = (np.concatenate(x) for x in zip(*done))
    order = np.argsort(part, kind="stable")
    return symbols[order], part[order]


class Chunks:
    """The pieces of every chunk of normalised text that a task has seen."""

    def __init__(self, model: Model):
        self.model = model
        self.forget()

    def forget(self) -> None:
        self.numbers: dict[str, int] = {}
        self.tokens, self.widths, self.starts, self.characters = *np.zeros((2, 0), np.int64), np.zeros(1, np.int64), 0

    def learn(self, chunks: list[str]) -> None:
        """Encodes chunks that are not known yet."""
        model, text = self.model, "".join(chunks)
        points = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.int64)
        chunk = np.repeat(np.arange(len(chunks)), np.fromiter(map(len, chunks), np.int64))
        single = position(model.points, points)
        symbols = np.where(single >= 0, model.singles[single], -1 - points)
        apart = np.append(True, (chunk[1:] != chunk[:-1]) | (position(model.sides, both(points[:-1], points[1:])) < 0))
        part, first = np.cumsum(apart) - 1, np.flatnonzero(apart)
        sizes = np.diff(np.append(first, len(part)))
        long = sizes > LONG
        short = ~long[part]
        found = [merge(model, symbols[short], part[short])] if short.any() else []
        for i in np.flatnonzero(long):
            pieces = np.array(merge_long(model, symbols[first[i] : first[i] + sizes[i]].tolist()))
            found.append((pieces, np.full(len(pieces), i)))
        symbols, part = (np.concatenate(x) for x in zip(*found))
        order = np.argsort(part, kind="stable")
        tokens, chunk = symbols[order], chunk[first[part[order]]]
        widths = model.widths[np.maximum(tokens, 0)]
        # A character without a piece is written in bytes, the last of which stands for it.
        other = np.flatnonzero(tokens < 0)
        octets = [chr(-1 - point).encode() for point in tokens[other].tolist()]
        widths[other] = [len(o) for o in octets]
        if model.octets:
            times = np.ones(len(tokens), np.int64)
            times[other] = widths[other]
            ends = np.cumsum(times) - 1
            at = np.concatenate([np.arange(end - len(o) + 1, end + 1) for end, o in zip(ends[other], octets)]) if octets else other
            spread = np.zeros(times.sum(), np.int64)
            spread[ends] = widths
            tokens, chunk, widths = np.repeat(tokens, times), np.repeat(chunk, times), spread
            tokens[at] = [model.octets[byte] for o in octets for byte in o]
        else:
            tokens[other] = model.unknown
        self.numbers.update(zip(chunks, range(len(self.numbers), len(self.numbers) + len(chunks))))
        self.starts = np.append(self.starts, len(self.tokens) + np.cumsum(np.bincount(chunk, minlength=len(chunks))))
        self.tokens, self.widths = np.append(self.tokens, tokens), np.append(self.widths, widths)
        self.characters += len(text)


class Encoded(NamedTuple):
    """Tokens of texts, begin and end ids included, and the bytes of the text each stands for."""

    tokens: pa.ListArray
    starts: pa.ListArray
    ends: pa.ListArray


class Encoder:
    """Encodes slices of texts and remembers the chunks it has seen."""

    def __init__(self, model: Model):
        self.model, self.chunks = model, Chunks(model)
        inner = {chr(side & 0xFFFFFFFF) for side in model.sides.tolist() if side >> 32 != ord(BLANK)}
        ends = "" if "\n" in "".join(model.names) else "\n"
        self.split = re.compile(r"[\s\S]+" if BLANK in inner else f"{BLANK}*[^{BLANK}{ends}]+|{BLANK}+|\n")

    def __call__(self, texts: pa.Array) -> Encoded:
        model, known = self.model, self.chunks
        if known.characters > REMEMBERED:
            known.forget()
        normal = [model.normaliser(text) for text in texts.to_pylist()]
        chunks = [self.split.findall(text) for text, _ in normal]
        if new := list({chunk for found in chunks for chunk in found if chunk not in known.numbers}):
            known.learn(new)
        tokens, starts, ends, sizes = [], [], [], [0]
        for found, (_, source) in zip(chunks, normal):
            codes = np.fromiter(map(known.numbers.__getitem__, found), np.int64, len(found))
            first = known.starts[codes]
            lengths = known.starts[codes + 1] - first
            total = np.cumsum(lengths)
            at = np.repeat(first - total + lengths, lengths) + np.arange(total[-1] if len(total) else 0)
            widths = known.widths[at]
            last = np.cumsum(widths)
            tokens.append(np.concatenate(([model.begin], known.tokens[at], [model.end])))
            starts.append(np.concatenate(([0], source[last - widths], source[-1:])))
            ends.append(np.concatenate(([0], source[last], source[-1:])))
            sizes.append(len(at) + 2)
        offsets = pa.array(np.cumsum(sizes), pa.int32())
        lists = lambda parts: pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(parts) if parts else [], pa.int32()))
        return Encoded(lists(tokens), lists(starts), lists(ends))


def decode(model: Model, tokens: pa.ListArray) -> pa.Array:
    """The text of each list of tokens; bytes that form no character become U+FFFD."""
    ids, offsets = tokens.flatten(), tokens.offsets.to_numpy() - tokens.offsets[0].as_py()
    joined = pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), model.surfaces.take(ids)), b"")
    texts = [text.decode(errors="each byte") for text in joined.to_pylist()]
    if model.normaliser.prefix:
        padded = np.append(ids.to_numpy(), [model.end, model.end])
        first = offsets[:-1] + (padded[offsets[:-1]] == model.begin)
        texts = [text[1:] if marked and text.startswith(" ") else text for text, marked in zip(texts, padded[first] != model.unknown)]
    return pa.array(texts, pa.string())


def encode_documents(docs: DataFrame, model: Model, text: str = "text", carry: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``tokens``, ``starts`` and ``ends`` (the bytes of the text that each token
    stands for) and ``decoded`` for each row.

    A null text counts as empty and has the begin and end tokens only. Strings of
    control tokens in a text are ordinary text."""
    encoder = None

    def compute(texts: pa.Array) -> list[pa.Array]:
        nonlocal encoder
        encoder = encoder or Encoder(model)
        coded = encoder(texts)
        return [*coded, decode(model, coded.tokens)]

    return with_results(docs, compute, "tokens array<int>, starts array<int>, ends array<int>, decoded string", text, carry)
