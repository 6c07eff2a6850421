"""How probable a text is, by logistic mixing of bit predictors learnt from the corpus.

A text is a row of bytes and an end mark, each spelled as a few yes-or-no choices
along a fixed code tree. For every choice there are predictions from hashed
contexts of several lengths: how often either answer followed that context in all
training texts. The predictions are combined in the logistic domain. A gate, the
number of longer contexts seen in training, picks their weights, and factors on
these are refined after every few choices. The choices multiply up to the text's probability.

Each text starts from the same weights and refines them to its end, so a score
depends on the text and the counts alone. Numpy takes one step of many texts at a time.

Counts are gathered from all training texts: each task adds up a table of fixed
size and sends the parts that it touched, and the sums go back to every task.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstar.llm.substrings import word_hashes
from orderstar.llm.words import Words, per_text, pieces, split_words, text_of, with_results
from orderstar.session import stored

#: Bytes of context of each predictor.
ORDERS = (2, 4, 6)
GAP = max(ORDERS)
#: Places in a predictor's table are 2 to this power.
TABLE_BITS = 22
SHARDS = 16
#: Bits of a packed byte or end mark.
FIELD = 9
END = 256
#: Frequent bytes of European languages in about their order; they get short codes.
FREQUENT = b" enthairosd\xc3ulcm.gpbf,wyv\xa9kzT\nEAxqOISH\xa8\xb3\xbcjNRDL10%&*!$|#\xa42"
#: Choices of each text that are laid out at a time, and bytes of text that are spelled at a time, about.
STRETCH, SLICE_BYTES = 128, 1 << 16
#: Bytes of text that are scored side by side: the more texts, the less each step costs. Their choices take some 20 times as much memory.
SCORED_BYTES = 4 << 20
#: Weights to start from, by the number of longer contexts that training has seen, and the rate of refinement.
WEIGHTS = np.array([[1.0, 0.0, 0.0], [0.2, 0.8, 0.0], [0.15, 0.5, 0.5]], np.float32)
#: Choices of a text between two refinements of its weights.
REFINED_EVERY = 8
RATE, HALF = np.float32(0.03), np.float32(0.5)
#: Steps of the stored log odds for one natural unit; the lowest number marks a context never seen.
SCALE, UNSEEN = 14, -128
#: By gate, predictor and stored log odds (as an unsigned byte), the weighted input; zero for a context never seen.
GATED = WEIGHTS[:, :, None] * np.where(np.arange(256) == 128, 0, np.arange(256, dtype=np.uint8).view(np.int8)).astype(np.float32) / SCALE
#: Most words whose counts are sent to every task; the others are joined.
SENT_WORDS = 1_000_000
MULTIPLIER = np.uint32(0x9E3779B1)


class Code(NamedTuple):
    node: np.ndarray  # the choices of all symbols, one after the other
    bit: np.ndarray
    start: np.ndarray  # by symbol
    length: np.ndarray


def code_tree() -> Code:
    weight = {symbol: 1e-4 for symbol in range(257)} | {symbol: 0.86**rank for rank, symbol in enumerate(FREQUENT)}
    heap = [(w, symbol, [(symbol, [])]) for symbol, w in weight.items()]
    heapq.heapify(heap)
    for node in range(256):
        low, high = heapq.heappop(heap), heapq.heappop(heap)
        leaves = [(s, [(node, bit), *path]) for bit, side in enumerate((low, high)) for s, path in side[2]]
        heapq.heappush(heap, (low[0] + high[0], 257 + node, leaves))
    paths = [path for _, path in sorted(heap[0][2])]
    length = np.array([len(p) for p in paths])
    node, bit = np.array([choice for p in paths for choice in p]).T
    # Spread over all bits, a node's number sets the places of its context apart.
    start = np.cumsum(length) - length
    return Code((node + 1).astype(np.uint32) * MULTIPLIER, bit.astype(np.int8), start, length)


class Choices(NamedTuple):
    bit: np.ndarray
    places: list[np.ndarray]  # by predictor, the place of each choice in its table
    count: np.ndarray  # by byte, the number of its choices


def all_bytes(texts: pa.Array) -> np.ndarray:
    """The bytes of all texts, one after the other."""
    large = texts.cast(pa.large_binary())
    _, offsets, data = large.buffers()
    ends = np.frombuffer(offsets, np.int64)[[large.offset, large.offset + len(large)]] if len(large) else (0, 0)
    return np.frombuffer(data or b"", np.uint8)[ends[0] : ends[1]]


def symbols(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and end marks of all texts, each greater by one, with a gap of zeros
    as long as the longest context before each text; and where each text's gap starts."""
    lengths = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
    starts = np.concatenate(([0], np.cumsum(lengths + 1 + GAP)))
    found = np.zeros(starts[-1], np.uint32)
    inner = np.ones(len(found), bool)
    inner[starts[:-1, None] + np.arange(GAP)] = False
    inner[starts[1:] - 1] = False
    found[inner] = all_bytes(texts)
    found += inner
    found[starts[1:] - 1] = END + 1
    return found, starts


def histories(texts: pa.Array) -> np.ndarray:
    """Each byte and end mark of all texts and the bytes before it in its text, packed into one number."""
    found = symbols(texts)[0].astype(np.uint64)
    packed = found[GAP:].copy()
    for back in range(1, GAP + 1):
        packed |= found[GAP - back : -back] << np.uint64(FIELD * back)
    return packed[found[GAP:] > 0]


def choices(field: Callable[[int], np.ndarray], code: Code) -> Choices:
    """The choices that spell each of the bytes ``field(0)`` after ``field(1)``, the
    bytes just before them, and so on. All are greater by one; a zero has no choices."""
    now = field(0)
    count = np.append(0, code.length).take(now)
    ends = np.cumsum(count)
    node_at = np.repeat(np.append(0, code.start).take(now) - ends + count, count)
    node_at += np.arange(len(node_at))
    node = code.node.take(node_at)
    places, context = [], np.zeros(len(now), np.uint32)
    for back in range(1, GAP + 1):
        context += field(back)
        context *= MULTIPLIER
        context ^= context >> np.uint32(15)
        if back in ORDERS:
            place = np.repeat(context * MULTIPLIER, count)
            place += node
            place >>= np.uint32(32 - TABLE_BITS)
            places.append(place)
    return Choices(code.bit.take(node_at), places, count)


def planes(values: np.ndarray) -> bytes:
    """The numbers byte by byte, first all lowest bytes, so that small ones compress."""
    return values.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def from_planes(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).view("<u4")[:, 0]


def learn(texts: DataFrame) -> np.ndarray:
    """The table of every predictor: log odds for each place, over all rows of the one column ``texts``."""
    code, size = code_tree(), (2 << TABLE_BITS) // SHARDS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(ORDERS), 2 << TABLE_BITS), np.uint32)
        for batch in pieces(batches):
            # Bytes repeat with what came before them, so each case is spelled once.
            packed, times = np.unique(histories(text_of(batch)), return_counts=True)
            found = choices(lambda back: ((packed >> np.uint64(FIELD * back)) & np.uint64(2**FIELD - 1)).astype(np.uint32), code)
            times = np.repeat(times.astype(np.uint32), found.count)
            for i, place in enumerate(found.places):
                place <<= np.uint32(1)
                place |= found.bit.view(np.uint8)
                np.add.at(counts[i], place.view(np.int32), times)
        for i, table in enumerate(counts.reshape(len(ORDERS), SHARDS, size)):
            for shard, part in enumerate(table):
                at = np.flatnonzero(part)
                if len(at):
                    columns = [[i], [shard], [planes(np.diff(at, prepend=0))], [planes(part[at])]]
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    schema = pa.schema([("predictor", pa.int32()), ("shard", pa.int32()), ("steps", pa.binary()), ("counts", pa.binary())])

    def add_up(key: tuple[pa.Scalar, ...], tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in tables:
            for steps, counts in zip(batch["steps"], batch["counts"]):
                total[np.cumsum(from_planes(steps.as_py()), dtype=np.int64)] += from_planes(counts.as_py())
        no, yes = total.reshape(-1, 2).T
        odds = np.clip(np.rint(SCALE * np.log((yes + 0.05) / (no + 0.05))), -127, 127)
        table = np.where(no + yes > 0, odds, UNSEEN).astype(np.int8)
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int32()), pa.array([key[1].as_py()], pa.int32()), pa.array([table.tobytes()], pa.binary())], names=["predictor", "shard", "odds"])

    tables = np.full((len(ORDERS), SHARDS, size // 2), UNSEEN, np.int8)
    counted = texts.mapInArrow(count, "predictor int, shard int, steps binary, counts binary")
    for row in counted.groupBy("predictor", "shard").applyInArrow(add_up, "predictor int, shard int, odds binary").collect():
        tables[row.predictor, row.shard] = np.frombuffer(row.odds, np.int8)
    return tables.reshape(len(ORDERS), -1)


def looked_up(texts: pa.Array, code: Code, tables: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every choice of all texts four bytes in one number: the log odds of each
    predictor, then the gate and the answer; and the number of choices of each text."""
    runs = list(halves(texts))
    times = sum((np.bincount(all_bytes(texts.slice(i, n)), minlength=END) for i, n in runs), np.zeros(END, np.int64))
    # All choices have their place from the start: a copy of them would take as much memory again.
    odds = np.empty((times @ code.length[:END] + len(texts) * code.length[END], 4), np.uint8)
    length, done = [], 0
    for i, n in runs:
        found, starts = symbols(texts.slice(i, n))
        spelled = choices(lambda back: found[GAP - back : len(found) - back], code)
        part = odds[done : done + len(spelled.bit)]
        last = spelled.bit.view(np.uint8)
        for k, (table, place) in enumerate(zip(tables, spelled.places)):
            value = table.take(place.view(np.int32))
            part[:, k] = value.view(np.uint8)
            if k:
                last += (value != UNSEEN).view(np.uint8) << 1
        part[:, 3] = last
        length.append(np.add.reduceat(spelled.count, starts[:-1]))
        done += len(part)
    return odds.view(np.uint32)[:, 0], np.concatenate(length)


def log_probability(texts: pa.Array, code: Code, tables: np.ndarray) -> np.ndarray:
    """log10 of the probability of each text with its end."""
    odds, length = looked_up(texts, code, tables)
    start = np.cumsum(length, dtype=np.int64) - length
    # The longest first, so that the texts that go on are always the first ones.
    order = np.argsort(-length, kind="stable")
    start, length = start[order], length[order]
    total = np.zeros(len(texts))
    refined = np.ones((len(ORDERS), len(texts)), np.float32)
    for done in range(0, int(length[0]), STRETCH):
        going = np.count_nonzero(length > done)
        at = np.arange(done, min(done + STRETCH, int(length[0])))
        filled = at[:, None] < length[:going]
        # Row by row the next choice of every text.
        steps = odds.take(at[:, None] + start[:going], mode="clip")
        steps *= filled  # a text that has ended counts for nothing
        steps = steps.view(np.uint8).reshape(*filled.shape, 4)
        gate = (steps[:, :, 3] >> 1).astype(np.int16) << 8
        inputs = np.empty((len(ORDERS), len(at), going), np.float32)
        for i in range(len(ORDERS)):
            inputs[i] = GATED[:, i].ravel().take(gate + steps[:, :, i])
        answers = (steps[:, :, 3] & 1).astype(np.float32) * 2 - 1
        refined = refined[:, :going].copy()
        mixed = np.empty(answers.shape, np.float32)
        for step in range(0, len(at), REFINED_EVERY):
            now = slice(step, step + REFINED_EVERY)
            x, z = inputs[:, now], mixed[now]
            np.einsum("psn,pn->sn", x, refined, out=z)
            error = np.tanh(z * HALF)
            np.subtract(answers[now], error, out=error)  # twice the answer less its probability
            error *= RATE * HALF
            refined += np.einsum("psn,sn->pn", x, error)
        mixed *= -answers
        total[order[:going]] -= np.log1p(np.exp(mixed, out=mixed), out=mixed).sum(axis=0, dtype=np.float64, where=filled)
    return total / np.log(10)


def per_sum(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    total = np.concatenate(([0.0], np.cumsum(values, dtype=np.float64)))
    return total[starts[1:]] - total[starts[:-1]]


#: Counts the ends of texts among the words: the hash of a line feed, which is in no word.
END_OF_TEXT = int(word_hashes(Words(np.array([0, 1]), pa.array(["\n"]))).view(np.int64)[0])


def word_counts(texts: DataFrame) -> DataFrame:
    """``word`` (its hash) and ``count`` over all rows of the one column ``texts``; each text also has one end."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            hashes, counts = np.unique(word_hashes(split_words(pc.ascii_lower(text_of(batch)))).view(np.int64), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(np.append(hashes, END_OF_TEXT)), pa.array(np.append(counts, len(batch)).astype(np.int64))], names=["word", "count"])

    return texts.mapInArrow(count, "word long, count long").groupBy("word").agg(F.sum("count").alias("count"))


def frequent_words(counts: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and counts of the most frequent words, at most ``most`` of them: all above some count."""
    level = F.floor(16 * F.log2("count"))
    left, lowest = most, None
    for row in sorted(counts.groupBy(level.alias("level")).count().collect(), reverse=True):
        left -= row["count"]
        if left < 0:
            break
        lowest = row.level
    if lowest is None:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    sent = counts.where(level >= lowest).toArrow()
    words, count = sent["word"].to_numpy(), sent["count"].to_numpy()
    order = np.argsort(words)
    return words[order], count[order]


def score(docs: DataFrame, held_out: str, id_column: str = "doc_id", text: str = "text", sent_words: int = SENT_WORDS) -> DataFrame:
    """Scores of every row of ``docs`` under models learnt from the rows where the
    boolean column ``held_out`` is false.

    Returns ``id_column``, ``held_out``, ``n_tokens`` (words and the end),
    ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (log10
    probability by word frequency, plus one), ``score`` (log10 probability by the
    mixed predictors) and ``bits_per_byte``. A null text counts as empty. Without
    training rows all tokens are unknown and every choice is even."""
    training = docs.where(~F.col(held_out)).select(F.col(text).cast("string").alias("texts"))
    counts = stored(word_counts(training), "word-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("word")).first()
    model = docs.sparkSession.sparkContext.broadcast((code_tree(), learn(training), *frequent_words(counts, sent_words)))

    def by_words(texts: pa.Array, known: np.ndarray, known_counts: np.ndarray) -> list:
        words = split_words(pc.ascii_lower(texts))
        stops = words.starts[1:] + np.arange(1, len(texts) + 1)
        tokens = np.full(stops[-1], END_OF_TEXT)
        inner = np.ones(len(tokens), bool)
        inner[stops - 1] = False
        tokens[inner] = word_hashes(words).view(np.int64)
        starts = np.concatenate(([0], stops))
        distinct, back = np.unique(tokens, return_inverse=True)
        at = np.minimum(np.searchsorted(known, distinct), max(len(known) - 1, 0))
        found = known[at] == distinct if len(known) else np.zeros(len(distinct), bool)
        count = np.where(found, known_counts[at], 0) if len(known) else np.zeros(len(distinct), np.int64)
        found, count = found[back], count[back]
        unsure = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(~found)))[starts], pa.int32()), pa.array(tokens[~found]))
        return [np.diff(starts), per_text(found, starts), per_sum(np.log10(count + 1), starts), unsure]

    def compute(texts: pa.Array) -> list:
        code, tables, *known = model.value
        # The words are gone from memory before the choices, which take the most, are laid out.
        return [*by_words(texts, *known), log_probability(texts, code, tables), pc.binary_length(texts)]

    results = "n_tokens long, known long, seen double, unsure array<long>, score double, bytes long"
    rows = docs.select(F.col(id_column), F.col(held_out).alias("held_out"), F.monotonically_increasing_id().alias("row"), F.col(text).alias("text"))
    scored = stored(with_results(rows, compute, results, "text", (id_column, "held_out", "row"), SCORED_BYTES, by_length=True), "text-scores")
    joined = scored.select("row", F.explode("unsure").alias("word")).groupBy("row", "word").agg(F.count("word").alias("n")).join(counts, "word")
    rest = joined.groupBy("row").agg(F.sum("n").alias("more_known"), F.sum(F.col("n") * F.log10(F.col("count") + 1)).alias("more_seen"))
    added = lambda name, more: F.col(name) + F.coalesce(F.col(more), F.lit(0))
    return scored.join(rest, "row", "left").select(
        id_column, "held_out", "n_tokens", added("known", "more_known").alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (added("seen", "more_seen") - F.col("n_tokens") * F.log10(F.lit(float(total + distinct + 1)))).alias("base_score"),
        "score", (-F.col("score") * F.log2(F.lit(10.0)) / F.greatest("bytes", F.lit(1))).alias("bits_per_byte"),
    )


def halves(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Start and length of runs of texts of about ``SLICE_BYTES``."""
    part = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64) // SLICE_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)]
    return ((a, b - a) for a, b in zip(cuts, cuts[1:]) if b > a)
