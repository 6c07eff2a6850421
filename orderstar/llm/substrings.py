"""Passages that an earlier document already holds, removed word by word.

A suffix of a text starts at every word. Two suffixes that share their first 13
words meet in a deep node of the suffix tree of all texts. That tree is built in
parts: a suffix belongs to the part of its prefix, where the prefix ends with the
lowest-hashed 7-word run among the suffix's first 13 words. It thus takes 7 to 13
words, and suffixes that start next to each other mostly share that run, so they
travel together with 8 bytes each: their path, a hash of all 13 words. There are as
many parts as it takes for one to fit in memory. Suffixes are counted first, and a
part that a frequent prefix would crowd is divided further by bits of the path, so
that equal windows still meet.

Within a part, suffixes are sorted by path; equal ones are a node, and the smallest
document in a node keeps its words. Before anything is shuffled each task resolves
the nodes among its own texts and sends on only the smallest document's suffixes,
so a passage in a third of all documents is sent once a slice. Maximal repeats are runs of such nodes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstar.llm.grams import row_key
from orderstar.llm.words import Words, owners, per_text, pieces, split_words, text_of

#: Words of the run that ends a prefix.
RUN = 7
#: Bytes of text whose suffixes make up one part of the tree, and of a slice that a task resolves by itself.
PART_BYTES, SLICE_BYTES = 16 << 20, 4 << 20
MIX = np.uint64(0x9E3779B97F4A7C15)
#: A part's rows: suffixes in runs that start at neighbouring words and share a prefix.
RUNS = np.dtype([("document", "<i8"), ("version", "<i8"), ("start", "<u4"), ("count", "<u4")])


def word_hashes(text: Words) -> np.ndarray:
    coded = text.words.dictionary_encode()
    known = np.fromiter(map(xxhash.xxh64_intdigest, coded.dictionary.cast(pa.large_binary()).to_pylist()), np.uint64, len(coded.dictionary))
    return known[coded.indices.to_numpy()] if len(known) else np.empty(0, np.uint64)


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """The hash of every run of ``length`` words, scrambled so that its bits are even."""
    total = np.zeros(max(len(hashes) - length + 1, 0), np.uint64)
    for i in range(length):
        total = total * MIX + hashes[i : i + len(total)]
    total ^= total >> np.uint64(32)
    return total * MIX


def columns_of(runs: np.ndarray) -> bytes:
    """Column by column, so that repeated documents compress."""
    return b"".join(np.ascontiguousarray(runs[name]).tobytes() for name in RUNS.names)


def runs_of(data: bytes) -> np.ndarray:
    runs, at = np.empty(len(data) // RUNS.itemsize, RUNS), 0
    for name in RUNS.names:
        runs[name] = np.frombuffer(data, RUNS[name], len(runs), at)
        at += runs[name].nbytes
    return runs


def repeated(key: np.ndarray, document: np.ndarray) -> np.ndarray:
    """Whether a smaller document has a suffix with the same key."""
    order = np.argsort(key)
    ordered = key[order]
    starts = np.flatnonzero(np.concatenate((np.ones(min(len(key), 1), bool), ordered[1:] != ordered[:-1])))
    sizes = np.diff(np.append(starts, len(key)))
    found = np.zeros(len(key), bool)
    if len(key):
        shared = np.repeat(sizes > 1, sizes)
        members = order[shared]
        sizes = sizes[sizes > 1]
        if len(sizes):
            smallest = np.minimum.reduceat(document[members], np.cumsum(sizes) - sizes)
            found[members] = document[members] > np.repeat(smallest, sizes)
    return found


def cut(suffix: np.ndarray, *alike: np.ndarray) -> np.ndarray:
    """Where new runs start among suffixes in text order: at a gap or where any of ``alike`` changes."""
    new = np.ones(len(suffix), bool)
    new[1:] = np.diff(suffix) != 1
    for values in alike:
        new[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(new)


def without_earlier_passages(docs: DataFrame, window: int = 13, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """``id_column``, ``text`` (the words kept, joined by blanks), ``n_words`` and
    ``n_removed`` of every row of ``docs``.

    A word goes if it lies in a run of ``window`` words that also starts in a
    document with a smaller id. A null text has no words; shorter texts than a
    window keep theirs. Rows with one id don't take words from each other, and a
    null id counts as the smallest."""
    texts = docs.select(*row_key(id_column, text), F.col(text).cast("string").alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = np.uint64(size // PART_BYTES + 1)

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
        """For each slice its suffixes: word they start at, path, part, where the prefix
        ends, text, document, version, whether known to repeat; and where texts start."""
        for batch in pieces(batches, size=SLICE_BYTES):
            words = split_words(text_of(batch))
            hashes, owner = word_hashes(words), owners(words.starts)
            prefixes, paths = run_hashes(hashes, RUN), run_hashes(hashes, window)
            if not len(paths):
                continue
            best, end = prefixes[: len(paths)].copy(), np.zeros(len(paths), np.int8)
            for i in range(1, window - RUN + 1):
                other = prefixes[i : i + len(paths)]
                lower = other < best
                best, end = np.where(lower, other, best), np.where(lower, np.int8(i), end)
            suffix = np.flatnonzero(owner[: len(paths)] == owner[window - 1 :])
            path, owner = paths[suffix], owner[suffix]
            document, version = (batch.column(i).to_numpy()[owner] for i in range(2))
            part = ((best[suffix] >> np.uint64(20)) % parts).astype(np.int64)
            yield suffix, path, part, suffix + end[suffix], owner, document, version, repeated(path, document), words.starts

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The suffixes in parts that hold over twice their share of a task's; so what
        stays unreported of any part is at most twice its share of all."""
        counts = np.zeros(int(parts), np.int64)
        for _, _, part, *_, gone, _ in suffixes(batches):
            counts += np.bincount(part[~gone], minlength=len(counts))
        heavy = np.flatnonzero(counts * len(counts) > 2 * counts.sum())
        yield pa.RecordBatch.from_arrays([pa.array(np.append(heavy, -1)), pa.array(np.append(counts[heavy], counts.sum()))], names=["part", "n"])

    weights = {row.part: row.n for row in texts.mapInArrow(weigh, "part long, n long").groupBy("part").agg(F.sum("n").alias("n")).collect()}
    share = max(weights.pop(-1, 0) / int(parts), 1)
    shares = np.ones(int(parts), np.uint64)
    for number, n in weights.items():
        if n > 2 * share:
            shares[number] = int(n / share) + 1

    def plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for suffix, path, part, where, owner, document, version, gone, starts in suffixes(batches):
            piece = np.where(gone, np.uint64(0), (path >> np.uint64(16)) % shares[part])
            first = cut(suffix, np.where(gone, -1, where), owner, piece)
            runs = np.empty(len(first), RUNS)
            runs["document"], runs["version"] = document[first], version[first]
            runs["start"] = suffix[first] - starts[owner[first]]
            runs["count"] = np.diff(np.append(first, len(suffix)))
            # Runs already known to repeat only pass through, whole and without paths, by document.
            known = gone[first]
            by_document = ((document[first].view(np.uint64) * MIX >> np.uint64(20)) % parts).astype(np.int64)
            part, piece = np.where(known, by_document, part[first]), piece[first].astype(np.int64)
            order = np.lexsort((known, piece, part))
            bounds = np.append(cut(np.arange(len(order)), part[order], piece[order]), len(order))
            rows: list[tuple] = []
            for begin, stop in zip(bounds, bounds[1:]):
                chosen = order[begin:stop]
                sent = chosen[~known[chosen]]
                lengths = runs["count"][sent].astype(np.int64)
                at = np.repeat(first[sent] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
                rows.append((int(part[chosen[0]]), int(piece[chosen[0]]), columns_of(runs[sent]), path[at].tobytes(), columns_of(runs[chosen[len(sent) :]])))
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), sent_schema)], schema=sent_schema)

    sent_schema = pa.schema([("part", pa.int64()), ("piece", pa.int64()), ("runs", pa.binary()), ("paths", pa.binary()), ("known", pa.binary())])

    def resolve(part: pa.Table) -> pa.Table:
        join = lambda name, read: np.concatenate([read(x.as_py()) for x in part[name]])
        runs, known = join("runs", runs_of), join("known", runs_of)
        path = join("paths", lambda data: np.frombuffer(data, "<u8"))
        lengths = runs["count"].astype(np.int64)
        of = np.repeat(np.arange(len(runs)), lengths)
        gone = repeated(path, runs["document"][of])
        start = runs["start"][of] + np.arange(len(of)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        start, of = start[gone], of[gone]
        first = cut(start, of)
        found = np.empty(len(first), RUNS)
        for name in ("document", "version"):
            found[name] = runs[name][of[first]]
        found["start"], found["count"] = start[first], np.diff(np.append(first, len(start)))
        found = np.concatenate((found, known))
        # A row for each run, so that their number depends on the texts and not on the number of parts.
        spans = np.column_stack((found["start"], found["count"])).astype("<u4").tobytes()
        packed = pa.Array.from_buffers(pa.binary(8), len(found), [None, pa.py_buffer(spans)])
        return pa.table({"document": found["document"], "version": found["version"], "spans": packed.cast(pa.binary())})

    planted = texts.mapInArrow(plant, "part long, piece long, runs binary, paths binary, known binary")
    found = planted.groupBy("part", "piece").applyInArrow(resolve, "document long, version long, spans binary")
    found = found.groupBy("document", "version").agg(F.collect_list("spans").alias("spans"))
    rows = docs.select(F.col(id_column).alias("id"), *row_key(id_column, text), F.col(text).cast("string").alias("text"))
    joined = rows.join(found, ["document", "version"], "left").select("id", "spans", "text")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            words = split_words(text_of(batch))
            change = np.zeros(len(words.words) + 1, np.int64)
            for i, spans in enumerate(batch.column(1).to_pylist()):
                if spans:
                    span = np.frombuffer(b"".join(spans), "<u4").reshape(-1, 2).astype(np.int64)
                    np.add.at(change, words.starts[i] + span[:, 0], 1)
                    np.add.at(change, words.starts[i] + span[:, 0] + span[:, 1] + window - 1, -1)
            kept = np.cumsum(change[:-1]) == 0
            left = np.concatenate(([0], np.cumsum(kept)))[words.starts]
            texts = pc.binary_join(pa.ListArray.from_arrays(pa.array(left, pa.int32()), words.words.filter(pa.array(kept))), " ")
            counts = np.diff(words.starts)
            columns = [batch.column(0), texts, counts, per_text(~kept, words.starts)]
            yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names=[id_column, text, "n_words", "n_removed"])

    id_type = docs.schema[id_column].dataType.simpleString()
    return joined.mapInArrow(remove, f"`{id_column}` {id_type}, `{text}` string, n_words long, n_removed long")
