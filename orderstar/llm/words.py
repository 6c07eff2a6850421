"""Whole texts in Arrow batches, and their words in flat arrays.

The text operators that run in Python work on many texts at a time: Spark hands
each task Arrow batches, ``pieces`` cuts these into slices of a few megabytes of
text, and numpy then works on all words of a slice at once. Memory per task
depends on the slice, or on the longest single text, never on the table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

#: Bytes of text in a slice.
PIECE_BYTES = 2 << 20
#: ASCII white space: tab to carriage return, and the blank.
WHITE = " \t\n\x0b\x0c\r"


class Words(NamedTuple):
    """``words[starts[i]:starts[i + 1]]`` are the words of text ``i``."""

    starts: np.ndarray
    words: pa.Array


def split_words(texts: pa.Array) -> Words:
    """Runs of characters other than ASCII white space."""
    parts = pc.ascii_split_whitespace(texts)
    flat, offsets = parts.flatten(), parts.offsets.to_numpy()
    filled = pc.binary_length(flat).to_numpy(zero_copy_only=False) > 0
    before = np.concatenate(([0], np.cumsum(filled)))
    return Words(before[offsets - offsets[0]], flat.filter(pa.array(filled)))


def owners(starts: np.ndarray) -> np.ndarray:
    """For each word, the number of its text."""
    return np.repeat(np.arange(len(starts) - 1), np.diff(starts))


def per_text(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sums of ``values``, one a word, by text."""
    total = np.concatenate(([0], np.cumsum(values, dtype=np.int64)))
    return total[starts[1:]] - total[starts[:-1]]


def pieces(batches: Iterable[pa.RecordBatch], column: int = -1, size: int = PIECE_BYTES, by_length: bool = False) -> Iterator[pa.RecordBatch]:
    """Slices of the batches with about ``size`` bytes of text each, at least one row.

    With ``by_length``, the rows of a batch come longest text first, so that texts of
    about the same length share a slice."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        order = np.argsort(-lengths.astype(np.int64), kind="stable") if by_length else None
        part = np.cumsum(lengths if order is None else lengths[order], dtype=np.int64) // size
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), len(part)]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                yield batch.slice(start, end - start) if order is None else batch.take(pa.array(order[start:end]))


def text_of(batch: pa.RecordBatch, column: int = -1) -> pa.Array:
    """The batch's texts; a null text counts as empty."""
    return pc.fill_null(batch.column(column), "")


def with_results(
    docs: DataFrame,
    compute: Callable[[pa.Array], Sequence[pa.Array | np.ndarray]],
    results: str,
    text: str | Column = "text",
    carry: Sequence[str] = ("doc_id",),
    size: int = PIECE_BYTES,
    by_length: bool = False,
) -> DataFrame:
    """The columns ``carry`` of ``docs`` beside what ``compute`` gives for each text,
    about ``size`` bytes of text at a time, with ``by_length`` texts of about the same length.

    ``results`` declares the new columns (DDL). A carried column with the name of
    a result gives way to it; all other columns of ``docs`` are left out."""
    added = T.StructType.fromDDL(results)
    carried = [name for name in carry if name not in added.names]
    schema = T.StructType([docs.schema[name] for name in carried] + added.fields)
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, size=size, by_length=by_length):
            new = compute(text_of(batch))
            columns = [*batch.columns[:-1], *(pa.array(column) if isinstance(column, np.ndarray) else column for column in new)]
            yield pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip(columns, arrow)], schema=arrow)

    source = F.col(text) if isinstance(text, str) else text
    return docs.select(*carried, source.cast("string").alias("text of the document")).mapInArrow(run, schema)
