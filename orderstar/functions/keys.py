"""Hashed surrogate keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def surrogate_key(*parts: Column) -> Column:
    """Lower-case hex MD5 of the UTF-8 parts joined by ``-``.

    Parts are joined as they are: no trimming, case folding or escaping, so
    ``('a-b', 'c')`` and ``('a', 'b-c')`` share a key. ``concat`` (not
    ``concat_ws``) makes any NULL part give a NULL key, which the not-null
    checks then report instead of hiding.
    """
    pieces: list[Column] = []
    for i, part in enumerate(parts):
        if i:
            pieces.append(F.lit("-"))
        pieces.append(part)
    return F.md5(F.concat(*pieces))


def row_digest(columns: Sequence[str]) -> Column:
    """Two 64-bit hashes of the columns' values, to compare wide rows without moving
    them. NULLs are marked, since a hash alone passes over them."""
    marked = [part for c in columns for part in (F.col(c).isNull(), F.col(c))]
    return F.struct(F.xxhash64(*marked).alias("a"), F.xxhash64(F.lit(1), *marked).alias("b"))
