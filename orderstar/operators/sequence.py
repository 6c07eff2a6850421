"""Ordered sequences per key that stay balanced when one key is huge.

A window partitioned by key alone puts all of a key's rows in one task; one
wholesale customer may hold a third of all lines. These operators split each
key's sequence into buckets (a coarse value that never decreases along the
ordering, such as the calendar day), work inside each (key, bucket) in
parallel, and stitch buckets together through a small per-bucket table whose
window spans one row per bucket.

"Previous row" questions then become equi-joins on (key, position), which
spread evenly however large a key is.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderstar.functions.keys import row_digest


def _running(
    df: DataFrame, keys: Sequence[str], ordering: Sequence[Column], bucket: Column, weight: Column, name: str,
    over: Callable[[str], Column], combine: Callable[[Column, Column], Column],
) -> DataFrame:
    """Adds ``name``: ``over`` of the weights up to and including this row. ``combine``
    joins the result for earlier buckets (NULL for the first) with that inside a bucket."""
    keyed = list(keys)
    staged = df.withColumn("_bucket", bucket).withColumn("_weight", weight.cast("bigint"))
    inside = Window.partitionBy(*keyed, "_bucket").orderBy(*ordering).rowsBetween(Window.unboundedPreceding, 0)
    staged = staged.withColumn("_inside", over("_weight").over(inside))
    per_bucket = staged.groupBy(*keyed, "_bucket").agg(over("_weight").alias("_bucket_total"))
    earlier = Window.partitionBy(*keyed).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(*keyed, "_bucket", over("_bucket_total").over(earlier).alias("_offset"))
    joined = staged.join(offsets, [*keyed, "_bucket"])
    return joined.withColumn(name, combine(F.col("_offset"), F.col("_inside"))).drop("_bucket", "_weight", "_inside", "_offset")


def running_total(df: DataFrame, keys: Sequence[str], ordering: Sequence[Column], bucket: Column, weight: Column, name: str) -> DataFrame:
    """Adds ``name``: the sum of ``weight`` over the key's rows up to and
    including this one in ``ordering``.

    ``bucket`` must not decrease along ``ordering``. Keys must be non-NULL.
    Rows tied in ``ordering`` are numbered in an arbitrary but fixed order.
    """
    return _running(df, keys, ordering, bucket, weight, name, F.sum, lambda before, inside: F.coalesce(before, F.lit(0)) + inside)


def running_max(df: DataFrame, keys: Sequence[str], ordering: Sequence[Column], bucket: Column, weight: Column, name: str) -> DataFrame:
    """Like ``running_total``, with the greatest ``weight`` so far (NULL before the first)."""
    return _running(df, keys, ordering, bucket, weight, name, F.max, F.greatest)


def position_in_sequence(df: DataFrame, keys: Sequence[str], ordering: Sequence[Column], bucket: Column, name: str = "position") -> DataFrame:
    """1-based position of each row in its key's ``ordering``."""
    return running_total(df, keys, ordering, bucket, F.lit(1), name)


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    position: str,
    carry: Sequence[str],
    prefix: str = "previous_",
) -> DataFrame:
    """Adds ``prefix + c`` for each carried column: its value on the row one
    position earlier in the same key (NULL for the first row), plus
    ``prefix + 'exists'``. An equi-join on (key, position), so a hot key
    spreads over every task."""
    earlier = df.select(
        *keys,
        (F.col(position) + 1).alias(position),
        *[F.col(c).alias(prefix + c) for c in carry],
        F.lit(True).alias(prefix + "exists"),
    )
    joined = df.join(earlier, [*keys, position], "left")
    return joined.withColumn(prefix + "exists", F.coalesce(F.col(prefix + "exists"), F.lit(False)))


def runs(
    df: DataFrame,
    key: str,
    ordering: Sequence[Column],
    bucket: Column,
    attributes: Sequence[str],
    name: str = "version",
) -> DataFrame:
    """Numbers maximal runs of consecutive rows with equal ``attributes``
    (NULLs equal) within each key, from 1. Returning to an earlier value
    starts a new run. Rows tied in ``ordering`` must have equal attributes."""
    in_bucket = Window.partitionBy(key, "_bucket").orderBy(*ordering)
    # Saying here that every row has a bucket lets both uses of the rows share one shuffle.
    rows = df.withColumn("_bucket", bucket).where("_bucket IS NOT NULL").withColumn("_at", F.row_number().over(in_bucket))
    same = [F.col(a).eqNullSafe(F.lag(a).over(in_bucket)) for a in attributes]
    rows = rows.withColumn("_changed", ((F.col("_at") > 1) & ~reduce(Column.__and__, same)).cast("bigint"))
    rows = rows.withColumn("_changes", F.sum("_changed").over(in_bucket.rowsBetween(Window.unboundedPreceding, 0)))
    # Only digests of a bucket's first and last values travel to its neighbours.
    values = row_digest(attributes)
    ends = rows.groupBy(key, "_bucket").agg(F.min_by(values, "_at").alias("_first"), F.max_by(values, "_at").alias("_last"), F.max("_changes").alias("_n"))
    in_key = Window.partitionBy(key).orderBy("_bucket")
    starts = F.coalesce((F.col("_first") != F.lag("_last").over(in_key)).cast("bigint"), F.lit(1))
    counted = ends.withColumn("_before", starts + F.lag("_n", 1, 0).over(in_key))
    offsets = counted.select(key, "_bucket", F.sum("_before").over(in_key.rowsBetween(Window.unboundedPreceding, 0)).alias("_offset"))
    numbered = rows.join(offsets, [key, "_bucket"]).withColumn(name, F.col("_offset") + F.col("_changes"))
    return numbered.drop("_bucket", "_at", "_changed", "_changes", "_offset")


def with_next_start(versions: DataFrame, key: str, version: str, start: str, name: str) -> DataFrame:
    """Adds ``name``: the ``start`` of the key's next version (NULL for the
    last), by an equi-join on (key, version)."""
    following = versions.select(key, (F.col(version) - 1).alias(version), F.col(start).alias(name))
    return versions.join(following, [key, version], "left")
