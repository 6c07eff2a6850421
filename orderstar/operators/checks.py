"""Generic data checks: NULLs, duplicate keys and orphaned references.

A NULL key is never a duplicate and never an orphan; NULLs are the not-null
check's business.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def as_text(df: DataFrame, column: str) -> Column:
    """A key value as text: dates as YYYY-MM-DD, numbers in plain decimal."""
    kind = df.schema[column].dataType
    value = F.col(column)
    if isinstance(kind, (T.DoubleType, T.FloatType)):
        plain = value.cast("decimal(38,12)").cast("string")
        trimmed = F.regexp_replace(F.regexp_replace(plain, "0+$", ""), "\\.$", "")
        return F.when(plain.contains("."), trimmed).otherwise(plain)
    return value.cast("string")


def null_rows(df: DataFrame, checks: Sequence[tuple[object, str]], carry: Sequence[Column]) -> DataFrame:
    """One row per (check, row whose column is NULL), in one scan of ``df``.

    ``checks`` pairs a check id with the column it guards. The result has
    ``check_id`` and the ``carry`` expressions over the offending row.
    """
    hits = F.array(*[F.when(F.col(column).isNull(), F.lit(check_id)) for check_id, column in checks])
    exploded = df.select(*carry, F.explode(hits).alias("check_id"))
    return exploded.where(F.col("check_id").isNotNull())


def null_counts(df: DataFrame, checks: Sequence[tuple[object, str]]) -> DataFrame:
    """One row per check with the number of NULLs in its column, all checks
    of a table in one aggregation."""
    counts = df.agg(*[F.count_if(F.col(column).isNull()).alias(f"c{i}") for i, (_, column) in enumerate(checks)])
    pairs = ", ".join(f"{_literal(check_id)}, c{i}" for i, (check_id, _) in enumerate(checks))
    return counts.selectExpr(f"stack({len(checks)}, {pairs}) AS (check_id, failures)")


def _literal(value: object) -> str:
    if isinstance(value, str):
        return "'" + value.replace("'", "\\'") + "'"
    return f"CAST({value} AS BIGINT)"


def duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values of ``column`` held by more than one row, with the count.

    The count is a two-phase aggregation, so a value held by a third of the
    rows is combined map-side before the shuffle.
    """
    counted = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n_records"))
    duplicated = counted.where(F.col("n_records") > 1)
    return duplicated.select(as_text(duplicated, column).alias("value"), "n_records")


def orphan_rows(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Rows of ``child`` whose non-NULL ``column`` matches no ``parent_column``.

    A left-anti join against the parent's distinct keys. The planner
    broadcasts the parent when its measured size is small and shuffles both
    sides otherwise; adaptive execution splits a skewed child key.
    """
    keys = parent.where(F.col(parent_column).isNotNull()).select(F.col(parent_column).alias("_key")).distinct()
    present = child.where(F.col(column).isNotNull())
    return present.join(keys, present[column] == keys["_key"], "left_anti")
