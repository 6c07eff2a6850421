"""Keeping one version of each key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_newest_version(df: DataFrame, key: str, version: str) -> DataFrame:
    """Rows whose ``version`` is the greatest among rows of the same ``key``.

    Every row of that newest version stays, exact repeats included (they
    share rank 1). ``rank() = 1`` lets Spark drop older versions on the map
    side (WindowGroupLimit) before the shuffle. Rows with a NULL key are all
    kept: each is a group of its own, so a flood of them spreads over all tasks.
    """
    alone = F.when(F.col(key).isNull(), F.monotonically_increasing_id())
    newest_first = Window.partitionBy(key, "_alone").orderBy(F.col(version).desc())
    ranked = df.withColumn("_alone", alone).withColumn("_rank", F.rank().over(newest_first))
    return ranked.where(F.col("_rank") == 1).drop("_alone", "_rank")


def desc_nulls_last(columns: Sequence[str]) -> list[Column]:
    return [F.col(c).desc_nulls_last() for c in columns]


def latest_per_key(df: DataFrame, key: str, ordering: Sequence[Column]) -> DataFrame:
    """One row per ``key`` value (NULL is a value): the first row in ``ordering``.

    ``row_number() ... = 1`` lets Spark plan a WindowGroupLimit on both sides
    of the shuffle, so even a key that holds a third of the rows ships only
    one candidate row per input partition.
    """
    window = Window.partitionBy(key).orderBy(*ordering)
    return df.withColumn("_rank", F.row_number().over(window)).where(F.col("_rank") == 1).drop("_rank")
