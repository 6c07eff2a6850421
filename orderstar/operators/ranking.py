"""Ranking over a whole table without moving it into one task.

``Window.orderBy(...)`` with no partition sends every row to a single task.
These operators range-partition the rows instead, count each partition, turn
the counts into offsets (one number per partition reaches the driver), and
number rows inside each partition. The range-partitioned rows are
checkpointed to the shared folder first, so the counting pass and the
numbering pass see the same partitions even if an executor is lost.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderstar.session import shared_dir


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def weighted_position(df: DataFrame, ordering: Sequence[Column], weight: Column | None, name: str) -> DataFrame:
    """Adds ``name``: the sum of ``weight`` over all rows strictly before each
    row in ``ordering`` (``weight`` NULL counts rows). ``ordering`` must be a
    total order, or rows tied in it get an arbitrary order among themselves.
    """
    spark = df.sparkSession
    shared_dir(spark)
    w = F.lit(1).cast("bigint") if weight is None else weight.cast("bigint")
    ranged = (
        df.withColumn("_w", w)
        .repartitionByRange(_partitions(df), *ordering)
        .withColumn("_pid", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    totals = ranged.groupBy("_pid").agg(F.sum("_w").alias("_total")).collect()
    offsets, running = [], 0
    for row in sorted(totals, key=lambda r: r["_pid"]):
        offsets.append((row["_pid"], running))
        running += row["_total"] or 0
    offset_df = spark.createDataFrame(offsets or [(0, 0)], "_pid int, _offset bigint")
    within = Window.partitionBy("_pid").orderBy(*ordering).rowsBetween(Window.unboundedPreceding, -1)
    numbered = ranged.withColumn("_prior", F.coalesce(F.sum("_w").over(within), F.lit(0)))
    # One row per partition: a bounded broadcast.
    return (
        numbered.join(F.broadcast(offset_df), "_pid")
        .withColumn(name, F.col("_offset") + F.col("_prior"))
        .drop("_pid", "_w", "_prior", "_offset")
    )


def global_row_number(df: DataFrame, ordering: Sequence[Column], name: str = "row_number") -> DataFrame:
    """1-based position of each row in a total ``ordering``, like ``row_number()``
    over the whole table."""
    return weighted_position(df, ordering, None, name).withColumn(name, F.col(name) + 1)


def global_rank(df: DataFrame, value: str, ascending: bool = True, name: str = "rank") -> DataFrame:
    """SQL ``rank()`` of ``value`` over the whole table: ties share the lowest
    rank. NULL values get a NULL rank.

    Rows are first counted per distinct value, so a value shared by a third of
    the rows is one row in the ranking pass; the ranks then join back on the
    value.
    """
    present = df.where(F.col(value).isNotNull())
    counts = present.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    order = F.col(value).asc() if ascending else F.col(value).desc()
    ranked = weighted_position(counts, [order], F.col("_n"), "_before")
    ranks = ranked.select(value, (F.col("_before") + 1).alias(name))
    return df.join(ranks, value, "left")
