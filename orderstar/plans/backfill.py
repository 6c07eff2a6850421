"""The current line table, kept up to date landing by landing.

The table is cut into ranges of order line ids. Ids grow over time, so a day's
landing touches the newest ranges and a few older ones, and only these are
written anew; lines without an id are added beside them. Each step writes its
ranges to a new folder and then appends one entry to the log: the landings
applied, and the ranges that folder now holds. The entry is the commit. A run that
stops anywhere goes on after the last entry, so no landing is applied twice and
none is skipped; a folder without an entry is never read.

Several landings may be applied in one step: because the newest snapshot of
each line wins, applying a batch in one go gives the same table as applying
its snapshots one by one, at a fraction of the write cost. A long backlog is
applied in steps that grow with the table, each with at least ``GROWTH`` times the rows
that were applied before it, so all steps together write little more than what landed.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import islice

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from orderstar.plans.lines import counted_lines
from orderstar.plans.warehouse import Warehouse, apply_snapshots
from orderstar.schema import LANDED_COLUMNS, LANDED_SCHEMA
from orderstar.sources.landing import path_exists

LOG_SCHEMA = "step bigint, folder string, width bigint, landings array<struct<snapshot:string,lines:bigint>>, ranges array<bigint>"
#: The range of lines without an id.
NO_ID = -(2**63)
#: Least rows of a step in a backlog, for each row applied before it.
GROWTH = 3


def _log_path(wh: Warehouse) -> str:
    return wh.path("backfill", "applied")


def _read_log(spark: SparkSession, wh: Warehouse) -> list[Row]:
    """The committed steps, in order."""
    if not path_exists(spark, _log_path(wh)):
        return []
    return spark.read.schema(LOG_SCHEMA).parquet(_log_path(wh)).orderBy("step").collect()


def applied_log(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """The applied snapshots: name, rows landed, 1-based position in name order."""
    if not path_exists(spark, _log_path(wh)):
        return spark.createDataFrame([], "snapshot string, lines bigint, position bigint")
    applied = spark.read.schema(LOG_SCHEMA).parquet(_log_path(wh)).selectExpr("inline(landings)")
    # Numbered when read: a landing with an older name may complete after newer
    # ones. One row per landing, so a single ordered window is fine.
    return applied.withColumn("position", F.row_number().over(Window.orderBy("snapshot")).cast("bigint"))


def range_folders(log: list[Row]) -> dict[int, list[str]]:
    """The folders that hold each range now: its latest, and all for lines without an id."""
    found: dict[int, list[str]] = {}
    for step in log:
        for number in step.ranges:
            folder = f"{step.folder}/id_range={number}"
            found[number] = [*found.get(number, []), folder] if number == NO_ID else [folder]
    return found


def _read_ranges(spark: SparkSession, folders: list[str]) -> DataFrame | None:
    return spark.read.schema(LANDED_SCHEMA).parquet(*folders).select(*LANDED_COLUMNS) if folders else None


def current_table(spark: SparkSession, wh: Warehouse) -> DataFrame | None:
    return _read_ranges(spark, [folder for folders in range_folders(_read_log(spark, wh)).values() for folder in folders])


def id_range(width: int) -> Column:
    return F.coalesce(F.floor(F.col("order_item_id") / width), F.lit(NO_ID)).cast("bigint")


def apply_landings(wh: Warehouse, batch: DataFrame, sizes: dict[str, int], ids_per_range: int = 1_000_000) -> list[str]:
    """Merge the rows of complete landings, ``sizes`` (rows by snapshot), into the
    current line table; returns the range folders written. A table keeps the range
    width it began with."""
    spark = batch.sparkSession
    log = _read_log(spark, wh)
    width = log[0].width if log else ids_per_range
    # A landing touches few ranges: one row each.
    touched = sorted(row.n for row in batch.select(id_range(width).alias("n")).distinct().collect())
    held = range_folders(log)
    before = _read_ranges(spark, [folder for n in touched if n != NO_ID for folder in held.get(n, [])])
    merged = apply_snapshots(before, batch.where("order_item_id IS NOT NULL"), in_key_order=True)
    # Every line without an id stays, so these need not meet.
    rows = merged.unionByName(batch.select(*LANDED_COLUMNS).where("order_item_id IS NULL").hint("rebalance"))
    folder = wh.path("backfill", f"current/{uuid.uuid4().hex}")
    rows.withColumn("id_range", id_range(width)).write.partitionBy("id_range").parquet(folder)
    step = (len(log) + 1, folder, width, sorted(sizes.items()), touched)
    spark.createDataFrame([step], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(_log_path(wh))
    return [f"{folder}/id_range={n}" for n in touched]


def resume_snapshot_backfill(
    wh: Warehouse,
    order_lines: DataFrame,
    landings: DataFrame,
    snapshots_per_step: int = 64,
    max_steps: int | None = None,
    ids_per_range: int = 1_000_000,
) -> DataFrame:
    """Apply every complete, non-empty landing not yet applied, in name order.

    A step takes ``snapshots_per_step`` landings, and more while it holds less than
    ``GROWTH`` times the rows applied before. ``max_steps`` stops early (as an interrupted run would); calling again
    resumes after the last committed step. Returns the applied log.
    """
    spark = order_lines.sparkSession
    counted = counted_lines(order_lines, landings)
    # One row per landing (a day's extract), not per line: bounded by the
    # landing calendar.
    sizes = {r["snapshot"]: r["n"] for r in counted.groupBy("snapshot").agg(F.count(F.lit(1)).alias("n")).collect()}
    done = {landing.snapshot: landing.lines for step in _read_log(spark, wh) for landing in step.landings}
    remaining = {name: sizes[name] for name in sorted(sizes) if name not in done}
    for chunk in islice(growing_steps(remaining, sum(done.values()), snapshots_per_step), max_steps):
        apply_landings(wh, counted.where(F.col("snapshot").isin(list(chunk))), chunk, ids_per_range)
    return applied_log(spark, wh)


def growing_steps(sizes: dict[str, int], applied: int, least: int) -> Iterator[dict[str, int]]:
    """Cuts landings, given with their rows, into steps of at least ``least`` landings
    and ``GROWTH`` times the rows that were ``applied`` before the step."""
    step: dict[str, int] = {}
    for name, rows in sizes.items():
        step[name] = rows
        if len(step) >= least and sum(step.values()) >= GROWTH * applied:
            yield step
            applied, step = applied + sum(step.values()), {}
    if step:
        yield step
