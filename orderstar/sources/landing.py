"""The landing area: landed extract rows and the landing log.

Layout below a landing root::

    <root>/order_lines/snapshot=<name>/part-*.parquet   one folder per landing
    <root>/landings/part-*.parquet                      one row per attempt

``order_lines`` is a Parquet table partitioned by snapshot, so loading the
newest landing prunes every other partition, and a streaming file source can
follow new landings as they appear. Snapshot names are
``<prefix>_YYYYMMDD_HHMMSS`` in UTC, so name order is time order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstar.functions.dates import wall_clock
from orderstar.schema import EXTRACT_COLUMNS, LANDED_COLUMNS, LANDED_SCHEMA

LANDINGS_SCHEMA = "snapshot string, landed_at timestamp_ntz, complete boolean, source_file string"


class SnapshotExists(FileExistsError):
    """A landing would overwrite an existing snapshot."""


def snapshot_name(landed_at: dt.datetime, prefix: str = "supply_chain") -> str:
    return f"{prefix}_{landed_at:%Y%m%d_%H%M%S}"


def order_lines_path(root: str) -> str:
    return f"{root.rstrip('/')}/order_lines"


def landings_path(root: str) -> str:
    return f"{root.rstrip('/')}/landings"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the file system Spark reads it from."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def land_snapshot(
    extract: DataFrame,
    root: str,
    landed_at: dt.datetime,
    source_file: str,
    prefix: str = "supply_chain",
) -> tuple[str, int]:
    """Write the 53 extract columns as a new snapshot; returns (name, rows).

    The write fails rather than overwrite an existing snapshot. The landing
    log records the attempt as complete only after the write has committed; a
    failed write is logged as incomplete and the error re-raised. Rows are
    counted from the written snapshot's Parquet footers.
    """
    spark = extract.sparkSession
    name = snapshot_name(landed_at, prefix)
    target = f"{order_lines_path(root)}/snapshot={name}"
    if path_exists(spark, target):
        raise SnapshotExists(target)
    stamp = landed_at.replace(tzinfo=None)
    rows = extract.select(*EXTRACT_COLUMNS, wall_clock(stamp).alias("landed_at"))
    try:
        rows.write.mode("errorifexists").parquet(target)
    except Exception:
        _log_landing(spark, root, name, stamp, False, source_file)
        raise
    count = spark.read.parquet(target).count()
    _log_landing(spark, root, name, stamp, True, source_file)
    return name, count


def _log_landing(spark: SparkSession, root: str, name: str, landed_at: dt.datetime, complete: bool, source_file: str) -> None:
    entry = spark.createDataFrame([(name, landed_at, complete, source_file)], LANDINGS_SCHEMA)
    entry.coalesce(1).write.mode("append").parquet(landings_path(root))


def read_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """All landed rows of a landing area, in the landed column order."""
    return spark.read.parquet(order_lines_path(root)).select(*LANDED_COLUMNS)


def read_landings(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(LANDINGS_SCHEMA).parquet(landings_path(root))


def write_landing_area(order_lines: DataFrame, landings: DataFrame, root: str) -> None:
    """Lay landed rows and their log out as a landing area, one partition per
    snapshot, in a single job (used to seed a new area from an existing one).

    Rows of a snapshot meet first, so it has few files; a snapshot too large for
    one task is split across several.
    """
    order_lines.select(*LANDED_COLUMNS).hint("rebalance", "snapshot").write.mode("errorifexists").partitionBy("snapshot").parquet(order_lines_path(root))
    landings.selectExpr("snapshot", "landed_at", "complete", "source_file").write.mode("errorifexists").parquet(landings_path(root))
