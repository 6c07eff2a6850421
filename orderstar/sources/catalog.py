"""Publishing tables: the files first, then the switch.

Every write of a table goes to a new folder. Only when it has succeeded does an
entry in the warehouse's publication log make it the table, so a write that fails
or stops leaves the old contents as they were, and so does one that a running
reader still needs. Tables announced in one entry change together.

The log is a Parquet table, so a warehouse can be opened by any session. Each
table also gets a view in the session catalog, for SQL.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from orderstar.sources.landing import path_exists

LOG_SCHEMA = "number bigint, layer string, name string, path string, row_count bigint"


@dataclass(frozen=True)
class Version:
    """Written contents of a table, published or not."""

    layer: str
    name: str
    path: str
    row_count: int

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.path)


def write_version(df: DataFrame, root: str, layer: str, name: str, partition_by: Sequence[str] = ()) -> Version:
    """Write ``df`` to a new folder of its table. Rows are counted as they are
    written, so the new files need not be opened again."""
    path = f"{root}/{layer}/{name}/{uuid.uuid4().hex}"
    written = Observation()
    rows = df.observe(written, F.count(F.lit(1)).alias("rows"))
    writer = rows.write.partitionBy(*partition_by) if partition_by else rows.write
    writer.parquet(path)
    return Version(layer, name, path, written.get["rows"])


def log_path(root: str) -> str:
    return f"{root}/publications"


def published(spark: SparkSession, root: str) -> dict[tuple[str, str], Version]:
    """The current version of each table; none before the first publication."""
    if not path_exists(spark, log_path(root)):
        return {}
    newest = F.max_by(F.struct("layer", "name", "path", "row_count"), "number").alias("newest")
    # One row per table.
    rows = spark.read.schema(LOG_SCHEMA).parquet(log_path(root)).groupBy("layer", "name").agg(newest).select("newest.*").collect()
    return {(row.layer, row.name): Version(*row) for row in rows}


def announce(spark: SparkSession, root: str, versions: Sequence[Version]) -> None:
    """Make these versions their tables' contents, all at once: the entry is a
    single file, which appears whole or not at all. One publisher at a time."""
    last = 0
    if path_exists(spark, log_path(root)):
        last = spark.read.schema(LOG_SCHEMA).parquet(log_path(root)).agg(F.max("number")).first()[0] or 0
    entry = [(last + 1, v.layer, v.name, v.path, v.row_count) for v in versions]
    spark.createDataFrame(entry, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(log_path(root))


def ensure_schema(spark: SparkSession, schema: str, location: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{schema}` LOCATION '{location}'")


def publish_view(spark: SparkSession, schema: str, view: str, select_sql: str) -> None:
    """Create or replace a stored view; it holds no rows, only its query."""
    spark.sql(f"CREATE OR REPLACE VIEW `{schema}`.`{view}` AS {select_sql}")
