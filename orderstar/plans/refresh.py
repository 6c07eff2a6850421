"""Landing extracts and the daily refresh from extract files to a checked star.

The refresh runs its steps in order and stops at the first failed one:
land the accepted records as a new snapshot, load that snapshot as the raw
table, set aside rows with malformed date texts, publish staging as a view,
write the six star tables, evaluate every declared check and write the
report. A failed check fails the run after the report is written; the
tables stay published.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstar.plans import lines, quality
from orderstar.plans.warehouse import Warehouse, checked_star, publish_staging_view, publish_star
from orderstar.schema import EXTRACT_COLUMNS, STAR_TABLES
from orderstar.sources import extract_csv, landing


@dataclass(frozen=True)
class LandingReport:
    snapshot: str
    rows: int
    columns: int
    bytes: int
    rejected: int


def extract_to_snapshot(
    extract_text: DataFrame,
    landing_root: str,
    landed_at: dt.datetime | None = None,
    source_file: str = "extract",
) -> LandingReport:
    """Parse extract files by header name, land the accepted records as one
    new snapshot named by the UTC landing time, and write rejected records,
    with their reason and text, to the landing area's reject folder.

    Fails rather than overwrite an existing snapshot; the snapshot counts as
    complete only once its write has committed.
    """
    spark = extract_text.sparkSession
    stamp = (landed_at or dt.datetime.now(dt.timezone.utc)).astimezone(dt.timezone.utc).replace(microsecond=0)
    parsed = extract_csv.parse_extract(extract_text)
    name, rows = landing.land_snapshot(parsed.where(F.col("reject_reason").isNull()), landing_root, stamp, source_file)
    rejects = parsed.where(F.col("reject_reason").isNotNull()).select("file_name", "line_no", "reject_reason", "record")
    rejects.write.mode("errorifexists").parquet(f"{landing_root.rstrip('/')}/rejects/snapshot={name}")
    written = spark.read.parquet(f"{landing.order_lines_path(landing_root)}/snapshot={name}")
    size = written.select("_metadata.file_path", "_metadata.file_size").distinct().agg(F.sum("file_size")).first()[0]
    rejected = spark.read.parquet(f"{landing_root.rstrip('/')}/rejects/snapshot={name}").count()
    return LandingReport(name, rows, len(EXTRACT_COLUMNS), int(size or 0), rejected)


def landed_rows(landing_root: str, snapshot: str, spark) -> DataFrame:
    """The 53 extract columns of one landed snapshot."""
    return spark.read.parquet(f"{landing.order_lines_path(landing_root)}/snapshot={snapshot}").select(*EXTRACT_COLUMNS)


@dataclass(frozen=True)
class RefreshResult:
    summary: DataFrame
    report: DataFrame
    failed_rules: list


def warehouse_refresh(
    extract_text: DataFrame,
    rules: DataFrame,
    landing_root: str,
    wh: Warehouse,
    landed_at: dt.datetime | None = None,
    fail_on_check: bool = True,
) -> RefreshResult:
    """Extract files to a checked star in one Spark session.

    Returns per star table its rows written and how many of its rules failed.
    With ``fail_on_check`` a failed rule raises ``QualityCheckFailed`` after
    the report and the summary are written.
    """
    spark = extract_text.sparkSession
    landed = extract_to_snapshot(extract_text, landing_root, landed_at)
    order_lines = landing.read_order_lines(spark, landing_root)
    newest = order_lines.where(F.col("snapshot") == F.lit(landed.snapshot))
    wh.publish(newest, "raw", "order_lines")
    raw = wh.table(spark, "raw", "order_lines")
    wh.publish(lines.quarantine_bad_lines(raw), "raw", "quarantined_lines")
    staged = publish_staging_view(wh, spark, source_layer="raw", source_table="order_lines")
    written = publish_star(wh, staged, quality.read_rules(rules))
    report = checked_star(wh, rules, written.nulls)
    failed_by_table = {
        r["model"]: r["n"]
        for r in report.where(~F.col("passed")).groupBy("model").agg(F.count(F.lit(1)).alias("n")).collect()
    }
    summary_rows = [(name, written.row_counts[name], failed_by_table.get(name, 0)) for name in STAR_TABLES]
    summary = spark.createDataFrame(summary_rows, "table_name string, row_count bigint, failed_checks bigint")
    wh.publish(summary, "marts", "refresh_summary")
    failed = report.where(~F.col("passed")).orderBy("rule_id").collect()
    if failed and fail_on_check:
        raise quality.QualityCheckFailed(failed)
    return RefreshResult(wh.table(spark, "marts", "refresh_summary"), report, failed)
