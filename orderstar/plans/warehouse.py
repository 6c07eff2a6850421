"""Jobs that publish the warehouse's layers as tables.

Layers are ``raw`` (the newest landing), ``current`` (the merged current line
table and quarantined rows), ``staging`` (the staged lines) and ``marts`` (the
star). Every table is replaced in full, so rerunning a job on unchanged input
publishes the same rows, and only after its new files are complete: see
``orderstar.sources.catalog``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from orderstar.functions.dates import month_start
from orderstar.operators.latest import keep_newest_version
from orderstar.plans import delivery, history, lines, places, quality, star
from orderstar.schema import CUSTOMER_ATTRIBUTES, FACT_COLUMNS, LANDED_COLUMNS, STAR_TABLES
from orderstar.session import stored
from orderstar.sources import catalog


class NoCompleteSnapshot(LookupError):
    """No complete landing holds any rows; nothing was loaded."""


@dataclass(frozen=True)
class Warehouse:
    """Where a warehouse's tables live: a folder and a prefix for the schemas of its layers."""

    root: str
    prefix: str = ""

    @property
    def folder(self) -> str:
        return self.root.rstrip("/")

    def schema(self, layer: str) -> str:
        return f"{self.prefix}{layer}"

    def path(self, layer: str, name: str) -> str:
        return f"{self.folder}/{layer}/{name}"

    def ensure(self, spark: SparkSession, layer: str) -> str:
        catalog.ensure_schema(spark, self.schema(layer), f"{self.folder}/{layer}")
        return self.schema(layer)

    def write(self, df: DataFrame, layer: str, name: str, partition_by: Sequence[str] = ()) -> catalog.Version:
        """Write new contents of a table that readers don't see yet."""
        return catalog.write_version(df, self.folder, layer, name, partition_by)

    def write_all(self, tables: Mapping[tuple[str, str], DataFrame]) -> list[catalog.Version]:
        """Write several tables side by side, so that the cluster is not left idle
        behind the tail of the smallest."""
        with ThreadPoolExecutor(max_workers=max(1, len(tables))) as pool:
            return list(pool.map(lambda item: self.write(item[1], *item[0]), tables.items()))

    def announce(self, spark: SparkSession, versions: Sequence[catalog.Version]) -> None:
        """Show readers these written tables, all together."""
        catalog.announce(spark, self.folder, versions)
        for version in versions:
            catalog.publish_view(spark, self.ensure(spark, version.layer), version.name, f"SELECT * FROM parquet.`{version.path}`")

    def publish(self, df: DataFrame, layer: str, name: str, partition_by: Sequence[str] = ()) -> int:
        """Replace a table; returns its rows. If the write fails, the old contents stay."""
        version = self.write(df, layer, name, partition_by)
        self.announce(df.sparkSession, [version])
        return version.row_count

    def table(self, spark: SparkSession, layer: str, name: str) -> DataFrame:
        """The published contents of a table, also for a session that did not write them."""
        versions = catalog.published(spark, self.folder)
        if (layer, name) not in versions:
            raise LookupError(f"{self.folder} has published no table {layer}.{name}")
        return versions[layer, name].read(spark)


# Raw layer -------------------------------------------------------------------

def newest_complete_snapshot(order_lines: DataFrame, landings: DataFrame) -> str | None:
    """Greatest snapshot name (string order) among complete landings that hold rows.

    Names are tried from the newest down, one first and then ever more at a time, so
    as a rule only the newest landing is opened."""
    names = [row.snapshot for row in lines.complete_snapshots(landings).distinct().orderBy(F.desc("snapshot")).collect()]
    start, size = 0, 1
    while start < len(names):
        tried = order_lines.where(F.col("snapshot").isin(names[start : start + size]))
        newest = tried.agg(F.max("snapshot")).first()[0]
        if newest is not None:
            return newest
        start, size = start + size, size * 8
    return None


def load_latest_snapshot(wh: Warehouse, order_lines: DataFrame, landings: DataFrame, table: str = "order_lines") -> dict:
    """Replace the raw table with every row of the newest complete landing.

    Each landing is a delta, so the raw table holds only that extract's rows.
    The filter on the snapshot name reaches the scan, and on a table
    partitioned by snapshot prunes every other landing. Loading twice leaves
    one copy. With no complete landing the job fails and the raw table is not
    touched.
    """
    newest = newest_complete_snapshot(order_lines, landings)
    if newest is None:
        raise NoCompleteSnapshot("no complete landing holds any order lines")
    rows = order_lines.where(F.col("snapshot") == F.lit(newest)).select(*LANDED_COLUMNS)
    written = wh.publish(rows, "raw", table)
    return {"snapshot": newest, "rows": written, "columns": len(LANDED_COLUMNS)}


def preview_rows(raw: DataFrame, n: int = 3) -> DataFrame:
    """The n rows with the smallest order_item_id (NULL last), ties broken by
    the other columns in table order; a distributed top-n."""
    ordering = [F.col(c).asc_nulls_last() for c in raw.columns if c != "order_item_id"]
    return raw.orderBy(F.col("order_item_id").asc_nulls_last(), *ordering).limit(n)


# Current layer ---------------------------------------------------------------

def merge_current_lines(wh: Warehouse, order_lines: DataFrame, landings: DataFrame) -> int:
    """Write the current line table from every complete landing.

    The newest complete snapshot of each line wins, so the table is the same
    whether landings are merged one at a time, all at once, or again.
    """
    return wh.publish(lines.current_lines(order_lines, landings), "current", "order_lines")


def apply_snapshots(current: DataFrame | None, batch: DataFrame, in_key_order: bool = False) -> DataFrame:
    """Upsert landed rows of some snapshots into a current line table.

    Rows of those snapshots already in ``current`` are replaced, so applying
    a snapshot again changes nothing; then the newest snapshot of each line id
    wins, exactly as when merging all landings at once. With ``in_key_order`` a task
    holds neighbouring ids; rows without an id should then be few.
    """
    combined = batch.select(*LANDED_COLUMNS)
    if current is not None:
        # One name per landing: a bounded broadcast, which leaves the table's rows in place.
        names = F.broadcast(batch.select("snapshot").distinct())
        combined = current.join(names, "snapshot", "left_anti").select(*LANDED_COLUMNS).unionByName(combined)
    if in_key_order:
        combined = combined.repartitionByRange("order_item_id")
    return keep_newest_version(combined, "order_item_id", "snapshot")


# Staging and star ------------------------------------------------------------

STAGING_VIEW = "stg_order_lines"
#: Staged lines as a written table, from which reports are answered.
STAGED_LINES = "staged_lines"


def publish_staging_view(wh: Warehouse, spark: SparkSession, source_layer: str = "current", source_table: str = "order_lines") -> DataFrame:
    """Publish staging as a stored view over a line table: valid lines only,
    45 renamed columns, dates parsed. It stores no rows."""
    schema = wh.ensure(spark, "staging")
    source = f"`{wh.schema(source_layer)}`.`{source_table}`"
    select = ", ".join(lines.staging_select_sql())
    catalog.publish_view(spark, schema, STAGING_VIEW, f"SELECT {select} FROM {source} WHERE {lines.valid_predicate_sql()}")
    return spark.table(f"`{schema}`.`{STAGING_VIEW}`")


@dataclass(frozen=True)
class WrittenStar:
    """A written star: its versions, and the nulls found on the way by not-null rule."""

    versions: list[catalog.Version]
    nulls: dict[int, int]

    @property
    def row_counts(self) -> dict[str, int]:
        return {version.name: version.row_count for version in self.versions}


def write_star(
    wh: Warehouse, tables: Mapping[str, DataFrame], rules: Sequence[quality.Rule] = (), alongside: Mapping[tuple[str, str], DataFrame] | None = None
) -> WrittenStar:
    """Write the star tables and those ``alongside``, not yet visible to readers.

    Not-null rules are counted while the rows pass by, which saves reading the
    written tables once more. Without a ``dim_date``, that is built from the dates of
    the written fact, where they are parsed already."""
    observed = []

    def watched(name: str, rows: DataFrame) -> DataFrame:
        counts = [F.count_if(F.col(r.column_name).isNull()).alias(str(r.rule_id)) for r in rules if r.test == "not_null" and r.model == name]
        if not counts:
            return rows
        observed.append(Observation())
        return rows.observe(observed[-1], *counts)

    versions = wh.write_all({("marts", name): watched(name, rows) for name, rows in tables.items()} | dict(alongside or {}))
    if "dim_date" not in tables:
        fact = next(version for version in versions if version.name == "fact_order_items")
        dates = fact.read(next(iter(tables.values())).sparkSession).selectExpr("order_date_key AS order_date", "shipping_date_key AS shipping_date")
        versions.append(wh.write(watched("dim_date", star.dim_date(dates)), "marts", "dim_date"))
    return WrittenStar(versions, {int(rule): nulls for seen in observed for rule, nulls in seen.get.items()})


def publish_star(
    wh: Warehouse, staged: DataFrame, rules: Sequence[quality.Rule] = (), alongside: Mapping[tuple[str, str], DataFrame] | None = None
) -> WrittenStar:
    """Replace the six star tables, and those ``alongside``, all together."""
    tables = star.build_star(staged)
    del tables["dim_date"]
    written = write_star(wh, tables, rules, alongside)
    wh.announce(staged.sparkSession, written.versions)
    return written


def read_star(wh: Warehouse, spark: SparkSession) -> dict[str, DataFrame]:
    versions = catalog.published(spark, wh.folder)
    return {name: versions["marts", name].read(spark) for name in STAR_TABLES}


def build_star(wh: Warehouse, order_lines: DataFrame, landings: DataFrame) -> DataFrame:
    """Merge complete landings into the current table, set quarantined rows
    aside, publish staging as a view and write the six star tables.

    Returns one row per star table with the rows written.
    """
    spark = order_lines.sparkSession
    merge_current_lines(wh, order_lines, landings)
    current = wh.table(spark, "current", "order_lines")
    staged = publish_staging_view(wh, spark)
    quarantined = {("current", "quarantined_lines"): lines.quarantine_bad_lines(current)}
    counts = publish_star(wh, staged, alongside=quarantined).row_counts
    return spark.createDataFrame([(name, counts[name]) for name in STAR_TABLES], "table_name string, row_count bigint")


def checked_star(wh: Warehouse, rules: DataFrame, nulls: Mapping[int, int] | None = None) -> DataFrame:
    """Evaluate every declared check against the published star and publish the
    report next to it; returns the report. ``nulls`` holds what not-null rules
    counted while the star was written."""
    spark = rules.sparkSession
    wh.publish(quality.quality_report(read_star(wh, spark), rules, nulls), "marts", "quality_report")
    return wh.table(spark, "marts", "quality_report")


def publish_checked_star(wh: Warehouse, tables: Mapping[str, DataFrame], rules: DataFrame) -> DataFrame:
    """Publish a star without the rows that break a declared rule, and those rows
    in a table of their own, which is returned.

    The new tables are checked as written; only if every rule passes do readers see
    them, all together. Otherwise, or if the job stops, the old ones stay."""
    spark = rules.sparkSession
    parsed = quality.read_rules(rules)
    kept, aside = quality.set_aside(tables, parsed)
    written = write_star(wh, kept, parsed, {("marts", "rows_set_aside"): aside})
    fresh = {version.name: version.read(spark) for version in written.versions}
    report = wh.write(quality.quality_report(fresh, rules, written.nulls), "marts", "quality_report")
    quality.enforce(report.read(spark))
    wh.announce(spark, [*written.versions, report])
    return wh.table(spark, "marts", "rows_set_aside")


def recover_quarantined_lines(wh: Warehouse, current: DataFrame) -> DataFrame:
    """Publish the star over the valid lines and those quarantined ones whose dates
    are merely written in another format; the others stay quarantined.

    Returns what became of every quarantined line. All tables are replaced from the
    current lines together, so a rerun recovers no line twice."""
    spark = current.sparkSession
    reread = wh.write(lines.reread_dates(lines.quarantine_bad_lines(current)), "current", "reread_lines")
    rows = reread.read(spark)
    staged = wh.write(lines.stage_order_lines(lines.valid_lines(current)).unionByName(lines.stage_recovered_lines(rows)), "staging", STAGED_LINES)
    held = rows.where(~F.col("recovered")).drop("order_date", "shipping_date", "recovered")
    written = write_star(wh, star.build_star(staged.read(spark)), alongside={("current", "quarantined_lines"): held})
    wh.announce(spark, [reread, staged, *written.versions])
    return rows.select("order_item_id", "order_date", "shipping_date", "recovered")


def publish_places(wh: Warehouse, staged: DataFrame) -> DataFrame:
    """Publish the geography dimension with one row per real place, and the fact that
    points at it; returns the dimension. ``staged`` is read twice."""
    spark = staged.sparkSession
    spelled = stored(places.spellings(staged), "spellings")
    wh.announce(spark, wh.write_all({("marts", "dim_geography"): places.dim_place(spelled), ("marts", "fact_order_items"): places.fact_by_place(staged, spelled)}))
    return wh.table(spark, "marts", "dim_geography")


def publish_history(wh: Warehouse, staged: DataFrame) -> DataFrame:
    """Publish customers and product prices as versions, and the fact with the
    versions that each line was ordered under; returns the fact.

    A line without a date, customer or product has no version of it."""
    spark = staged.sparkSession
    # The fact and what tells versions apart: other staged columns need not travel.
    fact = star.fact_order_items(staged, ["order_date", *CUSTOMER_ATTRIBUTES, "product_price"])
    numbered = stored(fact.withColumn("line", F.monotonically_increasing_id()), "numbered-lines")
    customers = stored(history.customer_runs(numbered, "line"), "customer-runs")
    prices = stored(history.price_runs(numbered, "line"), "price-runs")
    versions = ["customer_version", "product_version"]
    for runs, name in zip((customers, prices), versions):
        numbered = numbered.join(runs.select("line", F.col("version").cast("bigint").alias(name)), "line", "left")
    written = wh.write_all({
        ("marts", "customer_history"): history.customer_versions(customers),
        ("marts", "product_price_history"): history.price_versions(prices),
        ("marts", "fact_order_items"): numbered.select(*FACT_COLUMNS, *versions),
    })
    wh.announce(spark, written)
    return wh.table(spark, "marts", "fact_order_items")


def publish_reporting_tables(wh: Warehouse, staged: DataFrame) -> None:
    """Publish the staged lines and the star built from them, all together."""
    spark = staged.sparkSession
    lines_ = wh.write(staged, "staging", STAGED_LINES)
    written = write_star(wh, star.build_star(lines_.read(spark)))
    wh.announce(spark, [lines_, *written.versions])


def delivery_reports(wh: Warehouse, spark: SparkSession, market: str = "Europe") -> DataFrame:
    """Answer the standing delivery questions from the published staged lines and
    publish each answer as a table; returns all their rows under one header.

    The landings are not read: running the reports again gives the same rows until
    the warehouse is published anew."""
    staged = wh.table(spark, "staging", STAGED_LINES)
    reports = {
        "late_rate_by_mode": delivery.late_rate_by_mode(staged),
        "delay_by_mode_in_market": delivery.delay_by_mode_in_market(staged, market),
        "worst_routes": delivery.worst_routes(staged),
        "delivery_patterns": delivery.delivery_patterns(staged),
    }
    versions = wh.write_all({("reports", name): rows for name, rows in reports.items()})
    wh.announce(spark, versions)
    rows = [version.read(spark).withColumn("report", F.lit(version.name)) for version in versions]
    together = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), rows)
    first = ["report", "rank", "shipping_mode", "order_region", "order_country", "year", "month", "is_weekend"]
    return together.select(*first, *(c for c in together.columns if c not in first))


def partitioned_fact_export(wh: Warehouse, fact: DataFrame, table: str = "fact_order_items_by_month") -> DataFrame:
    """Write the fact partitioned by order month (first day of the month of
    order_date_key; NULL dates form their own partition), replacing earlier
    contents, and report the rows of each partition.

    Rows are rebalanced by month first: a month's rows meet in a few tasks, and
    a large month is split by size, so a month has few files however many
    tasks ran before. Monthly questions read only their month's folder.
    """
    by_month = fact.withColumn("order_month", month_start(F.col("order_date_key")))
    wh.publish(by_month.hint("rebalance", "order_month"), "marts", table, partition_by=["order_month"])
    written = wh.table(fact.sparkSession, "marts", table)
    return written.groupBy("order_month").agg(F.count(F.lit(1)).alias("rows"))
