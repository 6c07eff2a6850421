"""Runnable jobs over a warehouse folder.

Each function takes a SparkSession and the folder holding the landed tables
(``order_lines.parquet``, ``landings.parquet``, ``extract_text.parquet``,
``check_rules.parquet``) and returns the job's result as a DataFrame. Jobs
that publish tables write below the session's shared checkpoint folder, in a
fresh sub-folder per run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from orderstar.functions.dates import wall_clock
from orderstar.plans import approx, backfill, delivery, history, incremental, landed, learn, lines, quality, refresh, sales, star, warehouse
from orderstar.schema import STAR_TABLES
from orderstar.session import fresh_dir, fresh_name, stored
from orderstar.sources import catalog, extract_csv, landing, tables


def fresh_warehouse(spark: SparkSession, purpose: str) -> warehouse.Warehouse:
    """A new warehouse below the shared folder, with schema names of its own."""
    return warehouse.Warehouse(fresh_dir(spark, purpose), prefix=fresh_name(purpose) + "_")


def current(spark: SparkSession, folder: str) -> DataFrame:
    return lines.current_lines(tables.order_lines(spark, folder), tables.landings(spark, folder))


def staged(spark: SparkSession, folder: str) -> DataFrame:
    """The staged lines: those of the warehouse published in the folder, if there
    is one, or else merged and staged from its landings."""
    published = catalog.published(spark, folder.rstrip("/")).get(("staging", warehouse.STAGED_LINES))
    if published:
        return published.read(spark)
    return lines.stage_order_lines(lines.valid_lines(current(spark, folder)))


def publish_staged_lines(spark: SparkSession, folder: str, target: str) -> None:
    """Merge the landings and stage their lines once, for all reports over ``target``.

    ``target`` must be a folder of its own: reports over a folder with published lines
    read these, so in the landings' folder they would hide later landings."""
    if landing.path_exists(spark, f"{target.rstrip('/')}/order_lines.parquet"):
        raise ValueError(f"{target} holds landings; publish into another folder")
    fresh = lines.stage_order_lines(lines.valid_lines(current(spark, folder)))
    warehouse.Warehouse(target, prefix=fresh_name("published") + "_").publish(fresh, "staging", warehouse.STAGED_LINES)


# Line layers -----------------------------------------------------------------

def quarantine_bad_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Write the current lines with malformed date texts to a table of their own and return it."""
    wh = fresh_warehouse(spark, "quarantine")
    wh.publish(lines.quarantine_bad_lines(current(spark, folder)), "current", "quarantined_lines")
    return wh.table(spark, "current", "quarantined_lines")


def stage_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Write the current line table, publish staging as a view over it and return the view."""
    wh = fresh_warehouse(spark, "staging")
    warehouse.merge_current_lines(wh, tables.order_lines(spark, folder), tables.landings(spark, folder))
    return warehouse.publish_staging_view(wh, spark)


# Star --------------------------------------------------------------------------

def fact_order_items(spark: SparkSession, folder: str) -> DataFrame:
    return star.fact_order_items(staged(spark, folder))


def dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    return star.dim_customer(staged(spark, folder))


def dim_product(spark: SparkSession, folder: str) -> DataFrame:
    return star.dim_product(staged(spark, folder))


def dim_geography(spark: SparkSession, folder: str) -> DataFrame:
    return star.dim_geography(staged(spark, folder))


def dim_shipping(spark: SparkSession, folder: str) -> DataFrame:
    return star.dim_shipping(staged(spark, folder))


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    return star.dim_date(staged(spark, folder))


def star_join(spark: SparkSession, folder: str) -> DataFrame:
    """The fact widened with dimension attributes. The fact and all five
    dimensions derive from the staged lines, so those are written to the
    shared folder once instead of being derived six times."""
    return star.star_join(star.build_star(stored(staged(spark, folder), "staged")))


# Delivery reports --------------------------------------------------------------

def late_rate_by_mode(spark: SparkSession, folder: str) -> DataFrame:
    return delivery.late_rate_by_mode(staged(spark, folder))


def delay_by_mode_in_market(spark: SparkSession, folder: str) -> DataFrame:
    return delivery.delay_by_mode_in_market(staged(spark, folder), "Europe")


def worst_routes(spark: SparkSession, folder: str) -> DataFrame:
    return delivery.worst_routes(staged(spark, folder), k=10, min_lines=30)


def delivery_patterns(spark: SparkSession, folder: str) -> DataFrame:
    return delivery.delivery_patterns(staged(spark, folder))


def late_rate_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return delivery.late_rate_rollup(staged(spark, folder))


def late_rate_pivot_mode_market(spark: SparkSession, folder: str) -> DataFrame:
    return delivery.late_rate_pivot_mode_market(staged(spark, folder))


def sla_by_mode_month(spark: SparkSession, folder: str) -> DataFrame:
    return delivery.sla_by_mode_month(staged(spark, folder))


def mode_switch_savings(spark: SparkSession, folder: str) -> DataFrame:
    return delivery.mode_switch_savings(staged(spark, folder), min_lines=30)


def underperforming_destinations(spark: SparkSession, folder: str) -> DataFrame:
    return delivery.underperforming_destinations(staged(spark, folder))


def promise_days_backtest(spark: SparkSession, folder: str) -> DataFrame:
    return delivery.promise_days_backtest(staged(spark, folder))


def late_rate_by_segment_month(spark: SparkSession, folder: str) -> DataFrame:
    return delivery.late_rate_by_segment_month(staged(spark, folder))


def rolling_7day_late_rate(spark: SparkSession, folder: str) -> DataFrame:
    return delivery.rolling_7day_late_rate(staged(spark, folder))


def late_spike_detection(spark: SparkSession, folder: str) -> DataFrame:
    return delivery.late_spike_detection(staged(spark, folder))


def category_late_rate(spark: SparkSession, folder: str) -> DataFrame:
    lines_ = stored(staged(spark, folder), "staged")
    return delivery.category_late_rate(lines_, star.dim_product(lines_))


def city_late_rank_in_market(spark: SparkSession, folder: str) -> DataFrame:
    return delivery.city_late_rank_in_market(staged(spark, folder), min_lines=20)


def delay_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return delivery.delay_histogram(staged(spark, folder))


def market_mode_mix(spark: SparkSession, folder: str) -> DataFrame:
    return delivery.market_mode_mix(staged(spark, folder))


def customer_late_exposure(spark: SparkSession, folder: str) -> DataFrame:
    return delivery.customer_late_exposure(staged(spark, folder))


def late_flag_consistency(spark: SparkSession, folder: str) -> DataFrame:
    return delivery.late_flag_consistency(staged(spark, folder))


def shipping_days_consistency(spark: SparkSession, folder: str) -> DataFrame:
    return delivery.shipping_days_consistency(staged(spark, folder))


def open_backlog_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return delivery.open_backlog_by_day(staged(spark, folder))


# Checks ------------------------------------------------------------------------

def _built_star(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The star over staged lines that are written once; a check then derives
    only the columns of the tables that its rules name."""
    return star.build_star(stored(staged(spark, folder), "staged"))


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_not_null(_built_star(spark, folder), tables.check_rules(spark, folder))


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_unique(_built_star(spark, folder), tables.check_rules(spark, folder))


def check_relationships(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_relationships(_built_star(spark, folder), tables.check_rules(spark, folder))


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """The report of every declared check, written once so that a run can fail on
    it and keep it. A warehouse published in the folder is checked as it stands."""
    published = catalog.published(spark, folder.rstrip("/"))
    if all(("marts", name) in published for name in STAR_TABLES):
        built = {name: published["marts", name].read(spark) for name in STAR_TABLES}
    else:
        built = _built_star(spark, folder)
    return stored(quality.quality_report(built, tables.check_rules(spark, folder)), "quality-report")


def publish_checked_star(spark: SparkSession, folder: str) -> DataFrame:
    """Publish a star that passes every declared check and return the rows set aside for it."""
    return warehouse.publish_checked_star(fresh_warehouse(spark, "checked"), _built_star(spark, folder), tables.check_rules(spark, folder))


# Publishing --------------------------------------------------------------------

def recover_quarantined_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Publish a star that includes quarantined lines with readable dates; returns each
    quarantined line's dates and whether it was recovered."""
    return warehouse.recover_quarantined_lines(fresh_warehouse(spark, "recovery"), stored(current(spark, folder), "current"))


def conformed_geography(spark: SparkSession, folder: str) -> DataFrame:
    """Publish one geography row per real place, with the fact pointing at it, and return the places."""
    return warehouse.publish_places(fresh_warehouse(spark, "places"), stored(staged(spark, folder), "staged"))


def star_with_history(spark: SparkSession, folder: str) -> DataFrame:
    """Publish versioned customers and prices, and return the versions of every order line."""
    fact = warehouse.publish_history(fresh_warehouse(spark, "history"), staged(spark, folder))
    return fact.select("order_item_id", "customer_id", "customer_version", "product_id", "product_version")


def delivery_report_pack(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the warehouse once and answer the standing delivery questions from it."""
    wh = fresh_warehouse(spark, "reports")
    warehouse.publish_reporting_tables(wh, lines.stage_order_lines(lines.valid_lines(current(spark, folder))))
    return warehouse.delivery_reports(wh, spark)


def build_star(spark: SparkSession, folder: str) -> DataFrame:
    wh = fresh_warehouse(spark, "star")
    return warehouse.build_star(wh, tables.order_lines(spark, folder), tables.landings(spark, folder))


def incremental_star_refresh(spark: SparkSession, folder: str, since: dt.datetime = dt.datetime(2018, 1, 1)) -> DataFrame:
    """Publish the star of the landings before ``since``, bring it up to date with the
    others, and report what changed in each table."""
    wh = fresh_warehouse(spark, "incremental")
    order_lines, landings = tables.order_lines(spark, folder), tables.landings(spark, folder)
    is_new = landings.landed_at >= wall_clock(since)
    warehouse.build_star(wh, order_lines, landings.where(~is_new))
    before = warehouse.read_star(wh, spark)
    incremental.apply_landings(wh, lines.counted_lines(order_lines, landings.where(is_new)))
    return incremental.changes(before, warehouse.read_star(wh, spark))


def load_latest_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Load the newest complete landing as the raw table and return its rows."""
    wh = fresh_warehouse(spark, "raw")
    warehouse.load_latest_snapshot(wh, tables.order_lines(spark, folder), tables.landings(spark, folder))
    return wh.table(spark, "raw", "order_lines")


def preview_rows(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse.preview_rows(load_latest_snapshot(spark, folder), 3)


def incremental_line_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Write the current line table and return its rows."""
    wh = fresh_warehouse(spark, "merge")
    warehouse.merge_current_lines(wh, tables.order_lines(spark, folder), tables.landings(spark, folder))
    return wh.table(spark, "current", "order_lines")


def resume_snapshot_backfill(spark: SparkSession, folder: str) -> DataFrame:
    wh = fresh_warehouse(spark, "backfill")
    return backfill.resume_snapshot_backfill(wh, tables.order_lines(spark, folder), tables.landings(spark, folder))


def partitioned_fact_export(spark: SparkSession, folder: str) -> DataFrame:
    wh = fresh_warehouse(spark, "export")
    return warehouse.partitioned_fact_export(wh, star.fact_order_items(staged(spark, folder)))


# Landed rows -------------------------------------------------------------------

def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    return landed.column_profile(tables.order_lines(spark, folder))


def dedupe_exact_lines(spark: SparkSession, folder: str) -> DataFrame:
    return landed.dedupe_exact_lines(tables.order_lines(spark, folder))


def order_item_id_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return landed.order_item_id_duplicates(current(spark, folder))


def line_version_summary(spark: SparkSession, folder: str) -> DataFrame:
    return landed.line_version_summary(tables.order_lines(spark, folder), tables.landings(spark, folder))


def snapshot_diff(spark: SparkSession, folder: str) -> DataFrame:
    return landed.snapshot_diff(tables.order_lines(spark, folder), tables.landings(spark, folder))


def fulfilment_times(spark: SparkSession, folder: str) -> DataFrame:
    return landed.fulfilment_times(tables.order_lines(spark, folder), tables.landings(spark, folder))


def late_rate_restatements(spark: SparkSession, folder: str) -> DataFrame:
    return landed.late_rate_restatements(tables.order_lines(spark, folder), tables.landings(spark, folder))


def landing_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return landed.landing_gaps(tables.landings(spark, folder))


def late_landing_lines(spark: SparkSession, folder: str) -> DataFrame:
    return landed.late_landing_lines(current(spark, folder))


def landing_latency_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return landed.landing_latency_percentiles(tables.order_lines(spark, folder), tables.landings(spark, folder))


def stage_row_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return landed.stage_row_reconciliation(tables.order_lines(spark, folder), tables.landings(spark, folder))


# Orders, customers and products ------------------------------------------------

def order_summary(spark: SparkSession, folder: str) -> DataFrame:
    return history.order_summary(staged(spark, folder))


def customer_history_scd2(spark: SparkSession, folder: str) -> DataFrame:
    return history.customer_history_scd2(staged(spark, folder))


def product_price_history(spark: SparkSession, folder: str) -> DataFrame:
    return history.product_price_history(staged(spark, folder))


def customer_order_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return history.customer_order_gaps(history.order_summary(staged(spark, folder)))


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    return history.cohort_retention(history.order_summary(staged(spark, folder)))


def customer_rfm(spark: SparkSession, folder: str) -> DataFrame:
    return history.customer_rfm(history.order_summary(staged(spark, folder)))


# Sales -------------------------------------------------------------------------

def sales_profit_by_category_month(spark: SparkSession, folder: str) -> DataFrame:
    lines_ = stored(staged(spark, folder), "staged")
    return sales.sales_profit_by_category_month(lines_, star.dim_product(lines_))


def monthly_sales_running_total(spark: SparkSession, folder: str) -> DataFrame:
    return sales.monthly_sales_running_total(staged(spark, folder))


def top_products_per_market(spark: SparkSession, folder: str) -> DataFrame:
    lines_ = stored(staged(spark, folder), "staged")
    return sales.top_products_per_market(lines_, star.dim_product(lines_), k=5)


def discount_profit_bands(spark: SparkSession, folder: str) -> DataFrame:
    return sales.discount_profit_bands(staged(spark, folder))


def department_sales_share(spark: SparkSession, folder: str) -> DataFrame:
    return sales.department_sales_share(staged(spark, folder))


def fraud_share_by_region(spark: SparkSession, folder: str) -> DataFrame:
    return sales.fraud_share_by_region(staged(spark, folder))


def coordinate_spread(spark: SparkSession, folder: str) -> DataFrame:
    return sales.coordinate_spread(staged(spark, folder), 0.05)


def geography_key_collisions(spark: SparkSession, folder: str) -> DataFrame:
    return sales.geography_key_collisions(star.dim_geography(staged(spark, folder)))


# Approximate and sampled -------------------------------------------------------

def approx_distinct_customers_by_market(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_distinct_customers_by_market(staged(spark, folder))


def approx_delay_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_delay_quantiles(staged(spark, folder))


def heavy_hitter_customers(spark: SparkSession, folder: str) -> DataFrame:
    return approx.heavy_hitter_customers(staged(spark, folder), 0.01)


def stratified_sample_by_mode(spark: SparkSession, folder: str) -> DataFrame:
    return approx.stratified_sample_by_mode(staged(spark, folder), 1000)


# Extract files -----------------------------------------------------------------

def csv_reject_records(spark: SparkSession, folder: str) -> DataFrame:
    return extract_csv.csv_reject_records(tables.extract_text(spark, folder))


def header_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    return extract_csv.header_drift_report(tables.extract_text(spark, folder))


def extract_to_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Land the accepted extract records as a new snapshot in a fresh landing
    area and return the landed rows."""
    root = fresh_dir(spark, "landing")
    report = refresh.extract_to_snapshot(tables.extract_text(spark, folder), root)
    return refresh.landed_rows(root, report.snapshot, spark)


def load_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Land the extract files in a fresh landing area, load the newest
    landing as the raw table, and report rows, columns and bytes at each
    step: the counts a daily load prints to its run log."""
    root = fresh_dir(spark, "audit-landing")
    report = refresh.extract_to_snapshot(tables.extract_text(spark, folder), root)
    wh = fresh_warehouse(spark, "audit")
    loaded = warehouse.load_latest_snapshot(
        wh, landing.read_order_lines(spark, root), landing.read_landings(spark, root)
    )
    rows = [
        ("extract", report.rows + report.rejected, report.columns, None),
        ("land", report.rows, report.columns, report.bytes),
        ("reject", report.rejected, None, None),
        ("load", loaded["rows"], loaded["columns"], None),
    ]
    return spark.createDataFrame(rows, "step string, rows bigint, columns bigint, bytes bigint")


def warehouse_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Run the daily refresh into a fresh landing area and warehouse and
    return its per-table summary. Failed checks are reported in the summary;
    the command-line refresh fails the run on them."""
    root = fresh_dir(spark, "landing")
    wh = fresh_warehouse(spark, "refresh")
    result = refresh.warehouse_refresh(
        tables.extract_text(spark, folder), tables.check_rules(spark, folder), root, wh, fail_on_check=False
    )
    return result.summary


# Learned answers ---------------------------------------------------------------

def late_delivery_classifier(spark: SparkSession, folder: str) -> DataFrame:
    return learn.late_delivery_classifier(stored(staged(spark, folder), "staged"))


def shipping_days_regression(spark: SparkSession, folder: str) -> DataFrame:
    return learn.shipping_days_regression(stored(staged(spark, folder), "staged"))


def fraud_classifier(spark: SparkSession, folder: str) -> DataFrame:
    return learn.fraud_classifier(stored(staged(spark, folder), "staged"))


def weekly_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return learn.weekly_demand_forecast(stored(staged(spark, folder), "staged"))


def frequent_product_sets(spark: SparkSession, folder: str) -> DataFrame:
    return learn.frequent_product_sets(stored(staged(spark, folder), "staged"))


def destination_hub_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return learn.destination_hub_clusters(stored(staged(spark, folder), "staged"))


def route_delay_drivers(spark: SparkSession, folder: str) -> DataFrame:
    return learn.route_delay_drivers(stored(staged(spark, folder), "staged"))
