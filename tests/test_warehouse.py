"""Laws of the publishing jobs: resumable backfill, idempotent reruns,
single-copy loads, enforced checks and a lossless partitioned export."""

import os

import pytest
from pyspark.sql import functions as F

from orderstar import jobs
from orderstar.__main__ import main
from orderstar.plans import backfill, lines, quality, refresh, star, warehouse
from orderstar.session import fresh_dir, fresh_name
from orderstar.sources import tables


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def _wh(spark, purpose):
    return warehouse.Warehouse(fresh_dir(spark, purpose), prefix=fresh_name(purpose) + "_")


def _rows(df):
    return sorted(tuple("<null>" if v is None else v for v in r) for r in df.collect())


def test_backfill_resumes_where_it_stopped(spark, folder):
    order_lines, landings = tables.order_lines(spark, folder), tables.landings(spark, folder)
    once = _wh(spark, "once")
    full = _rows(backfill.resume_snapshot_backfill(once, order_lines, landings, snapshots_per_step=200))
    stopped = _wh(spark, "stopped")
    backfill.resume_snapshot_backfill(stopped, order_lines, landings, snapshots_per_step=200, max_steps=1)
    partial = _rows(backfill.applied_log(spark, stopped))
    assert 0 < len(partial) < len(full)
    resumed = _rows(backfill.resume_snapshot_backfill(stopped, order_lines, landings, snapshots_per_step=200))
    assert resumed == full
    again = _rows(backfill.resume_snapshot_backfill(stopped, order_lines, landings, snapshots_per_step=200))
    assert again == full
    merged = _rows(lines.current_lines(order_lines, landings))
    assert _rows(backfill.current_table(spark, stopped)) == merged


def test_backlog_is_applied_in_growing_steps(spark, folder):
    order_lines, landings = tables.order_lines(spark, folder), tables.landings(spark, folder)
    wh = _wh(spark, "backlog")
    applied = backfill.resume_snapshot_backfill(wh, order_lines, landings, snapshots_per_step=10)
    steps = [sum(landing.lines for landing in step.landings) for step in backfill._read_log(spark, wh)]
    assert sum(steps) == lines.counted_lines(order_lines, landings).count() and applied.count() > 100
    assert all(rows >= 3 * sum(steps[:i]) for i, rows in enumerate(steps[:-1]))
    assert _rows(backfill.current_table(spark, wh)) == _rows(lines.current_lines(order_lines, landings))


def test_rerun_writes_identical_star(spark, folder):
    order_lines, landings = tables.order_lines(spark, folder), tables.landings(spark, folder)
    wh = _wh(spark, "rerun")
    first = _rows(warehouse.build_star(wh, order_lines, landings))
    snapshot = {name: _rows(df) for name, df in warehouse.read_star(wh, spark).items()}
    assert _rows(warehouse.build_star(wh, order_lines, landings)) == first
    assert {name: _rows(df) for name, df in warehouse.read_star(wh, spark).items()} == snapshot
    counts = dict(first and [(r[0], r[1]) for r in first])
    assert counts["fact_order_items"] == lines.valid_lines(lines.current_lines(order_lines, landings)).count()


def test_loading_twice_keeps_one_copy(spark, folder):
    order_lines, landings = tables.order_lines(spark, folder), tables.landings(spark, folder)
    wh = _wh(spark, "load")
    report = warehouse.load_latest_snapshot(wh, order_lines, landings)
    warehouse.load_latest_snapshot(wh, order_lines, landings)
    raw = wh.table(spark, "raw", "order_lines")
    assert raw.count() == report["rows"] == order_lines.where(F.col("snapshot") == report["snapshot"]).count()
    assert report["columns"] == 55


def test_no_complete_landing_leaves_raw_untouched(spark, folder):
    order_lines, landings = tables.order_lines(spark, folder), tables.landings(spark, folder)
    wh = _wh(spark, "none")
    warehouse.load_latest_snapshot(wh, order_lines, landings)
    before = wh.table(spark, "raw", "order_lines").count()
    failed_log = landings.withColumn("complete", F.lit(False))
    with pytest.raises(warehouse.NoCompleteSnapshot):
        warehouse.load_latest_snapshot(wh, order_lines, failed_log)
    assert wh.table(spark, "raw", "order_lines").count() == before


def test_damaged_star_fails_after_report(spark, folder):
    staged = jobs.staged(spark, folder)
    built = star.build_star(staged)
    # Made-up damage for the test: drop a customer row, blank a product id and
    # repeat a shipping row.
    built["dim_customer"] = built["dim_customer"].where(
        F.col("customer_id") != F.lit(built["dim_customer"].agg(F.max("customer_id")).first()[0])
    )
    built["fact_order_items"] = built["fact_order_items"].withColumn(
        "product_id", F.when(F.col("order_item_id") == F.lit(staged.agg(F.min("order_item_id")).first()[0]), None).otherwise(F.col("product_id"))
    )
    built["dim_shipping"] = built["dim_shipping"].unionByName(built["dim_shipping"].limit(1))
    rules = tables.check_rules(spark, folder)
    report = {r["rule_id"]: r for r in quality.quality_report(built, rules).collect()}
    by_name = {(r["model"], r["column_name"], r["test"]): r for r in report.values()}
    assert by_name[("fact_order_items", "customer_id", "relationships")]["failures"] > 0
    assert by_name[("fact_order_items", "product_id", "not_null")]["failures"] >= 1
    assert by_name[("dim_shipping", "shipping_id", "unique")]["failures"] >= 1
    with pytest.raises(quality.QualityCheckFailed):
        quality.enforce(quality.quality_report(built, rules))
    orphans = quality.check_relationships(built, rules).where(F.col("column_name") == "customer_id").count()
    assert orphans == by_name[("fact_order_items", "customer_id", "relationships")]["failures"]


def test_partitioned_export_reads_back_exactly(spark, folder):
    fact = star.fact_order_items(jobs.staged(spark, folder))
    wh = _wh(spark, "export")
    per_month = warehouse.partitioned_fact_export(wh, fact)
    assert per_month.agg(F.sum("rows")).first()[0] == fact.count()
    written = wh.table(spark, "marts", "fact_order_items_by_month").drop("order_month")
    assert _rows(written.select(*fact.columns)) == _rows(fact)
    again = warehouse.partitioned_fact_export(wh, fact)
    assert _rows(again) == _rows(per_month)


def test_positions_follow_name_order_when_an_older_landing_completes_late(spark, folder):
    order_lines, landings = tables.order_lines(spark, folder), tables.landings(spark, folder)
    oldest = order_lines.join(landings.where("complete"), "snapshot", "left_semi").agg(F.min("snapshot")).first()[0]
    wh = _wh(spark, "late")
    backfill.resume_snapshot_backfill(wh, order_lines, landings.where(F.col("snapshot") != oldest), snapshots_per_step=2000)
    log = backfill.resume_snapshot_backfill(wh, order_lines, landings, snapshots_per_step=2000).collect()
    assert [r.snapshot for r in sorted(log, key=lambda r: r.position)] == sorted(r.snapshot for r in log)
    assert _rows(backfill.current_table(spark, wh)) == _rows(lines.current_lines(order_lines, landings))


def test_refresh_reports_every_table_and_fails_after_the_report(spark, folder):
    extract, rules = tables.extract_text(spark, folder), tables.check_rules(spark, folder)
    wh, root = _wh(spark, "refresh"), fresh_dir(spark, "refresh-landing")
    result = refresh.warehouse_refresh(extract, rules, root, wh, fail_on_check=False)
    written = warehouse.read_star(wh, spark)
    assert {r.table_name: r.row_count for r in result.summary.collect()} == {name: table.count() for name, table in written.items()}
    # A made-up rule that the data breaks: each pair of mode and status ships one line.
    broken = rules.unionByName(spark.createDataFrame([(999, "fact_order_items", "shipping_id", "unique", None, None)], rules.schema))
    later = _wh(spark, "refresh")
    with pytest.raises(quality.QualityCheckFailed):
        refresh.warehouse_refresh(extract, broken, fresh_dir(spark, "refresh-landing"), later)
    report = {r.rule_id: r.passed for r in later.table(spark, "marts", "quality_report").collect()}
    assert report[999] is False and len(report) == rules.count() + 1


@pytest.mark.parametrize("passed, status", [(True, 0), (False, 1)])
def test_quality_report_command_fails_on_a_failed_rule(spark, folder, monkeypatch, passed, status):
    monkeypatch.setattr(jobs, "quality_report", lambda session, path: session.createDataFrame([(1, passed)], "rule_id int, passed boolean"))
    assert main(["run", "quality_report", folder]) == status


def test_rows_are_counted_while_they_are_written(spark):
    wh = _wh(spark, "counted")
    try:
        spark.sparkContext.setJobGroup(wh.prefix, "one table")
        written = wh.write(spark.range(50).withColumn("part", F.col("id") % 3), "marts", "numbers", ["part"])
        assert written.row_count == 50 and len(spark.sparkContext.statusTracker().getJobIdsForGroup(wh.prefix)) == 1
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert wh.write(spark.range(0), "marts", "empty").row_count == 0
