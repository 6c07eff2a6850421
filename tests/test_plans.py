"""Physical-plan properties that keep the jobs fast at scale."""

import io
import os
from contextlib import redirect_stdout

import pytest

from orderstar import jobs
from orderstar.plans import warehouse
from orderstar.session import fresh_dir
from orderstar.sources import tables


def _plan(df) -> str:
    out = io.StringIO()
    with redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize(
    "name",
    ["fact_order_items", "dim_customer", "late_rate_by_mode", "worst_routes", "star_join", "delivery_patterns"],
)
def test_no_python_in_core_jobs(spark, folder, name):
    plan = _plan(getattr(jobs, name)(spark, folder))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in plan


def test_fact_needs_only_the_merge_shuffle(spark, folder):
    plan = _plan(jobs.fact_order_items(spark, folder))
    assert plan.count("Arguments: hashpartitioning(") == 1
    assert "Window" in plan


def test_latest_row_dimensions_cut_rows_before_the_shuffle(spark, folder):
    plan = _plan(jobs.dim_customer(spark, folder))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_merge_drops_older_versions_before_the_shuffle(spark, folder):
    plan = _plan(jobs.current(spark, folder))
    assert "rank(snapshot" in plan and "Partial" in plan


def test_scans_read_only_needed_columns(spark, folder):
    plan = _plan(jobs.late_rate_by_mode(spark, folder))
    read = [line for line in plan.splitlines() if line.startswith("ReadSchema") and "order_item_id" in line][0]
    assert "customer_password" not in read and "product_description" not in read


def test_newest_snapshot_filter_reaches_the_scan(spark, folder):
    order_lines, landings = tables.order_lines(spark, folder), tables.landings(spark, folder)
    newest = warehouse.newest_complete_snapshot(order_lines, landings)
    plan = _plan(order_lines.where(order_lines.snapshot == newest))
    assert "PushedFilters: [IsNotNull(snapshot), EqualTo(snapshot," in plan


@pytest.mark.parametrize("name", ["late_rate_by_mode", "dim_customer", "heavy_hitter_customers", "category_late_rate", "cohort_retention", "open_backlog_by_day"])
def test_landings_are_merged_once_at_most(spark, folder, name):
    plan = _plan(getattr(jobs, name)(spark, folder))
    assert plan.count(f"{folder}/order_lines.parquet") <= 1


def test_reports_read_published_lines_instead_of_landings(spark, folder):
    target = fresh_dir(spark, "published")
    jobs.publish_staged_lines(spark, folder, target)
    report = jobs.late_rate_by_mode(spark, target)
    assert "staging/staged_lines" in _plan(report) and "order_lines.parquet" not in _plan(report)
    assert sorted(map(str, report.collect())) == sorted(map(str, jobs.late_rate_by_mode(spark, folder).collect()))
