"""A star updated landing by landing equals one built from all landings at once."""

import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from orderstar import jobs
from orderstar.plans import incremental, lines, warehouse
from orderstar.schema import STAR_TABLES
from orderstar.session import stored
from orderstar.sources import tables


def _contents(star, name):
    """Rows by key, as a plain dictionary of counted rows."""
    found = defaultdict(Counter)
    for row in star[name].drop("latitude", "longitude").collect():
        found[tuple(row[k] for k in incremental.KEYS[name])][tuple(row)] += 1
    return found


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_updates_in_any_portions_equal_a_full_build(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    order_lines, landings = tables.order_lines(spark, path), tables.landings(spark, path)
    names = sorted(row.snapshot for row in landings.collect())
    cuts = [names[len(names) // 2], names[3 * len(names) // 4], "~"]
    wh = jobs.fresh_warehouse(spark, "test")
    warehouse.build_star(wh, order_lines, landings.where(F.col("snapshot") < cuts[0]))
    before = warehouse.read_star(wh, spark)
    portion = lambda a, b: lines.counted_lines(order_lines, landings.where((F.col("snapshot") >= a) & (F.col("snapshot") < b)))
    for first, end in ((cuts[0], cuts[1]), (cuts[1], cuts[2]), (cuts[0], cuts[1])):  # the first portion comes again
        incremental.apply_landings(wh, portion(first, end))
    after = warehouse.read_star(wh, spark)
    whole = jobs.fresh_warehouse(spark, "test")
    warehouse.build_star(whole, order_lines, landings)
    report = {row.table_name: row for row in incremental.changes(before, after).collect()}
    expected = warehouse.read_star(whole, spark)
    for name in STAR_TABLES:
        old, new = _contents(before, name), _contents(after, name)
        assert new == _contents(expected, name), name
        assert tuple(report[name])[1:] == (
            sum(c.total() for c in old.values()), sum(c.total() for c in new.values()), len(new.keys() - old.keys()),
            len(old.keys() - new.keys()), sum(old[k] != new[k] for k in old.keys() & new.keys()),
        ), name
    assert after["dim_geography"].exceptAll(expected["dim_geography"]).count() == 0


def test_only_lines_that_landed_again_are_merged(spark, data_root, monkeypatch):
    path = os.path.join(data_root, "sf0.001")
    landings = tables.landings(spark, path)
    # Made-up damage for the test: lines without an id, and order dates that name no day.
    order_lines = stored(tables.order_lines(spark, path).withColumns({
        "order_item_id": F.when(F.crc32(F.col("order_item_id").cast("string")) % 5 > 0, F.col("order_item_id")),
        "order_date_text": F.when(F.crc32("order_date_text") % 7 > 0, F.col("order_date_text")).otherwise("2/30/2017 0:00"),
    }), "made-up-lines")
    cut = sorted(row.snapshot for row in landings.where("complete").join(order_lines, "snapshot", "left_semi").collect())[-5]
    wh, whole = jobs.fresh_warehouse(spark, "test"), jobs.fresh_warehouse(spark, "test")
    warehouse.build_star(wh, order_lines, landings.where(F.col("snapshot") < cut))
    warehouse.build_star(whole, order_lines, landings)
    batch = lines.counted_lines(order_lines, landings.where(F.col("snapshot") >= cut))
    contents = lambda wh, layer, name: Counter(map(tuple, wh.table(spark, layer, name).collect()))
    merge, merged = incremental.apply_snapshots, []
    monkeypatch.setattr(incremental, "apply_snapshots", lambda old, new: merged.append(old.count()) or merge(old, new))
    for _ in range(2):  # applied again, it changes nothing
        old = wh.table(spark, "current", "order_lines")
        again = old.join(batch.select(F.col("order_item_id").alias("id")).distinct(), F.expr("order_item_id <=> id"), "left_semi").count()
        incremental.apply_landings(wh, batch)
        assert merged.pop() == again < old.count() / 2
        for layer, name in [("current", "order_lines"), ("current", "quarantined_lines"), *(("marts", name) for name in STAR_TABLES)]:
            assert contents(wh, layer, name) == contents(whole, layer, name), name
