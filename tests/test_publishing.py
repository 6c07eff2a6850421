"""Publishing: old contents stay until new ones are complete, and only what changed is written."""

import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from orderstar import jobs
from orderstar.plans import backfill, lines, quality, star, warehouse
from orderstar.session import fresh_dir, fresh_name
from orderstar.sources import landing, tables


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def _wh(spark, purpose):
    return warehouse.Warehouse(fresh_dir(spark, purpose), prefix=fresh_name(purpose) + "_")


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def _set_aside(built, rules):
    """What ``publish_checked_star`` sets aside, row by row; of a repeated value its last rows."""
    data = {name: table.collect() for name, table in built.items()}
    kept, found = dict(data), []
    for model in sorted(data, reverse=True, key=lambda name: name.startswith("dim")):
        mine, seen, left = [r for r in rules if r.model == model], set(), []
        keys = {r.rule_id: {row[r.to_column] for row in kept[r.to_model]} for r in mine if r.to_model}
        for row in data[model]:
            broken, key = [], None
            for rule in mine:
                value = row[rule.column_name]
                if rule.test == "not_null":
                    bad = value is None
                elif rule.test == "unique":
                    key, bad = value, value in seen
                    seen |= {value} - {None}
                else:
                    bad = value is not None and value not in keys[rule.rule_id]
                broken += [rule.rule_id] * bad
            if broken:
                found.append((model, getattr(row, "order_item_id", None), None if key is None else str(key), sorted(broken)))
            else:
                left.append(row)
        kept[model] = left
    return sorted(found, key=str)


def test_failed_write_leaves_the_old_table(spark):
    wh = _wh(spark, "fails")
    wh.publish(spark.range(100), "marts", "numbers")
    failing = spark.range(200).select(F.when(F.col("id") == 199, F.raise_error(F.lit("made up"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(PySparkException):
        wh.publish(failing, "marts", "numbers")
    assert wh.table(spark, "marts", "numbers").count() == spark.table(f"{wh.schema('marts')}.numbers").count() == 100
    wh.publish(spark.range(7).withColumn("more", F.lit("x")), "marts", "numbers")
    assert wh.table(spark, "marts", "numbers").count() == spark.table(f"{wh.schema('marts')}.numbers").count() == 7


def test_tables_change_together(spark):
    wh = _wh(spark, "together")
    wh.announce(spark, wh.write_all({("marts", name): spark.range(3) for name in ("a", "b")}))
    newer = wh.write(spark.range(5), "marts", "a")
    with pytest.raises(PySparkException):
        wh.write(spark.range(5).select(F.raise_error(F.lit("made up")).alias("id")), "marts", "b")
    assert wh.table(spark, "marts", "a").count() == 3
    wh.announce(spark, [newer])
    # Another session knows the folder only.
    assert warehouse.Warehouse(wh.root).table(spark, "marts", "a").count() == 5


def test_newest_landing_is_found_without_opening_older_ones(spark, tmp_path):
    root = str(tmp_path)
    names = [f"supply_chain_2018010{i}_020000" for i in range(1, 6)]
    for name in names[:2]:
        os.makedirs(f"{root}/order_lines/snapshot={name}")
        with open(f"{root}/order_lines/snapshot={name}/part-0.parquet", "w") as file:
            file.write("damaged on purpose: reading this file fails")
    rows = spark.createDataFrame([(1, names[2]), (2, names[3])], "order_item_id long, snapshot string")
    rows.write.mode("append").partitionBy("snapshot").parquet(f"{root}/order_lines")
    lines_ = spark.read.schema("order_item_id long, snapshot string").parquet(f"{root}/order_lines")
    log = lambda *complete: spark.createDataFrame([(n, n in complete) for n in names], "snapshot string, complete boolean")
    assert warehouse.newest_complete_snapshot(lines_, log(*names[:4])) == names[3]
    assert warehouse.newest_complete_snapshot(lines_, log(names[2], names[4])) == names[2]
    assert warehouse.newest_complete_snapshot(lines_, log()) is None


def test_landing_rewrites_only_its_id_ranges(spark, folder):
    order_lines, landings = tables.order_lines(spark, folder), tables.landings(spark, folder)
    # Some made-up lines without an id: they stay, however often landings are applied.
    order_lines = order_lines.unionByName(order_lines.limit(20).withColumn("order_item_id", F.lit(None).cast("bigint")))
    order_lines = spark.createDataFrame(order_lines.collect(), order_lines.schema)
    complete = [r.snapshot for r in lines.counted_lines(order_lines, landings).select("snapshot").distinct().orderBy("snapshot").collect()]
    wh = _wh(spark, "ranges")
    early = landings.where(F.col("snapshot") < complete[-1])
    backfill.resume_snapshot_backfill(wh, order_lines, early, snapshots_per_step=400, ids_per_range=200)
    before = backfill.range_folders(backfill._read_log(spark, wh))
    backfill.resume_snapshot_backfill(wh, order_lines, landings, snapshots_per_step=400, ids_per_range=7)
    after = backfill.range_folders(backfill._read_log(spark, wh))
    rewritten = [n for n in after if after[n] != before.get(n)]
    ids = order_lines.where(F.col("snapshot") == complete[-1]).select(F.floor(F.col("order_item_id") / 200)).distinct().collect()
    assert set(rewritten) - {backfill.NO_ID} == {r[0] for r in ids} - {None} and len(rewritten) < len(after) / 2
    assert _rows(backfill.current_table(spark, wh)) == _rows(lines.current_lines(order_lines, landings))


def test_step_without_its_log_entry_is_done_again(spark, folder, monkeypatch):
    order_lines, landings = tables.order_lines(spark, folder), tables.landings(spark, folder)
    wh = _wh(spark, "stopped")
    backfill.resume_snapshot_backfill(wh, order_lines, landings, snapshots_per_step=500, max_steps=1)
    with monkeypatch.context() as patch:
        patch.setattr(backfill, "_log_path", lambda wh: 1 / 0 if wh.prefix == "stops" else f"{wh.root}/backfill/applied")
        batch = lines.counted_lines(order_lines, landings)
        patch.setattr(backfill, "_read_log", lambda spark, wh: [])
        with pytest.raises(ZeroDivisionError):
            backfill.apply_landings(warehouse.Warehouse(wh.root, "stops"), batch, {})
    backfill.resume_snapshot_backfill(wh, order_lines, landings, snapshots_per_step=500)
    assert _rows(backfill.current_table(spark, wh)) == _rows(lines.current_lines(order_lines, landings))


def test_report_checks_the_published_star(spark, folder):
    rules = tables.check_rules(spark, folder)
    wh = _wh(spark, "checks")
    staged = jobs.staged(spark, folder)
    written = warehouse.publish_star(wh, staged, quality.read_rules(rules))
    assert set(written.nulls) == {r.rule_id for r in quality.read_rules(rules) if r.test == "not_null"}
    by_scan = quality.quality_report(warehouse.read_star(wh, spark), rules)
    assert _rows(warehouse.checked_star(wh, rules, written.nulls)) == _rows(by_scan) == _rows(jobs.quality_report(spark, folder))


def test_published_lines_answer_reports_but_never_hide_landings(spark, folder, tmp_path):
    target = str(tmp_path / "published")
    jobs.publish_staged_lines(spark, folder, target)
    assert _rows(jobs.worst_routes(spark, target)) == _rows(jobs.worst_routes(spark, folder))
    source = str(tmp_path / "source")
    for name in ("order_lines", "landings"):
        tables.read_table(spark, folder, name).limit(5).write.parquet(f"{source}/{name}.parquet")
    with pytest.raises(ValueError):
        jobs.publish_staged_lines(spark, source, source)


def test_star_published_without_rows_that_break_a_rule(spark, folder):
    rules = tables.check_rules(spark, folder)
    built = star.build_star(jobs.staged(spark, folder))
    wh = _wh(spark, "aside")
    warehouse.publish_checked_star(wh, built, rules)
    # Damage made up for the test: a customer is missing, a product repeats, a fact lacks its product, a dimension row its key.
    customer = built["dim_customer"].agg(F.max("customer_id")).first()[0]
    product = built["dim_product"].agg(F.max("product_id")).first()[0]
    item = built["fact_order_items"].agg(F.min("order_item_id")).first()[0]
    damaged = dict(built)
    damaged["dim_customer"] = built["dim_customer"].withColumn("customer_id", F.when(F.col("customer_id") != customer, F.col("customer_id")))
    damaged["dim_product"] = built["dim_product"].unionByName(built["dim_product"].where(F.col("product_id") == product))
    damaged["fact_order_items"] = built["fact_order_items"].withColumn("product_id", F.when(F.col("order_item_id") != item, F.col("product_id")))
    aside = warehouse.publish_checked_star(wh, damaged, rules).collect()
    published = warehouse.read_star(wh, spark)
    assert all(r.passed for r in quality.quality_report(published, rules).collect())
    found = sorted(((r.model, r.order_item_id, r.key_value, r.rule_ids) for r in aside), key=str)
    assert found == _set_aside(damaged, quality.read_rules(rules))
    assert {rule for *_, broken in found for rule in broken} >= {3, 4, 13, 14}
    assert len(aside) + sum(t.count() for t in published.values()) == sum(t.count() for t in damaged.values())


def test_reports_answered_from_the_published_warehouse(spark, folder):
    pack = jobs.delivery_report_pack(spark, folder)
    alone = {name: getattr(jobs, name)(spark, folder) for name in ("late_rate_by_mode", "delay_by_mode_in_market", "worst_routes", "delivery_patterns")}
    for name, rows in alone.items():
        assert _rows(pack.where(F.col("report") == name).select(*rows.columns)) == _rows(rows)
    assert pack.count() == sum(rows.count() for rows in alone.values())


def test_calendar_comes_from_the_dates_of_the_written_fact(spark, folder, monkeypatch):
    staged, build, read = jobs.staged(spark, folder), star.dim_date, []
    monkeypatch.setattr(star, "dim_date", lambda rows: read.append(rows) or build(rows))
    wh = _wh(spark, "calendar")
    warehouse.publish_star(wh, staged)
    assert all("/marts/fact_order_items/" in file for file in read[-1].inputFiles())
    assert _rows(wh.table(spark, "marts", "dim_date")) == _rows(build(staged))
