"""Stars that recover lines, merge places or keep history: what they publish."""

import datetime as dt
import os
import unicodedata

import pytest
from pyspark.sql import functions as F

from orderstar import jobs
from orderstar.functions.dates import read_date_text_sql
from orderstar.plans import lines, places, warehouse
from orderstar.schema import CUSTOMER_ATTRIBUTES
from orderstar.session import stored


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="module")
def staged(spark, folder):
    return stored(jobs.staged(spark, folder), "staged")


def test_date_texts_in_three_forms(spark):
    minute = lambda *parts: dt.datetime(*parts)
    texts = {
        "1/2/2017 3:04": minute(2017, 1, 2, 3, 4),
        "31/1/2017 3:04": minute(2017, 1, 31, 3, 4),
        "29/02/2016 23:59": minute(2016, 2, 29, 23, 59),
        "2016-02-29 23:59:59": minute(2016, 2, 29, 23, 59),
        "29/2/2017 3:04": None, "31/13/2017 3:04": None, "2017-02-29 10:00:00": None, "2017-01-01 24:00:00": None,
        "2017-01-01 10:60:00": None, "2017-01-01 10:00:60": None, "2017-1-1 10:00:00": None, " 31/1/2017 3:04": None,
        "2017-01-01 10:00:00\n": None, "31/1/2017": None, "": None, None: None,
    }
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", F.expr(read_date_text_sql("t")).alias("d")).collect()
    assert {r.t: r.d for r in rows} == texts


def test_recovered_lines_join_the_star_and_the_others_stay_quarantined(spark, folder):
    wh = jobs.fresh_warehouse(spark, "recovery")
    current = jobs.current(spark, folder)
    for _ in range(2):  # a rerun recovers no line twice
        outcome = warehouse.recover_quarantined_lines(wh, current)
        recovered, held = outcome.where("recovered").count(), wh.table(spark, "current", "quarantined_lines")
        assert recovered and held.count() == outcome.count() - recovered
        assert set(held.columns) == {*current.columns, "reason"} and held.where("reason IS NULL").count() == 0
        assert wh.table(spark, "marts", "fact_order_items").count() == lines.valid_lines(current).count() + recovered
        assert wh.table(spark, "marts", "fact_order_items").count() + held.count() == current.count()


def test_spellings_of_a_place_merge(spark, staged):
    one = staged.limit(1).drop("order_city", "order_state", "order_country", "order_region", "market", "latitude", "longitude")
    # Made-up destinations: one city in four spellings and two regions, one with other accents, and missing names.
    made_up = [
        ("Málaga", "Andalucía", "España", "South", "Europe", 1.0), ("Málaga", "Andalucía", "España", "West", "Europe", 2.0),
        (unicodedata.normalize("NFD", "Málaga"), "Andalucía", "España", "West", "Europe", None), ("MÁLAGA ", "andalucía", "España", "West", None, 6.0),
        ("Malaga", "Andalucía", "España", "South", "Europe", 5.0), (None, "x", None, None, None, None), (None, "X", None, None, None, None), ("null", "x", None, None, None, None),
    ]
    destinations = spark.createDataFrame([(*row, row[5]) for row in made_up], "order_city string, order_state string, order_country string, order_region string, market string, latitude double, longitude double")
    staged = one.crossJoin(destinations).select(*staged.columns)
    wh = jobs.fresh_warehouse(spark, "places")
    found = {(r.order_city, r.order_state): r for r in warehouse.publish_places(wh, staged).collect()}
    merged = found["Málaga", "Andalucía"]
    assert (merged.order_region, merged.market, merged.latitude, merged.spellings, merged.lines) == ("West", "Europe", 3.0, 3, 4)
    assert {k: r.lines for k, r in found.items()} == {("Málaga", "Andalucía"): 4, ("Malaga", "Andalucía"): 1, (None, "X"): 2, ("null", "x"): 1}


def test_every_fact_row_finds_one_place(spark, staged):
    wh = jobs.fresh_warehouse(spark, "places")
    dim = warehouse.publish_places(wh, staged)
    fact = wh.table(spark, "marts", "fact_order_items")
    assert dim.select("geography_id").distinct().count() == dim.count()
    assert fact.join(dim, "geography_id").count() == fact.count() == staged.count() == dim.agg(F.sum("lines")).first()[0]
    assert places.dim_place(places.spellings(staged.limit(0))).count() == 0


def test_lines_carry_the_attributes_of_their_versions(spark, staged):
    wh = jobs.fresh_warehouse(spark, "history")
    fact = warehouse.publish_history(wh, staged)
    assert fact.count() == staged.count()
    prices = wh.table(spark, "marts", "product_price_history")
    pointing = fact.where("product_version IS NOT NULL").groupBy("product_id", F.col("product_version").alias("version")).count()
    joined = prices.join(pointing, ["product_id", "version"], "full")
    assert joined.where("NOT (lines <=> count)").count() == 0
    customers = wh.table(spark, "marts", "customer_history")
    versioned = fact.where("customer_version IS NOT NULL").withColumnRenamed("customer_version", "version").join(customers, ["customer_id", "version"])
    dated = staged.where("customer_id IS NOT NULL AND order_date IS NOT NULL")
    columns = ["customer_id", "order_item_id", *CUSTOMER_ATTRIBUTES]
    assert versioned.select(columns).exceptAll(dated.select(columns)).count() == 0 and versioned.count() == dated.count()
