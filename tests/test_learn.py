"""Learned jobs against their yardsticks on held-out data, computed in pandas
from the staged lines, and frequent sets against an exhaustive count."""

import datetime as dt
import itertools
import math
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from orderstar import jobs
from orderstar.plans import learn

CUTOFF = pd.Timestamp(2017, 10, 1)


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def staged(spark, folder):
    return jobs.staged(spark, folder).cache()


@pytest.fixture(scope="module")
def lines(staged):
    return staged.toPandas()


def _log_loss(p, y):
    p = np.clip(np.asarray(p, dtype=float), 1e-6, 1 - 1e-6)
    y = np.asarray(y, dtype=float)
    return float(np.mean(-(y * np.log(p) + (1 - y) * np.log(1 - p))))


def _mode_key(series):
    return series.fillna("<null>")


def test_late_classifier_beats_mode_rates(staged, lines):
    data = lines[lines.late_delivery_risk.notna() & lines.order_date.notna()].copy()
    train, test = data[data.order_date < CUTOFF], data[data.order_date >= CUTOFF]
    rates = train.groupby(_mode_key(train.shipping_mode)).late_delivery_risk.mean()
    baseline = _mode_key(test.shipping_mode).map(rates).fillna(train.late_delivery_risk.mean())
    got = learn.late_delivery_classifier(staged).toPandas()
    assert len(got) == len(test)
    assert got.p_late.between(0, 1).all()
    scored = test[["order_item_id", "late_delivery_risk"]].reset_index(drop=True)
    # Lines can repeat: compare as multisets of (id, label) with predictions.
    merged = scored.sort_values("order_item_id").reset_index(drop=True)
    preds = got.sort_values("order_item_id").reset_index(drop=True)
    assert (merged.order_item_id.values == preds.order_item_id.values).all()
    assert _log_loss(preds.p_late, merged.late_delivery_risk) <= _log_loss(baseline, test.late_delivery_risk) + 0.005


def test_shipping_days_regression_beats_mode_means(staged, lines):
    data = lines[lines.shipping_days_real.notna() & lines.order_date.notna()]
    train, test = data[data.order_date < CUTOFF], data[data.order_date >= CUTOFF]
    means = train.groupby(_mode_key(train.shipping_mode)).shipping_days_real.mean()
    baseline = _mode_key(test.shipping_mode).map(means).fillna(train.shipping_days_real.mean())
    got = learn.shipping_days_regression(staged).toPandas().sort_values("order_item_id")
    truth = test.sort_values("order_item_id")
    assert len(got) == len(truth)
    mae = float(np.mean(np.abs(got.predicted_days.values - truth.shipping_days_real.values)))
    assert mae <= float(np.mean(np.abs(baseline - test.shipping_days_real))) + 0.02


def test_fraud_classifier_beats_overall_rate(staged):
    orders = learn.fraud_orders(staged).toPandas()
    train, test = orders[orders.order_date < CUTOFF], orders[orders.order_date >= CUTOFF]
    got = learn.fraud_classifier(staged).toPandas().merge(test[["order_id", "label"]], on="order_id")
    assert len(got) == len(test)
    assert _log_loss(got.p_fraud, got.label) <= _log_loss(np.full(len(test), train.label.mean()), test.label) + 0.002


@pytest.mark.parametrize("classify", [learn.late_delivery_classifier, learn.fraud_classifier])
def test_classifiers_work_after_metrics_were_observed(spark, staged, classify):
    seen = Observation()
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("rows")).collect()
    assert seen.get == {"rows": 3}
    assert classify(staged).count() > 0


def test_weekly_forecast_against_moving_average(staged, lines):
    data = lines[lines.order_date.notna() & lines.category_id.notna() & lines.quantity.notna()].copy()
    data["week"] = (data.order_date - pd.to_timedelta(data.order_date.dt.weekday, unit="D")).dt.normalize()
    weekly = data.groupby(["category_id", "week"]).quantity.sum()
    last = data.week.max()
    test_weeks = [last - pd.Timedelta(weeks=8 - i) for i in range(8)]
    start = test_weeks[0]
    train = weekly[weekly.index.get_level_values("week") < start]
    categories = sorted(set(train.index.get_level_values("category_id")))
    recent = train[train.index.get_level_values("week") >= start - pd.Timedelta(weeks=8)]
    base = recent.groupby("category_id").sum() / 8
    got = learn.weekly_demand_forecast(staged).toPandas()
    assert len(got) == len(categories) * 8
    err_model = err_base = 0.0
    for row in got.itertuples():
        actual = weekly.get((row.category_id, pd.Timestamp(row.week_start)), 0)
        err_model += abs(row.forecast - actual)
        err_base += abs(base.get(row.category_id, 0.0) - actual)
    assert err_model <= 1.05 * err_base


def _frequent_sets(baskets, support):
    counts, result, size = {}, {}, 1
    candidates = {frozenset([i]) for b in baskets for i in b}
    while candidates:
        counts = {c: sum(1 for b in baskets if c <= b) for c in candidates}
        kept = {c: n for c, n in counts.items() if n >= support}
        result.update(kept)
        size += 1
        items = sorted({i for c in kept for i in c})
        candidates = {
            frozenset(c) for c in itertools.combinations(items, size)
            if all(frozenset(s) in kept for s in itertools.combinations(c, size - 1))
        }
    return result


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_frequent_sets_are_exact(spark, data_root, name):
    staged = jobs.staged(spark, os.path.join(data_root, name))
    frame = staged.select("order_id", "product_id").toPandas().dropna()
    baskets = [frozenset(int(x) for x in g.product_id) for _, g in frame.groupby("order_id")]
    support = max(2, math.ceil(0.005 * len(baskets)))
    expected = {tuple(sorted(k)): v for k, v in _frequent_sets(baskets, support).items()}
    got = {tuple(r["items"]): r["orders"] for r in learn.frequent_product_sets(staged).collect()}
    assert got == expected


def test_a_single_order_has_no_frequent_sets(staged):
    one = staged.where(staged.order_id == staged.where("order_id IS NOT NULL").first().order_id)
    assert learn.frequent_product_sets(one).count() == 0


def _great_circle(lat1, lon1, lat2, lon2):
    p1, p2 = np.radians(lat1), np.radians(lat2)
    dl = np.radians(lon2 - lon1)
    return np.arccos(np.clip(np.sin(p1) * np.sin(p2) + np.cos(p1) * np.cos(p2) * np.cos(dl), -1, 1))


def test_hubs_assign_each_destination_to_its_nearest_centre(staged):
    hubs = learn.destination_hub_clusters(staged, hubs=8).toPandas()
    keys = ["order_city", "order_state", "order_country", "order_region", "market"]
    assert not hubs.duplicated(keys).any()
    centres = hubs.groupby("hub")[["hub_latitude", "hub_longitude"]].first()
    assert len(centres) <= 8
    for row in hubs.itertuples():
        distances = {h: _great_circle(row.latitude, row.longitude, c.hub_latitude, c.hub_longitude) for h, c in centres.iterrows()}
        best = min(distances.values())
        assert distances[row.hub] <= best + 1e-6


def test_delay_attributions_balance_across_routes(staged):
    drivers = learn.route_delay_drivers(staged).toPandas()
    per_route = drivers.groupby(["order_region", "order_country", "shipping_mode"], dropna=False)
    assert (per_route.driver.nunique() == len(learn.DRIVER_CATEGORIES) + len(learn.DRIVER_NUMBERS)).all()
    assert (per_route.driver_rank.apply(lambda r: sorted(r) == list(range(1, len(r) + 1)))).all()
    weighted = (drivers.mean_attribution_days * drivers.lines).groupby(drivers.driver).sum()
    total_lines = drivers.groupby(["order_region", "order_country", "shipping_mode"], dropna=False).lines.first().sum()
    assert (weighted.abs() / total_lines < 1e-6).all()
