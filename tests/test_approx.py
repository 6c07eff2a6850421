"""Approximate and sampled jobs stay within their stated error of the exact
answer, computed independently in DuckDB."""

import os

import pytest

from orderstar import jobs
from orderstar.plans.reference import _read
from tests.compare import duckdb_result

CHAIN = _read("star_chain")


def _exact(folder, select):
    return duckdb_result(folder, CHAIN + "\n" + select)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def _key(value):
    import pandas as pd

    return None if value is None or pd.isna(value) else value


def test_distinct_customers_within_five_percent(spark, folder):
    got = {_key(r["market"]): r["customers_estimate"] for r in jobs.approx_distinct_customers_by_market(spark, folder).collect()}
    exact = _exact(folder, "SELECT market, count(DISTINCT customer_id) AS n FROM staged GROUP BY market")
    assert len(got) == len(exact)
    for market, n in zip(exact["market"], exact["n"]):
        assert abs(got[_key(market)] - n) <= 0.05 * n, (market, got[_key(market)], n)


def test_delay_quantiles_within_rank_error(spark, folder):
    rows = jobs.approx_delay_quantiles(spark, folder).collect()
    delays = _exact(folder, "SELECT shipping_mode, shipping_delay_days AS d FROM fact_wide")
    for row in rows:
        mode = _key(row["shipping_mode"])
        values = [v for m, v in zip(delays["shipping_mode"], delays["d"]) if _key(m) == mode and _key(v) is not None]
        for q, name in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            v = row[name]
            if not values:
                assert v is None
                continue
            below = sum(1 for x in values if x <= v) / len(values)
            above = sum(1 for x in values if x >= v) / len(values)
            assert below >= q - 0.01 and above >= 1 - q - 0.01, (mode, name, v)


def test_heavy_hitters_exact_enough(spark, folder):
    got = {r["customer_id"]: r["share_estimate"] for r in jobs.heavy_hitter_customers(spark, folder).collect()}
    exact = _exact(folder, "SELECT customer_id, count(*) / sum(count(*)) OVER () AS share FROM fact GROUP BY customer_id")
    for customer, share in zip(exact["customer_id"], exact["share"]):
        if _key(customer) is None:
            continue
        if share >= 0.01:
            assert abs(got[int(customer)] - share) <= 0.001
        elif share < 0.009:
            assert int(customer) not in got


def test_stratified_sample_sizes_and_rates(spark, folder):
    sample = jobs.stratified_sample_by_mode(spark, folder).toPandas()
    exact = _exact(folder, "SELECT shipping_mode, count(*) AS n, avg(late_delivery_risk) AS rate FROM fact_wide GROUP BY 1")
    for mode, n, rate in zip(exact["shipping_mode"], exact["n"], exact["rate"]):
        mode = _key(mode)
        part = sample[sample["shipping_mode"].isna()] if mode is None else sample[sample["shipping_mode"] == mode]
        assert len(part) == min(1000, n)
        if n > 1000:
            assert abs(part["late_delivery_risk"].mean() - rate) <= 0.05


def test_landing_latency_percentiles_within_rank_error(spark, folder):
    got = {r["snapshot"]: r for r in jobs.landing_latency_percentiles(spark, folder).collect()}
    exact = _exact(
        folder,
        "SELECT snapshot, (epoch(landed_at) - epoch(ts)) / 3600.0 AS h FROM ("
        " SELECT snapshot, landed_at, CASE WHEN regexp_full_match(order_date_text,"
        " '([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{1,2})')"
        " AND CAST(regexp_extract(order_date_text, '^([0-9]+)/', 1) AS INT) BETWEEN 1 AND 12"
        " AND CAST(regexp_extract(order_date_text, ' ([0-9]+):', 1) AS INT) <= 23"
        " AND CAST(regexp_extract(order_date_text, ':([0-9]+)$', 1) AS INT) <= 59"
        " THEN try_strptime(order_date_text, '%m/%d/%Y %H:%M') END AS ts FROM counted"
        ") WHERE ts IS NOT NULL",
    )
    groups = exact.groupby("snapshot")["h"].apply(list).to_dict()
    assert set(got) == set(groups)
    for snapshot, values in groups.items():
        row = got[snapshot]
        assert row["lines"] == len(values)
        for q, name in [(0.5, "p50_hours"), (0.95, "p95_hours")]:
            v = row[name]
            below = sum(1 for x in values if x <= v + 1e-9) / len(values)
            above = sum(1 for x in values if x >= v - 1e-9) / len(values)
            assert below >= q - 0.01 and above >= 1 - q - 0.01, (snapshot, name)
