"""Orders, customers and products over time: order roll-ups, attribute
histories (type 2), gaps between orders, cohorts and RFM scores.

Sequences per customer or product use the bucketed operators of
``operators.sequence`` with the calendar day as the bucket, so the wholesale
customer that holds a large share of all lines is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstar.functions.dates import month_start
from orderstar.functions.measures import exact_sum
from orderstar.operators.ranking import global_rank
from orderstar.operators.sequence import position_in_sequence, runs, with_next_start, with_previous
from orderstar.schema import CUSTOMER_ATTRIBUTES
from orderstar.session import checkpointed


def order_summary(staged: DataFrame) -> DataFrame:
    """One row per order: its customer (least non-NULL id), first order time,
    market, size, value, profit and whether any line was late."""
    orders = staged.where(F.col("order_id").isNotNull())
    return orders.groupBy("order_id").agg(
        F.min("customer_id").alias("customer_id"),
        F.min("order_date").alias("order_date"),
        F.min("market").alias("market"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("quantity"),
        exact_sum("sales").alias("sales"),
        exact_sum("item_total").alias("item_total"),
        exact_sum("profit_per_order").alias("profit_per_order"),
        F.coalesce(F.max(F.col("late_delivery_risk") == 1), F.lit(False)).alias("any_late"),
    )


def _day(column: str):
    return F.to_date(F.col(column))


def customer_runs(staged: DataFrame, *carried: str) -> DataFrame:
    """Lines with a customer and an order date, numbered by ``version``: a customer's
    maximal runs of lines with equal attributes, from 1. ``carried`` columns stay."""
    dated = staged.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull()).select(
        "customer_id", "order_date", "order_item_id", *CUSTOMER_ATTRIBUTES, *carried
    )
    ordering = [F.col(c).asc_nulls_first() for c in ["order_date", "order_item_id", *CUSTOMER_ATTRIBUTES, *carried]]
    return runs(dated, "customer_id", ordering, _day("order_date"), CUSTOMER_ATTRIBUTES)


def customer_versions(numbered: DataFrame) -> DataFrame:
    """One row per run of ``customer_runs``, with its validity interval."""
    versions = numbered.groupBy("customer_id", "version").agg(
        *[F.first(c, ignorenulls=False).alias(c) for c in CUSTOMER_ATTRIBUTES],
        F.min("order_date").alias("valid_from"),
    )
    # Every line of a run carries the same attributes, so any line's values
    # are the run's values; first() is only picking one of equals.
    linked = with_next_start(versions, "customer_id", "version", "valid_from", "valid_to")
    return linked.select(
        "customer_id", F.col("version").cast("bigint"), *CUSTOMER_ATTRIBUTES, "valid_from", "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def customer_history_scd2(staged: DataFrame) -> DataFrame:
    """Type 2 history of each customer's attributes: one row per maximal run
    of lines with equal attributes, with its validity interval."""
    return customer_versions(customer_runs(staged))


def price_runs(staged: DataFrame, *carried: str) -> DataFrame:
    """Lines with a product and an order date, numbered by ``version``: a product's
    maximal runs of lines with one catalog price, from 1. ``carried`` columns stay."""
    dated = staged.where(F.col("product_id").isNotNull() & F.col("order_date").isNotNull()).select(
        "product_id", "order_date", "order_item_id", "product_price", *carried
    )
    ordering = [F.col(c).asc_nulls_first() for c in ["order_date", "order_item_id", "product_price", *carried]]
    return runs(dated, "product_id", ordering, _day("order_date"), ["product_price"])


def price_versions(numbered: DataFrame) -> DataFrame:
    """One row per run of ``price_runs``, with its validity interval and lines."""
    versions = numbered.groupBy("product_id", "version").agg(
        F.first("product_price", ignorenulls=False).alias("product_price"),
        F.min("order_date").alias("valid_from"),
        F.count(F.lit(1)).alias("lines"),
    )
    linked = with_next_start(versions, "product_id", "version", "valid_from", "valid_to")
    return linked.select(
        "product_id", F.col("version").cast("bigint"), "product_price", "valid_from", "valid_to",
        F.col("valid_to").isNull().alias("is_current"), F.col("lines").cast("bigint"),
    )


def product_price_history(staged: DataFrame) -> DataFrame:
    """Versions of each product's catalog price with validity intervals and
    the number of lines in each run."""
    return price_versions(price_runs(staged))


def customer_order_gaps(orders: DataFrame) -> DataFrame:
    """For each customer's order, the previous order's time and the whole
    calendar days since it."""
    dated = orders.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull()).select(
        "customer_id", "order_id", "order_date"
    )
    ordering = [F.col("order_date").asc(), F.col("order_id").asc()]
    positioned = checkpointed(position_in_sequence(dated, ["customer_id"], ordering, _day("order_date"), "_position"))
    linked = with_previous(positioned, ["customer_id"], "_position", ["order_date"], "previous_")
    gap = F.datediff(F.to_date("order_date"), F.to_date("previous_order_date")).cast("bigint")
    return linked.select("customer_id", "order_id", "order_date", "previous_order_date", gap.alias("gap_days"))


def _month_index(column: str):
    return F.year(F.col(column)) * 12 + F.month(F.col(column))


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Of the customers whose first order fell in a month, how many ordered in
    each later month (0 = the cohort month itself)."""
    dated = orders.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    active = checkpointed(dated.select("customer_id", month_start(F.col("order_date")).alias("month")).distinct())
    cohorts = active.groupBy("customer_id").agg(F.min("month").alias("cohort"))
    sizes = cohorts.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    since = (_month_index("month") - _month_index("cohort")).cast("bigint")
    activity = active.join(cohorts, "customer_id").groupBy("cohort", since.alias("months_since")).agg(
        F.count(F.lit(1)).alias("active")
    )
    joined = activity.join(sizes, "cohort")
    return joined.select(
        "cohort", "months_since", "cohort_size", "active",
        (F.col("active") / F.col("cohort_size")).alias("retention"),
    )


def customer_rfm(orders: DataFrame) -> DataFrame:
    """Recency, frequency and money per customer, each scored 1 to 5 by rank
    over all scored customers (ties share the lowest rank):
    score = 1 + floor(5 * (rank - 1) / n)."""
    known = orders.where(F.col("customer_id").isNotNull())
    # One scalar: the latest order date in the input.
    latest = known.agg(F.max(F.to_date("order_date")).alias("d")).first()["d"]
    per_customer = known.groupBy("customer_id").agg(
        F.max(F.to_date("order_date")).alias("_last"),
        F.count(F.lit(1)).alias("orders"),
        F.sum(F.coalesce(F.col("item_total"), F.lit(0.0)).cast("decimal(38,10)")).cast("double").alias("monetary"),
    )
    recency = F.datediff(F.lit(latest), F.col("_last")).cast("bigint") if latest is not None else F.lit(None).cast("bigint")
    # One row per customer, ranked three times: checkpoint it once so the
    # order roll-up is not recomputed for every ranking.
    scored = checkpointed(per_customer.withColumn("recency_days", recency))
    totals = scored.agg(F.count("recency_days").alias("n_r"), F.count(F.lit(1)).alias("n")).first()
    scored = global_rank(scored, "recency_days", ascending=False, name="_r")
    scored = global_rank(scored, "orders", ascending=True, name="_f")
    scored = global_rank(scored, "monetary", ascending=True, name="_m")

    def score(rank: str, n: int):
        return (F.lit(1) + F.floor(F.lit(5) * (F.col(rank) - 1) / F.lit(max(n, 1)))).cast("bigint")

    return scored.select(
        "customer_id", "recency_days", F.col("orders").cast("bigint"), "monetary",
        score("_r", totals["n_r"]).alias("r_score"),
        score("_f", totals["n"]).alias("f_score"),
        score("_m", totals["n"]).alias("m_score"),
    )
