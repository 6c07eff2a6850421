"""Sales, profit, fraud and destination reports over the order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderstar.functions.dates import month_start
from orderstar.functions.measures import exact_sum, ratio
from orderstar.plans.star import fact_order_items
from orderstar.schema import DESTINATION_COLUMNS
from orderstar.session import checkpointed


def _with_product(fact: DataFrame, products: DataFrame, *columns: str) -> DataFrame:
    """Left-join product attributes on equal non-NULL product ids. The
    dimension has one row per product; the planner broadcasts it when its
    measured size allows and shuffles otherwise."""
    attrs = products.where(F.col("product_id").isNotNull()).select("product_id", *columns)
    return fact.join(attrs, "product_id", "left")


def sales_profit_by_category_month(staged: DataFrame, products: DataFrame) -> DataFrame:
    """Monthly lines, units, sales, net sales and profit per product category
    (the category of the product dimension)."""
    fact = fact_order_items(staged).where(F.col("order_date_key").isNotNull())
    joined = _with_product(fact, products, "category_id")
    return joined.groupBy("category_id", month_start(F.col("order_date_key")).alias("order_month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("quantity"),
        exact_sum("sales").alias("sales"),
        exact_sum("item_total").alias("item_total"),
        exact_sum("profit_per_order").alias("profit_per_order"),
    )


def monthly_sales_running_total(staged: DataFrame) -> DataFrame:
    """Monthly net sales per market with a running total and growth over the
    previous calendar month. The window spans one row per month."""
    fact = fact_order_items(staged, ["market"]).where(F.col("order_date_key").isNotNull())
    monthly = fact.groupBy("market", month_start(F.col("order_date_key")).alias("order_month")).agg(
        exact_sum("item_total").alias("sales")
    )
    by_month = Window.partitionBy("market").orderBy("order_month")
    running = F.sum("sales").over(by_month.rowsBetween(Window.unboundedPreceding, 0))
    previous_month = F.lag("order_month").over(by_month)
    previous_sales = F.lag("sales").over(by_month)
    adjacent = previous_month == F.add_months(F.col("order_month"), -1)
    growth = F.when(adjacent & (previous_sales != 0), F.col("sales") / previous_sales - 1)
    return monthly.select("market", "order_month", "sales", running.alias("running_sales"), growth.alias("growth"))


def top_products_per_market(staged: DataFrame, products: DataFrame, k: int = 5) -> DataFrame:
    """The k best-selling products of each market by net sales.

    ``row_number() <= k`` per market lets Spark cut each market to k rows on
    both sides of the shuffle.
    """
    fact = fact_order_items(staged, ["market"])
    per_product = fact.groupBy("market", "product_id").agg(exact_sum("item_total").alias("sales"))
    ordering = Window.partitionBy("market").orderBy(F.col("sales").desc_nulls_last(), F.col("product_id").asc_nulls_last())
    top = per_product.withColumn("rank", F.row_number().over(ordering)).where(F.col("rank") <= k)
    named = _with_product(top, products, "product_name")
    return named.select("market", F.col("rank").cast("bigint"), "product_id", "product_name", "sales")


def discount_profit_bands(staged: DataFrame) -> DataFrame:
    """Per discount rate: lines, mean profit ratio, total profit and the share
    of loss-making lines."""
    fact = fact_order_items(staged)
    return fact.groupBy("discount_rate").agg(
        F.count(F.lit(1)).alias("lines"),
        F.avg("profit_ratio").alias("avg_profit_ratio"),
        exact_sum("profit_per_order").alias("profit"),
        ratio(F.count_if(F.col("profit_per_order") < 0), F.count("profit_per_order")).alias("loss_share"),
    )


def department_sales_share(staged: DataFrame) -> DataFrame:
    """Each department's net sales and share of the total. The total is one
    scalar computed from the per-department sums."""
    per_department = checkpointed(staged.groupBy("department_name").agg(exact_sum("item_total").alias("sales")))
    total = per_department.agg(F.sum("sales")).first()[0]
    share = ratio(F.col("sales"), F.lit(total).cast("double")) if total is not None else F.lit(None).cast("double")
    return per_department.select("department_name", "sales", share.alias("share"))


def fraud_share_by_region(staged: DataFrame) -> DataFrame:
    """Share of lines flagged as suspected fraud per destination region and
    payment type."""
    fraud = F.col("order_status") == F.lit("SUSPECTED_FRAUD")
    per_group = staged.groupBy("order_region", "order_type").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(fraud).alias("fraud_lines")
    )
    return per_group.withColumn("fraud_share", F.col("fraud_lines") / F.col("lines"))


def coordinate_spread(staged: DataFrame, max_spread: float = 0.05) -> DataFrame:
    """Destinations whose recorded coordinates spread more than ``max_spread``
    degrees in latitude or longitude."""
    located = staged.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    spread = located.groupBy(*DESTINATION_COLUMNS).agg(
        F.count(F.lit(1)).alias("lines"),
        F.min("latitude").alias("lat_min"),
        F.max("latitude").alias("lat_max"),
        F.min("longitude").alias("lon_min"),
        F.max("longitude").alias("lon_max"),
    )
    wide = ((F.col("lat_max") - F.col("lat_min")) > max_spread) | ((F.col("lon_max") - F.col("lon_min")) > max_spread)
    return spread.where(wide)


def geography_key_collisions(geography: DataFrame) -> DataFrame:
    """Geography keys held by more than one destination row, and how many
    distinct places (city, state, country) share each: more than one place
    means names joined with dashes collided."""
    keyed = geography.where(F.col("geography_id").isNotNull())
    place = F.struct("order_city", "order_state", "order_country")
    collisions = keyed.groupBy("geography_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct(place).alias("places")
    )
    return collisions.where(F.col("rows") > 1)
