"""The star schema: one order-line fact and five dimensions.

The fact is a per-row projection of the staged lines: its geography and
shipping keys are hashes of the row's own columns, so building it needs no
join and no shuffle. Each dimension needs exactly one shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderstar.functions.dates import calendar_columns
from orderstar.functions.keys import surrogate_key
from orderstar.operators.latest import desc_nulls_last, latest_per_key
from orderstar.schema import (
    CUSTOMER_ATTRIBUTES,
    DESTINATION_COLUMNS,
    FACT_COLUMNS,
    PRODUCT_ATTRIBUTES,
)


def geography_key() -> Column:
    return surrogate_key(F.col("order_city"), F.col("order_state"), F.col("order_country"))


def shipping_key() -> Column:
    return surrogate_key(F.col("shipping_mode"), F.col("order_status"))


def fact_columns() -> list[Column]:
    """The 24 fact columns as expressions over one staged row."""
    computed = {
        "geography_id": geography_key(),
        "shipping_id": shipping_key(),
        "order_date_key": F.to_date(F.col("order_date")),
        "shipping_date_key": F.to_date(F.col("shipping_date")),
        "shipping_delay_days": F.col("shipping_days_real") - F.col("shipping_days_scheduled"),
    }
    return [computed[c].alias(c) if c in computed else F.col(c) for c in FACT_COLUMNS]


def fact_order_items(staged: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """One fact row per staged line, no line dropped for a NULL key.

    ``extra`` carries staged columns (such as ``shipping_mode`` or ``market``)
    alongside the fact columns, for reports that read a line's own attributes
    rather than joining a dimension.
    """
    return staged.select(*fact_columns(), *[F.col(c) for c in extra])


def dim_customer(staged: DataFrame) -> DataFrame:
    """Each customer's attributes from their latest staged line (type 1).

    The latest line has the greatest order_date, then order_item_id, then the
    attributes themselves, all descending with NULLs last, so the winner never
    depends on partitioning. NULL customer ids form one row of their own.
    """
    ordering = desc_nulls_last(["order_date", "order_item_id", *CUSTOMER_ATTRIBUTES])
    latest = latest_per_key(staged.select("customer_id", "order_date", "order_item_id", *CUSTOMER_ATTRIBUTES), "customer_id", ordering)
    return latest.select("customer_id", *CUSTOMER_ATTRIBUTES)


def dim_product(staged: DataFrame) -> DataFrame:
    """Each product's name, category, department and price from its latest line."""
    ordering = desc_nulls_last(["order_date", "order_item_id", *PRODUCT_ATTRIBUTES])
    latest = latest_per_key(staged.select("product_id", "order_date", "order_item_id", *PRODUCT_ATTRIBUTES), "product_id", ordering)
    return latest.select("product_id", *PRODUCT_ATTRIBUTES)


def dim_geography(staged: DataFrame) -> DataFrame:
    """One row per destination with mean coordinates to 4 decimals and a hashed key.

    The key hashes city, state and country only, so a place listed under two
    regions gets one key twice; that is kept for the checks to report. The
    hash is computed after grouping, once per destination.
    """
    # Exact decimal sums: the mean, and so its rounding at a half-way point,
    # never depends on the order in which partitions are added up.
    exact = "decimal(28,12)"
    grouped = staged.groupBy(*DESTINATION_COLUMNS).agg(
        F.avg(F.col("latitude").cast(exact)).alias("latitude"),
        F.avg(F.col("longitude").cast(exact)).alias("longitude"),
    )
    return grouped.select(
        geography_key().alias("geography_id"),
        *DESTINATION_COLUMNS,
        F.round("latitude", 4).cast("double").alias("latitude"),
        F.round("longitude", 4).cast("double").alias("longitude"),
    )


def dim_shipping(staged: DataFrame) -> DataFrame:
    """Distinct observed pairs of shipping mode and order status, with a key."""
    pairs = staged.select("shipping_mode", "order_status").distinct()
    return pairs.select(shipping_key().alias("shipping_id"), "shipping_mode", "order_status")


def observed_dates(staged: DataFrame) -> DataFrame:
    """Distinct non-NULL calendar dates of ordering or shipping, in one scan."""
    both = F.array(F.to_date(F.col("order_date")), F.to_date(F.col("shipping_date")))
    return staged.select(F.explode(both).alias("date_key")).where(F.col("date_key").isNotNull()).distinct()


def dim_date(staged: DataFrame) -> DataFrame:
    """Calendar attributes of every observed date; gaps are not filled."""
    dates = observed_dates(staged)
    return dates.select("date_key", *calendar_columns(F.col("date_key")))


def build_star(staged: DataFrame) -> dict[str, DataFrame]:
    """The six star tables, by name, as lazy DataFrames."""
    return {
        "fact_order_items": fact_order_items(staged),
        "dim_customer": dim_customer(staged),
        "dim_product": dim_product(staged),
        "dim_geography": dim_geography(staged),
        "dim_shipping": dim_shipping(staged),
        "dim_date": dim_date(staged),
    }


def star_join(star: dict[str, DataFrame]) -> DataFrame:
    """Widen each fact row with customer, product, geography, shipping and
    order-date attributes.

    Left joins on equal non-NULL keys, so a fact row without a match keeps
    NULLs, and one matching two geography rows (a shared key) appears twice.
    The planner broadcasts any dimension whose measured size is under the
    broadcast threshold; customer, product and geography grow with the data,
    so none is forced into a broadcast.
    """
    fact = star["fact_order_items"]
    customer = star["dim_customer"].select("customer_id", "customer_segment")
    product = star["dim_product"].select("product_id", "category_name", "department_name")
    geography = star["dim_geography"].select("geography_id", "order_region", "market")
    shipping = star["dim_shipping"].select("shipping_id", "shipping_mode", "order_status")
    dates = star["dim_date"].select(
        F.col("date_key").alias("order_date_key"),
        F.col("day_of_week").alias("order_day_of_week"),
        F.col("is_weekend").alias("order_is_weekend"),
    )
    wide = (
        fact.join(customer.where(F.col("customer_id").isNotNull()), "customer_id", "left")
        .join(product.where(F.col("product_id").isNotNull()), "product_id", "left")
        .join(geography.where(F.col("geography_id").isNotNull()), "geography_id", "left")
        .join(shipping.where(F.col("shipping_id").isNotNull()), "shipping_id", "left")
        .join(dates, "order_date_key", "left")
    )
    return wide.select(
        *FACT_COLUMNS,
        "customer_segment", "category_name", "department_name", "order_region",
        "market", "shipping_mode", "order_status", "order_day_of_week", "order_is_weekend",
    )
