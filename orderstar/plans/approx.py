"""Sketch-based and sampled answers: distinct counts, quantiles, heavy
hitters and stratified samples. Each runs as one aggregation whose partial
state per task is small and fixed in size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderstar.plans.star import fact_order_items
from orderstar.session import checkpointed


def approx_distinct_customers_by_market(staged: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers per market (NULL ids not
    counted); the default relative standard deviation is 1%."""
    return staged.groupBy("market").agg(
        F.approx_count_distinct("customer_id", rsd=relative_error).cast("double").alias("customers_estimate")
    )


def approx_delay_quantiles(staged: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of shipping delay per mode from a
    quantile sketch; rank error is at most 1/accuracy."""
    fact = fact_order_items(staged, ["shipping_mode"])
    quantiles = F.percentile_approx("shipping_delay_days", [0.5, 0.9, 0.99], accuracy)
    per_mode = fact.groupBy("shipping_mode").agg(quantiles.alias("_q"))
    return per_mode.select(
        "shipping_mode",
        *[F.col("_q")[i].cast("double").alias(name) for i, name in enumerate(["p50", "p90", "p99"])],
    )


def heavy_hitter_customers(staged: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Customers holding at least ``min_share`` of all order lines.

    Counting per customer is a two-phase aggregation (a hot customer is
    combined map-side), so the shares are exact rather than estimated, and
    only the final per-customer counts cross the network.
    """
    # The counts are kept, so that their total needs no second pass over the lines.
    counts = checkpointed(fact_order_items(staged).groupBy("customer_id").agg(F.count(F.lit(1)).alias("lines")))
    total = counts.agg(F.sum("lines")).first()[0] or 1
    shares = counts.where(F.col("customer_id").isNotNull()).select("customer_id", (F.col("lines") / F.lit(total)).alias("share_estimate"))
    return shares.where(F.col("share_estimate") >= min_share)


def stratified_sample_by_mode(staged: DataFrame, per_stratum: int = 1000, seed: int = 7) -> DataFrame:
    """A uniform sample without replacement of min(per_stratum, lines) lines
    of every shipping mode (NULL is a stratum).

    Each line draws a random key; the lowest ``per_stratum`` keys per mode
    win. ``row_number() <= n`` plans a WindowGroupLimit before the shuffle,
    so every task ships at most ``per_stratum`` rows per mode and the largest
    mode never lands whole in one task.
    """
    fact = fact_order_items(staged, ["shipping_mode"]).select(
        "order_item_id", "shipping_mode", "late_delivery_risk", "shipping_delay_days", F.rand(seed).alias("_draw")
    )
    draw_order = Window.partitionBy("shipping_mode").orderBy("_draw")
    sampled = fact.withColumn("_n", F.row_number().over(draw_order)).where(F.col("_n") <= per_stratum)
    return sampled.drop("_draw", "_n")
