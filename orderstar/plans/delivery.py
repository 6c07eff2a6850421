"""Delivery performance over the order-line fact.

Every report reads the fact with the staged attributes of the same line
(mode, market, region, ...). Since the fact is a per-row projection of the
staged lines, those attributes ride along without a join. Late means the
``late_delivery_risk`` flag, never the delay or the delivery status.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderstar.functions.dates import calendar_attributes, month_start
from orderstar.functions.measures import late_lines, late_rate, on_time_rate, ratio
from orderstar.operators.ranking import global_row_number
from orderstar.plans.star import fact_order_items
from orderstar.schema import MARKETS
from orderstar.session import checkpointed


def _fact(staged: DataFrame, *extra: str) -> DataFrame:
    return fact_order_items(staged, extra)


def late_rate_by_mode(staged: DataFrame) -> DataFrame:
    """Per shipping mode: lines, late lines, late and on-time rates, and mean
    scheduled and real shipping days. The headline delivery question."""
    return _fact(staged, "shipping_mode").groupBy("shipping_mode").agg(
        F.count(F.lit(1)).alias("lines"),
        late_lines().alias("late_lines"),
        late_rate().alias("late_rate"),
        on_time_rate().alias("on_time_rate"),
        F.avg("shipping_days_scheduled").alias("avg_scheduled_days"),
        F.avg("shipping_days_real").alias("avg_real_days"),
    )


def delay_by_mode_in_market(staged: DataFrame, market: str = "Europe") -> DataFrame:
    """Mean shipping delay per mode among lines bound for one market."""
    lines = _fact(staged, "shipping_mode", "market").where(F.col("market") == F.lit(market))
    return lines.groupBy("shipping_mode").agg(
        F.count(F.lit(1)).alias("lines"),
        F.avg("shipping_delay_days").alias("avg_delay_days"),
        late_lines().alias("late_lines"),
    )


def worst_routes(staged: DataFrame, k: int = 10, min_lines: int = 30) -> DataFrame:
    """The k routes (region, country, mode) with the highest late rate among
    routes with at least ``min_lines`` lines.

    ``orderBy(...).limit(k)`` plans a distributed top-k: each partition keeps
    its best k and only those meet in the final step.
    """
    route = ["order_region", "order_country", "shipping_mode"]
    per_route = _fact(staged, *route).groupBy(*route).agg(
        F.count(F.lit(1)).alias("lines"),
        late_lines().alias("late_lines"),
        late_rate().alias("late_rate"),
    )
    ordering = [
        F.col("late_rate").desc_nulls_last(),
        F.col("lines").desc(),
        *[F.col(c).asc_nulls_last() for c in route],
    ]
    top = per_route.where(F.col("lines") >= min_lines).orderBy(*ordering).limit(k)
    # At most k rows remain, so numbering them in one window is bounded.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*ordering)).cast("bigint"))
    return ranked.select("rank", *route, "lines", "late_lines", "late_rate")


def mode_switch_savings(staged: DataFrame, min_lines: int = 30) -> DataFrame:
    """Per route (destination region and country): the most punctual shipping
    mode among modes with at least ``min_lines`` flagged lines (lowest late
    rate, then more lines, then name), and how many of the route's late
    lines would be avoided at that mode's late rate.

    Lines reduce to one row per route and mode before the window, which then
    spans a handful of modes per route.
    """
    route = ["order_region", "order_country"]
    flagged = _fact(staged, *route, "shipping_mode").where(F.col("late_delivery_risk").isNotNull())
    per_mode = flagged.groupBy(*route, "shipping_mode").agg(
        F.count(F.lit(1)).alias("lines"), late_lines().alias("late_lines")
    ).withColumn("late_rate", F.col("late_lines") / F.col("lines"))
    by_route = Window.partitionBy(*route)
    eligible = F.col("lines") >= min_lines
    best_order = Window.partitionBy(*route).orderBy(
        (~eligible).asc(), F.col("late_rate").asc(), F.col("lines").desc(), F.col("shipping_mode").asc_nulls_last()
    )
    ranked = per_mode.select(
        *route, "shipping_mode", "lines", "late_lines", "late_rate", eligible.alias("_eligible"),
        F.sum("lines").over(by_route).alias("route_lines"),
        F.sum("late_lines").over(by_route).alias("route_late_lines"),
        F.row_number().over(best_order).alias("_pick"),
    )
    best = ranked.where((F.col("_pick") == 1) & F.col("_eligible"))
    avoidable = F.col("route_late_lines") - F.col("route_lines") * F.col("late_rate")
    return best.select(
        *route,
        F.col("shipping_mode").alias("best_mode"),
        F.col("late_rate").alias("best_late_rate"),
        F.col("route_lines").alias("lines"),
        F.col("route_late_lines").alias("late_lines"),
        avoidable.alias("late_lines_avoidable"),
    )


def underperforming_destinations(staged: DataFrame) -> DataFrame:
    """Per destination region and country: late lines against those its mix of
    shipping modes explains, at each mode's late rate over all destinations. A
    ``late_ratio`` above 1 means later than the modes explain."""
    place = ["order_region", "order_country"]
    flagged = _fact(staged, *place, "shipping_mode").where(F.col("late_delivery_risk").isNotNull())
    per_mode = flagged.groupBy(*place, "shipping_mode").agg(F.count(F.lit(1)).alias("lines"), late_lines().alias("late_lines"))
    # One row per destination and mode remains, so a window per mode is bounded by geography.
    mode = Window.partitionBy("shipping_mode")
    expected = F.col("lines") * F.sum("late_lines").over(mode) / F.sum("lines").over(mode)
    return per_mode.withColumn("expected_late", expected).groupBy(*place).agg(
        F.sum("lines").alias("lines"), F.sum("late_lines").alias("late_lines"), F.sum("expected_late").alias("expected_late"),
        ratio(F.sum("late_lines"), F.sum("expected_late")).alias("late_ratio"),
    )


def promise_days_backtest(staged: DataFrame, cutoff: dt.date = dt.date(2017, 10, 1), target: float = 0.8) -> DataFrame:
    """Per market and shipping mode: the fewest days that ``target`` of the lines
    ordered before ``cutoff`` kept to, and how many later lines kept to them and to
    the promise they were given.

    Lines reduce to one row per combination of day counts, from which all figures follow."""
    group = ["market", "shipping_mode"]
    days = (
        staged.where("order_date IS NOT NULL AND shipping_days_real IS NOT NULL")
        .withColumn("planning", F.col("order_date") < F.lit(cutoff.isoformat()).cast("timestamp_ntz"))
        .groupBy(*group, "planning", "shipping_days_real", "shipping_days_scheduled").agg(F.count(F.lit(1)).alias("n"))
    )
    own = Window.partitionBy(*group)
    planned = F.when(F.col("planning"), F.col("n"))
    upto = F.sum(planned).over(own.orderBy("shipping_days_real").rangeBetween(Window.unboundedPreceding, 0))
    enough = F.col("planning") & (upto / F.sum(planned).over(own) >= target)
    promised = days.withColumn("enough", F.when(enough, F.col("shipping_days_real"))).withColumn("promise_days", F.min("enough").over(own))
    tested = ~F.col("planning")
    count = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))
    return promised.groupBy(*group).agg(
        count(F.col("planning")).alias("planning_lines"), F.max("promise_days").alias("promise_days"), count(tested).alias("test_lines"),
        ratio(count(tested & (F.col("shipping_days_real") <= F.col("shipping_days_scheduled"))), count(tested & F.col("shipping_days_scheduled").isNotNull())).alias("kept_today"),
        ratio(count(tested & (F.col("shipping_days_real") <= F.col("promise_days"))), count(tested)).alias("kept_promise"),
    ).where("planning_lines > 0")


STATUS_COUNTS = [
    ("Advance shipping", "advance_lines"),
    ("Late delivery", "late_status_lines"),
    ("Shipping on time", "on_time_lines"),
    ("Shipping canceled", "canceled_lines"),
]


def delivery_patterns(staged: DataFrame) -> DataFrame:
    """Lines per delivery status and late rate per order year, month and
    weekend flag.

    The calendar attributes are computed from the order date key with the
    same expressions as the date dimension, which holds exactly one row per
    such date, so the result equals joining the dimension without its shuffle.
    """
    fact = _fact(staged).where(F.col("order_date_key").isNotNull())
    calendar = calendar_attributes(F.col("order_date_key"))
    dated = fact.select(
        *[calendar[c].alias(c) for c in ("year", "month", "is_weekend")], "late_delivery_risk", "delivery_status"
    )
    return dated.groupBy("year", "month", "is_weekend").agg(
        F.count(F.lit(1)).alias("lines"),
        late_rate().alias("late_rate"),
        *[F.count_if(F.col("delivery_status") == F.lit(status)).alias(name) for status, name in STATUS_COUNTS],
    )


def late_rate_rollup(staged: DataFrame) -> DataFrame:
    """Late lines at every level of market > region > mode, with subtotals and
    a grand total. ``level`` counts the grouped columns, which tells a
    subtotal's NULL apart from a NULL data value."""
    keys = ["market", "order_region", "shipping_mode"]
    rolled = _fact(staged, *keys).rollup(*keys).agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("lines"),
        late_lines().alias("late_lines"),
        late_rate().alias("late_rate"),
    )
    level = (F.lit(len(keys)) - F.bit_count(F.col("_gid"))).cast("bigint")
    return rolled.select(level.alias("level"), *keys, "lines", "late_lines", "late_rate")


def late_rate_pivot_mode_market(staged: DataFrame) -> DataFrame:
    """Mode-by-market grid of late rates, one column per market.

    Conditional aggregates fill the grid in one pass with a fixed output
    schema; lines of other markets count nowhere.
    """
    flag = F.col("late_delivery_risk")
    cells = []
    for market, column in MARKETS:
        here = F.col("market") == F.lit(market)
        cells.append(ratio(F.count_if(here & (flag == 1)), F.count_if(here & flag.isNotNull())).alias(column))
    return _fact(staged, "shipping_mode", "market").groupBy("shipping_mode").agg(*cells)


def sla_by_mode_month(staged: DataFrame) -> DataFrame:
    """Monthly service level per mode: lines, late rate and mean delay."""
    fact = _fact(staged, "shipping_mode").where(F.col("order_date_key").isNotNull())
    return fact.groupBy("shipping_mode", month_start(F.col("order_date_key")).alias("order_month")).agg(
        F.count(F.lit(1)).alias("lines"),
        late_rate().alias("late_rate"),
        F.avg("shipping_delay_days").alias("avg_delay_days"),
    )


def late_rate_by_segment_month(staged: DataFrame) -> DataFrame:
    """Monthly lines, late rate and mean delay per customer segment and
    shipping mode, for account reviews: which kinds of customer the late
    modes hit, month by month. Segment is the line's own, as staged."""
    fact = _fact(staged, "customer_segment", "shipping_mode").where(F.col("order_date_key").isNotNull())
    keys = ["customer_segment", "shipping_mode", month_start(F.col("order_date_key")).alias("order_month")]
    return fact.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("lines"),
        late_rate().alias("late_rate"),
        F.avg("shipping_delay_days").alias("avg_delay_days"),
    )


def _daily_by_mode(staged: DataFrame) -> DataFrame:
    fact = _fact(staged, "shipping_mode").where(F.col("order_date_key").isNotNull())
    return fact.groupBy("shipping_mode", F.col("order_date_key").alias("day")).agg(
        F.count(F.lit(1)).alias("lines"),
        late_lines().alias("late"),
        F.count("late_delivery_risk").alias("flagged"),
    )


def rolling_7day_late_rate(staged: DataFrame) -> DataFrame:
    """Seven-day moving late rate per mode, over calendar days (not rows).

    Lines are first reduced to one row per mode and day, so the window runs
    over at most one row per calendar day for each mode.
    """
    daily = _daily_by_mode(staged)
    week = Window.partitionBy("shipping_mode").orderBy(F.unix_date("day")).rangeBetween(-6, 0)
    return daily.select(
        "shipping_mode",
        "day",
        F.sum("lines").over(week).alias("lines_7d"),
        F.sum("late").over(week).alias("late_7d"),
        ratio(F.sum("late").over(week), F.sum("flagged").over(week)).alias("late_rate_7d"),
    )


def late_spike_detection(staged: DataFrame, history_days: int = 28, min_history: int = 7, sigmas: float = 3.0) -> DataFrame:
    """Days on which a mode's late rate exceeds its own mean plus ``sigmas``
    population standard deviations over the previous ``history_days``
    calendar days (days with lines only, at least ``min_history`` of them)."""
    fact = _fact(staged, "shipping_mode").where(
        F.col("order_date_key").isNotNull() & F.col("late_delivery_risk").isNotNull()
    )
    daily = fact.groupBy("shipping_mode", F.col("order_date_key").alias("day")).agg(
        F.count(F.lit(1)).alias("lines"), late_rate().alias("late_rate")
    )
    history = Window.partitionBy("shipping_mode").orderBy(F.unix_date("day")).rangeBetween(-history_days, -1)
    scored = daily.select(
        "shipping_mode", "day", "lines", "late_rate",
        F.avg("late_rate").over(history).alias("baseline_mean"),
        F.stddev_pop("late_rate").over(history).alias("baseline_std"),
        F.count("late_rate").over(history).alias("_days"),
    )
    spikes = scored.where(
        (F.col("_days") >= min_history) & (F.col("late_rate") > F.col("baseline_mean") + sigmas * F.col("baseline_std"))
    )
    return spikes.drop("_days")


def category_late_rate(staged: DataFrame, products: DataFrame) -> DataFrame:
    """Late rate and mean delay per department and category of the product
    dimension (lines of unknown products fall under NULL)."""
    names = products.where(F.col("product_id").isNotNull()).select("product_id", "department_name", "category_name")
    joined = _fact(staged).join(names, "product_id", "left")
    return joined.groupBy("department_name", "category_name").agg(
        F.count(F.lit(1)).alias("lines"),
        late_rate().alias("late_rate"),
        F.avg("shipping_delay_days").alias("avg_delay_days"),
    )


def city_late_rank_in_market(staged: DataFrame, min_lines: int = 20) -> DataFrame:
    """Dense rank of destination cities within each market by late rate, for
    cities with at least ``min_lines`` lines. The window runs over one row
    per city, never over lines."""
    place = ["market", "order_city", "order_state", "order_country"]
    cities = _fact(staged, *place).groupBy(*place).agg(
        F.count(F.lit(1)).alias("lines"), late_rate().alias("late_rate")
    ).where(F.col("lines") >= min_lines)
    in_market = Window.partitionBy("market").orderBy(F.col("late_rate").desc_nulls_last())
    return cities.withColumn("rank", F.dense_rank().over(in_market).cast("bigint"))


def delay_histogram(staged: DataFrame) -> DataFrame:
    """Lines per shipping mode and delay in days, with each bar's share of its mode."""
    bars = _fact(staged, "shipping_mode").groupBy("shipping_mode", "shipping_delay_days").agg(
        F.count(F.lit(1)).alias("lines")
    )
    mode_total = F.sum("lines").over(Window.partitionBy("shipping_mode"))
    return bars.withColumn("share", F.col("lines") / mode_total)


def market_mode_mix(staged: DataFrame) -> DataFrame:
    """How each market's lines split across shipping modes, with late rates."""
    mix = staged.groupBy("market", "shipping_mode").agg(
        F.count(F.lit(1)).alias("lines"), late_rate().alias("late_rate")
    )
    share = F.col("lines") / F.sum("lines").over(Window.partitionBy("market"))
    return mix.select("market", "shipping_mode", "lines", share.alias("share"), "late_rate")


def customer_late_exposure(staged: DataFrame) -> DataFrame:
    """Per customer: lines, late lines, late share and sales, ranked by late
    lines (then customer id, NULL last). The ranking is distributed, so the
    number of customers never funnels into one task."""
    per_customer = _fact(staged).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("lines"),
        late_lines().alias("late_lines"),
        late_rate().alias("late_share"),
        F.sum("sales").alias("sales"),
    )
    ordering = [F.col("late_lines").desc(), F.col("customer_id").asc_nulls_last()]
    ranked = global_row_number(per_customer, ordering, "rank")
    return ranked.select("customer_id", "lines", "late_lines", "late_share", "sales", "rank")


def late_flag_consistency(staged: DataFrame) -> DataFrame:
    """Lines whose late flag contradicts their day counts and delivery status.

    Expected: 1 when real days exceed scheduled days and the shipment was not
    canceled, else 0. Lines missing any of the four inputs are skipped.
    """
    inputs = ["late_delivery_risk", "shipping_days_real", "shipping_days_scheduled", "delivery_status"]
    present = staged.where(F.greatest(*[F.col(c).isNull().cast("int") for c in inputs]) == 0)
    expected = (
        (F.col("shipping_days_real") > F.col("shipping_days_scheduled"))
        & (F.col("delivery_status") != F.lit("Shipping canceled"))
    ).cast("bigint")
    checked = present.withColumn("expected_flag", expected)
    return checked.where(F.col("late_delivery_risk") != F.col("expected_flag")).select(
        "order_item_id", "shipping_days_real", "shipping_days_scheduled", "delivery_status",
        "late_delivery_risk", "expected_flag",
    )


def shipping_days_consistency(staged: DataFrame) -> DataFrame:
    """Lines whose order-to-ship calendar span differs from the recorded real
    shipping days."""
    dated = staged.where(
        F.col("order_date").isNotNull() & F.col("shipping_date").isNotNull() & F.col("shipping_days_real").isNotNull()
    )
    span = F.datediff(F.to_date("shipping_date"), F.to_date("order_date")).cast("bigint")
    return dated.select("order_item_id", "order_date", "shipping_date", "shipping_days_real", span.alias("span_days")).where(
        F.col("span_days") != F.col("shipping_days_real")
    )


def open_backlog_by_day(staged: DataFrame) -> DataFrame:
    """For every calendar day from the first to the last order date, the lines
    ordered on or before it and shipped after it.

    Each line becomes +1 on its order day and -1 on its ship day; a running
    sum over the calendar gives the backlog. Lines are reduced to one row per
    day before the running sum, so the window spans days, not lines.
    """
    spans = staged.where(F.col("order_date").isNotNull() & F.col("shipping_date").isNotNull()).groupBy(
        F.to_date("order_date").alias("ordered"), F.to_date("shipping_date").alias("shipped")
    )
    # One row per pair of days, kept because both the events and the calendar need them.
    dated = checkpointed(spans.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("late_delivery_risk") == 1).alias("late")))
    # A line shipped on or before its order day is never open at a day's end.
    opens = dated.where(F.col("shipped") > F.col("ordered"))
    events = opens.select(
        F.explode(
            F.array(
                F.struct(F.col("ordered").alias("day"), F.col("n"), F.col("late").alias("late_n")),
                F.struct(F.col("shipped").alias("day"), (-F.col("n")).alias("n"), (-F.col("late")).alias("late_n")),
            )
        ).alias("e")
    ).select("e.*")
    deltas = events.groupBy("day").agg(F.sum("n").alias("n"), F.sum(F.coalesce("late_n", F.lit(0))).alias("late_n"))
    span = dated.agg(F.min("ordered").alias("first"), F.max("ordered").alias("last"))
    calendar = span.select(F.explode(F.sequence("first", "last")).alias("day"))
    # The calendar has one row per day of the order-date range: bounded by
    # the calendar, not by the data, so a single ordered window is fine.
    filled = calendar.join(deltas, "day", "left")
    # Ship days beyond the range still matter for days inside it only through
    # the running sum, and they fall after every calendar day, so they drop out.
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return filled.select(
        "day",
        F.coalesce(F.sum("n").over(running), F.lit(0)).cast("bigint").alias("open_lines"),
        F.coalesce(F.sum("late_n").over(running), F.lit(0)).cast("bigint").alias("open_late_lines"),
    )
