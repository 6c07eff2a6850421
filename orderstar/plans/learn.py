"""Learned answers over the order lines, trained and applied with Spark ML.

Every model trains on orders placed before a cut-off date and is evaluated on
orders from the cut-off on. Features are limited to what is known when an
order is placed: never real shipping days, shipping date, delivery or order
status, profit, or the label itself.

Where a simple rule (a rate or mean per shipping mode) is the natural
yardstick, the learned model is compared with it on the last stretch of the
training period, and the rule is used instead when the model does not do
better there.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.fpm import FPGrowth
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderstar.functions.dates import wall_clock
from orderstar.plans.history import order_summary
from orderstar.plans.star import fact_order_items
from orderstar.schema import DESTINATION_COLUMNS
from orderstar.session import fresh_dir

CUTOFF = dt.datetime(2017, 10, 1)
VALIDATION_DAYS = 90
EPSILON = 1e-6

ORDER_TIME_CATEGORIES = [
    "shipping_mode", "market", "order_region", "order_type", "customer_segment", "department_name",
]
ORDER_TIME_NUMBERS = [
    "shipping_days_scheduled", "quantity", "item_price", "discount", "discount_rate", "product_price",
]


def _order_time_features(staged: DataFrame) -> DataFrame:
    return staged.withColumn("order_weekday", F.dayofweek("order_date").cast("double")).withColumn(
        "order_hour", F.hour("order_date").cast("double")
    )


def _encoder(categories: list[str], numbers: list[str]) -> list:
    """Index and one-hot encode categories (NULL and unseen values get their
    own slot) and assemble them with numbers (NULL as 0)."""
    indexed, encoded = [f"{c}_ix" for c in categories], [f"{c}_oh" for c in categories]
    return [
        StringIndexer(inputCols=categories, outputCols=indexed, handleInvalid="keep"),
        OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
        VectorAssembler(inputCols=encoded + numbers, outputCol="features"),
    ]


def _fill_numbers(df: DataFrame, numbers: list[str]) -> DataFrame:
    return df.select(*[c for c in df.columns if c not in numbers], *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in numbers])


def _log_loss(p: Column, label: Column) -> Column:
    clipped = F.least(F.greatest(p, F.lit(EPSILON)), F.lit(1 - EPSILON))
    return -(label * F.log(clipped) + (1 - label) * F.log(1 - clipped))


def _rate_by(train: DataFrame, key: str, label: str) -> tuple[DataFrame, float]:
    overall = train.agg(F.avg(label)).first()[0]
    return train.groupBy(key).agg(F.avg(label).alias("_rate")), float(overall if overall is not None else 0.5)


def _apply_rate(df: DataFrame, rates: DataFrame, key: str, overall: float) -> DataFrame:
    return df.join(rates, df[key].eqNullSafe(rates[key]), "left").drop(rates[key]).withColumn(
        "_rule", F.coalesce(F.col("_rate"), F.lit(overall))
    )


def _probability() -> Column:
    return vector_to_array(F.col("probability"))[1]


def _classifier(train: DataFrame, categories: list[str], numbers: list[str], label: str) -> PipelineModel:
    """A logistic regression over encoded attributes, read back from where it is saved.

    A freshly fitted one keeps a training summary that holds the session. Tasks can't
    receive that once the session has observed metrics, as publishing a table does."""
    regression = LogisticRegression(featuresCol="features", labelCol=label, regParam=0.01, maxIter=50)
    *encoders, fitted = Pipeline(stages=[*_encoder(categories, numbers), regression]).fit(train).stages
    path = fresh_dir(train.sparkSession, "regression")
    fitted.save(path)
    return PipelineModel([*encoders, LogisticRegressionModel.load(path)])


def _choose(model_loss: float | None, rule_loss: float | None) -> bool:
    """True when the learned model should be used."""
    return model_loss is not None and (rule_loss is None or model_loss <= rule_loss)


def late_delivery_classifier(staged: DataFrame, cutoff: dt.datetime = CUTOFF) -> DataFrame:
    """Probability that each line ordered from ``cutoff`` on is delivered late.

    A logistic regression over order-time attributes, checked against the
    late rate of each shipping mode on the last ``VALIDATION_DAYS`` before the
    cut-off; the better of the two scores the test lines.
    """
    label = "late_delivery_risk"
    lines = _fill_numbers(
        _order_time_features(staged.where(F.col(label).isNotNull() & F.col("order_date").isNotNull())),
        ORDER_TIME_NUMBERS + ["order_weekday", "order_hour"],
    ).withColumn(label, F.col(label).cast("double"))
    numbers = ORDER_TIME_NUMBERS + ["order_weekday", "order_hour"]
    train = lines.where(F.col("order_date") < wall_clock(cutoff))
    test = lines.where(F.col("order_date") >= wall_clock(cutoff))
    split = cutoff - dt.timedelta(days=VALIDATION_DAYS)
    fit_part, check_part = train.where(F.col("order_date") < wall_clock(split)), train.where(F.col("order_date") >= wall_clock(split))
    trial = _classifier(fit_part, ORDER_TIME_CATEGORIES, numbers, label)
    rates, overall = _rate_by(fit_part, "shipping_mode", label)
    checked = _apply_rate(trial.transform(check_part), rates, "shipping_mode", overall)
    losses = checked.agg(
        F.avg(_log_loss(_probability(), F.col(label))).alias("model"),
        F.avg(_log_loss(F.col("_rule"), F.col(label))).alias("rule"),
    ).first()
    if _choose(losses["model"], losses["rule"]):
        model = _classifier(train, ORDER_TIME_CATEGORIES, numbers, label)
        scored = model.transform(test).select("order_item_id", _probability().alias("p_late"))
    else:
        rates, overall = _rate_by(train, "shipping_mode", label)
        scored = _apply_rate(test, rates, "shipping_mode", overall).select("order_item_id", F.col("_rule").alias("p_late"))
    return scored.select("order_item_id", F.col("p_late").cast("double"))


def shipping_days_regression(staged: DataFrame, cutoff: dt.datetime = CUTOFF) -> DataFrame:
    """Predicted real shipping days of each line ordered from ``cutoff`` on.

    Mean absolute error is smallest at the median, so the model is the
    training median of real shipping days per shipping mode and scheduled
    days, backed off to the mode's median and then the overall median when a
    combination was never seen.
    """
    label = "shipping_days_real"
    lines = staged.where(F.col(label).isNotNull() & F.col("order_date").isNotNull())
    train = lines.where(F.col("order_date") < wall_clock(cutoff))
    test = lines.where(F.col("order_date") >= wall_clock(cutoff))
    median = lambda: F.percentile_approx(F.col(label).cast("double"), 0.5, 10000)
    by_pair = train.groupBy("shipping_mode", "shipping_days_scheduled").agg(median().alias("_pair"))
    by_mode = train.groupBy("shipping_mode").agg(median().alias("_mode"))
    overall = train.agg(median()).first()[0]
    joined = test.join(
        by_pair,
        test["shipping_mode"].eqNullSafe(by_pair["shipping_mode"])
        & test["shipping_days_scheduled"].eqNullSafe(by_pair["shipping_days_scheduled"]),
        "left",
    ).drop(by_pair["shipping_mode"]).drop(by_pair["shipping_days_scheduled"])
    joined = joined.join(by_mode, joined["shipping_mode"].eqNullSafe(by_mode["shipping_mode"]), "left").drop(by_mode["shipping_mode"])
    prediction = F.coalesce("_pair", "_mode", F.lit(float(overall) if overall is not None else 0.0))
    return joined.select("order_item_id", prediction.cast("double").alias("predicted_days"))


FRAUD_CATEGORIES = ["order_type", "market", "order_region", "order_country", "customer_segment"]
FRAUD_NUMBERS = ["lines", "quantity", "sales", "categories"]


def fraud_orders(staged: DataFrame) -> DataFrame:
    """One row per order with its attributes and the fraud label (any line
    marked SUSPECTED_FRAUD)."""
    summary = order_summary(staged).where(F.col("order_date").isNotNull())
    attributes = staged.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.min("order_type").alias("order_type"),
        F.min("order_region").alias("order_region"),
        F.min("order_country").alias("order_country"),
        F.min("customer_segment").alias("customer_segment"),
        F.count_distinct("category_id").cast("double").alias("categories"),
        F.max((F.col("order_status") == F.lit("SUSPECTED_FRAUD")).cast("double")).alias("label"),
    )
    joined = summary.join(attributes, "order_id")
    return _fill_numbers(joined.withColumn("label", F.coalesce("label", F.lit(0.0))), FRAUD_NUMBERS)


def fraud_classifier(staged: DataFrame, cutoff: dt.datetime = CUTOFF) -> DataFrame:
    """Probability that each order placed from ``cutoff`` on is flagged as
    suspected fraud, from a logistic regression over order attributes (the
    overall training fraud rate is used instead if it validates better)."""
    orders = fraud_orders(staged)
    train = orders.where(F.col("order_date") < wall_clock(cutoff))
    test = orders.where(F.col("order_date") >= wall_clock(cutoff))
    split = cutoff - dt.timedelta(days=VALIDATION_DAYS)
    fit_part, check_part = train.where(F.col("order_date") < wall_clock(split)), train.where(F.col("order_date") >= wall_clock(split))
    trial = _classifier(fit_part, FRAUD_CATEGORIES, FRAUD_NUMBERS, "label")
    rate = fit_part.agg(F.avg("label")).first()[0] or 0.0
    checked = trial.transform(check_part)
    losses = checked.agg(
        F.avg(_log_loss(_probability(), F.col("label"))).alias("model"),
        F.avg(_log_loss(F.lit(rate), F.col("label"))).alias("rule"),
    ).first()
    if _choose(losses["model"], losses["rule"]):
        model = _classifier(train, FRAUD_CATEGORIES, FRAUD_NUMBERS, "label")
        return model.transform(test).select("order_id", _probability().cast("double").alias("p_fraud"))
    overall = train.agg(F.avg("label")).first()[0] or 0.0
    return test.select("order_id", F.lit(float(overall)).alias("p_fraud"))


def weekly_demand_forecast(staged: DataFrame, horizon: int = 8, windows: tuple[int, ...] = (4, 8, 13, 26)) -> DataFrame:
    """Weekly units per category for the ``horizon`` weeks before the week of
    the latest order, from the mean of the last N training weeks.

    N is chosen by backtest: each candidate forecasts the ``horizon`` weeks
    just before the test stretch from the weeks before those, and the one
    with the least absolute error wins. Weeks without sales count as zero, so
    each mean is a sum divided by N and no calendar grid is needed.
    """
    lines = staged.where(F.col("order_date").isNotNull() & F.col("category_id").isNotNull() & F.col("quantity").isNotNull())
    weekly = lines.groupBy("category_id", F.date_trunc("week", "order_date").cast("date").alias("week")).agg(
        F.sum("quantity").alias("units")
    )
    last_week = weekly.agg(F.max("week")).first()[0]
    if last_week is None:
        return staged.sparkSession.createDataFrame([], "category_id bigint, week_start date, forecast double")
    test_start = last_week - dt.timedelta(weeks=horizon)
    test_weeks = [test_start + dt.timedelta(weeks=i) for i in range(horizon)]

    def forecast_at(start: dt.date, n: int) -> DataFrame:
        window = weekly.where((F.col("week") < F.lit(start)) & (F.col("week") >= F.lit(start - dt.timedelta(weeks=n))))
        return window.groupBy("category_id").agg((F.sum("units") / F.lit(n)).alias("forecast"))

    training = weekly.where(F.col("week") < F.lit(test_start))
    categories = training.select("category_id").distinct()
    backtest_start = test_start - dt.timedelta(weeks=horizon)
    errors = {}
    for n in windows:
        per_week = categories.join(forecast_at(backtest_start, n), "category_id", "left").fillna(0.0, ["forecast"])
        # Error over the backtest weeks: per category, weeks with sales and
        # weeks without both count.
        scored = per_week.join(
            training.where(F.col("week") >= F.lit(backtest_start)), "category_id", "left"
        ).groupBy("category_id", "forecast").agg(
            F.sum(F.abs(F.col("units") - F.col("forecast"))).alias("err_sold"),
            F.count("units").alias("weeks_sold"),
        )
        total = scored.select(
            (F.coalesce("err_sold", F.lit(0.0)) + (F.lit(horizon) - F.col("weeks_sold")) * F.col("forecast")).alias("e")
        ).agg(F.sum("e")).first()[0]
        errors[n] = total if total is not None else math.inf
    best = min(windows, key=lambda n: (errors[n], n != 8))
    chosen = categories.join(forecast_at(test_start, best), "category_id", "left").fillna(0.0, ["forecast"])
    weeks = F.array(*[F.lit(w) for w in test_weeks])
    return chosen.select("category_id", F.explode(weeks).alias("week_start"), F.col("forecast").cast("double"))


def frequent_product_sets(staged: DataFrame, min_share: float = 0.005, min_orders: int = 2) -> DataFrame:
    """Every product set contained in at least max(min_orders,
    ceil(min_share * orders)) orders, by parallel FP-Growth."""
    baskets = (
        staged.where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull())
        .groupBy("order_id")
        .agg(F.collect_set("product_id").alias("items"))
    )
    orders = baskets.count()
    support = max(min_orders, math.ceil(min_share * orders))
    if orders < support:
        return staged.sparkSession.createDataFrame([], "items array<bigint>, orders bigint")
    # FP-Growth keeps sets with count >= ceil(minSupport * orders); half an
    # order below the threshold makes that exactly ``support``.
    growth = FPGrowth(itemsCol="items", minSupport=(support - 0.5) / orders, minConfidence=1.0)
    sets = growth.fit(baskets).freqItemsets
    return sets.where(F.col("freq") >= support).select(
        F.array_sort("items").alias("items"), F.col("freq").cast("bigint").alias("orders")
    )


def destination_hub_clusters(staged: DataFrame, hubs: int = 12, seed: int = 11) -> DataFrame:
    """Assign each destination to one of ``hubs`` regional hubs by weighted
    k-means on its coordinates (one vote per order line).

    Coordinates are clustered as points on the unit sphere, so distances
    follow the earth's surface rather than a flat latitude-longitude grid;
    hub centres are projected back to latitude and longitude.
    """
    located = staged.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    places = located.groupBy(*DESTINATION_COLUMNS).agg(
        F.count(F.lit(1)).cast("double").alias("lines"),
        F.avg("latitude").alias("latitude"),
        F.avg("longitude").alias("longitude"),
    )
    lat, lon = F.radians("latitude"), F.radians("longitude")
    points = places.withColumn("x", F.cos(lat) * F.cos(lon)).withColumn("y", F.cos(lat) * F.sin(lon)).withColumn("z", F.sin(lat))
    vectors = VectorAssembler(inputCols=["x", "y", "z"], outputCol="features").transform(points)
    model = KMeans(k=hubs, seed=seed, weightCol="lines", featuresCol="features", predictionCol="hub").fit(vectors)
    centres = [
        (i, math.degrees(math.atan2(c[2], math.hypot(c[0], c[1]))), math.degrees(math.atan2(c[1], c[0])))
        for i, c in enumerate(model.clusterCenters())
    ]
    centre_df = staged.sparkSession.createDataFrame(centres, "hub int, hub_latitude double, hub_longitude double")
    # One row per hub: a bounded broadcast.
    assigned = model.transform(vectors).join(F.broadcast(centre_df), "hub")
    return assigned.select(
        *DESTINATION_COLUMNS, "latitude", "longitude", F.col("lines").cast("bigint"),
        F.col("hub").cast("bigint"), "hub_latitude", "hub_longitude",
    )


DRIVER_NUMBERS = ["shipping_days_scheduled", "quantity", "item_price", "discount_rate", "order_weekday", "order_hour"]
DRIVER_CATEGORIES = ["order_type", "customer_segment", "department_name"]


def route_delay_drivers(staged: DataFrame) -> DataFrame:
    """Which order attributes push shipping delay up or down on each route
    (destination region, country and shipping mode).

    A linear model of delay days over order-time attributes is fitted once;
    a line's attribution to an attribute is the attribute's coefficients times
    its deviation from the average line (exact Shapley values for a linear
    model with independent inputs). Per route and attribute the output gives
    the mean attribution in days, its mean size whatever its sign, and the
    route's lines. The size ranks the drivers: one that speeds up half of a
    route's lines and slows down the rest is strong, though its mean is zero.
    """
    fact = fact_order_items(staged, ["order_region", "order_country", "shipping_mode", "order_date", "customer_segment", "department_name", "product_price"])
    lines = _fill_numbers(_order_time_features(fact.where(F.col("shipping_delay_days").isNotNull())), DRIVER_NUMBERS)
    stages = _encoder(DRIVER_CATEGORIES, DRIVER_NUMBERS)
    stages.append(LinearRegression(featuresCol="features", labelCol="shipping_delay_days", regParam=0.01))
    model = Pipeline(stages=stages).fit(lines.withColumn("shipping_delay_days", F.col("shipping_delay_days").cast("double")))
    regression = model.stages[-1]
    coefficients = regression.coefficients.toArray().tolist()
    encoded = model.transform(lines).withColumn("_x", vector_to_array("features"))
    means = encoded.select(*[F.avg(F.col("_x")[i]).alias(f"m{i}") for i in range(len(coefficients))]).first()
    # Slots of the assembled vector, grouped by the attribute they encode,
    # read from the vector's ML attribute metadata.
    attrs = encoded.schema["features"].metadata["ml_attr"]["attrs"]
    slot_names = {a["idx"]: a["name"] for kind in attrs.values() for a in kind}
    groups = []
    for name in DRIVER_CATEGORIES + DRIVER_NUMBERS:
        prefix = f"{name}_oh_" if name in DRIVER_CATEGORIES else name
        slots = [i for i, n in slot_names.items() if (n.startswith(prefix) if name in DRIVER_CATEGORIES else n == name)]
        groups.append((name, sorted(slots)))
    contributions = []
    for name, slots in groups:
        expr = sum(
            (F.lit(coefficients[i]) * (F.col("_x")[i] - F.lit(means[f"m{i}"] or 0.0)) for i in slots), F.lit(0.0)
        )
        contributions.append(F.struct(F.lit(name).alias("driver"), expr.alias("attribution")))
    route = ["order_region", "order_country", "shipping_mode"]
    exploded = encoded.select(*route, F.explode(F.array(*contributions)).alias("c"))
    per_route = exploded.groupBy(*route, "c.driver").agg(
        F.avg("c.attribution").alias("mean_attribution_days"),
        F.avg(F.abs("c.attribution")).alias("mean_absolute_days"),
        F.count(F.lit(1)).alias("lines"),
    )
    ranking = Window.partitionBy(*route).orderBy(F.col("mean_absolute_days").desc(), "driver")
    return per_route.withColumn("driver_rank", F.row_number().over(ranking).cast("bigint"))
