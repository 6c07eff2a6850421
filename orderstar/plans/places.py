"""One row per real place, however its name is spelled and whatever region it is listed under.

Lines are first counted by exact spelling, which leaves a small table. Only its
names are then compared without regard to case, Unicode form and outer blanks.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from orderstar.plans.star import fact_order_items
from orderstar.schema import DESTINATION_COLUMNS

NAMES = ["order_city", "order_state", "order_country"]
LISTING = ["order_region", "market"]


@F.pandas_udf(StringType())
def plain_name(names: pd.Series) -> pd.Series:
    """Lower-cased, canonically composed and stripped. Accents stay, and so does NULL."""
    return names.map(lambda name: unicodedata.normalize("NFC", name.lower()).strip(), na_action="ignore")


def place_id() -> Column:
    """A hash of the three plain names; as JSON, no two triples read alike."""
    return F.md5(F.to_json(F.array(*map(plain_name, NAMES))))


def spellings(staged: DataFrame) -> DataFrame:
    """One row per exact destination, with its place, lines and exact coordinate totals."""
    exact = "decimal(28,12)"
    counted = staged.groupBy(*DESTINATION_COLUMNS).agg(
        F.count(F.lit(1)).alias("lines"),
        *[F.sum(F.col(c).cast(exact)).alias(f"{c}_sum") for c in ("latitude", "longitude")],
        *[F.count(c).alias(f"{c}_count") for c in ("latitude", "longitude")],
    )
    return counted.withColumn("geography_id", place_id())


def most_frequent(columns: list[str]) -> Column:
    """The values on most lines; on a tie the least, NULLs last."""
    ordered = [part for c in columns for part in (F.col(c).isNull().alias(f"{c}_missing"), F.col(c))]
    return F.min(F.struct((-F.col("lines")).alias("rank"), *ordered))


def dim_place(spelled: DataFrame) -> DataFrame:
    """The geography dimension with one row per place of ``spellings``.

    A place is named and listed as on most of its lines; its coordinates are the mean
    over all of them."""
    totals = ["lines", "latitude_sum", "latitude_count", "longitude_sum", "longitude_count"]
    named = spelled.groupBy("geography_id", *NAMES).agg(*[F.sum(c).alias(c) for c in totals])
    places = named.groupBy("geography_id").agg(most_frequent(NAMES).alias("name"), F.count(F.lit(1)).alias("spellings"), *[F.sum(c).alias(c) for c in totals])
    listed = spelled.groupBy("geography_id", *LISTING).agg(F.sum("lines").alias("lines"))
    listings = listed.groupBy("geography_id").agg(most_frequent(LISTING).alias("listing"))
    mean = lambda c: F.round(F.try_divide(F.col(f"{c}_sum"), F.col(f"{c}_count")), 4).cast("double").alias(c)
    return places.join(listings, "geography_id").select(
        "geography_id", *[f"name.{c}" for c in NAMES], *[f"listing.{c}" for c in LISTING], mean("latitude"), mean("longitude"), "spellings", "lines"
    )


def fact_by_place(staged: DataFrame, spelled: DataFrame) -> DataFrame:
    """The order-line fact with the ids of ``dim_place`` as its geography.

    The spellings are few beside the lines; the planner broadcasts them where their
    measured size allows it."""
    known = spelled.select(*[F.col(c).alias(f"known_{c}") for c in NAMES], F.col("geography_id").alias("place")).distinct()
    same = [F.col(c).eqNullSafe(F.col(f"known_{c}")) for c in NAMES]
    return fact_order_items(staged.join(known, same), ["place"]).withColumn("geography_id", F.col("place")).drop("place")
