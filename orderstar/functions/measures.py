"""Aggregate measures shared by the delivery reports.

Late means ``late_delivery_risk = 1``, never the delay or the delivery status.
Rates divide by the lines whose flag is present, and are NULL when none is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double, NULL when the denominator is 0 or NULL."""
    return F.when(denominator != 0, numerator.cast("double") / denominator.cast("double"))


def late_lines(flag: str = "late_delivery_risk") -> Column:
    return F.count_if(F.col(flag) == 1)


def late_rate(flag: str = "late_delivery_risk") -> Column:
    return ratio(F.count_if(F.col(flag) == 1), F.count(flag))


def on_time_rate(flag: str = "late_delivery_risk") -> Column:
    return ratio(F.count_if(F.col(flag) == 0), F.count(flag))


def exact_sum(column: str) -> Column:
    """Sum of a money column as an exact decimal, returned as a double.

    Double additions depend on the order rows arrive in; summing decimals
    makes a total identical on every run and partitioning.
    """
    return F.sum(F.col(column).cast("decimal(38,10)")).cast("double")
