"""From landed rows to staged order lines.

landed rows -> counted (complete landings only) -> current (newest snapshot of
each line) -> quarantined | valid (date texts well formed) -> staged.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstar.functions.dates import (
    date_text_is_fine_sql,
    date_text_is_malformed,
    parse_date_text_sql,
    read_date_text_sql,
)
from orderstar.operators.latest import keep_newest_version
from orderstar.schema import STAGED_FROM_LANDED


def complete_snapshots(landings: DataFrame) -> DataFrame:
    """Names of landings whose write finished."""
    return landings.where(F.col("complete")).select("snapshot")


def counted_lines(order_lines: DataFrame, landings: DataFrame) -> DataFrame:
    """Landed rows of complete landings; rows of failed or unknown landings drop out.

    A left-semi join: the landing log holds one row per landing attempt, so the
    planner broadcasts it whenever its measured size is under the broadcast
    threshold and falls back to a shuffle join otherwise.
    """
    return order_lines.join(complete_snapshots(landings), "snapshot", "left_semi").select(*order_lines.columns)


def current_lines(order_lines: DataFrame, landings: DataFrame) -> DataFrame:
    """The current line table: per order line id, every row of its newest
    complete snapshot (plain string order of names). Rows without an id all stay.

    Applying landings one at a time, all at once, or again gives the same rows,
    since only the greatest snapshot name per id survives.
    """
    return keep_newest_version(counted_lines(order_lines, landings), "order_item_id", "snapshot")


def malformed_reason(order_text: str = "order_date_text", shipping_text: str = "shipping_date_text"):
    """'order_date', 'shipping_date', 'both', or NULL when both texts are fine."""
    bad_order = date_text_is_malformed(order_text)
    bad_shipping = date_text_is_malformed(shipping_text)
    return (
        F.when(bad_order & bad_shipping, F.lit("both"))
        .when(bad_order, F.lit("order_date"))
        .when(bad_shipping, F.lit("shipping_date"))
    )


def quarantine_bad_lines(current: DataFrame) -> DataFrame:
    """Current lines with a malformed order or shipping date text, with the reason."""
    return current.where(f"NOT ({valid_predicate_sql()})").withColumn("reason", malformed_reason())


def valid_lines(current: DataFrame) -> DataFrame:
    """Current lines whose date texts are NULL or well formed."""
    return current.where(malformed_reason().isNull())


def staging_select_sql(read_date: Callable[[str], str] = parse_date_text_sql) -> list[str]:
    """The staging projection as SQL select items, shared by the DataFrame
    path and the stored staging view. ``read_date`` gives the SQL that reads a date text."""
    items = []
    for staged, landed in STAGED_FROM_LANDED:
        if staged in ("order_date", "shipping_date"):
            items.append(f"{read_date(landed)} AS {staged}")
        else:
            items.append(f"{landed} AS {staged}")
    return items


def valid_predicate_sql() -> str:
    """SQL for 'both date texts are NULL or well formed'."""
    return f"{date_text_is_fine_sql('order_date_text')} AND {date_text_is_fine_sql('shipping_date_text')}"


def stage_order_lines(valid: DataFrame) -> DataFrame:
    """Keep and rename 45 of the 53 source columns and parse both date texts.

    Nothing is trimmed, filtered or deduplicated: one staged row per valid row.
    """
    return valid.selectExpr(*staging_select_sql())


def reread_dates(quarantined: DataFrame) -> DataFrame:
    """Quarantined lines with what their date texts say in any readable form:
    ``order_date``, ``shipping_date``, and ``recovered``, true when neither text is
    unreadable. A NULL text is not unreadable."""
    readable = lambda text, date: F.col(text).isNull() | F.col(date).isNotNull()
    return quarantined.select(
        "*", F.expr(read_date_text_sql("order_date_text")).alias("order_date"), F.expr(read_date_text_sql("shipping_date_text")).alias("shipping_date")
    ).withColumn("recovered", readable("order_date_text", "order_date") & readable("shipping_date_text", "shipping_date"))


def stage_recovered_lines(reread: DataFrame) -> DataFrame:
    """Staged rows of the recovered lines, with the dates that were read."""
    return reread.where("recovered").drop("order_date", "shipping_date").selectExpr(*staging_select_sql(read_date_text_sql))
