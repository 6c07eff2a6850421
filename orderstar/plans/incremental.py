"""Bringing a published star up to date with new landings.

Lines, facts and customers that the new landings don't touch are taken over as they
are; only the others are derived again. The small dimensions are built anew from the
current lines. Readers see the new tables together, once all are written, so a stopped
run leaves the old star and can simply be repeated.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstar.functions.keys import row_digest
from orderstar.plans import lines, star
from orderstar.plans.warehouse import Warehouse, apply_snapshots, read_star, write_star
from orderstar.schema import DESTINATION_COLUMNS, STAR_TABLES
from orderstar.session import stored

KEYS = {
    "fact_order_items": ["order_item_id"],
    "dim_customer": ["customer_id"],
    "dim_product": ["product_id"],
    "dim_geography": DESTINATION_COLUMNS,
    "dim_shipping": ["shipping_mode", "order_status"],
    "dim_date": ["date_key"],
}


def renew(old: DataFrame, staged: DataFrame, touched: DataFrame, keys: list[str], build: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``old`` with the rows of all keys that ``touched`` holds built anew from ``staged``."""
    changed = touched.select(*[F.col(k).alias(f"changed_{k}") for k in keys]).distinct()
    same = [F.col(k).eqNullSafe(F.col(f"changed_{k}")) for k in keys]
    return old.join(changed, same, "left_anti").unionByName(build(staged.join(changed, same, "left_semi")))


def apply_landings(wh: Warehouse, batch: DataFrame) -> None:
    """Update the published current lines and star with the landed rows of some snapshots.

    The tables then equal a star built from all landings at once, in whatever portions
    and however often landings are applied. Lines without an id count as one id here."""
    spark = batch.sparkSession
    batch = stored(batch, "new-lines")
    old = wh.table(spark, "current", "order_lines")
    ids = batch.select(F.col("order_item_id").alias("landed_id")).distinct()
    landed_again = F.col("order_item_id").eqNullSafe(F.col("landed_id"))
    # Only lines that landed again compete for the newest version.
    replaced = stored(old.join(ids, landed_again, "left_semi"), "replaced-lines")
    renewed = stored(apply_snapshots(replaced, batch), "renewed-lines")
    # One name per landing: a bounded broadcast.
    names = F.broadcast(batch.select("snapshot").distinct())
    updated = lambda rows, fresh: rows.join(ids, landed_again, "left_anti").join(names, "snapshot", "left_anti").select(*fresh.columns).unionByName(fresh)
    merged = wh.write(updated(old, renewed), "current", "order_lines")
    quarantined = updated(wh.table(spark, "current", "quarantined_lines"), lines.quarantine_bad_lines(renewed))
    stage = lambda rows: lines.stage_order_lines(lines.valid_lines(rows))
    published, staged = read_star(wh, spark), stage(merged.read(spark))
    customers = replaced.select("customer_id").unionByName(renewed.select("customer_id"))
    # The other dimensions have few rows, most of which occur in any landing: one pass
    # over the lines costs less than finding the lines of those keys first.
    tables = star.build_star(staged) | {
        "fact_order_items": renew(published["fact_order_items"], stage(renewed), batch, KEYS["fact_order_items"], star.fact_order_items),
        "dim_customer": renew(published["dim_customer"], staged, customers, KEYS["dim_customer"], star.dim_customer),
    }
    del tables["dim_date"]
    written = write_star(wh, tables, alongside={("current", "quarantined_lines"): quarantined})
    wh.announce(spark, [merged, *written.versions])


def changes(before: Mapping[str, DataFrame], after: Mapping[str, DataFrame]) -> DataFrame:
    """Per star table: its rows in both versions, and the keys added, removed and changed.

    A key changed if its rows differ in any column or number; mean coordinates, which
    every line shifts a little, are not compared."""

    def compared(name: str) -> DataFrame:
        columns = [c for c in before[name].columns if not (name == "dim_geography" and c in ("latitude", "longitude"))]
        side = lambda rows, is_new: rows.select(*KEYS[name], row_digest(columns).alias("digest"), F.lit(is_new).alias("is_new"))
        new, total = F.col("is_new"), lambda half, when: F.sum(F.when(when, F.col(f"digest.{half}").cast("decimal(20,0)")))
        per_key = side(before[name], False).unionByName(side(after[name], True)).groupBy(*KEYS[name]).agg(
            F.count_if(~new).alias("old_rows"), F.count_if(new).alias("new_rows"),
            F.struct(total("a", ~new), total("b", ~new)).alias("old_content"), F.struct(total("a", new), total("b", new)).alias("new_content"),
        )
        is_old, is_new = F.col("old_rows") > 0, F.col("new_rows") > 0
        differs = (F.col("old_rows") != F.col("new_rows")) | (F.col("old_content") != F.col("new_content"))
        count = lambda column: F.coalesce(F.sum(column), F.lit(0)).cast("bigint")
        return per_key.agg(
            count("old_rows").alias("rows_before"), count("new_rows").alias("rows_after"), F.count_if(~is_old).alias("keys_added"),
            F.count_if(~is_new).alias("keys_removed"), F.count_if(is_old & is_new & differs).alias("keys_changed"),
        ).select(F.lit(name).alias("table_name"), "*")

    return reduce(DataFrame.unionByName, map(compared, STAR_TABLES))
