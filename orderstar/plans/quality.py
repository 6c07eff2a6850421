"""The declared data checks of the star, driven by the ``check_rules`` table.

Each rule names a model (star table), a column and a test: ``not_null``,
``unique`` or ``relationships`` (with ``to_model`` and ``to_column``). Rules
are configuration, a few dozen rows, so they are read on the driver and turn
into one Spark plan per table and rule; the table data itself never leaves
the executors.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from orderstar.operators.checks import as_text, duplicate_values, null_counts, null_rows, orphan_rows
from orderstar.session import stored


@dataclass(frozen=True)
class Rule:
    rule_id: int
    model: str
    column_name: str
    test: str
    to_model: str | None
    to_column: str | None


class QualityCheckFailed(RuntimeError):
    """Raised after the report is written when any declared check fails."""

    def __init__(self, failed: list[Row]):
        self.failed = failed
        names = ", ".join(f"{r['rule_id']}:{r['model']}.{r['column_name']} {r['test']}" for r in failed)
        super().__init__(f"{len(failed)} data check(s) failed: {names}")


def read_rules(rules: DataFrame) -> list[Rule]:
    rows = rules.select("rule_id", "model", "column_name", "test", "to_model", "to_column").collect()
    return sorted((Rule(**row.asDict()) for row in rows), key=lambda r: r.rule_id)


def _table(star: dict[str, DataFrame], model: str) -> DataFrame:
    if model not in star:
        raise ValueError(f"check rule names unknown table {model!r}")
    return star[model]


def _union(frames: list[DataFrame], empty: DataFrame) -> DataFrame:
    return reduce(DataFrame.unionByName, frames) if frames else empty


def _item_id(df: DataFrame):
    return F.col("order_item_id") if "order_item_id" in df.columns else F.lit(None).cast("bigint")


def check_not_null(star: dict[str, DataFrame], rules: DataFrame) -> DataFrame:
    """One row per not-null rule and offending row, each table scanned once."""
    spark = next(iter(star.values())).sparkSession
    chosen = [r for r in read_rules(rules) if r.test == "not_null"]
    frames = []
    for model in sorted({r.model for r in chosen}):
        table = _table(star, model)
        mine = [(r.rule_id, r.column_name) for r in chosen if r.model == model]
        hits = null_rows(table, mine, [_item_id(table).alias("order_item_id")])
        names = spark.createDataFrame([(rid, model, col) for rid, col in mine], "rule_id bigint, model string, column_name string")
        # One row per rule of this table: a bounded broadcast.
        frames.append(
            hits.join(F.broadcast(names), hits["check_id"] == names["rule_id"]).select(
                "rule_id", "model", "column_name", "order_item_id"
            )
        )
    empty = spark.createDataFrame([], "rule_id bigint, model string, column_name string, order_item_id bigint")
    return _union(frames, empty)


def check_unique(star: dict[str, DataFrame], rules: DataFrame) -> DataFrame:
    """One row per unique rule and duplicated non-NULL value."""
    spark = next(iter(star.values())).sparkSession
    frames = []
    for rule in [r for r in read_rules(rules) if r.test == "unique"]:
        dupes = duplicate_values(_table(star, rule.model), rule.column_name)
        frames.append(
            dupes.select(
                F.lit(rule.rule_id).cast("bigint").alias("rule_id"),
                F.lit(rule.model).alias("model"),
                F.lit(rule.column_name).alias("column_name"),
                "value",
                "n_records",
            )
        )
    empty = spark.createDataFrame([], "rule_id bigint, model string, column_name string, value string, n_records bigint")
    return _union(frames, empty)


def check_relationships(star: dict[str, DataFrame], rules: DataFrame) -> DataFrame:
    """One row per relationships rule and child row whose key has no parent."""
    spark = next(iter(star.values())).sparkSession
    frames = []
    for rule in [r for r in read_rules(rules) if r.test == "relationships"]:
        child = _table(star, rule.model)
        orphans = orphan_rows(child, rule.column_name, _table(star, rule.to_model), rule.to_column)
        frames.append(
            orphans.select(
                F.lit(rule.rule_id).cast("bigint").alias("rule_id"),
                F.lit(rule.model).alias("model"),
                F.lit(rule.column_name).alias("column_name"),
                _item_id(child).alias("order_item_id"),
                as_text(child, rule.column_name).alias("key_value"),
            )
        )
    empty = spark.createDataFrame(
        [], "rule_id bigint, model string, column_name string, order_item_id bigint, key_value string"
    )
    return _union(frames, empty)


def set_aside(star: Mapping[str, DataFrame], rules: list[Rule]) -> tuple[dict[str, DataFrame], DataFrame]:
    """The star without the rows that break a rule, and those rows.

    Dimension rows go for a null under a not-null rule, and all but one of those that
    share a value under a unique rule; then fact rows go for a null, or for a key that
    no remaining dimension row has. The second table has ``model``, ``order_item_id`` (of
    fact rows), ``key_value`` (of dimension rows under a unique rule, as text) and
    ``rule_ids``, all rules that the row breaks. Rules of one kind see the rows as built,
    so a row may break several."""
    parents = {r.to_model for r in rules if r.test == "relationships"}
    kept, aside = dict(star), []
    # Tables that others refer to come first.
    for model in sorted({r.model for r in rules}, key=lambda m: (m not in parents, m)):
        table, broken = _table(star, model), []
        mine = [r for r in rules if r.model == model]
        unique = [r for r in mine if r.test == "unique"]
        for rule in mine:
            name, column = f"rule {rule.rule_id}", F.col(rule.column_name)
            if rule.test == "not_null":
                broken.append((rule.rule_id, column.isNull()))
                continue
            if rule.test == "unique":
                # Spark cuts groups of a window by row_number only, so a value that a third of the rows share is sorted, with spills, but never held.
                place = F.row_number().over(Window.partitionBy(rule.column_name).orderBy(*(F.col(c).asc_nulls_last() for c in star[model].columns)))
                table = table.withColumn(name, column.isNotNull() & (place > 1))
            else:
                keys = kept[rule.to_model].where(F.col(rule.to_column).isNotNull()).select(F.col(rule.to_column).alias(f"{name} key")).distinct()
                table = table.join(keys, column == F.col(f"{name} key"), "left").withColumn(name, column.isNotNull() & F.col(f"{name} key").isNull())
            broken.append((rule.rule_id, F.col(name)))
        hits = F.array_compact(F.array(*(F.when(condition, F.lit(rule_id).cast("bigint")) for rule_id, condition in sorted(broken, key=lambda b: b[0]))))
        marked = stored(table.withColumn("rule_ids", hits).select(*star[model].columns, "rule_ids"), f"checked-{model}")
        kept[model] = marked.where(F.size("rule_ids") == 0).drop("rule_ids")
        value = as_text(star[model], unique[0].column_name) if unique else F.lit(None).cast("string")
        aside.append(marked.where(F.size("rule_ids") > 0).select(F.lit(model).alias("model"), _item_id(star[model]).alias("order_item_id"), value.alias("key_value"), "rule_ids"))
    return kept, reduce(DataFrame.unionByName, aside)


def quality_report(star: Mapping[str, DataFrame], rules: DataFrame, nulls: Mapping[int, int] | None = None) -> DataFrame:
    """One row per rule: its failure count and whether it passed. ``nulls`` gives the
    counts of not-null rules that are known already.

    not_null counts offending rows (all rules of a table in one aggregation),
    unique counts duplicated values, relationships counts orphaned rows.
    """
    parsed, known = read_rules(rules), dict(nulls or {})
    counts: list[DataFrame] = []
    if known:
        counts.append(rules.sparkSession.createDataFrame(list(known.items()), "check_id bigint, failures bigint"))
    missing = [r for r in parsed if r.test == "not_null" and r.rule_id not in known]
    for model in sorted({r.model for r in missing}):
        mine = [(r.rule_id, r.column_name) for r in missing if r.model == model]
        counts.append(null_counts(_table(star, model), mine))
    for rule in parsed:
        if rule.test == "unique":
            failing = duplicate_values(_table(star, rule.model), rule.column_name)
        elif rule.test == "relationships":
            failing = orphan_rows(_table(star, rule.model), rule.column_name, _table(star, rule.to_model), rule.to_column)
        else:
            continue
        counts.append(failing.agg(F.count(F.lit(1)).alias("failures")).select(
            F.lit(rule.rule_id).cast("bigint").alias("check_id"), "failures"
        ))
    unknown = [r.rule_id for r in parsed if r.test not in ("not_null", "unique", "relationships")]
    if unknown:
        raise ValueError(f"check rules with unknown tests: {unknown}")
    failures = reduce(DataFrame.unionByName, counts)
    report = rules.join(failures, rules["rule_id"] == failures["check_id"], "left")
    return report.select(
        "rule_id", "model", "column_name", "test",
        F.col("failures").cast("bigint").alias("failures"),
        (F.col("failures") == 0).alias("passed"),
    )


def enforce(report: DataFrame) -> list[Row]:
    """Raise QualityCheckFailed when any rule of a (written) report failed."""
    failed = report.where(~F.col("passed")).orderBy("rule_id").collect()
    if failed:
        raise QualityCheckFailed(failed)
    return failed
