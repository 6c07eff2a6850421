"""The landed input tables of a warehouse folder.

A warehouse folder holds one Parquet table per name: ``order_lines`` (landed
extract rows), ``landings`` (the landing log), ``extract_text`` (raw CSV
lines not yet landed) and ``check_rules`` (declared data checks).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def order_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "order_lines")


def landings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "landings")


def extract_text(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "extract_text")


def check_rules(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "check_rules")
