"""Runs of words (grams) of whole texts, with built-in functions only.

``exploded_grams`` gives a row for each word position with the hash of the run
that starts there. The words stay in an array beside the position, so a run of
any length costs no join or window, and Spark compiles the whole step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Stands in for a null document id, which counts as one document below all others.
NO_ID = -(2**63)


def row_key(id_column: str, text: str) -> list[Column]:
    """``document`` and ``version``: what tells rows apart. Rows that repeat both id and text are alike."""
    return [F.coalesce(F.col(id_column).cast("long"), F.lit(NO_ID)).alias("document"), F.xxhash64(F.col(text)).alias("version")]


def lower_ascii(text: Column) -> Column:
    """Lower case in which only ASCII letters become ASCII letters: the Kelvin
    sign, which would turn into a k, is set to another letter first."""
    return F.lower(F.replace(text, F.lit("K"), F.lit("ĸ")))


def words_between(text: Column, separators: str) -> Column:
    """The parts of the text between runs of ``separators``; none for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), separators, -1), "")


def run_at(words: str, at: str, length: int) -> list[Column]:
    """The ``length`` words from position ``at`` on; null past the end."""
    return [F.get(F.col(words), F.col(at) + i) for i in range(length)]


def exploded_grams(rows: DataFrame, words: str, length: int) -> DataFrame:
    """``rows`` once for each run of ``length`` words, with its position ``at`` and its hash ``gram``."""
    return (
        rows.select("*", F.posexplode_outer(words).alias("at", "first word"))
        .where(F.col("at") <= F.size(words) - length)
        .withColumn("gram", F.xxhash64("first word", *run_at(words, "at", length)[1:]))
        .drop("first word")
    )
