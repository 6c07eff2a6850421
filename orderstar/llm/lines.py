"""Deduplication of lines that many documents share.

Lines are exploded with their position and named by 128 bits of hash. One
aggregation counts the distinct documents of each hash; the positions of lines
over the threshold then return to their documents, which are put together again
from the lines that stay. Only hashes and positions are shuffled by line, so a
line held by a third of all documents costs no more than any other: counts
combine before the shuffle and Spark splits the join on a frequent hash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderstar.llm.words import WHITE
from orderstar.session import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Stands in for a null document id, which counts as one document below all others.
NO_ID = -(2**63)


def normalised(line: Column) -> Column:
    """The line without white space at its ends, A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(WHITE)), UPPER, LOWER)


def split_lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def without_shared_lines(
    docs: DataFrame, min_documents: int = 3, min_length: int = 20, id_column: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``docs`` with its lines deduplicated, plus ``n_lines`` and ``n_dropped``.

    A line whose normalised form has ``min_length`` characters and occurs in
    ``min_documents`` documents stays only in the document with the largest id
    among them. A null text is one empty line. Rows that repeat both id and text
    are one document and lose the same lines; a null id counts as the smallest.
    Columns of ``docs`` named ``n_lines`` or ``n_dropped`` are replaced."""
    document, version = F.coalesce(F.col(id_column).cast("long"), F.lit(NO_ID)), F.xxhash64(F.col(text))
    lines = stored(
        docs.select(document.alias("document"), version.alias("version"), F.posexplode(split_lines(F.col(text))).alias("position", "line"))
        .withColumn("line", normalised(F.col("line")))
        .where(F.length("line") >= min_length)
        .select("document", "version", "position", F.xxhash64("line").alias("hash"), F.xxhash64(F.lit("line"), "line").alias("check")),
        "line-hashes",
    )
    per_document = lines.select("hash", "check", "document").distinct()
    shared = (
        per_document.groupBy("hash", "check")
        .agg(F.count(F.lit(1)).alias("documents"), F.max("document").alias("keeper"))
        .where(F.col("documents") >= min_documents)
    )
    dropped = (
        lines.join(shared, ["hash", "check"])
        .where("document <> keeper")
        .groupBy(F.col("document").alias("holder of lines"), F.col("version").alias("holding version"))
        .agg(F.collect_set("position").alias("dropped lines"))
    )
    # The lines are split before the join, so that putting a text together takes them one by one from an array.
    lined = docs.select(*(c for c in docs.columns if c != text), document.alias("own id"), version.alias("own version"), split_lines(F.col(text)).alias("all lines"))
    held = (F.col("own id") == F.col("holder of lines")) & (F.col("own version") == F.col("holding version"))
    joined = lined.join(dropped.hint("shuffle_hash"), held, "left")
    gone = F.coalesce("dropped lines", F.array().cast("array<int>"))
    left = F.array_except(F.sequence(F.lit(0), F.size("all lines") - 1), gone)
    kept = F.array_join(F.when(F.size(gone) == 0, F.col("all lines")).otherwise(F.transform(left, lambda i: F.get("all lines", i))), "\n")
    counts = {"n_lines": F.size("all lines").cast("long"), "n_dropped": F.size(gone).cast("long")}
    columns = [kept.alias(name) if name == text else F.col(name) for name in docs.columns if name not in counts]
    return joined.select(*columns, *(count.alias(name) for name, count in counts.items()))
