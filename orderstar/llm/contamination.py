"""Benchmark items that leaked into documents, also with changed names and numbers.

Both sides are turned into templates: numbers, capitalised words and units become
typed placeholders. Every window of a document's template is looked up among the
windows of the benchmark. In a copy in capitals every word would pass for a name, so
all texts are also compared in lower case, without placeholders for names; either
kind of window counts. Hits on one diagonal (position in the document less
position in the item) are one copy of the item; its placeholders must be filled
consistently, one value for each value of the item. A document holds an item if
consistent copies cover enough of its windows. A window of placeholders alone
counts only where their words are the same too.

All steps are built-in functions, and only hits are shuffled. The benchmark's
windows go to every task up to ``SENT_WINDOWS``; a larger benchmark is joined
through a shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderstar.llm.grams import exploded_grams, row_key, words_between

#: Words in a window.
WINDOW = 6
#: Windows of a benchmark that are sent to every task at most, about 100 bytes each.
SENT_WINDOWS = 500_000
UNITS = ["mm", "cm", "m", "km", "g", "kg", "mg", "l", "ml", "s", "min", "h", "hours", "minutes", "days", "miles", "feet", "inches", "pounds", "dollars", "euros", "percent"]
NUMBER, NAME, UNIT = "#number", "#name", "#unit"


def words_of(text: Column) -> Column:
    """Runs of letters and digits; a number keeps its digits together across points and commas."""
    return words_between(F.regexp_replace(text, r"(?<=[0-9])[.,](?=[0-9])", ""), r"[^\p{L}\p{M}\p{N}]+")


def placeholder(word: Column) -> Column:
    return F.when(word < ":", NUMBER).when(word != F.lower(word), NAME).when(word.isin(UNITS), UNIT).otherwise(word)


def windows(rows: DataFrame, text: str) -> DataFrame:
    """``rows`` once for each window and kind, ``cased`` or in lower case, with its
    position ``at`` and its hash ``gram``, which differs between the kinds."""
    worded = rows.withColumn("words", words_of(F.col(text))).drop(text).withColumn("cased", F.explode(F.array(F.lit(True), F.lit(False))))
    spelled = worded.withColumn("words", F.when(F.col("cased"), F.col("words")).otherwise(F.transform("words", F.lower)))
    grams = exploded_grams(spelled.withColumn("template", F.transform("words", placeholder)), "template", WINDOW)
    return grams.withColumn("gram", F.col("gram").bitwiseXOR(F.col("cased").cast("long")))


def filling() -> list[Column]:
    """``found``, the words of the window in place of placeholders, by position and in
    lower case; and ``plain``, whether it has other words."""
    fixed = [~F.get("template", F.col("at") + i).startswith("#") for i in range(WINDOW)]
    words = [F.when(~is_fixed, F.lower(F.get("words", F.col("at") + i))) for i, is_fixed in enumerate(fixed)]
    return [F.array(*words).alias("found"), reduce(Column.__or__, fixed).alias("plain")]


def leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    min_share: float = 0.5,
    min_windows: int = 20,
    min_consistent: float = 0.8,
    id_column: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """A row for each document and benchmark item it holds: ``document``,
    ``version``, ``item``, the ``share`` of the item's windows, and whether all
    placeholders are ``verbatim``, capitals aside.

    An item counts from ``min_share`` of its windows on, or from ``min_windows`` of
    them in one copy. ``document`` is the id (a null one counts as the smallest
    number) and ``version`` a hash of the text; rows that repeat both are one. Null
    and empty texts hold nothing, and items shorter than a window aren't looked for."""
    items = windows(benchmark.select(F.col(item_id).alias("item"), F.col(item_text).alias("source")).distinct(), "source")
    items = items.select("gram", "item", F.col("at").alias("item_at"), filling()[0].alias("original"), (F.size("words") - WINDOW + 1).alias("windows"))
    own = ["gram", "document", "version", "at", *filling()]
    sought = windows(docs.select(*row_key(id_column, text), F.col(text).alias("source")), "source")
    # A hit keeps the words of its own window only. A large benchmark is joined through a
    # shuffle, so there each window is reduced to them first.
    if items.count() <= SENT_WINDOWS:
        found = sought.join(F.broadcast(items), "gram").select(*own, "item", "item_at", "original", "windows")
    else:
        found = sought.select(*own).join(items, "gram")
    # Names or numbers in a row prove nothing by their kind alone.
    telling = found.where(F.col("plain") | (F.col("found") == F.col("original")))
    hits = telling.withColumn("diagonal", F.col("at") - F.col("item_at"))
    filled = lambda hit: F.filter(F.arrays_zip(hit["found"].alias("found"), hit["original"].alias("original")), lambda pair: pair["found"].isNotNull())
    pairs = F.array_distinct(F.flatten(F.transform(F.collect_set(F.struct("found", "original")), filled)))
    copies = hits.groupBy("document", "version", "item", "diagonal").agg(
        F.max("windows").alias("windows"), F.collect_set("item_at").alias("held"), pairs.alias("pairs")
    )
    values = lambda side: F.size(F.array_distinct(F.transform("pairs", lambda pair: pair[side])))
    consistent = F.least(values("found"), values("original")) >= min_consistent * F.size("pairs")
    verbatim = F.forall("pairs", lambda pair: pair["found"].eqNullSafe(pair["original"]))
    held = F.size(F.array_distinct(F.flatten(F.collect_list("held"))))
    return (
        copies.where(consistent)
        .groupBy("document", "version", "item")
        .agg((held / F.max("windows")).alias("share"), F.max(F.size("held")).alias("longest"), F.every(verbatim).alias("verbatim"))
        .where((F.col("share") >= min_share) | (F.col("longest") >= min_windows))
        .drop("longest")
    )


def without_leaks(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents that hold no benchmark item, in the columns of ``docs``."""
    held = leaks(docs, benchmark, id_column=id_column, text=text).select(F.col("document").alias("leaking document"), F.col("version").alias("leaking version"))
    document, version = row_key(id_column, text)
    return docs.join(held, (document == F.col("leaking document")) & (version == F.col("leaking version")), "left_anti")
