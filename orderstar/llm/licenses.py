"""License notices in texts, found by diagonal voting.

Every run of three words of every text is looked up among the runs of the notice
templates. A hit votes for the diagonal it lies on: its position in the text less
its position in the template. All words of an unchanged notice vote for one
diagonal; a word put in or left out moves the rest to a neighbouring one, so
neighbouring diagonals that follow each other are merged. The merged span counts
as a notice if it holds most of the template's runs without much else between.
Licenses of one family word their notices alike, so of notices that overlap only
the one that holds the largest share of its template stays.

All steps are built-in functions. Only hits are shuffled, keyed by document; the
templates are a fixed table of a few hundred runs that is sent to every task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderstar.llm.grams import exploded_grams, lower_ascii, row_key, run_at, words_between

GRAM = 3
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Short phrases that name a license on their own, and their labels; they count only word for word.
PHRASES = [("under the mit license", "mit"), ("apache license version 2", "apache-2"), ("cc by nc", "cc-by-nc")]
#: Notices as their licenses recommend them, and their labels; they also count with small changes.
NOTICES = [
    ("permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files", "mit"),
    ("you may not use this file except in compliance with the license you may obtain a copy of the license at", "apache-2"),
    ("redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met", "bsd"),
    ("this program is free software you can redistribute it and or modify it under the terms of the gnu general public license", "gpl"),
    ("this program is free software you can redistribute it and or modify it under the terms of the gnu affero general public license", "agpl"),
    ("this program is free software you can redistribute it and or modify it under the terms of the gnu lesser general public license", "lgpl"),
    ("this library is free software you can redistribute it and or modify it under the terms of the gnu lesser general public license", "lgpl"),
    ("this library is free software you can redistribute it and or modify it under the terms of the gnu library general public license", "lgpl"),
    ("licensed under the gnu general public license version 3", "gpl-3"),
    ("licensed under the gnu general public license version 2", "gpl-2"),
    ("licensed under the gnu affero general public license", "agpl"),
    ("licensed under the gnu lesser general public license", "lgpl"),
    ("this source code form is subject to the terms of the mozilla public license", "mpl"),
    ("licensed under a creative commons attribution 4 0 international license", "cc-by"),
    ("licensed under a creative commons attribution sharealike 4 0 international license", "cc-by-sa"),
    ("permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", "isc"),
    ("this is free and unencumbered software released into the public domain", "unlicense"),
]
#: Words by which diagonals of one notice may lie apart, and by which its parts may.
NEAR = 4


def template_grams(spark: SparkSession, phrases: list[tuple[str, str]], notices: list[tuple[str, str]]) -> DataFrame:
    rows = [(i, text.split(), label, i < len(phrases)) for i, (text, label) in enumerate([*phrases, *notices])]
    templates = spark.createDataFrame(rows, "template int, template_words array<string>, label string, phrase boolean")
    runs = exploded_grams(templates, "template_words", GRAM).withColumn("run", F.array(*run_at("template_words", "at", GRAM)))
    return runs.select("gram", "run", "template", "label", "phrase", F.col("at").alias("template_at"), (F.size("template_words") - GRAM + 1).alias("runs"))


def best_notices(spans: Column) -> Column:
    """The phrases and, of notices that overlap, the first. ``spans`` has the best ones first."""
    notices = F.filter(spans, lambda span: ~span["phrase"])
    overlap = lambda a, b: (a["first_word"] <= b["last_word"]) & (b["first_word"] <= a["last_word"])
    add = lambda kept, span: F.when(F.exists(kept, lambda other: overlap(other, span)), kept).otherwise(F.concat(kept, F.array(span)))
    return F.concat(F.filter(spans, lambda span: span["phrase"]), F.aggregate(notices, F.filter(spans, lambda span: F.lit(False)), add))


def license_spans(
    docs: DataFrame,
    min_share: float = 0.75,
    phrases: list[tuple[str, str]] = PHRASES,
    notices: list[tuple[str, str]] = NOTICES,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """A row for each license notice: ``document``, ``version``, ``label``, whether
    it is a ``phrase``, its first and last word (from 0) and the ``share`` of the
    template it holds.

    ``document`` is the id (a null one counts as the smallest number) and
    ``version`` a hash of the text; rows that repeat both give one set of spans. A
    null or empty text has none."""
    words = docs.select(*row_key(id_column, text), words_between(lower_ascii(F.col(text)), SEPARATORS).alias("words"))
    hits = (
        exploded_grams(words, "words", GRAM)
        .join(F.broadcast(template_grams(docs.sparkSession, phrases, notices)), "gram")
        .where(F.array(*run_at("words", "at", GRAM)) == F.col("run"))
    )
    place = ["document", "version", "template", "label", "phrase", "runs"]
    # Distinct positions, so that rows that repeat don't vote twice.
    diagonals = (
        hits.groupBy(*place, (F.col("at") - F.col("template_at")).alias("diagonal"))
        .agg(F.min("at").alias("first"), F.max("at").alias("last"), F.size(F.collect_set("template_at")).alias("votes"))
    )
    along = Window.partitionBy("document", "version", "template").orderBy("first", "diagonal")
    apart = (F.abs(F.col("diagonal") - F.lag("diagonal").over(along)) > NEAR) | (F.col("first") - F.lag("last").over(along) > NEAR + GRAM)
    merged = (
        diagonals.withColumn("starts", (F.col("phrase") | F.coalesce(apart, F.lit(True))).cast("int"))
        .withColumn("span", F.sum("starts").over(along))
        .groupBy(*place, "span")
        .agg(F.min("first").alias("first_word"), (F.max("last") + GRAM - 1).alias("last_word"), F.least(F.sum("votes") / F.first("runs"), F.lit(1.0)).alias("share"))
    )
    compact = F.col("last_word") - F.col("first_word") < 1.5 * (F.col("runs") + GRAM)
    whole = F.when(F.col("phrase"), F.col("share") == 1).otherwise((F.col("share") >= min_share) & compact)
    span = F.struct("share", "runs", (-F.col("template")).alias("order"), "label", "phrase", "first_word", "last_word")
    spans = merged.where(whole).groupBy("document", "version").agg(F.sort_array(F.collect_list(span), asc=False).alias("spans"))
    found = spans.select("document", "version", F.explode(best_notices(F.col("spans"))).alias("span"))
    return found.select("document", "version", *(f"span.{name}" for name in ("label", "phrase", "first_word", "last_word", "share")))


def scan(docs: DataFrame, min_share: float = 0.75, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """``id_column``, ``n_words`` and ``licenses`` (the spans in order) of every row of ``docs``."""
    spans = license_spans(docs, min_share, id_column=id_column, text=text)
    found = spans.groupBy("document", "version").agg(F.sort_array(F.collect_list(F.struct("first_word", "last_word", "label", "phrase", "share"))).alias("licenses"))
    n_words = F.size(words_between(F.col(text), r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")).cast("long")
    rows = docs.select(F.col(id_column), n_words.alias("n_words"), *row_key(id_column, text))
    none = F.array().cast(found.schema["licenses"].dataType)
    return rows.join(found, ["document", "version"], "left").select(id_column, "n_words", F.coalesce("licenses", none).alias("licenses"))
