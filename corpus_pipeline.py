"""Prepares a corpus of documents for training: each stage takes what the one before it kept.

``run(spark, folder)`` applies all stages to the table ``documents``. A stage is a
function of (spark, documents, folder); what it returns is written as Parquet and
read again, so that a lost executor costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstar.llm import bpe, contamination, lines, quality, simhash
from orderstar.llm.queries import VOCABULARY
from orderstar.session import stored
from orderstar.sources.tables import read_table


def with_new_lengths(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The given columns, with the number of characters counted anew."""
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(*columns)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Removes failing lines, and documents that lose too much or repeat themselves."""
    return with_new_lengths(quality.clean_documents(docs), docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leaves each line that three or more documents share in one of them."""
    return with_new_lengths(lines.without_shared_lines(docs), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near duplicates, that with the smallest id.

    Ids tell documents apart: rows that repeat the kept id stay, and so do rows without one."""
    groups = simhash.near_duplicates(docs, shingle=4, max_bits=4)
    copies = groups.where("doc_id <> component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Removes documents that hold a benchmark item."""
    return contamination.without_leaks(docs, read_table(spark, folder, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token numbers of each document and the text they decode to."""
    return bpe.encode_documents(docs, bpe.load(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)))


STAGES = [
    ("quality rules", apply_quality_rules),
    ("line dedup", drop_shared_lines),
    ("near dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("tokens", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
