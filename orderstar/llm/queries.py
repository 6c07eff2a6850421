"""Each text operator applied to a folder of tables, as a function of (spark, folder).

The results carry digests in place of texts, so that two runs can be compared
row by row without moving the texts again.
"""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstar.llm import bpe, contamination, licenses, lines, mixing, pieces, pii, quality, simhash, substrings
from orderstar.llm.words import with_results
from orderstar.sources.tables import read_table

#: The vocabulary that ``token_digests`` encodes with, a file of the tokenizer folder.
VOCABULARY = "word_bpe_49k.json"
#: The model that ``piece_digests`` encodes with.
PIECES = "piece_bpe_32k.model"


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint, in hexadecimal, and the group it belongs to."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"), shingle=4, max_bits=4)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def shared_line_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of every document, lines dropped because other documents share them, and a digest of the rest."""
    left = lines.without_shared_lines(read_table(spark, folder, "documents").select("doc_id", "text"), min_documents=3, min_length=20)
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def token_digests(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Every document's token count with digests of its token numbers and of the text they decode to."""
    model = bpe.load(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    coded = bpe.encode_documents(read_table(spark, folder, "documents"), model)
    numbers = F.array_join(F.col("tokens").cast("array<string>"), " ")
    return coded.select(
        "doc_id", F.size("tokens").cast("long").alias("n_tokens"), F.sha2(numbers, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def piece_digests(spark: SparkSession, folder: str, model_file: str | None = None) -> DataFrame:
    """Every document's token count with digests of its tokens and of the text they
    decode to, and the bytes of the document that its tokens stand for."""
    model = pieces.load(model_file or os.path.join(os.environ["TOKENIZER_DIR"], PIECES))
    encoder = None

    def digests(texts: pa.Array) -> list[pa.Array | np.ndarray]:
        nonlocal encoder
        encoder = encoder or pieces.Encoder(model)
        coded = encoder(texts)
        ids, offsets = coded.tokens.values.to_numpy(), coded.tokens.offsets.to_numpy()
        hashed = [hashlib.sha256(ids[a:b].astype("<u4")).hexdigest() for a, b in zip(offsets, offsets[1:])]
        decoded = [hashlib.sha256(text.encode()).hexdigest() for text in pieces.decode(model, coded.tokens).to_pylist()]
        covered = np.concatenate(([0], np.cumsum(coded.ends.values.to_numpy() - coded.starts.values.to_numpy(), dtype=np.int64)))
        return [np.diff(offsets), pa.array(hashed, pa.string()), pa.array(decoded, pa.string()), np.diff(covered[offsets])]

    return with_results(read_table(spark, folder, "documents"), digests, "n_tokens long, ids_sha256 string, decoded_sha256 string, n_bytes long")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's counts and whether the quality rules keep it."""
    return quality.judge_documents(read_table(spark, folder, "documents"))


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's license phrases and notices: how many, where, and which licenses they name."""
    found = licenses.scan(read_table(spark, folder, "documents"))
    phrases = F.filter("licenses", lambda s: s["phrase"])
    labels = lambda spans: F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")
    starts = F.transform(phrases, lambda s: s["first_word"].cast("long"))
    return found.select(
        "doc_id", "n_words", F.size(phrases).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels(phrases).alias("base_labels"), labels(F.col("licenses")).alias("labels"),
        F.coalesce(F.array_max(F.transform("licenses", lambda s: s["share"])), F.lit(0.0)).alias("score"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document, words removed because an earlier document holds the passage, and a digest of the rest."""
    left = substrings.without_earlier_passages(read_table(spark, folder, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Each document that holds a benchmark item, with the item and the share of it that was found."""
    found = contamination.leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(F.col("document").alias("doc_id"), F.col("item").alias("item_id"), "share", "verbatim")


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log probability under models learnt from six sevenths of all documents."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return mixing.score(read_table(spark, folder, "documents").withColumn("held_out", held_out), "held_out")


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's personal data: counts of the kinds that a check confirms, and all spans."""
    found = pii.personal_data(read_table(spark, folder, "documents"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    checked = F.filter("spans", lambda s: s["kind"].isin(pii.CHECKED))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, pii.CHECKED), F.sha2(listed(checked), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
