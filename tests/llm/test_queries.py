"""The results over a folder of tables: digests, hexadecimal forms and the order of
spans, each against a plain version."""

import os
from hashlib import sha256

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

import corpus_pipeline
from orderstar.llm import queries
from tests.llm import test_lines, test_pii, test_simhash, test_substrings
from tests.llm.texts import ODD, frame, prose

NOTICE = "This made-up notice stands in three documents."
TEXTS = [*ODD, *(f"{prose(i, 60)}\n{NOTICE}\nwrite to a{i}@b.c, 10.0.0.{i}" for i in range(4)), prose(1, 60), prose(9, 30) + " +1 555 010 9999"]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("tables")
    frame(spark, TEXTS).write.parquet(f"{root}/documents.parquet")
    return str(root)


def digest(text):
    return sha256(text.encode()).hexdigest()


def by_id(result, *columns):
    return [tuple(row[c] for c in columns) for row in sorted(result.collect(), key=lambda row: row.doc_id)]


def test_fingerprints_have_sixteen_digits(spark, folder):
    prints = [test_simhash.print_by_hand(t) for t in TEXTS]
    expected = [(f"{p:016x}", group) for p, group in zip(prints, test_simhash.groups_by_hand(prints, 4))]
    assert by_id(queries.near_duplicate_groups(spark, folder), "fingerprint", "component_id") == expected


def test_digests_of_what_is_left(spark, folder):
    left = test_lines.by_hand(TEXTS)
    assert by_id(queries.shared_line_counts(spark, folder), "kept_sha256") == [(digest(left[i]),) for i in range(len(TEXTS))]
    expected = [(n, gone, digest(text)) for text, n, gone in test_substrings.by_hand(TEXTS)]
    assert by_id(queries.repeated_passages(spark, folder), "n_words", "n_removed", "kept_sha256") == expected


def test_digests_of_tokens(spark, folder):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], queries.VOCABULARY))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    coded = [tokenizer.encode(t or "", add_special_tokens=False).ids for t in TEXTS]
    expected = [(len(ids), digest(" ".join(map(str, ids))), digest(tokenizer.decode(ids, skip_special_tokens=False))) for ids in coded]
    assert by_id(queries.token_digests(spark, folder), "n_tokens", "ids_sha256", "decoded_sha256") == expected
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], queries.PIECES))
    coded = [model.encode(t or "", add_bos=True, add_eos=True) for t in TEXTS]
    expected = [(len(ids), sha256(np.array(ids, "<u4")).hexdigest(), digest(model.decode(ids))) for ids in coded]
    assert by_id(queries.piece_digests(spark, folder), "n_tokens", "ids_sha256", "decoded_sha256") == expected


def test_spans_by_kind_and_start(spark, folder):
    found = [test_pii.by_hand(t) for t in TEXTS]
    count = lambda spans, kind: sum(k == kind for k, _, _ in spans)
    listed = lambda spans: ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
    expected = [(*(count(s, k) for k in ("email", "ip", "card", "phone")), digest(listed(s))) for s in found]
    assert by_id(queries.personal_data_report(spark, folder), "n_email", "n_ip", "n_card", "n_phone", "base_sha256") == expected


def test_pipeline_with_repeated_ids_other_columns_and_without_rows(spark, tmp_path):
    leak = "A made-up question asks how many lanterns hang along the old harbour wall at night"
    docs = spark.createDataFrame([(3, prose(3, 200)), (3, prose(3, 200)), (4, prose(4, 200)), (5, None)], "doc_id long, text string")
    for name, rows in (("full", docs), ("empty", docs.limit(0))):
        rows.selectExpr("*", "0L AS n_chars", "'x' AS tokens", "1 AS version", "2 AS item").write.parquet(f"{tmp_path}/{name}/documents.parquet")
        spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{tmp_path}/{name}/benchmark.parquet")
    assert {r.doc_id for r in corpus_pipeline.run(spark, f"{tmp_path}/full").collect()} == {3, 4}
    assert corpus_pipeline.run(spark, f"{tmp_path}/empty").count() == 0
