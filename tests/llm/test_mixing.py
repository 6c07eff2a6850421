import math
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from orderstar.llm import mixing
from orderstar.llm.words import pieces
from tests.llm.texts import ODD, frame, prose


def test_probabilities_of_different_texts_add_up_to_less_than_one():
    tables = np.random.default_rng(1).integers(-128, 128, (len(mixing.ORDERS), 1 << mixing.TABLE_BITS)).astype(np.int8)
    code = mixing.code_tree()
    assert math.isclose(sum(2.0 ** -int(n) for n in code.length), 1.0)
    texts = [b"", *(bytes([b]) for b in range(256))]
    each = 10 ** mixing.log_probability(pa.array(texts, pa.binary()), code, tables)
    assert 0 < each.sum() < 1 and math.isclose(each[0], 10 ** mixing.log_probability(pa.array([""]), code, tables)[0], rel_tol=1e-6)


def test_weights_are_refined_through_the_whole_text(monkeypatch):
    tables = np.random.default_rng(2).integers(-128, 128, (len(mixing.ORDERS), 1 << mixing.TABLE_BITS)).astype(np.int8)
    texts = pa.array([prose(1, 300), "", prose(2, 40), prose(3, 900)])
    scores = []
    for stretch in (64, 512, 1 << 16):
        monkeypatch.setattr(mixing, "STRETCH", stretch)
        scores.append(mixing.log_probability(texts, mixing.code_tree(), tables))
    assert np.allclose(scores[0], scores[2], rtol=1e-5) and np.allclose(scores[1], scores[2], rtol=1e-5)


def test_choices_are_held_in_memory_once(monkeypatch):
    monkeypatch.setattr(mixing, "SLICE_BYTES", 1 << 12)
    tables = np.zeros((len(mixing.ORDERS), 1 << mixing.TABLE_BITS), np.int8)
    texts, code = pa.array([prose(i, 300) for i in range(20)] * 20), mixing.code_tree()
    n_choices = sum(int(code.length[[*text.encode(), mixing.END]].sum()) for text in texts.to_pylist())
    tracemalloc.start()
    try:
        mixing.log_probability(texts, code, tables)
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert most < 1.5 * 4 * n_choices


def test_slices_by_length_hold_every_row_once_and_the_longest_first():
    texts = ["ab", None, "abcdef", "", "abcd", "abc", "abcdefgh"]
    batch = pa.RecordBatch.from_pydict({"row": range(len(texts)), "text": texts})
    slices = [piece["row"].to_pylist() for piece in pieces([batch], size=8, by_length=True)]
    assert sum(slices, []) == [6, 2, 4, 5, 0, 1, 3] and len(slices) > 1


@pytest.mark.parametrize("sent", [10, 1_000_000])
def test_base_score_equals_a_plain_count_and_held_out_text_is_predicted(spark, sent):
    texts = [*ODD, *(prose(i, 200) for i in range(60)), "unheard-of words only"]
    docs = frame(spark, texts).selectExpr("*", "doc_id % 4 = 1 OR doc_id = 71 AS held", "1 AS score", "'x' AS row")
    rows = {r.doc_id: r for r in mixing.score(docs, "held", sent_words=sent).collect()}
    tokens = {i: [*re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()), "\n"] for i, t in enumerate(texts)}
    counts = Counter(w for i, words in tokens.items() if not rows[i].held_out for w in words)
    total = sum(counts.values())
    for i, words in tokens.items():
        expected = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words)
        assert math.isclose(rows[i].base_score, expected, rel_tol=1e-9)
        assert (rows[i].n_tokens, rows[i].n_known, rows[i].train_tokens) == (len(words), sum(w in counts for w in words), total)
    held = [r for r in rows.values() if r.held_out and len(texts[r.doc_id] or "") > 500]
    assert sum(r.bits_per_byte for r in held) / len(held) < 3


def test_scores_do_not_depend_on_neighbours(spark):
    texts = [prose(i, 300) for i in range(8)]
    docs = frame(spark, texts).selectExpr("*", "false AS held")
    together = {r.doc_id: r.score for r in mixing.score(docs.coalesce(1), "held").collect()}
    apart = {r.doc_id: r.score for r in mixing.score(docs.repartition(8), "held").collect()}
    assert all(math.isclose(together[i], apart[i], rel_tol=1e-5) for i in together)


def test_no_training_rows_and_empty_table(spark):
    docs = frame(spark, ["a b", None]).selectExpr("*", "true AS held")
    assert all(r.train_tokens == r.n_known == 0 and r.score < 0 for r in mixing.score(docs, "held").collect())
    assert mixing.score(docs.limit(0), "held").count() == 0
