import re

from orderstar.llm import substrings
from tests.llm.texts import ODD, frame, prose


def by_hand(texts, size=13):
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    first = {}
    for doc, text in enumerate(words):
        for i in range(len(text) - size + 1):
            first.setdefault(tuple(text[i : i + size]), doc)
    for doc, text in enumerate(words):
        gone = {i + k for i in range(len(text) - size + 1) if first[tuple(text[i : i + size])] < doc for k in range(size)}
        yield " ".join(w for i, w in enumerate(text) if i not in gone), len(text), len(gone)


def test_removes_what_a_plain_search_removes(spark, monkeypatch):
    passage = prose(99, 40)
    texts = [*ODD, *(prose(i, 60) + "\n" + (passage if i % 3 else passage[30:]) + prose(i % 4, 30) for i in range(20)), *ODD, prose(5, 13), prose(5, 12), "w " * 500, "w " * 300]
    expected = list(by_hand(texts))
    for part, piece in ((substrings.PART_BYTES, substrings.SLICE_BYTES), (3000, 900)):
        monkeypatch.setattr(substrings, "PART_BYTES", part)
        monkeypatch.setattr(substrings, "SLICE_BYTES", piece)
        rows = sorted(substrings.without_earlier_passages(frame(spark, texts).repartition(3)).collect())
        assert [(r.text, r.n_words, r.n_removed) for r in rows] == expected


def test_windows_that_differ_in_half_their_hash_stay(spark, monkeypatch):
    hashes, run = substrings.run_hashes, substrings.RUN
    monkeypatch.setattr(substrings, "run_hashes", lambda words, length: hashes(words, length) % 2**32 if length > run else 0 * hashes(words, length))
    texts = [prose(i, 60) for i in range(10)]
    rows = substrings.without_earlier_passages(frame(spark, [*texts, texts[0]]).repartition(3)).collect()
    assert {r.doc_id: r.n_removed for r in rows} == {**dict.fromkeys(range(10), 0), 10: 60}


def test_a_frequent_prefix_is_divided(spark, monkeypatch):
    hashes, repeated, run = substrings.run_hashes, substrings.repeated, substrings.RUN

    def small(key, document):
        assert len(key) < 600
        return repeated(key, document)

    monkeypatch.setattr(substrings, "run_hashes", lambda words, length: hashes(words, length) if length > run else 0 * hashes(words, length))
    monkeypatch.setattr(substrings, "repeated", small)
    monkeypatch.setattr(substrings, "PART_BYTES", 1000)
    monkeypatch.setattr(substrings, "SLICE_BYTES", 900)
    texts = [prose(i % 30, 60) for i in range(40)]
    rows = substrings.without_earlier_passages(frame(spark, texts).repartition(3)).collect()
    assert {r.doc_id: r.n_removed for r in rows} == {i: 60 * (i >= 30) for i in range(40)}


def test_repeated_ids_and_empty_table(spark):
    text = prose(1, 20, 99)
    docs = spark.createDataFrame([(None, text, 1), (None, text, 1), (2, text, 2), (2, text + " more", 3)], "doc_id long, text string, version int")
    rows = substrings.without_earlier_passages(docs).collect()
    assert sorted((r.doc_id or 0, r.n_removed, r.text[-4:]) for r in rows) == [(0, 0, text[-4:]), (0, 0, text[-4:]), (2, 20, ""), (2, 20, "more")]
    assert substrings.without_earlier_passages(frame(spark, [])).count() == 0
