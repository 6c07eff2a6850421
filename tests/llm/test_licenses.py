import re

from orderstar.llm import licenses
from tests.llm.texts import ODD, frame, prose

APACHE = "You may not use this file except in compliance with the License. You may obtain a copy of the License at example.org"


def places(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    found = [(i, label) for phrase, label in licenses.PHRASES for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
    return len(words), sorted(found)


def test_phrases_stand_where_a_plain_search_finds_them(spark):
    texts = [*ODD, "CC BY-NC, cc by nc by nc", "under the MIT license under the mit License", "cc by", "Apache LiKcense version 2; apache license, Version 2", prose(1) + " (CC BY-NC)"]
    for row in licenses.scan(frame(spark, texts)).collect():
        found = sorted((s.first_word, s.label) for s in row.licenses if s.phrase)
        assert (row.n_words, found) == places(texts[row.doc_id]), texts[row.doc_id]


def test_changed_notices_count_and_loose_words_do_not(spark):
    changed = APACHE.replace("this file", "this very file").replace("obtain", "get")
    texts = [prose(2) + APACHE, changed, "the license of a copy, in compliance", "a copy of the license. " * 9]
    rows = {r.doc_id: [s.label for s in r.licenses] for r in licenses.scan(frame(spark, texts), min_share=0.6).collect()}
    assert rows == {0: ["apache-2"], 1: ["apache-2"], 2: [], 3: []}


def test_licenses_of_one_family_keep_their_own_label(spark):
    usual = "This {} is free software: you can redistribute it and/or modify it under the terms of the GNU {}General Public License as published"
    named = [("program", "", "gpl"), ("program", "Lesser ", "lgpl"), ("library", "Lesser ", "lgpl"), ("library", "Library ", "lgpl"), ("program", "Affero ", "agpl")]
    texts = [*(usual.format(what, kind) for what, kind, _ in named), "Licensed under the GNU General Public License, version 3", usual.format("program", "") + ". " + APACHE]
    rows = {r.doc_id: [s.label for s in r.licenses] for r in licenses.scan(frame(spark, texts)).collect()}
    assert rows == {**{i: [label] for i, (*_, label) in enumerate(named)}, 5: ["gpl-3"], 6: ["gpl", "apache-2"]}


def test_repeated_rows_null_ids_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "cc by nc"), (None, "cc by nc"), (3, None)], "doc_id long, text string").selectExpr("*", "1 AS words", "2 AS gram")
    assert [len(r.licenses) for r in licenses.scan(docs).orderBy("doc_id").collect()] == [1, 1, 0]
    assert licenses.scan(frame(spark, [])).count() == 0
