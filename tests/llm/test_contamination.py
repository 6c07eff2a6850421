import random
from collections import defaultdict

import pytest
import regex

from orderstar.llm import contamination
from tests.llm.texts import ODD, frame, prose

# Made-up questions.
QUESTION = "Anna has 12 red apples and gives 5 of them to Ben before lunch. How many apples does Anna have after lunch?"
OTHER = "A train leaves the northern station at noon and travels 80 km each hour; how far does it get by evening?"


def test_copies_and_changed_parameters_are_found(spark):
    asked_anew = QUESTION.replace("Anna", "Maria").replace("Ben", "Tom").replace("12", "31.5").replace("5 of", "9 of")
    mixed_up = QUESTION.replace("Anna has", "Maria has").replace("does Anna", "does Tom").replace("12 red", "7 red")
    texts = [prose(1) + "\n" + QUESTION + prose(2), asked_anew, OTHER.upper().lower(), "How many apples does it take?", prose(3), *ODD]
    benchmark = spark.createDataFrame([(7, QUESTION), (8, OTHER), (8, OTHER), (9, None), (None, "too short")], "item_id long, text string")
    rows = contamination.leaks(frame(spark, texts), benchmark).collect()
    assert sorted((r.document, r.item) for r in rows) == [(0, 7), (1, 7), (2, 8)]
    assert {r.document: r.verbatim for r in rows} == {0: True, 1: False, 2: True}
    assert mixed_up != QUESTION and contamination.leaks(frame(spark, [mixed_up]), benchmark, min_consistent=1.0).count() == 0


def test_copies_in_capitals_are_found(spark):
    benchmark = spark.createDataFrame([(7, QUESTION), (8, OTHER)], "item_id long, text string")
    texts = [prose(1) + "\n" + QUESTION.upper(), OTHER.upper(), OTHER.title(), OTHER.upper().replace("80", "95"), prose(2).upper()]
    assert sorted((r.document, r.item) for r in contamination.leaks(frame(spark, texts), benchmark).collect()) == [(0, 7), (1, 8), (2, 8), (3, 8)]
    assert [r.doc_id for r in contamination.without_leaks(frame(spark, texts), benchmark).collect()] == [4]


def test_clean_documents_stay_as_they_are(spark):
    docs = spark.createDataFrame([(1, QUESTION, 1), (None, QUESTION, 2), (None, prose(4), 3), (4, None, 4), (4, None, 4)], "doc_id long, text string, item int").selectExpr("*", "1 AS words")
    benchmark = spark.createDataFrame([(7, QUESTION)], "item_id long, text string")
    left = contamination.without_leaks(docs, benchmark)
    assert left.columns == docs.columns
    assert sorted(r.item for r in left.collect()) == [3, 4, 4]
    assert contamination.without_leaks(frame(spark, []), benchmark).count() == 0
    assert contamination.leaks(docs.select("doc_id", "text"), benchmark.limit(0)).count() == 0


def plainly(documents, items, min_share=0.5, min_windows=20, min_consistent=0.8):
    """Documents and the items they hold, by comparing every window with every other."""

    def windows(text):
        words = [w for w in regex.split(r"[^\p{L}\p{M}\p{N}]+", regex.sub(r"(?<=[0-9])[.,](?=[0-9])", "", text or "")) if w]
        for cased in (True, False):
            own = words if cased else [w.lower() for w in words]
            kind = lambda w: "#number" if w < ":" else "#name" if w != w.lower() else "#unit" if w in contamination.UNITS else w
            for at in range(len(own) - 5):
                template = tuple(map(kind, own[at : at + 6]))
                yield (cased, template), at, tuple(w.lower() if t[0] == "#" else None for w, t in zip(own[at : at + 6], template))

    found = set()
    for item, source in items.items():
        sought = defaultdict(list)
        for gram, at, words in windows(source):
            sought[gram].append((at, words))
        total = len({at for places in sought.values() for at, _ in places})
        for document, text in enumerate(documents):
            copies = defaultdict(set)
            for gram, at, words in windows(text):
                for item_at, original in sought.get(gram, ()):
                    if None in words or words == original:
                        copies[at - item_at].add((item_at, words, original))
            held, longest = set(), 0
            for hits in copies.values():
                pairs = {pair for _, words, original in hits for pair in zip(words, original) if pair[0] is not None}
                if min(len({a for a, _ in pairs}), len({b for _, b in pairs})) >= min_consistent * len(pairs):
                    held |= {at for at, *_ in hits}
                    longest = max(longest, len({at for at, *_ in hits}))
            if held and (len(held) >= min_share * total or longest >= min_windows):
                found.add((document, item))
    return found


CITIES = "Match the rivers to Paris, Rome, Vienna, Madrid, Lisbon, Athens, Dublin, Oslo, Prague and Warsaw"
SUMS = "Add 12 15 18 21 24 27 30 33 36 39 42 45 and name the total"


@pytest.mark.parametrize("sent", [0, 500_000])
def test_equals_comparing_all_windows(spark, monkeypatch, sent):
    monkeypatch.setattr(contamination, "SENT_WINDOWS", sent)
    draw = random.Random(9)
    items = {7: QUESTION, 8: OTHER, 9: CITIES, 10: SUMS}
    documents = ["The Ten Best Hotels Near The Old Market Of Our Lovely Town", "Totals 1 2 3 4 5 6 7 8 9 10 11 12 13", CITIES.upper(), SUMS, *ODD]
    for i in range(60):
        words = draw.choice(list(items.values())).split()
        for _ in range(draw.randrange(6)):
            words[draw.randrange(len(words))] = draw.choice(["Maria", "7", "km", "apples", "THE"])
        documents.append(prose(i, 20) + " " + " ".join(words[draw.randrange(8) :]))
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    found = {(r.document, r.item) for r in contamination.leaks(frame(spark, documents), benchmark).collect()}
    assert found == plainly(documents, items)
    assert not {0, 1} & {document for document, _ in found} and {(2, 9), (3, 10)} <= found


def test_page_that_reprints_an_item_very_often(spark):
    benchmark = spark.createDataFrame([(7, QUESTION)], "item_id long, text string")
    assert contamination.leaks(frame(spark, [f"{QUESTION}\n" * 3000]), benchmark).count() == 1
