import re
from collections import Counter

from orderstar.llm import quality
from tests.llm.texts import ODD, frame, prose

WORD = r"[^\x20\x09-\x0D]+"


def by_hand(text):
    text = text or ""
    words = re.findall(WORD, text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    seen = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(WORD, line)]
    n = len(words)
    return (
        n, sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated),
        n < 50 or 100 * len(repeated) > 50 * n,
    )


def test_counts_equal_a_plain_count(spark):
    texts = [*ODD, *(prose(i, 30 + 7 * i) for i in range(20)), "\n".join([prose(1)] * 2), "a b c a b c " * 3]
    rows = quality.judge_documents(frame(spark, texts)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert row[1:7] == by_hand(texts[row.doc_id]), repr(texts[row.doc_id])[:80]


def test_prose_stays_and_junk_goes(spark):
    menu = "\n".join("home | about | contact | news | help" for _ in range(3))
    texts = [prose(1), prose(2) + "\n" + menu, "\n".join(f"item{i} | page{i} | shop{i} | cart{i}" for i in range(40)), " ".join(f"WORD{i}!!" for i in range(90)), None]
    docs = frame(spark, texts).selectExpr("doc_id", "text", "7 AS kept", "'x' AS n_words")
    left = {r.doc_id: r for r in quality.clean_documents(docs).collect()}
    assert set(left) == {0, 1}
    assert left[0].text == texts[0] and left[1].text == prose(2)
    assert left[0].kept == 7 and left[0].n_words == "x"


def test_end_mark_is_found_behind_blanks_and_brackets(spark):
    lines = ["Yes, it is.", "Yes, it is." + " " * 14, 'Yes, "it (is.)"' + ")" * 15 + "\r", "Yes, it is", "Yes, it is. x"]
    rows = quality.judge_documents(frame(spark, lines)).collect()
    assert {r.doc_id: r.n_lines_failed for r in rows} == {0: 0, 1: 0, 2: 0, 3: 1, 4: 1}


def test_empty_table(spark):
    assert quality.judge_documents(frame(spark, [])).count() == 0
