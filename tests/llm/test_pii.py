import re

from orderstar.llm import pii
from tests.llm.texts import ODD, frame, prose


def luhn(digits):
    values = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(v // 10 + v % 10 for v in values) % 10 == 0


def by_hand(text):
    digits = lambda m: re.sub("[^0-9]", "", m)
    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(part) < 256 for part in m.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15),
    ]
    return [(kind, m.start(), m.end()) for kind, pattern, holds in rules for m in re.finditer(pattern, text or "") if holds(m[0])]


def test_confirmed_spans_equal_a_plain_search(spark):
    # All made up for this test.
    texts = [
        *ODD, "é a@b.c_d@e.f.g, x@y@z.com a@b .@-.- \U0001f332 q@r.s", "1.2.3.4.5.6.7.8 256.1.1.1 0001.2.3.4 1.2.3 " + "9" * 4000,
        "4111 1111 1111 1111, 4111-1111-1111-1111 4 4111111111111111  4111111111111111 1 - 4111111111111111", "5500005555555559" * 2,
        "+1 (555) 010-9999 +12+3456789012 +1 2 3 4 5 6 7 8 (9) +1234567890123456 + 123", prose(1) + "+49 30 1234567", "a@b." * 2000 + "c", "1.1.1.1 " * 3000,
    ]
    rows = pii.personal_data(frame(spark, texts)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert [(s.kind, s.start, s.end) for s in row.spans if s.kind in pii.CHECKED] == by_hand(texts[row.doc_id]), texts[row.doc_id][:80]


def test_checksums_and_context_decide(spark):
    # Made-up account number, social security number and key.
    key = "0123456789abcdef" * 2
    texts = ["GB82 WEST 1234 5698 7654 32", "GB82 WEST 1234 5698 7654 33", f"token = {key}", f"sum {key}", "ssn 123-45-6789", "part 123-45-6789"]
    found = {r.doc_id: [s.kind for s in r.spans] for r in pii.personal_data(frame(spark, texts)).collect()}
    assert found == {0: ["iban"], 1: [], 2: ["secret"], 3: [], 4: ["ssn"], 5: []}


def test_account_number_ends_where_its_country_says(spark):
    # A published example number.
    texts = [f"BE68 5390 0754 7034{rest}" for rest in ("", " EUR", " PAID", ".", "5", " 12 items", "X")]
    found = {r.doc_id: [(s.start, s.end) for s in r.spans if s.kind == "iban"] for r in pii.personal_data(frame(spark, texts)).collect()}
    assert found == {i: [] if i in (4, 6) else [(0, 19)] for i in range(7)}


def test_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "a@b.c"), (1, "a@b.c"), (1, "a@b.c")], "doc_id long, text string").selectExpr("*", "1 AS row", "2 AS email")
    assert [len(r.spans) for r in pii.personal_data(docs).collect()] == [1, 1, 1]
    assert pii.personal_data(frame(spark, [])).count() == 0
