from orderstar.llm.lines import without_shared_lines
from tests.llm.texts import ODD, frame, prose

WHITE = " \t\n\x0b\x0c\r"


def by_hand(texts):
    key = lambda line: "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(WHITE))
    holders = {}
    for doc, text in enumerate(texts):
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(doc)
    gone = lambda doc, line: len(key(line)) >= 20 and len(holders[key(line)]) >= 3 and doc != max(holders[key(line)])
    return {doc: "\n".join(x for x in (text or "").split("\n") if not gone(doc, x)) for doc, text in enumerate(texts)}


def test_drops_what_a_plain_count_drops(spark):
    shared = "Ein gemeinsamer Satz, überall gleich."
    texts = [*ODD, *("\n".join([prose(i, 30), shared.upper() if i == 3 else f"\t{shared} ", prose(i % 5, 24), shared]) for i in range(12)), "x" * 19, "x" * 19, "x" * 19, prose(1, 30)]
    rows = without_shared_lines(frame(spark, texts)).collect()
    expected = by_hand(texts)
    assert {r.doc_id: r.text for r in rows} == expected
    for r in rows:
        source = (texts[r.doc_id] or "").split("\n")
        assert r.n_lines == len(source)
        assert r.n_dropped == 0 or r.n_lines - r.n_dropped == (len(r.text.split("\n")) if r.n_dropped < r.n_lines else 0)


def test_null_and_repeated_ids_and_clashing_columns(spark):
    line = "a line that is long enough to count"
    rows = [(None, line, 1), (None, line, 1), (5, line, 2), (5, line, 2), (6, line, 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, document int").selectExpr("*", "1 AS n_lines", "2 AS hash", "3 AS position", "4 AS version")
    out = without_shared_lines(docs).collect()
    assert sorted((r.doc_id or 0, r.text, r.document, r.n_lines, r.version) for r in out) == [(0, "", 1, 1, 4)] * 2 + [(5, "", 2, 1, 4)] * 2 + [(6, line, 3, 1, 4)]


def test_empty_table(spark):
    assert without_shared_lines(frame(spark, [])).count() == 0


def test_text_of_very_many_lines(spark):
    shared = "this made-up line stands in three documents"
    long = "\n".join(f"line number {i}" if i % 3 else shared for i in range(100_000))
    rows = {r.doc_id: r for r in without_shared_lines(frame(spark, [long, shared, shared])).collect()}
    assert rows[0].n_dropped == 33_334 and rows[0].text == "\n".join(x for x in long.split("\n") if x != shared)
