import random
from collections import Counter

from orderstar.llm import spelling


def near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plainly(occurrences, factor=10):
    counts = {w: n for w, n in Counter(w for w in occurrences if w and len(w) >= 7).items() if n >= 2}
    rows = {}
    for word, n in counts.items():
        others = [(-counts[o], o) for o in counts if near(word, o)]
        best = min(others, default=(0, None))
        good = -best[0] >= factor * n and best[1]
        rows[word] = (n, len(others), best[1] if good else None, -best[0] if good else None)
    end = lambda word: end(rows[word][2]) if rows[word][2] else word
    return {(word, *row, end(word)) for word, row in rows.items()}


def made_up_words():
    draw = random.Random(6)
    stems = ["".join(draw.choice("abcé") for _ in range(draw.randrange(7, 13))) for _ in range(60)] + ["aaaaaaa", "aaaaaaaa", "aaaaaaaaa", "a" * 3000, "a" * 3001, "b" + "a" * 3000]
    words = []
    for stem in stems:
        words += [stem] * draw.choice([2, 30, 400])
        for _ in range(12):
            at, kind = draw.randrange(len(stem)), draw.randrange(3)
            changed = stem[:at] + draw.choice("abcéZ") * (kind > 0) + stem[at + (kind < 2) :]
            words += [changed] * draw.choice([1, 2, 3, 25])
    return words + [None, "", "short"]


def test_equals_comparing_all_pairs(spark):
    words = made_up_words()
    table = spark.createDataFrame([(w, 1, 2) for w in words], "word string, part int, n int")
    expected = plainly(words)
    assert any(row[5] not in (row[0], row[3]) for row in expected)  # some words need two steps to their root
    for part_words in (20_000, 10):
        found = [tuple(r) for r in spelling.variants(table, part_words=part_words).collect()]
        assert len(found) == len(expected) and set(found) == expected


def test_empty_table(spark):
    assert spelling.variants(spark.createDataFrame([], "word string")).count() == 0
