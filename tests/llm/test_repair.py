import hashlib
import random
from functools import cache

from orderstar.llm import repair


def plainly(letters):
    """Cost and edits by trying every edit at every turn; two inserts in a row always suffice."""
    follows = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}
    fits = lambda last: "a" if last == "u" else "u"

    @cache
    def best(at, last, inserted):
        found = [(0, "")] if at == len(letters) and last in ("", "a") else []
        add = lambda price, edit, rest: found.append((price + rest[0], edit + rest[1]))
        if inserted < 2:
            add(2, "I", best(at, fits(last), inserted + 1))
        if at < len(letters):
            letter = letters[at]
            add(3, "D", best(at + 1, last, 0))
            if not letter.isdigit():
                broken = int(letter.isupper())
                add(2 + broken, "R", best(at + 1, fits(last), 0))
                if (last, letter.lower()) in follows:
                    add(broken, "K", best(at + 1, letter.lower(), 0))
        return min(found, default=(10**6, ""))

    return best(0, "", 0)


def test_equals_trying_every_edit():
    draw = random.Random(8)
    letters = repair.LETTERS[:-1]
    cases = ["", *letters, *(a + b for a in letters for b in letters)]
    cases += ["".join(draw.choice(letters if i % 2 else "suauaua2A") for _ in range(draw.randrange(3, 14))) for i in range(1500)]
    for case in cases:
        found = repair.repair(case)
        assert (found.cost, found.edits) == plainly(case), case


def test_long_conversation():
    assert repair.repair("ua" * 50000)[:2] == (0, "K" * 100000)
    assert repair.repair("u" * 30001).cost == 30002


def frame(spark, rows):
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")


def test_report_equals_a_plain_version(spark):
    """Made-up conversations: faults of every kind, null and repeated turn numbers, missing numbers."""
    draw = random.Random(4)
    rows = []
    for conversation in range(120):
        turn = draw.choice([0, 0, 7, 4094])
        for i in range(draw.randrange(1, 12)):
            turn += draw.choice([1, 1, 1, 1, 3, 0])
            text = draw.choice(["Yes.", "No!", "Why?", "And so", "", " \t\n\x0b", "Sure. \n ", "é.", "\x85", f"Word {i}."])
            rows.append((conversation, draw.choice([turn] * 9 + [None]), draw.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None]), draw.choice([text] * 9 + [None])))
    mixed = rows.copy()
    draw.shuffle(mixed)
    found = {r.conv_id: r for r in repair.repair_report(frame(spark, mixed).selectExpr("*", "1 AS at", "2 AS fault")).collect()}
    white = " \t\n\x0b\x0c\r"
    for conversation in range(120):
        own = sorted(((t is not None, t or 0, role or "", text or "") for c, t, role, text in rows if c == conversation))
        seen, letters, faults = set(), "", {"blank": 0, "duplicate": 0, "truncated": 0}
        for *_, role, text in own:
            end = text.rstrip(white)[-1:]
            fault = "blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else None
            seen.add((role, text))
            initial = role[:1] if role[:1] in "sua" and role else "o"
            letters += "1234"["suao".index(initial)] if fault in ("blank", "duplicate") else initial.upper() if fault else initial
            if fault:
                faults[fault] += 1
        cost, edits = plainly(letters)
        row = found[conversation]
        assert (row.cost, row.audit, row.blank, row.duplicate, row.truncated) == (cost, edits, *faults.values())
        numbers = {t for known, t, *_ in own if known}
        assert row.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        initials = [role[:1] for *_, role, _ in own]
        assert row.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        out, rest = [], iter(own)
        for edit in edits:
            turn = next(rest) if edit != "I" else (0, 0, "", "")
            fits = "assistant" if out and out[-1][0].startswith("u") else "user"
            if edit != "D":
                out.append((turn[2] if edit == "K" else fits, turn[3]))
        assert row.repaired_sha256 == hashlib.sha256("\n".join(f"{role}:{text}" for role, text in out).encode()).hexdigest()


def test_empty_table(spark):
    assert repair.repair_report(frame(spark, [])).count() == 0
