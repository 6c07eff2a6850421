"""Personal data in texts: patterns propose spans, checks confirm them, nearby words adjust their score.

Each kind of data has a pattern, a check (number ranges, Luhn, mod 97) and words
that make it more likely when they stand nearby. Spans of the kinds in ``CHECKED``
count whenever their check passes; the others need a high enough score.

All steps are built-in functions. A text is read once: splitting it by a pattern
gives what lies between the matches, whose lengths add up to the positions. Only
matches with a few characters around them are shuffled, not texts.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Characters before and after a match that count as nearby.
BEFORE, AFTER = 40, 20


#: Characters of an international bank account number, by country.
ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU",
}
ACCOUNTS = "|".join(f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}" for length, countries in ACCOUNT_LENGTHS.items())


class Kind(NamedTuple):
    name: str
    pattern: str  # every start is tried once, so that long texts take time in proportion
    needs: str  # a text without this pattern is passed over
    context: str  # words that raise the score, in lower case
    score: float  # without such words


#: Alternatives of a pattern begin where no part of a match lies to the left, or where the last match ended.
KINDS = [
    Kind("email", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@", "mail|contact|write", 0.9),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", "[0-9]", r"\bip\b|address|server|host|login", 0.7),
    Kind("card", r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){15,18}+(?![ -]?[0-9])", "[0-9]", "card|visa|credit|debit|payment", 0.7),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", r"\+", "phone|call|tel|mobile|fax", 0.8),
    Kind("iban", rf"(?<![A-Za-z0-9])(?:{ACCOUNTS})(?![A-Za-z0-9])", "[0-9]", "iban|account|bank|konto", 0.9),
    Kind("ssn", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", "[0-9]", "ssn|social security", 0.3),
    Kind("secret", r"(?<![A-Za-z0-9])[0-9A-Fa-f]{32,64}(?![A-Za-z0-9])", "[0-9]", "token|secret|password|key", 0.3),
]
CHECKED = ["email", "ip", "card", "phone"]
#: What a context word adds to the score.
LIFT = 0.3


def mod_97(code: Column) -> Column:
    """The remainder that a bank account number leaves, its letters read as 10 to 35."""
    digits = F.translate(code, " ", "")
    turned = F.concat(F.substr(digits, F.lit(5)), F.substring(digits, 1, 4))
    step = lambda so_far, value: (so_far * F.when(value > 9, 100).otherwise(10) + value) % 97
    values = F.transform(F.split(turned, "(?!^)(?!$)"), lambda c: F.when(c < ":", F.ascii(c) - 48).otherwise(F.ascii(c) - 55))
    return F.aggregate(values, F.lit(0), step)


def confirmed(kind: Column, match: Column) -> Column:
    """Whether a match passes the check of its kind."""
    digits = F.regexp_replace(match, "[^0-9]", "")
    byte = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
    return (
        F.when(kind == "ip", match.rlike(rf"^{byte}(?:\.{byte}){{3}}$"))
        .when(kind == "card", F.call_function("luhn_check", digits))
        .when(kind == "phone", F.length(digits).between(8, 15))
        .when(kind == "iban", mod_97(match) == 1)
        .when(kind == "ssn", ~match.rlike("^(?:000|666|9..)|-00-|-0000$"))
        .otherwise(True)
    )


def personal_data(docs: DataFrame, min_score: float = 0.5, kinds: list[Kind] = KINDS, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """``id_column`` and ``spans`` of every row of ``docs``: kind, start and end in
    characters (the end is exclusive), and score, by order of kind and start.

    A null or empty text has no spans. Rows that repeat give the same spans each.
    Spans of different kinds may overlap; those of one kind don't."""
    source = F.coalesce(F.col(text), F.lit(""))
    matches = {k.name: F.when(F.col("text").rlike(k.needs), F.regexp_extract_all("text", F.lit(k.pattern), 0)) for k in kinds}
    texts = docs.select(F.col(id_column).alias("id"), F.monotonically_increasing_id().alias("row"), source.alias("text"))
    found = texts.select("id", "row", "text", *(m.alias(name) for name, m in matches.items()))

    def proposals(order: int, kind: Kind) -> Column:
        between = F.split("text", kind.pattern, -1)
        around = F.transform(
            F.arrays_zip(between.alias("gap"), F.col(kind.name).alias("match")),
            lambda x, i: F.struct(
                F.lit(order).alias("order"), i.alias("i"), F.length(x["gap"]).alias("gap"), x["match"].alias("match"),
                F.right(x["gap"], F.lit(BEFORE)).alias("before"), F.substring(x["gap"], 1, AFTER).alias("start of gap"),
            ),
        )
        return F.when(F.size(kind.name) > 0, around).otherwise(F.array().cast("array<struct<order:int,i:int,gap:int,match:string,before:string,`start of gap`:string>>"))

    proposed = found.select("id", "row", F.inline_outer(F.concat(*(proposals(i, k) for i, k in enumerate(kinds)))))
    along = Window.partitionBy("row", "order").orderBy("i")
    size = F.coalesce(F.length("match"), F.lit(0))
    by_order = lambda values: F.element_at(F.array(*map(F.lit, values)), F.col("order") + 1)
    near = F.lower(F.concat_ws(" ", "before", "after"))
    hit = F.coalesce(F.regexp_like(near, by_order([k.context for k in kinds])), F.lit(False))
    spans = (
        proposed.withColumns({"end": F.sum(F.col("gap") + size).over(along), "after": F.lead("start of gap").over(along)})
        .withColumns({"kind": by_order([k.name for k in kinds]), "start": F.col("end") - size})
        .withColumn("score", F.least(by_order([k.score for k in kinds]) + F.when(hit, LIFT).otherwise(0.0), F.lit(1.0)))
    )
    counts = F.col("match").isNotNull() & confirmed(F.col("kind"), F.col("match")) & (F.col("kind").isin(CHECKED) | (F.col("score") >= min_score))
    span = F.when(counts, F.struct("order", "start", "end", "kind", "score"))
    sorted_spans = F.transform(F.sort_array(F.collect_list(span)), lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["score"].alias("score")))
    return spans.groupBy("row").agg(F.first("id").alias(id_column), sorted_spans.alias("spans")).drop("row")
