"""Raw CSV extracts, read as Spark rows of physical lines.

An extract file arrives as rows ``(file_name, line_no, raw_line)`` with
Latin-1 bytes and no line terminators; line 1 is the header. Fields are comma
separated and a double-quoted field may hold commas, doubled quotes and line
feeds, so one record can span several physical lines.

Only a quote at the start of a field opens a quoted one; elsewhere it is an
ordinary character. Whether a line starts inside a quoted field depends on the
lines before it, so each line first tells how it would end in either case. Most
lines end the same way whatever came before; the others keep or flip the state.
The latest line of the first sort and the number of flips since then settle each
line's start. Both come from the bucketed sequence operator, so a very large file
is spread over many tasks instead of landing in one. Columns bind by header name, never
by position: unknown headers are ignored and a missing column is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderstar.operators.sequence import running_max, running_total
from orderstar.schema import EXTRACT_COLUMNS, SOURCE_COLUMNS, SOURCE_HEADERS

# pandas' default missing-value tokens: a field equal to one of these is NULL.
NULL_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
]

INTEGER_PATTERN = r"^-?[0-9]+\z"
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# The inside of a quoted field, and a whole field after its comma: quoted (text
# after the closing quote belongs to it), never closed, or plain.
QUOTED = '"(?:[^"]++|"")*+'
FIELD = f',({QUOTED}(?:"[^,]*+|\\z)|[^,]*+)'
# A line that ends inside a quoted field which it opened.
LEFT_OPEN = f'^(?:(?:{QUOTED}"[^,]*+|[^",][^,]*+|),)*+{QUOTED}\\z'

LINES_PER_BUCKET = 50_000


def decoded_lines(extract_text: DataFrame) -> DataFrame:
    """Physical lines as text."""
    return extract_text.select("file_name", "line_no", F.decode(F.col("raw_line"), "ISO-8859-1").alias("text"))


def records(extract_text: DataFrame) -> DataFrame:
    """One row per CSV record: ``file_name``, ``line_no`` (where it starts)
    and ``record`` (its lines joined by line feeds). Blank records between
    records are dropped, as CSV readers skip blank lines."""
    lines = decoded_lines(extract_text.dropDuplicates(["file_name", "line_no"]))
    bucket = F.floor(F.col("line_no") / LINES_PER_BUCKET)
    order = (["file_name"], [F.col("line_no").asc()], bucket)
    # Whether a quoted field is open after the line: if none was before it, and if one was.
    ends = lines.withColumns({"_fresh": F.col("text").rlike(LEFT_OPEN), "_within": F.concat(F.lit('"'), "text").rlike(LEFT_OPEN)})
    flipped = running_total(ends, *order, (F.col("_fresh") & ~F.col("_within")).cast("int"), "_flips")
    settled = F.col("line_no") * 2 + (F.col("_fresh").cast("int") + F.col("_flips")) % 2
    known = running_max(flipped, *order, F.when(F.col("_fresh") == F.col("_within"), settled), "_settled")
    open_after = (F.coalesce("_settled", F.lit(0)) + F.col("_flips")) % 2
    closed = known.withColumn("_closes", 1 - open_after)
    # A record ends where no quoted field is open; those ended before a line number its record.
    ended = running_total(closed, *order, F.col("_closes"), "_ended")
    numbered = ended.withColumn("_record", F.col("_ended") - F.col("_closes"))
    grouped = numbered.groupBy("file_name", "_record").agg(
        F.min("line_no").alias("line_no"),
        F.array_sort(F.collect_list(F.struct("line_no", "text"))).alias("_parts"),
    )
    joined = grouped.select(
        "file_name", "line_no", F.array_join(F.transform("_parts", lambda p: p["text"]), "\n").alias("record")
    )
    return joined.where((F.col("line_no") == 1) | (F.col("record") != ""))


def split_fields(record: Column) -> Column:
    """The record's fields, unquoted: surrounding quotes removed and doubled
    quotes collapsed."""

    def unquote(field: Column) -> Column:
        inner = F.regexp_replace(F.regexp_extract(field, f'^({QUOTED})', 1).substr(F.lit(2), F.length(field)), '""', '"')
        return F.when(field.startswith('"'), F.concat(inner, F.regexp_replace(field, f'^{QUOTED}"?', ""))).otherwise(field)

    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(FIELD), 1), unquote)


def _expected() -> Column:
    return F.array(*[F.lit(h) for h in SOURCE_HEADERS])


def header_drift_report(extract_text: DataFrame) -> DataFrame:
    """Each file's header against the 53 expected source columns: names
    missing and unexpected (sorted), whether the expected names present are
    out of order, and the header's field count."""
    header = header_lines(extract_text)
    expected = _expected()
    present_in_file_order = F.filter("header", lambda h: F.array_contains(expected, h))
    present_in_expected_order = F.filter(expected, lambda h: F.array_contains(F.col("header"), h))
    return header.select(
        "file_name",
        F.array_sort(F.filter(expected, lambda h: ~F.array_contains(F.col("header"), h))).alias("missing"),
        F.array_sort(F.array_distinct(F.filter("header", lambda h: ~F.array_contains(expected, h)))).alias("unexpected"),
        (~(present_in_file_order == present_in_expected_order)).alias("reordered"),
        F.size("header").cast("bigint").alias("columns"),
    )


def header_lines(extract_text: DataFrame) -> DataFrame:
    """One row per file with its header names, read from line 1 alone."""
    first = decoded_lines(extract_text.where(F.col("line_no") == 1).dropDuplicates(["file_name", "line_no"]))
    return first.select("file_name", split_fields(F.col("text")).alias("header"))


def _bound_records(extract_text: DataFrame) -> DataFrame:
    """Data records with their fields and their file's header. The header
    table has one row per file; the planner broadcasts it when small."""
    recs = records(extract_text)
    data = recs.where(F.col("line_no") > 1).select("file_name", "line_no", "record", split_fields(F.col("record")).alias("fields"))
    return data.join(header_lines(extract_text), "file_name")


def _canonical_fields() -> Column:
    """The record's fields rearranged into the 53 source columns' order by
    header name (NULL where the file lacks the column), null tokens as NULL.

    One higher-order expression over the expected header list, so the
    generated code stays small however many columns there are.
    """
    expected = F.array(*[F.lit(h) for h in SOURCE_HEADERS])

    def lookup(name: Column) -> Column:
        position = F.array_position(F.col("header"), name).cast("int")
        return F.when(position > 0, F.try_element_at(F.col("fields"), position))

    tokens = F.array(*[F.lit(t) for t in NULL_TOKENS])
    return F.transform(F.transform(expected, lookup), lambda v: F.when(~F.array_contains(tokens, v), v))


def _bad_number(value: Column, kind: Column) -> Column:
    """A present field that is not a number where the column needs one."""
    not_integer = ~value.rlike(INTEGER_PATTERN) | value.try_cast("bigint").isNull()
    not_decimal = ~value.rlike(DECIMAL_PATTERN)
    return value.isNotNull() & (
        ((kind == F.lit("bigint")) & not_integer) | ((kind == F.lit("double")) & not_decimal)
    )


def parse_extract(extract_text: DataFrame) -> DataFrame:
    """Every data record with its 53 typed columns, its text as ``record`` and
    ``reject_reason``: 'field_count' when its field count differs from the header's, else
    'bad_number' when a numeric field is not a number, else NULL."""
    bound = _bound_records(extract_text)
    kinds = F.array(*[F.lit(kind) for _, _, kind in SOURCE_COLUMNS])
    canonical = bound.select(
        "file_name",
        "line_no",
        "record",
        (F.size("fields") != F.size("header")).alias("_wrong_count"),
        _canonical_fields().alias("_values"),
    )
    flagged = canonical.withColumn(
        "_bad", F.exists(F.zip_with(F.col("_values"), kinds, _bad_number), lambda flag: flag)
    )
    typed = []
    for i, (_, name, kind) in enumerate(SOURCE_COLUMNS):
        text = F.col("_values")[i]
        typed.append((text if kind == "string" else text.try_cast(kind)).alias(name))
    reason = F.when(F.col("_wrong_count"), F.lit("field_count")).when(F.col("_bad"), F.lit("bad_number"))
    return flagged.select("file_name", "line_no", *typed, "record", reason.alias("reject_reason"))


def csv_reject_records(extract_text: DataFrame) -> DataFrame:
    """The records an extract load must reject, with the reason."""
    parsed = parse_extract(extract_text)
    return parsed.where(F.col("reject_reason").isNotNull()).select(
        "file_name", F.col("line_no").cast("bigint"), F.col("reject_reason").alias("reason")
    )


def accepted_records(extract_text: DataFrame) -> DataFrame:
    """The records an extract load lands: the 53 typed columns."""
    return parse_extract(extract_text).where(F.col("reject_reason").isNull()).select(*EXTRACT_COLUMNS)
