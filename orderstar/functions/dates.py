"""Order and shipping date texts, and calendar attributes.

Extracts write dates month first with unpadded fields, such as
``1/31/2018 22:56``: wall-clock minutes with no time zone. Parsing goes through
the regular expression groups and ``try_make_timestamp_ntz`` rather than a
datetime pattern, so the result never depends on the session time zone or on
daylight-saving rules, and a day that does not exist in its month is caught.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# M/D/YYYY H:MM, each of month, day, hour and minute in one or two digits.
# \z (not $) so that a trailing line break is not accepted.
DATE_TEXT_PATTERN = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{1,2})\z"
_PATTERN_LITERAL = DATE_TEXT_PATTERN.replace("\\", "\\\\")


def parse_date_text_sql(column: str) -> str:
    """SQL for the timestamp a well-formed date text names, NULL otherwise.

    Kept as SQL text so that a stored staging view and the DataFrame jobs use
    one definition. One regular expression checks the shape; the fields are
    then cut out with plain string functions. ``try_make_timestamp_ntz`` gives
    NULL for any field out of range (month 13, hour 24, minute 60) and for a
    day that does not exist in its month (2/30) instead of rolling it over.
    """
    month = f"CAST(substring_index({column}, '/', 1) AS INT)"
    day = f"CAST(substring_index(substring_index({column}, '/', 2), '/', -1) AS INT)"
    year = f"CAST(substring_index(substring_index({column}, ' ', 1), '/', -1) AS INT)"
    hour = f"CAST(substring_index(substring_index({column}, ' ', -1), ':', 1) AS INT)"
    minute = f"CAST(substring_index({column}, ':', -1) AS INT)"
    return (
        f"CASE WHEN {column} RLIKE '{_PATTERN_LITERAL}' "
        f"THEN try_make_timestamp_ntz({year}, {month}, {day}, {hour}, {minute}, 0) END"
    )


# YYYY-MM-DD HH:MM:SS, every digit written out.
ISO_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]\z"


def read_date_text_sql(column: str) -> str:
    """SQL for the minute that a date text names in one of three forms, else NULL:
    well formed, day first (only where month first names no real minute), or ISO
    with its seconds dropped."""
    day_first = f"regexp_replace({column}, '^([0-9]+)/([0-9]+)/', '$2/$1/')"
    field = lambda start, length: f"CAST(substring({column}, {start}, {length}) AS INT)"
    iso = f"try_make_timestamp_ntz({field(1, 4)}, {field(6, 2)}, {field(9, 2)}, {field(12, 2)}, {field(15, 2)}, 0)"
    literal = ISO_TEXT_PATTERN.replace("\\", "\\\\")
    return f"coalesce({parse_date_text_sql(column)}, {parse_date_text_sql(day_first)}, CASE WHEN {column} RLIKE '{literal}' THEN {iso} END)"


def parse_date_text(column: str) -> Column:
    """The timestamp a well-formed date text names; NULL for NULL or malformed text."""
    return F.expr(parse_date_text_sql(column))


def date_text_is_malformed_sql(column: str) -> str:
    return f"({column} IS NOT NULL AND ({parse_date_text_sql(column)}) IS NULL)"


# Texts that name a real minute in any month and year: all but days 29 to 31 and odd years.
PLAIN_MINUTE_PATTERN = r"^(0?[1-9]|1[0-2])/(0?[1-9]|1[0-9]|2[0-8])/[1-9][0-9]{3} ([01]?[0-9]|2[0-3]):[0-5]?[0-9]\z"


def date_text_is_fine_sql(column: str) -> str:
    """The opposite of ``date_text_is_malformed_sql``, for filters over many lines: most
    texts pass on one pattern, and only the others are parsed."""
    literal = PLAIN_MINUTE_PATTERN.replace("\\", "\\\\")
    return f"({column} IS NULL OR {column} RLIKE '{literal}' OR ({parse_date_text_sql(column)}) IS NOT NULL)"


def date_text_is_malformed(column: str) -> Column:
    """True when the text is present but does not name a real minute."""
    return F.expr(date_text_is_malformed_sql(column))


def month_start(value: Column) -> Column:
    """First day of the month of a date or timestamp."""
    return F.trunc(value, "month")


def calendar_attributes(date_key: Column) -> dict[str, Column]:
    """The nine calendar attributes of a date, by the date dimension's names.

    ``day_of_week`` runs Sunday 0 to Saturday 6 and ``week_of_year`` is the ISO
    8601 week, so 2017-01-01 is year 2017, week 52.
    """
    weekday = F.dayofweek(date_key)  # Sunday 1 .. Saturday 7
    return {
        "year": F.year(date_key).cast("bigint"),
        "quarter": F.quarter(date_key).cast("bigint"),
        "month": F.month(date_key).cast("bigint"),
        "month_name": F.date_format(date_key, "MMMM"),
        "day": F.dayofmonth(date_key).cast("bigint"),
        "day_of_week": (weekday - 1).cast("bigint"),
        "day_name": F.date_format(date_key, "EEEE"),
        "week_of_year": F.weekofyear(date_key).cast("bigint"),
        "is_weekend": weekday.isin(1, 7),
    }


def calendar_columns(date_key: Column) -> list[Column]:
    """The nine calendar attributes as named columns, in dimension order."""
    return [column.alias(name) for name, column in calendar_attributes(date_key).items()]


def wall_clock(value) -> Column:
    """A zone-less timestamp literal for a Python datetime.

    ``F.lit(datetime)`` makes a zone-aware timestamp, which shifts by the
    session time zone when compared with or cast to a zone-less one; going
    through text keeps the wall-clock value exactly.
    """
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
