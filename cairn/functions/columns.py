"""Column expressions shared by the analyses.

Every function returns a native Spark ``Column`` so that it stays inside
whole-stage code generation; none of them calls Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole text must be an optional minus sign followed by decimal digits.
# ``\z`` anchors at the true end: Java's ``$`` would also accept a trailing newline.
INTEGER_TEXT = r"^-?[0-9]+\z"

# Day-first wall-clock time: d-M-yyyy H:m with 1-2 digit fields and one space.
DAY_FIRST_TIME = r"^([0-9]{1,2})-([0-9]{1,2})-([0-9]{4}) ([0-9]{1,2}):([0-9]{1,2})\z"

# Day-first times that are valid on every calendar: day 1-28, month 1-12, a year
# other than 0000, hour 0-23 and minute 0-59. Anything else needs the full parse.
SURELY_VALID_DAY_FIRST_TIME = (r"^(0?[1-9]|1[0-9]|2[0-8])-(0?[1-9]|1[0-2])-(?!0000)[0-9]{4} "
                               r"(0?[0-9]|1[0-9]|2[0-3]):(0?[0-9]|[1-5][0-9])\z")

# A price amount: digits, optionally grouped in threes by commas, with an
# optional decimal point and one or two decimals.
PRICE_AMOUNT = r"^([0-9]+|[0-9]{1,3}(,[0-9]{3})+)(\.[0-9]{1,2})?\z"

# Unicode white space at either end of a text.
OUTER_WHITESPACE = r"(?U)^\s+|\s+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def text_to_int(c: Column | str) -> Column:
    """Read an integer held as text; NULL unless the text is ``-?[0-9]+`` and fits a bigint."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast("bigint"))


def percentage(part: Column | str, whole: Column | str) -> Column:
    """``part / whole * 100`` as double, dividing first; NULL on NULL or a zero divisor."""
    return (F.try_divide(_col(part).cast("double"), _col(whole).cast("double")) * F.lit(100.0)).cast("double")


def drop_first_char(c: Column | str) -> Column:
    """Drop the first character, as done to strip a one-character currency sign."""
    return F.substring(_col(c), 2, 1 << 30)


def price_amount(c: Column | str, precision: int = 18, scale: int = 2) -> Column:
    """Price text read as a decimal, or NULL when it is not a plain grouped amount."""
    c = _col(c)
    return F.when(c.rlike(PRICE_AMOUNT), F.regexp_replace(c, ",", "").try_cast(f"decimal({precision},{scale})"))


def parse_day_first(c: Column | str) -> Column:
    """Parse ``d-M-yyyy H:m`` text as a timestamp without time zone, seconds 0.

    The whole text must match; the fields must name a real calendar date, hour
    0-23 and minute 0-59. Anything else gives NULL. The pattern is compiled
    once per task, which makes this several times faster than splitting.
    """
    c = _col(c)

    def part(i: int) -> Column:
        return F.regexp_extract(c, DAY_FIRST_TIME, i).try_cast("int")

    return F.when(
        c.rlike(DAY_FIRST_TIME),
        F.try_make_timestamp_ntz(part(3), part(2), part(1), part(4), part(5), F.lit(0)),
    )


def is_day_first_time(c: Column | str) -> Column:
    """True when ``parse_day_first`` gives a value, false otherwise (NULL text included).

    One anchored pattern accepts the times that are valid on any calendar; only
    the rest (days 29-31 and malformed text) are parsed in full.
    """
    c = _col(c)
    return F.coalesce(c.rlike(SURELY_VALID_DAY_FIRST_TIME) | parse_day_first(c).isNotNull(), F.lit(False))


# English weekday names in the order of ``dayofweek`` (1 = Sunday).
WEEKDAYS = ("Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday")


# The functions below read a timestamp without time zone through its text form
# ``yyyy-MM-dd HH:mm:ss[.ffffff]`` (four-digit years), so the session time zone
# and its daylight-saving gaps never shift them, and no per-row formatter runs.


def _text(c: Column | str) -> Column:
    return _col(c).cast("string")


def format_month_day_year(c: Column | str) -> Column:
    """Date part as ``MM/dd/yyyy``."""
    t = _text(c)
    return F.concat(F.substring(t, 6, 2), F.lit("/"), F.substring(t, 9, 2), F.lit("/"), F.substring(t, 1, 4))


def format_clock(c: Column | str) -> Column:
    """Time part as ``HH:mm:ss`` on a 24-hour clock."""
    return F.substring(_text(c), 12, 8)


def weekday_name(c: Column | str) -> Column:
    """English weekday name, 'Monday' to 'Sunday'."""
    return F.element_at(F.array(*[F.lit(d) for d in WEEKDAYS]), F.dayofweek(F.to_date(_col(c))))


def truncate_to_second(c: Column | str) -> Column:
    """Drop the sub-second part of a timestamp without time zone.

    Cutting the text form after the seconds and reading it back is exact and
    several times cheaper than rebuilding the value from its fields.
    """
    return F.substring(_text(c), 1, 19).cast("timestamp_ntz")


def length_without_trailing_spaces(c: Column | str) -> Column:
    """Character count of a text, trailing spaces not counted."""
    return F.length(F.rtrim(_col(c)))


def stamp_date(as_of=None) -> Column:
    """The collection date for each row: ``as_of`` when given (a date or a column), else today."""
    if as_of is None:
        return F.current_date()
    return as_of if isinstance(as_of, Column) else F.lit(as_of).cast("date")


def text_before_first(c: Column | str, sep: str = ",") -> Column:
    """Text before the first ``sep``; the whole text when ``sep`` is absent."""
    c = _col(c)
    pos = F.instr(c, sep)
    return F.when(pos > 0, F.substring(c, F.lit(1), pos - 1)).otherwise(c)


def text_after_first(c: Column | str, sep: str = ",") -> Column:
    """Text after the first ``sep``; NULL when ``sep`` is absent."""
    c = _col(c)
    pos = F.instr(c, sep)
    return F.when(pos > 0, F.substring(c, pos + len(sep), F.lit(1 << 30)))


def part_from_right(c: Column | str, n: int, max_parts: int = 4) -> Column:
    """The ``n``-th dot-separated part counted from the right.

    Commas should already be replaced by dots. A missing or empty part is NULL,
    and so is every part when the text has more than ``max_parts`` parts.
    """
    parts = F.split(_col(c), r"\.", -1)
    value = F.when(F.size(parts) <= max_parts, F.try_element_at(parts, F.lit(-n)))
    return F.nullif(value, F.lit(""))
