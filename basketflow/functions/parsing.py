"""Column expressions that turn exported text into typed values.

Every function here returns a Spark ``Column`` built only from built-in
functions, so parsing stays inside whole-stage code generation and runs
where the data lives. A value that does not parse becomes null; callers
decide whether that row is rejected, counted or kept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal: optional sign, digits, optional point followed by digits.
# `\z` (not `$`) so that a trailing line break does not slip through.
PLAIN_DECIMAL_RE = r"^[+-]?[0-9]+(\.[0-9]+)?\z"

# Only ASCII digits, at least one.
DIGITS_RE = r"^[0-9]+\z"

# Shape of `yyyy-MM-dd HH:mm:ss`: digits at fixed positions, nothing around.
# Once a text has this shape its parts sit at fixed offsets, so they are cut
# with substring and range-checked as integers (cheaper than regex groups).
TIME_SHAPE_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

# One CSV field, read after a comma that is put in front of the line: a quoted
# field (doubled quotes inside, optional closing quote and trailing characters
# up to the next comma) or an unquoted run of non-commas. `\G` chains each
# match to the end of the previous one and every match consumes its comma, so
# an unclosed quote that swallows the rest of the line leaves nothing behind.
# The possessive quantifiers keep the matcher from recursing over long fields.
CSV_FIELD_RE = r'\G,("(?:[^"]++|"")*+(?:"[^,]*)?|[^,]*)'

# Decodes one raw CSV field that starts with a quote: quoted part, then tail.
CSV_QUOTED_RE = r'^"((?:[^"]++|"")*+)(?:"([\s\S]*))?\z'

MONEY_TYPE = "decimal(18,2)"
MONEY_SUM_TYPE = "decimal(28,2)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_plain_decimal(c: Column | str) -> Column:
    """True when the text is a plain decimal; false for null or anything else."""
    c = _col(c)
    return F.coalesce(c.rlike(PLAIN_DECIMAL_RE), F.lit(False))


def money(c: Column | str, kind: str = MONEY_SUM_TYPE) -> Column:
    """Plain-decimal text rounded half away from zero to cents, else null.

    Casting the exact decimal text rounds half-up on the exact value (never
    through a binary double). Values too wide for ``kind`` become null;
    amounts to be summed are as wide as the totals.
    """
    c = _col(c)
    return F.when(is_plain_decimal(c), c.try_cast(kind))


def exact_decimal(c: Column | str) -> Column:
    """Plain-decimal text as an exact decimal with 12 fractional digits, else null."""
    c = _col(c)
    return F.when(is_plain_decimal(c), c.try_cast("decimal(38,12)"))


def is_digits(c: Column | str) -> Column:
    """True when the text is one or more ASCII digits and nothing else."""
    c = _col(c)
    return F.coalesce(c.rlike(DIGITS_RE), F.lit(False))


def digits_to_long(c: Column | str) -> Column:
    """Digits-only text (leading zeros allowed) as BIGINT, else null."""
    c = _col(c)
    return F.when(is_digits(c), c.try_cast("bigint"))


def _time_parts(c: Column) -> tuple[Column, ...]:
    """(shaped, year, month, day, hour, minute, second) of a `yyyy-MM-dd HH:mm:ss` text."""
    shaped = F.coalesce(c.rlike(TIME_SHAPE_RE), F.lit(False))

    def part(pos: int, length: int) -> Column:
        return F.substring(c, pos, length).try_cast("int")

    return shaped, part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), part(18, 2)


def lenient_hour(c: Column | str) -> Column:
    """Hour of day of a lenient `yyyy-MM-dd HH:mm:ss` text, else null.

    Accepts day 01-31 in every month and `24:00:00` (hour 0); rejects year
    0000 and anything before or after the pattern.
    """
    shaped, year, month, day, hour, minute, second = _time_parts(_col(c))
    ok = (
        shaped
        & (year > 0)
        & month.between(1, 12)
        & day.between(1, 31)
        & (minute <= 59)
        & (second <= 59)
        & ((hour <= 23) | ((hour == 24) & (minute == 0) & (second == 0)))
    )
    return F.when(ok, (hour % F.lit(24)).cast("int"))


def strict_timestamp(c: Column | str) -> Column:
    """Exact `yyyy-MM-dd HH:mm:ss` naming a real date and time, as TIMESTAMP_NTZ.

    Built from the parsed parts with ``try_make_timestamp_ntz`` (null for a
    day the month does not have), so no time zone or daylight-saving rule
    can shift or reject a value.
    """
    shaped, year, month, day, hour, minute, second = _time_parts(_col(c))
    ok = shaped & (year > 0) & (hour <= 23) & (minute <= 59) & (second <= 59)
    return F.when(ok, F.try_make_timestamp_ntz(year, month, day, hour, minute, second))


def strip_one_cr(c: Column | str) -> Column:
    """Removes one trailing carriage return."""
    return F.regexp_replace(_col(c), r"\r\z", "")


def split_fields(c: Column | str) -> Column:
    """Splits at every comma, quotes not special, trailing empty fields dropped.

    At least one field always remains, so an empty line gives one empty field.
    """
    return F.split(F.regexp_replace(_col(c), r",+\z", ""), ",", -1)


def split_all_fields(c: Column | str) -> Column:
    """Splits at every comma and keeps every field, trailing empties included."""
    return F.split(_col(c), ",", -1)


def csv_fields(c: Column | str) -> Column:
    """Reads a line as one CSV record with double-quote quoting.

    A field that begins with a quote runs to its closing quote, a doubled quote
    inside stands for one quote, characters between the closing quote and the
    next comma are appended, and an unclosed quote runs to the end of the line.
    Quotes inside unquoted fields are literal; nothing is trimmed. An empty
    line gives an empty list.
    """
    c = _col(c)
    raw = F.regexp_extract_all(F.concat(F.lit(","), c), F.lit(CSV_FIELD_RE), 1)

    def decode(field: Column) -> Column:
        quoted = F.regexp_extract(field, CSV_QUOTED_RE, 1)
        tail = F.regexp_extract(field, CSV_QUOTED_RE, 2)
        return F.when(
            field.startswith('"'),
            F.concat(F.replace(quoted, F.lit('""'), F.lit('"')), tail),
        ).otherwise(field)

    return F.when(c == F.lit(""), F.array().cast("array<string>")).otherwise(
        F.transform(raw, decode)
    )


def field(fields: Column | str, position: int) -> Column:
    """1-based field of an array, null when the array is shorter."""
    return F.get(_col(fields), position - 1)


def hour_of(ts: Column | str) -> Column:
    """Hour of day (0-23) of a timestamp, as INT."""
    return F.hour(_col(ts)).cast("int")


def day_of(ts: Column | str) -> Column:
    """Calendar date of a timestamp."""
    return F.to_date(_col(ts))


def week_start(ts: Column | str) -> Column:
    """The Monday on or before the timestamp's date."""
    d = F.to_date(_col(ts))
    return F.date_sub(d, F.weekday(d))


def iso_weekday(ts: Column | str) -> Column:
    """ISO day of week, 1 = Monday to 7 = Sunday."""
    return (F.weekday(_col(ts)) + F.lit(1)).cast("int")


def ntz_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00:00 of a zone-less timestamp, as BIGINT.

    Built from the calendar date and time-of-day fields, which Spark reads
    from a TIMESTAMP_NTZ without any time zone. (``timestamp_diff`` would
    first cast to a zoned timestamp in the session time zone, so a
    daylight-saving gap could shift or even reverse a difference.)
    """
    ts = _col(ts)
    day_us = F.unix_date(F.to_date(ts)).cast("long") * F.lit(86_400_000_000)
    hour_us = F.hour(ts).cast("long") * F.lit(3_600_000_000)
    minute_us = F.minute(ts).cast("long") * F.lit(60_000_000)
    second_us = (F.date_part(F.lit("SECOND"), ts) * F.lit(1_000_000)).cast("long")
    return day_us + hour_us + minute_us + second_us


def ntz_seconds(ts: Column | str) -> Column:
    """Whole seconds since 1970-01-01 00:00:00 of a zone-less timestamp (integer arithmetic only)."""
    ts = _col(ts)
    return (
        F.unix_date(F.to_date(ts)).cast("long") * F.lit(86_400)
        + F.hour(ts).cast("long") * F.lit(3_600)
        + F.minute(ts).cast("long") * F.lit(60)
        + F.second(ts).cast("long")
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Microseconds from start to end, for zone-less timestamps, independent of the session time zone."""
    return ntz_micros(end) - ntz_micros(start)
