"""Column-level functions: parsing raw text into typed values and month arithmetic.

Every function here maps Columns to a Column using built-in Spark expressions only, so
it stays inside whole-stage code generation and never depends on the session time zone.
"""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that the source files use for a missing value: the CSV marker \N plus the
# default missing-value words of common CSV readers. Matched exactly, case and blanks included.
MISSING_VALUE_TOKENS = (
    "\\N",
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# A number as the feeds write it: optional sign, digits with an optional point and
# exponent, or inf / infinity in any case; blanks around it are ignored. Group 1 is the
# number without the blanks. Java-style locale forms such as 1d, 0x1p3 or 1,5 do not match.
NUMBER_PATTERN = (
    r"^\s*([+-]?(?:(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?|[iI][nN][fF](?:[iI][nN][iI][tT][yY])?))\s*$"
)

# A date, or a local date and time. Spark's own cast would also take 202103 or 2021-3-7.
DATE_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?$"

# A date-time written with a UTC offset (or Z) after the local time. Group 1 is the local
# date-time; the offset is dropped so the written wall clock is kept.
OFFSET_PATTERN = (
    r"^(\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(?::\d{2}(?:\.\d{1,9})?)?)\s*(?:Z|[+-]\d{2}(?::?\d{2})?)$"
)

_MONTH_LABEL = re.compile(r"^(\d{4})-(0[1-9]|1[0-2])$")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_token(c: Column | str) -> Column:
    """NULL when the text equals a missing-value token, else the text unchanged."""
    c = _col(c)
    return F.when(~c.isin(*MISSING_VALUE_TOKENS), c)


def nan_to_null(c: Column | str) -> Column:
    """Replace NaN by NULL: NaN sorts above every number and poisons sums in Spark."""
    c = _col(c)
    return F.nanvl(c, F.lit(None).cast("double"))


def number_text(c: Column | str) -> Column:
    """The number inside a points text, trimmed; NULL for tokens and anything else."""
    t = null_if_token(c)
    return F.nullif(F.regexp_extract(t, NUMBER_PATTERN, 1), F.lit(""))


def to_number(c: Column | str, *, is_text: bool = True) -> Column:
    """Parse a measure leniently to DOUBLE: tokens and junk become NULL, never NaN.

    ``is_text`` is False when the source column is already numeric, in which case the
    value is only cast and NaN mapped to NULL.
    """
    c = _col(c)
    if not is_text:
        return nan_to_null(c.cast("double"))
    return nan_to_null(number_text(c).try_cast("double"))


def points_problem(c: Column | str) -> Column:
    """Why a points text gives no usable value: missing, not_a_number or negative; NULL if fine."""
    c = _col(c)
    num = number_text(c).try_cast("double")
    return (
        F.when(null_if_token(c).isNull(), F.lit("missing"))
        .when(num.isNull(), F.lit("not_a_number"))
        .when(num < 0, F.lit("negative"))
    )


def to_id(c: Column | str, *, is_text: bool = False) -> Column:
    """A 64-bit id; text ids have their tokens mapped to NULL first."""
    c = _col(c)
    if is_text:
        c = null_if_token(c)
    return c.cast("bigint")


def fraction_to_id(c: Column | str) -> Column:
    """The 64-bit id in a column of floating-point numbers, as some tools store ids when one is missing; NaN is NULL."""
    return nan_to_null(_col(c).cast("double")).cast("bigint")


def to_local_timestamp(c: Column | str, *, what: str = "date-time") -> Column:
    """Parse date or date-time text into TIMESTAMP_NTZ on the written wall clock.

    ``YYYY-MM-DD`` gives midnight; a trailing UTC offset is dropped, never applied, so
    2021-03-31T23:30:00-05:00 stays 2021-03-31 23:30. Tokens give NULL. Any other text
    that does not parse fails the job with a message naming the value.
    """
    raw = null_if_token(c)
    local = F.regexp_replace(raw, OFFSET_PATTERN, "$1")
    parsed = F.when(local.rlike(DATE_TIME_PATTERN), local.try_cast("timestamp_ntz"))
    return F.when(
        raw.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit(f"cannot parse {what}: '"), raw, F.lit("'"))),
    ).otherwise(parsed)


def instant_to_wall_clock(c: Column | str, source_tz: str) -> Column:
    """Wall-clock TIMESTAMP_NTZ of an instant (TIMESTAMP) in ``source_tz``.

    Goes through epoch microseconds, so the session time zone plays no part.
    """
    micros = F.unix_micros(_col(c))
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    utc_wall = F.timestamp_add("MICROSECOND", micros, epoch)
    return F.convert_timezone(F.lit("UTC"), F.lit(source_tz), utc_wall)


def nanoseconds_to_wall_clock(c: Column | str) -> Column:
    """TIMESTAMP_NTZ of whole nanoseconds since 1970, rounded down to microseconds."""
    c = _col(c)
    micros = F.call_function("div", c - F.pmod(c, F.lit(1000)), F.lit(1000))  # ``div`` alone rounds towards 0
    return F.timestamp_add("MICROSECOND", micros, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def month_start(ts: Column | str) -> Column:
    """First day of the month of a date or TIMESTAMP_NTZ, as DATE.

    ``trunc`` on a DATE is time-zone free, unlike ``date_trunc``, which returns a session
    zone timestamp.
    """
    return F.trunc(_col(ts).cast("date"), "month")


def month_label(m: Column | str) -> Column:
    """``YYYY-MM`` text of a month."""
    m = _col(m)
    return F.format_string("%04d-%02d", F.year(m), F.month(m))


def parse_month_label(label: str) -> _dt.date:
    """First day of the month written ``YYYY-MM``; anything else is an error."""
    match = _MONTH_LABEL.match(label) if isinstance(label, str) else None
    if not match:
        raise ValueError(f"month must be written YYYY-MM, got {label!r}")
    return _dt.date(int(match.group(1)), int(match.group(2)), 1)


def month_of_label(label: Column | str) -> Column:
    """Column form of :func:`parse_month_label`; invalid text gives NULL."""
    return F.try_to_date(F.concat(_col(label), F.lit("-01")), "yyyy-MM-dd")


def growth(current: Column | str, previous: Column | str) -> Column:
    """(current - previous) / previous; NULL when either is NULL or previous is 0."""
    cur, prev = _col(current), _col(previous)
    return F.try_divide(cur - prev, F.nullif(prev, F.lit(0.0)))


def months_between_starts(later: Column | str, earlier: Column | str) -> Column:
    """Whole calendar months from one month start to another."""
    a, b = _col(later), _col(earlier)
    return (F.year(a) - F.year(b)) * 12 + F.month(a) - F.month(b)
