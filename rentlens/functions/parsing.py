"""Cell parsing rules shared by every layer.

Indicator cells land as text: numbers may be padded, carry a fraction on a
count (``15.0``), use a decimal comma, or be placeholders such as ``n/a``.
These helpers turn that text into typed values with plain Column
expressions, so they stay inside whole-stage codegen and behave the same with
ANSI mode on or off (bad cells become NULL instead of raising).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text of an optional sign and digits, optionally followed by '.' and digits.
NUMBER_PATTERN = r"^[+-]?[0-9]+([.][0-9]+)?\z"
# NUMBER_PATTERN with its signed integer part as group 1.
INTEGER_PART_PATTERN = r"^([+-]?[0-9]+)(?:[.][0-9]+)?\z"

# Quarter codes: '-1' marks an annual figure, '1'..'4' a quarter.
ANNUAL = "-1"
QUARTERS = ["1", "2", "3", "4"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_number_text(c: Column | str) -> Column:
    """True when the trimmed text is a plain signed decimal number."""
    return F.trim(_col(c)).rlike(NUMBER_PATTERN)


def integer_part(c: Column | str, type_name: str = "int") -> Column:
    """Integer part of a numeric cell, else NULL.

    Trims spaces, accepts an optional sign, digits and an optional '.' with
    digits, and drops the fraction (``'2020.0'`` -> 2020, ``'15.7'`` -> 15).
    Anything else, or a value that overflows ``type_name``, is NULL. One
    anchored regular expression both validates and extracts.
    """
    digits = F.regexp_extract(F.trim(_col(c)), INTEGER_PART_PATTERN, 1)
    return F.when(digits != "", digits.try_cast(type_name))


def decimal_value(c: Column | str) -> Column:
    """Decimal value of a numeric cell as DOUBLE, else NULL.

    ``''``, ``'n/a'``, ``'..'``, ``'-'``, ``'NaN'`` and ``'12,5'`` are all NULL.
    """
    t = F.trim(_col(c))
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def plain_number(c: Column | str) -> Column:
    """A numeric cell in one spelling per value (``'+07.50'`` -> ``'7.5'``), else NULL.

    Works on the text, so numbers of any length are told apart exactly.
    """
    t = F.trim(_col(c))
    short = F.regexp_replace(F.regexp_replace(t, r"^[+]", ""), r"[.]0*\z|([.][0-9]*[1-9])0+\z", "$1")
    bare = F.regexp_replace(short, r"^(-?)0+(?=[0-9])", "$1")
    return F.when(t.rlike(NUMBER_PATTERN), F.when(bare == "-0", "0").otherwise(bare))


def has_fraction(c: Column | str) -> Column:
    """True for a numeric cell written with a '.' part (``'15.0'``)."""
    t = F.trim(_col(c))
    return t.rlike(NUMBER_PATTERN) & t.contains(".")


def is_annual(quarter: Column | str) -> Column:
    """Exactly the annual marker '-1' (no trimming; NULL is not annual)."""
    return _col(quarter) == F.lit(ANNUAL)


def is_quarter(quarter: Column | str) -> Column:
    """Exactly one of '1'..'4'."""
    return _col(quarter).isin(*QUARTERS)


def utc_wall_clock(ts: Column | str) -> Column:
    """A TIMESTAMP as its UTC wall-clock TIMESTAMP_NTZ.

    Formatting or truncating the result is independent of the session time
    zone, so calendar fields (day, month, hour) are always UTC.
    """
    return F.convert_timezone(None, F.lit("UTC"), _col(ts).cast("timestamp_ntz"))


def utc_midnight(year: Column, month: Column) -> Column:
    """The instant of 00:00 UTC on the first day of (year, month)."""
    return F.make_timestamp(year, month, F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Elapsed seconds from ``start`` to ``end`` as DOUBLE, microsecond exact."""
    return (F.unix_micros(_col(end)) - F.unix_micros(_col(start))) / F.lit(1_000_000.0)


def whole_days_between(start: Column | str, end: Column | str) -> Column:
    """Whole days from ``start`` to ``end``, rounded down, as INT."""
    micros = F.unix_micros(_col(end)) - F.unix_micros(_col(start))
    return F.floor(micros / F.lit(86_400_000_000)).cast("int")


def newest_first_key(fetched_at: Column | str = "fetched_at", fetch_id: Column | str = "fetch_id") -> Column:
    """Ordering key of a fetch: later ``fetched_at`` wins, ties go to the larger id."""
    return F.struct(_col(fetched_at).alias("fetched_at"), _col(fetch_id).alias("fetch_id"))
