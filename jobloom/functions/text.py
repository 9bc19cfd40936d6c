"""Column expressions that turn the raw text of the housing tables into values.

All of them are built-in Spark SQL functions, so they run inside whole-stage
code generation and never leave the JVM.  Invalid text yields NULL instead of
an error, which keeps ANSI mode on for everything else.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Listing statuses a listing can be in, after trimming and lower-casing.
LISTING_STATUSES = ("listed", "under_offer", "sold", "withdrawn", "relisted")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: str | Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def digits_to_bigint(text: Column) -> Column:
    """Keep only the digits of ``text`` and read them as a bigint; NULL when none or too large."""
    digits = F.regexp_replace(text, r"[^0-9]", "")
    return F.when(digits != "", digits.try_cast("bigint"))


def euro_price(c: str | Column) -> Column:
    """Whole euros from asking-price text.

    The digits before the first comma (a comma starts the cents), every other
    character ignored: ``€325.000,00`` and `` 325000 EUR `` both give 325000;
    ``on request`` gives NULL.
    """
    return digits_to_bigint(F.substring_index(_col(c), ",", 1))


def signed_amount(c: str | Column) -> Column:
    """The whole number formed by all digits of money text, negative for a leading ``-``.

    ``-$24000`` gives -24000, `` $572.000 `` gives 572000, ``n/a`` gives NULL.
    """
    col = _col(c)
    amount = digits_to_bigint(col)
    return F.when(col.rlike(r"^\s*-"), -amount).otherwise(amount)


def is_price_cut(c: str | Column) -> Column:
    """True when money text (trimmed) starts with ``-``; false for anything else, NULL included."""
    return F.coalesce(_col(c).rlike(r"^\s*-"), F.lit(False))


def status_clean(c: str | Column) -> Column:
    """Trimmed, lower-cased listing status, or ``unknown`` when it is not a known status."""
    s = F.lower(strip_ws(c))
    return F.when(s.isin(*LISTING_STATUSES), s).otherwise(F.lit("unknown"))


def trimmed_lower(c: str | Column) -> Column:
    """Trimmed and lower-cased text; NULL stays NULL."""
    return F.lower(strip_ws(c))


def resident_number(c: str | Column) -> Column:
    """A resident id from raw CSV text: digits with leading zeros and an optional ``.0``.

    `` 0010000000655`` and ``10000000304.0`` are read as numbers; NULL, empty,
    ``n/a``, ``-`` or a number too large for a bigint give NULL.
    """
    digits = F.regexp_extract(strip_ws(c), r"^([0-9]+)(\.0)?\z", 1)
    return F.when(digits != "", digits.try_cast("bigint"))


def plain_int(c: str | Column) -> Column:
    """An int from text that is only digits; words such as ``two`` give NULL."""
    col = _col(c)
    return F.when(col.rlike(r"^[0-9]+\z"), col.try_cast("int"))


def month_start(c: str | Column) -> Column:
    """First instant of the month, as a timestamp without time zone."""
    return F.trunc(_col(c).cast("date"), "month").cast("timestamp_ntz")


def epoch_micros_ntz(c: str | Column) -> Column:
    """Microseconds since 1970-01-01 00:00:00 of a timestamp without time zone.

    Built from the calendar day and the wall-clock parts, which do not depend on
    the session time zone (``timestampdiff`` does, even for these timestamps).
    """
    col = _col(c)
    day = F.unix_date(col.cast("date")).cast("long")
    clock = F.hour(col).cast("long") * 3_600_000_000 + F.minute(col).cast("long") * 60_000_000
    seconds = (F.date_part(F.lit("SECOND"), col) * 1_000_000).cast("long")
    return day * 86_400_000_000 + clock + seconds


def epoch_seconds_ntz(c: str | Column) -> Column:
    """Whole seconds since 1970-01-01 00:00:00 of a timestamp without time zone."""
    return F.floor(epoch_micros_ntz(c) / 1_000_000).cast("long")


def micros_between(start: str | Column, end: str | Column) -> Column:
    """Microseconds from ``start`` to ``end`` (timestamps without time zone)."""
    return epoch_micros_ntz(end) - epoch_micros_ntz(start)


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Whole seconds from ``start`` to ``end``, rounded down."""
    return F.floor(micros_between(start, end) / 1_000_000).cast("long")


def days_between(start: str | Column, end: str | Column) -> Column:
    """Whole days from ``start`` to ``end``, rounded down."""
    return F.floor(micros_between(start, end) / 86_400_000_000).cast("int")


def iso_day_of_week(c: str | Column) -> Column:
    """ISO day of week: Monday 1 to Sunday 7."""
    return ((F.dayofweek(_col(c)) + 5) % 7 + 1).cast("int")


def full_name(first: str | Column, last: str | Column) -> Column:
    """First and last name, each trimmed, joined by one space; empty or NULL parts skipped."""
    f = F.nullif(strip_ws(first), F.lit(""))
    s = F.nullif(strip_ws(last), F.lit(""))
    return F.nullif(F.concat_ws(" ", f, s), F.lit(""))


def mail_domain(c: str | Column) -> Column:
    """Lower-cased text after the last ``@``; NULL without an ``@``."""
    col = _col(c)
    return F.when(col.contains("@"), F.lower(F.substring_index(col, "@", -1)))
