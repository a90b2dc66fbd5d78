"""Column expressions that turn delivered text into typed values.

Every function returns a ``Column`` built from Spark built-ins, so the work
stays inside whole-stage code generation; bad text becomes NULL, never an
error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent.  Surrounding blanks are tolerated, as in a cast.
# Patterns end in \z (Java's true end of input), not $, which would also
# accept a trailing line break.
DECIMAL_PATTERN = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*\z"
# A whole number that may carry a sign.
INTEGER_PATTERN = r"^\s*[+-]?\d+\s*\z"
# Calendar date as yyyy-MM-dd and time of day as HH:mm or HH:mm:ss.
DATE_PATTERN = r"^(\d{4})-(\d{2})-(\d{2})\z"
TIME_PATTERN = r"^(\d{2}):(\d{2})(:(\d{2}))?\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# The characters \s stands for in the patterns above.
WHITE_SPACE = " \t\n\x0b\f\r"


def _strip(c: Column) -> Column:
    """Remove leading and trailing white space of any kind (plain ``trim`` removes spaces only)."""
    return F.trim(c, F.lit(WHITE_SPACE))


def parse_decimal(c) -> Column:
    """Text read as a decimal number (double); any other text, empty included, is NULL."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_PATTERN), _strip(c).try_cast("double"))


def parse_long(c) -> Column:
    """Text read as a 64-bit integer; other text and values out of range are NULL."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_PATTERN), _strip(c).try_cast("bigint"))


def compose_utc_timestamp(date_col, time_col, tz: str = "UTC") -> Column:
    """Combine ``yyyy-MM-dd`` and ``HH:mm[:ss]`` text into an instant.

    The wall-clock time is read in zone ``tz`` (UTC by default).  Any other
    form, or an impossible date or time, gives NULL.  The result does not
    depend on the session time zone.
    """
    d = _col(date_col)
    t = _col(time_col)
    ok = d.rlike(DATE_PATTERN) & t.rlike(TIME_PATTERN)
    # Once the patterns match, every part sits at a fixed position.
    year = F.substring(d, 1, 4).try_cast("int")
    month = F.substring(d, 6, 2).try_cast("int")
    day = F.substring(d, 9, 2).try_cast("int")
    hour = F.substring(t, 1, 2).try_cast("int")
    minute = F.substring(t, 4, 2).try_cast("int")
    second = F.when(F.length(t) == 8, F.substring(t, 7, 2).try_cast("int")).otherwise(F.lit(0)).cast("decimal(16,6)")
    ts = F.try_make_timestamp(year, month, day, hour, minute, second, F.lit(tz))
    # make_timestamp accepts second = 60 (rolls over); the text form does not.
    return F.when(ok & (second < 60), ts).cast("timestamp")


def utc_day(ts) -> Column:
    """The UTC calendar day of an instant, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / F.lit(86_400)).cast("int"))


def utc_month(ts) -> Column:
    """The first day of an instant's UTC month."""
    return F.trunc(utc_day(ts), "month")
