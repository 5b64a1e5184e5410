"""Column-level building blocks, all built-in Spark expressions.

Everything here stays inside whole-stage code generation: no Python runs per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

# A vendor date: YYYY-MM-DD, optionally followed by one space and a midnight time.
VENDOR_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}( 00:00:00)?$"

# English month and weekday names, January first and Monday first.
MONTH_NAMES = ("January", "February", "March", "April", "May", "June", "July",
               "August", "September", "October", "November", "December")
WEEKDAY_NAMES = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def series_window(keys: Sequence[str] = ("symbol",), time: str = "ts") -> WindowSpec:
    """The ordered window of one series: its own bars in time order."""
    return Window.partitionBy(*keys).orderBy(time)


def full_frame(keys: Sequence[str] = ("symbol",), time: str = "ts") -> WindowSpec:
    """Running frame from the series' first bar to the current one."""
    return series_window(keys, time).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def safe_div(num: str | Column, den: str | Column) -> Column:
    """Division that is NULL where the divisor is zero or NULL (never raises)."""
    return F.try_divide(_col(num), _col(den))


def nan_to_null(c: str | Column) -> Column:
    """Turn floating NaN into NULL so that every aggregate skips it."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def rolling(agg, x: str | Column, n: int, window: WindowSpec) -> Column:
    """``agg(x)`` over the current bar and the ``n - 1`` before it.

    NULL unless all ``n`` values of ``x`` in the frame are present, so a
    partial frame at the start of a series never yields a value.
    """
    frame = window.rowsBetween(1 - n, 0)
    xc = _col(x)
    return F.when(F.count(xc).over(frame) == n, agg(xc).over(frame))


def parse_vendor_date(text: str | Column) -> Column:
    """Midnight ``timestamp_ntz`` of a vendor date, or NULL when unreadable.

    Accepts ``YYYY-MM-DD`` naming a real calendar day, optionally followed by
    `` 00:00:00``, after trimming surrounding white space.
    """
    trimmed = F.regexp_replace(_col(text), r"^\s+|\s+$", "")
    day = F.try_to_date(F.substring(trimmed, 1, 10), "yyyy-MM-dd")
    return F.when(trimmed.rlike(VENDOR_DATE_PATTERN), day.cast("timestamp_ntz"))


def date_text(text: str | Column, date_format: str | Column) -> Column:
    """A date in any numeric form as ``YYYY-MM-DD`` text, or NULL where it does not fit the form.

    In ``date_format`` YYYY, MM and DD stand for zero-padded digits and all other
    characters for themselves; NULL means ``YYYY-MM-DD``. It may be a column, so that every
    row is read in its own form; a plain string is the form itself. White space around the date is ignored.
    """
    form = F.coalesce(F.lit(date_format) if isinstance(date_format, str) else date_format, F.lit("YYYY-MM-DD"))
    trimmed = F.regexp_replace(_col(text), r"^\s+|\s+$", "")
    year, month, day = (F.substring(trimmed, F.instr(form, part), F.lit(len(part))) for part in ("YYYY", "MM", "DD"))
    expected = F.replace(F.replace(F.replace(form, F.lit("YYYY"), year), F.lit("MM"), month), F.lit("DD"), day)
    found = F.concat_ws("-", year, month, day)
    real = found.rlike(r"^\d{4}-\d{2}-\d{2}$") & F.try_to_date(found, "yyyy-MM-dd").isNotNull()
    return F.when(real & (trimmed == expected), found)


def number(text: str | Column) -> Column:
    """The decimal number that a text holds, or NULL; white space around it is ignored."""
    trimmed = F.trim(_col(text))
    return F.when(trimmed.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"), trimmed.try_cast("double"))


# Seconds of a unit, and where its count begins: 1970-01-05 was a Monday.
UNIT_SECONDS = {"hour": (3600, 0), "day": (86_400, 0), "week": (604_800, 4 * 86_400)}


def utc_start(time: str | Column, unit: str) -> Column:
    """Start of the UTC hour, day or week that holds a timestamp, whatever the session's time zone."""
    width, origin = UNIT_SECONDS[unit]
    seconds = F.unix_seconds(_col(time))
    return F.timestamp_seconds(seconds - F.pmod(seconds - F.lit(origin), F.lit(width)))


def utc_date(time: str | Column) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date((F.unix_seconds(utc_start(time, "day")) / UNIT_SECONDS["day"][0]).cast("int"))


def month_name(ts: str | Column) -> Column:
    """Full English month name of a timestamp."""
    return month_name_of(F.month(_col(ts)))


def month_name_of(number: str | Column) -> Column:
    """Full English name of month ``number`` (1 = January)."""
    return F.element_at(F.array(*[F.lit(m) for m in MONTH_NAMES]), _col(number))


def weekday_name_of(index: str | Column) -> Column:
    """Full English name of weekday ``index`` (0 = Monday)."""
    return F.element_at(F.array(*[F.lit(d) for d in WEEKDAY_NAMES]), _col(index) + 1)


def weekday_index(ts: str | Column) -> Column:
    """Day of the week, Monday = 0 to Sunday = 6."""
    return F.weekday(_col(ts))


def weekday_name(ts: str | Column) -> Column:
    """Full English weekday name of a timestamp."""
    return weekday_name_of(F.weekday(_col(ts)))
