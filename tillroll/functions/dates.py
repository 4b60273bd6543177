"""Sale dates, invoice timestamps and calendar attributes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions.text import strip_space

_ISO_TIME = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})[ T]([0-9]{2}):([0-9]{2}):([0-9]{2})$"
_DAY_FIRST_TIME = r"^([0-9]{2})/([0-9]{2})/([0-9]{4}) ([0-9]{2}):([0-9]{2})$"


def sale_date_text(year: Column | str, month: Column | str, day: Column | str) -> Column:
    """``yyyy-MM-dd`` text from date parts, month and day zero-padded; null if a part is."""
    y, m, d = (F.col(x) if isinstance(x, str) else x for x in (year, month, day))
    return F.when(
        y.isNotNull() & m.isNotNull() & d.isNotNull(),
        F.format_string("%d-%02d-%02d", y, m, d),
    )


def sale_date(text: Column | str) -> Column:
    """The text read as a calendar date; null for impossible days such as February 30."""
    t = F.col(text) if isinstance(text, str) else text
    return F.try_to_date(t, "yyyy-MM-dd")


def date_of_parts(year: Column | str, month: Column | str, day: Column | str) -> Column:
    """The date that :func:`sale_date` reads from the parts' text, without writing and reading that text."""
    y, m, d = (F.col(x) if isinstance(x, str) else x for x in (year, month, day))
    midnight = F.try_make_timestamp_ntz(y, m, d, F.lit(0), F.lit(0), F.lit(0))
    return F.when(y.between(1000, 9999), midnight).cast("date")  # the text has four digits for the year


def _time_from(parts: list[Column]) -> Column:
    year, month, day, hour, minute, second = (p.cast("int") for p in parts)
    return F.when(
        second < 60,
        F.try_make_timestamp_ntz(year, month, day, hour, minute, second),
    )


def invoice_timestamp(col: Column | str) -> Column:
    """Parse invoice time text into ``timestamp_ntz``; unreadable text gives null.

    Accepted, after trimming: ``yyyy-MM-dd HH:mm:ss``, ``yyyy-MM-ddTHH:mm:ss`` and
    ``dd/MM/yyyy HH:mm``.  The date and time must exist; no time zone is applied.
    """
    t = strip_space(col)
    iso = _time_from([F.regexp_extract(t, _ISO_TIME, i) for i in range(1, 7)])
    day_first = _time_from(
        [F.regexp_extract(t, _DAY_FIRST_TIME, i) for i in (3, 2, 1, 4, 5)] + [F.lit(0)]
    )
    return (
        F.when(t.rlike(_ISO_TIME), iso)
        .when(t.rlike(_DAY_FIRST_TIME), day_first)
        .cast("timestamp_ntz")
    )


def calendar_columns(date_col: Column | str) -> list[Column]:
    """The eleven calendar attributes of a day, named as in the date dimension.

    Weekdays run Monday 1 to Sunday 7, the week is the ISO week while the year is
    the calendar year, and the epoch is the day's UTC midnight in seconds.
    """
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    dom = F.dayofmonth(d)
    return [
        (F.unix_date(d).cast("bigint") * F.lit(86400)).alias("epoch"),
        F.when(dom.isin(1, 21, 31), "st")
        .when(dom.isin(2, 22), "nd")
        .when(dom.isin(3, 23), "rd")
        .otherwise("th")
        .alias("day_suffix"),
        (F.weekday(d) + 1).cast("int").alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
        dom.cast("int").alias("day_of_month"),
        F.dayofyear(d).cast("int").alias("day_of_year"),
        F.weekofyear(d).cast("int").alias("week_of_year"),
        F.month(d).cast("int").alias("month_actual"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.quarter(d).cast("int").alias("quarter_actual"),
        F.year(d).cast("int").alias("year_actual"),
    ]
