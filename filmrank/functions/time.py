"""Calendar helpers on epoch seconds, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def utc_date(seconds) -> Column:
    """The UTC calendar date of an epoch-seconds column."""
    c = F.col(seconds) if isinstance(seconds, str) else seconds
    return F.date_from_unix_date(F.floor(c / SECONDS_PER_DAY).cast("int"))


def year_month(seconds, tz: str = "UTC") -> Column:
    """The calendar month of epoch seconds as ``yyyyMM`` text, in zone ``tz``.

    Day arithmetic on the epoch keeps the UTC result free of the session
    time zone: 1262303999 gives ``200912`` and 1262304000 gives ``201001``.
    Another zone converts the UTC wall-clock time with ``convert_timezone``,
    still without the session zone.
    """
    c = F.col(seconds) if isinstance(seconds, str) else seconds
    if tz != "UTC":
        wall = F.timestamp_add("SECOND", c, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
        return F.date_format(F.convert_timezone(F.lit("UTC"), F.lit(tz), wall), "yyyyMM")
    d = utc_date(c)
    return F.concat(F.lpad(F.year(d).cast("string"), 4, "0"),
                    F.lpad(F.month(d).cast("string"), 2, "0"))


# The same rule as a SQL body, for the SQL function registered for SQL users.
YEAR_MONTH_SQL = ("concat(lpad(CAST(year(date_from_unix_date(CAST(floor(seconds / 86400) AS INT))) AS STRING), 4, '0'), "
                  "lpad(CAST(month(date_from_unix_date(CAST(floor(seconds / 86400) AS INT))) AS STRING), 2, '0'))")
