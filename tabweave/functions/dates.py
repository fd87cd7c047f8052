"""Date parsing and calendar features as built-in column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Accepted date-text layouts: (shape regex, Spark datetime pattern).  Text is
# trimmed first; a value parses by exactly one layout or becomes NULL.
DATE_TEXT_FORMATS = [
    (r"^\d{4}-\d{2}-\d{2}$", "yyyy-MM-dd"),
    (r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$", "yyyy-MM-dd'T'HH:mm:ss"),
    (r"^\d{2}/\d{2}/\d{4}$", "MM/dd/yyyy"),
    (r"^[A-Za-z]{3} \d{1,2} \d{4}$", "MMM d yyyy"),
    (r"^\d{8}$", "yyyyMMdd"),
]

# Calendar parts of date_parts, in output order.
DATE_PARTS = ["year", "month", "day", "hour", "weekday", "quarter", "dayofyear", "weekofyear"]
# Parts produced by default (auto feature derivation), flags included.
DEFAULT_DATE_FEATURES = ["year", "month", "day", "weekday", "quarter", "dayofyear", "is_weekend"]
# Six numeric parts of the preprocessing date block.
EXTRACT_PARTS = ["year", "month", "day", "hour", "weekday", "dayofyear"]
DATE_FLAGS = ["is_weekend", "is_month_start", "is_month_end"]


def parse_date_text(c: Column | str) -> Column:
    """Lenient text to TIMESTAMP_NTZ; anything outside the accepted layouts is NULL."""
    c = F.col(c) if isinstance(c, str) else c
    s = F.trim(c)
    out = None
    for shape, pattern in DATE_TEXT_FORMATS:
        parsed = F.try_to_timestamp(s, F.lit(pattern)).cast("timestamp_ntz")
        out = (F.when(s.rlike(shape), parsed) if out is None
               else out.when(s.rlike(shape), parsed))
    return out.otherwise(F.lit(None).cast("timestamp_ntz"))


def as_timestamp(c: Column | str, dt: T.DataType) -> Column:
    """Timestamp view of a column: native times as they are, text parsed."""
    c = F.col(c) if isinstance(c, str) else c
    if isinstance(dt, T.StringType):
        return parse_date_text(c)
    if isinstance(dt, T.DateType):
        return c.cast("timestamp_ntz")
    return c


def date_part(c: Column, part: str) -> Column:
    """One calendar part as INT; NULL stays NULL.  weekday: Monday 0 .. Sunday 6."""
    if part == "year":
        return F.year(c)
    if part == "month":
        return F.month(c)
    if part == "day":
        return F.dayofmonth(c)
    if part == "hour":
        return F.hour(c)
    if part == "weekday":
        return F.weekday(c)
    if part == "quarter":
        return F.quarter(c)
    if part == "dayofyear":
        return F.dayofyear(c)
    if part == "weekofyear":
        return F.weekofyear(c)
    if part in DATE_FLAGS:
        return date_flag(c, part)
    raise ValueError(f"unknown date part {part!r}")


def date_flag(c: Column, flag: str) -> Column:
    """0/1 flag; a NULL date gives 0."""
    if flag == "is_weekend":
        cond = F.weekday(c) >= 5
    elif flag == "is_month_start":
        cond = F.dayofmonth(c) == 1
    elif flag == "is_month_end":
        cond = F.to_date(c) == F.last_day(c)
    else:
        raise ValueError(f"unknown date flag {flag!r}")
    return F.when(cond, 1).otherwise(0)
