"""Value-level expressions: missing values, text rendering and logical sizes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType,
                 T.FloatType, T.DoubleType, T.DecimalType)
INTEGER_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
FLOAT_TYPES = (T.FloatType, T.DoubleType)
TIME_TYPES = (T.TimestampType, T.TimestampNTZType, T.DateType)


def is_numeric(dt: T.DataType) -> bool:
    return isinstance(dt, NUMERIC_TYPES)


def is_float(dt: T.DataType) -> bool:
    return isinstance(dt, FLOAT_TYPES)


def is_integer(dt: T.DataType) -> bool:
    return isinstance(dt, INTEGER_TYPES)


def is_time(dt: T.DataType) -> bool:
    return isinstance(dt, TIME_TYPES)


def is_string(dt: T.DataType) -> bool:
    return isinstance(dt, T.StringType)


def is_boolean(dt: T.DataType) -> bool:
    return isinstance(dt, T.BooleanType)


def col_type(df: DataFrame, name: str) -> T.DataType:
    return df.schema[name].dataType


def nan_to_null(c: Column | str, dt: T.DataType | None = None) -> Column:
    """NaN becomes NULL for floating columns; other types pass through."""
    c = F.col(c) if isinstance(c, str) else c
    if dt is None or is_float(dt):
        return F.when(~F.isnan(c), c)
    return c


def present(c: Column | str, dt: T.DataType) -> Column:
    """True when the value is neither NULL nor (for floats) NaN."""
    c = F.col(c) if isinstance(c, str) else c
    if is_float(dt):
        return c.isNotNull() & ~F.isnan(c)
    return c.isNotNull()


def missing(c: Column | str, dt: T.DataType) -> Column:
    return ~present(c, dt)


def double_text(c: Column) -> Column:
    """Shortest decimal text of a double, without exponent between 1e-3 and 1e16."""
    mag = F.abs(c)
    plain = F.regexp_replace(
        c.try_cast("decimal(38,9)").cast("string"), r"(\.\d*?[1-9])0+$|\.0+$", "$1")
    plain = F.when(F.instr(plain, ".") == 0, F.concat(plain, F.lit(".0"))).otherwise(plain)
    return (F.when(c.isNull(), None)
            .when(F.isnan(c), F.lit("NaN"))
            .when((mag >= 1e7) & (mag < 1e16), plain)
            .otherwise(c.cast("string")))


def timestamp_text(c: Column) -> Column:
    """ISO 8601 text, with microseconds only when they are not zero."""
    base = F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss")
    micros = F.date_format(c, "SSSSSS")
    return F.when(c.isNull(), None).when(
        micros == "000000", base).otherwise(F.concat(base, F.lit("."), micros))


def as_text(c: Column | str, dt: T.DataType) -> Column:
    """Render a value as text: ISO times, plain doubles, 'true'/'false'."""
    c = F.col(c) if isinstance(c, str) else c
    if is_string(dt):
        return c
    if isinstance(dt, (T.TimestampType, T.TimestampNTZType)):
        return timestamp_text(c)
    if isinstance(dt, T.DateType):
        return F.date_format(c, "yyyy-MM-dd")
    if is_float(dt):
        return double_text(c.cast("double"))
    if isinstance(dt, (T.ArrayType, T.MapType, T.StructType)):
        return F.to_json(c)
    return c.cast("string")


def fixed_width(dt: T.DataType) -> int | None:
    """Bytes per non-null value of a fixed-width type, None for variable width."""
    if isinstance(dt, T.BooleanType) or isinstance(dt, T.ByteType):
        return 1
    if isinstance(dt, T.ShortType):
        return 2
    if isinstance(dt, (T.IntegerType, T.FloatType, T.DateType)):
        return 4
    if isinstance(dt, (T.LongType, T.DoubleType, T.TimestampType, T.TimestampNTZType)):
        return 8
    if isinstance(dt, T.DecimalType):
        return 8 if dt.precision <= 18 else 16
    return None


def logical_bytes(c: Column | str, dt: T.DataType) -> Column:
    """Logical size of one value: UTF-8 length for text, width for fixed types."""
    c = F.col(c) if isinstance(c, str) else c
    width = fixed_width(dt)
    if width is not None:
        return F.when(c.isNotNull(), F.lit(width)).otherwise(F.lit(0)).cast("long")
    if isinstance(dt, T.BinaryType):
        return F.coalesce(F.length(c), F.lit(0)).cast("long")
    return F.coalesce(F.octet_length(as_text(c, dt)), F.lit(0)).cast("long")


def type_name(dt: T.DataType) -> str:
    return dt.simpleString()
