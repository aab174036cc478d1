"""Turning results of any shape into long rows of one value each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _value(field: T.StructField) -> Column:
    """A column as (metric, number, text): numbers and booleans as double, anything else as text."""
    column, kind = F.col(f"`{field.name}`"), field.dataType
    numeric = isinstance(kind, (T.NumericType, T.BooleanType))
    if isinstance(kind, (T.TimestampType, T.TimestampNTZType)):
        column = F.date_format(column, "yyyy-MM-dd HH:mm:ss")
    number = column.cast("int").cast("double") if isinstance(kind, T.BooleanType) else column.cast("double") if numeric else None
    return F.struct(F.lit(field.name).alias("metric"), (number if numeric else F.lit(None).cast("double")).alias("number"),
                    (F.lit(None).cast("string") if numeric else column.cast("string")).alias("text"))


def long_rows(df: DataFrame, name: str, key: str | None) -> DataFrame:
    """Rows (report, item, metric, number, text): one for each row and column of ``df`` outside its ``key``.

    ``item`` is the key's value as text, NULL without a key. A NULL value gives a row as well.
    """
    item = F.col(key).cast("string") if key else F.lit(None).cast("string")
    values = F.array(*[_value(field) for field in df.schema if field.name != key])
    return df.select(F.lit(name).alias("report"), item.alias("item"), F.inline(values))
