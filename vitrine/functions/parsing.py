"""Strict typing of raw text columns.

Raw tables keep every field as text. Jobs cast what they need, and a present
value that does not parse must stop the job rather than turn into NULL. Spark's
own cast only fails under ANSI mode, so these helpers fail explicitly with
``raise_error`` whatever the session's ANSI setting. Everything stays a JVM
expression, so it runs inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Money in the extracts is decimal text with two places.
MONEY = "decimal(18,2)"

# Text forms that count as values. Spark's casts also take 'NaN', '12d', '2018' or a stamp with a zone.
NUMBER_FORM = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
TIMESTAMP_FORM = r"^\s*[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\s*$"


def _column(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def readable(c: str | Column, dtype: str) -> Column:
    """The value of a text as ``dtype``, NULL for a text of another form. Surrounding blanks are ignored."""
    raw = _column(c)
    form = TIMESTAMP_FORM if dtype.startswith("timestamp") else NUMBER_FORM
    return F.when(raw.rlike(form), raw.try_cast(dtype))


def strict_cast(c: str | Column, dtype: str, what: str | None = None) -> Column:
    """Cast text to ``dtype``; NULL stays NULL, a present value of another form raises.

    Surrounding blanks are ignored, as Spark's string casts trim them.
    """
    raw = _column(c)
    label = what or (c if isinstance(c, str) else "value")
    parsed = readable(raw, dtype)
    return F.when(raw.isNull() | parsed.isNotNull(), parsed).otherwise(
        F.raise_error(F.concat(F.lit(f"cannot read {label} as {dtype}: '"), raw, F.lit("'")))
    ).cast(dtype)


def money(c: str | Column, what: str | None = None) -> Column:
    """Exact decimal money parsed from text."""
    return strict_cast(c, MONEY, what)


def number(c: str | Column, what: str | None = None) -> Column:
    """A double parsed from text (coordinates, scores, statistics input)."""
    return strict_cast(c, "double", what)


def integer(c: str | Column, what: str | None = None) -> Column:
    """A 32-bit integer parsed from text; '4.0' is not an integer and fails."""
    return strict_cast(c, "int", what)


def timestamp(c: str | Column, what: str | None = None) -> Column:
    """A zone-less timestamp parsed from 'YYYY-MM-DD HH:MM:SS' text."""
    return strict_cast(c, "timestamp_ntz", what)
