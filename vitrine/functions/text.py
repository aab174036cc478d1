"""Text helpers built from Spark's regular-expression and higher-order functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def title_case(c: str | Column) -> Column:
    """Upper-case the first letter of every run of letters and lower-case the rest.

    ``initcap`` alone only starts words after blanks ('mogi-guacu' would give
    'Mogi-guacu'). Splitting after every non-letter makes each piece begin with a
    run of letters, so ``initcap`` per piece gives 'Mogi-Guacu' and
    "Santa Barbara D'Oeste". Letters are Unicode letters, accented included.
    """
    col = F.col(c) if isinstance(c, str) else c
    pieces = F.split(col, r"(?<=\P{L})", -1)
    return F.array_join(F.transform(pieces, lambda p: F.initcap(p)), "")
