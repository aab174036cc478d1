"""Data-quality profiling operators.

Each operator is a lazy DataFrame expression. Checks on one table share one
aggregate, so a table is scanned once however many columns are checked; counts
over several tables are unioned into one plan.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _reshape_to_rows(one_row: DataFrame, entries: Sequence[tuple[str, ...]], fields: Sequence[str],
                     keep: Sequence[str] = ()) -> DataFrame:
    """Turn a one-row wide aggregate into one row per entry with ``inline``."""
    structs = [
        F.struct(*[F.lit(v).alias(fields[0]) if i == 0 else F.col(v).alias(fields[i]) for i, v in enumerate(e)])
        for e in entries
    ]
    return one_row.select(*keep, F.inline(F.array(*structs)))


def null_counts(df: DataFrame, columns: Sequence[str], filled: bool = False) -> DataFrame:
    """One row per column: ``column_name, total, [filled_count,] null_count``.

    Empty or blank text is a value, not NULL. An empty table gives zeros.
    """
    aggs = [F.count(F.lit(1)).alias("total")]
    aggs += [F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(columns)]
    wide = df.agg(*aggs)
    rows = _reshape_to_rows(wide, [(c, f"n{i}") for i, c in enumerate(columns)],
                            ["column_name", "null_count"], keep=["total"])
    out = rows.select("column_name", "total", "null_count")
    if filled:
        out = out.select("column_name", "total", (F.col("total") - F.col("null_count")).alias("filled_count"),
                         "null_count")
    return out


def key_duplicates(df: DataFrame, key: str) -> DataFrame:
    """``total, unique_ids, duplicates``: surplus rows over distinct non-NULL keys.

    Every row past the first of a key counts, and so does every NULL-key row.
    """
    return df.agg(F.count(F.lit(1)).alias("total"), F.count_distinct(key).alias("unique_ids")).select(
        "total", "unique_ids", (F.col("total") - F.col("unique_ids")).alias("duplicates")
    )


def orphan_rows(child: DataFrame, parent: DataFrame, key: str, parent_key: str | None = None) -> DataFrame:
    """One row, ``orphans``: child rows whose key is NULL or matches no parent key.

    Child rows are first counted per key (a partial aggregate, so a hot key is
    collapsed before the shuffle); only the distinct keys then meet the parent in
    an anti join. A parent key present twice changes nothing.
    """
    pk = parent_key or key
    per_key = child.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    parents = parent.select(F.col(pk).alias(key)).where(F.col(key).isNotNull())
    missing = per_key.join(parents, on=key, how="left_anti")
    return missing.agg(F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("orphans"))


def row_counts(tables: Mapping[str, DataFrame], name_col: str = "table_name", count_col: str = "total") -> DataFrame:
    """One row per named table with its row count."""
    parts = [df.agg(F.count(F.lit(1)).alias(count_col)).select(F.lit(name).alias(name_col), count_col)
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def column_profile(df: DataFrame, table_name: str | None = None) -> DataFrame:
    """Per column: ``total, null_count, distinct_count, min_length, max_length``.

    The table is unpivoted to (column, value) and counted per value first; that
    partial aggregate collapses hot values before any shuffle, and the second
    aggregate sees one row per distinct value. Lengths are in Unicode code points.
    """
    long = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                            for c in df.columns])).alias("cv")
    ).select("cv.column_name", "cv.value")
    per_value = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    prof = per_value.groupBy("column_name").agg(
        F.sum("n").cast("bigint").alias("total"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_count"),
        F.count("value").alias("distinct_count"),
        F.min(F.length("value")).cast("int").alias("min_length"),
        F.max(F.length("value")).cast("int").alias("max_length"),
    )
    # Every column gets a row, also when the table is empty: the column list is schema, not data.
    names = df.sparkSession.createDataFrame([(c,) for c in df.columns], "column_name string")
    prof = F.broadcast(names).join(prof, "column_name", "left").select(
        "column_name", F.coalesce(F.col("total"), F.lit(0)).cast("bigint").alias("total"),
        F.coalesce(F.col("null_count"), F.lit(0)).cast("bigint").alias("null_count"),
        F.coalesce(F.col("distinct_count"), F.lit(0)).cast("bigint").alias("distinct_count"),
        "min_length", "max_length")
    if table_name is not None:
        prof = prof.select(F.lit(table_name).alias("table_name"), *prof.columns)
    return prof


def sum_where(cond: Column) -> Column:
    """Rows where ``cond`` holds, but NULL (not 0) when none qualifies."""
    return F.sum(F.when(cond, F.lit(1))).cast("bigint")
