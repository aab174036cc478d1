"""Intermediate tables on storage that every executor sees, and gap-free numbers built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.sources.layers import work_root


def stored(df: DataFrame, name: str = "rows") -> DataFrame:
    """Write ``df`` as Parquet under the session's shared checkpoint folder and read it back.

    Later jobs start from the files: nothing is computed twice, and a lost
    executor costs no more than the tasks it was running.
    """
    path = work_root(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def some_of(rows: DataFrame, value: str, most: int) -> DataFrame:
    """At most ``most`` rows with different ``value``: those whose hashes are the least, so the choice is repeatable.

    Only hashes are sorted; the values chosen are read in a second pass.
    """
    hashed = rows.withColumn("_hash", F.xxhash64(value))
    least = hashed.select("_hash").distinct().orderBy("_hash").limit(most)
    last = least.agg(F.max("_hash")).first()[0]
    return hashed.where(F.col("_hash") <= F.lit(last).cast("long")).dropDuplicates(["_hash"]).drop("_hash")


def numbered(df: DataFrame, group: str, out: str) -> DataFrame:
    """Add ``out`` = 0, 1, 2, ... without gaps within each value of ``group``.

    A group may hold most of the rows: its numbers are dealt per input partition,
    from an offset that comes of the partitions' counts, so no task ever holds a
    whole group. ``group`` must not be null. Equal rows get different numbers. A column named ``out`` is replaced.
    """
    df = df.drop(out)
    columns = df.columns
    # Under names of their own, the given columns can't clash with those that follow.
    plain, group = [f"c{i}" for i in range(len(columns))], f"c{columns.index(group)}"
    placed = stored(
        df.toDF(*plain).withColumn("_part", F.spark_partition_id()).withColumn("_pos", F.monotonically_increasing_id()), "numbered"
    )
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        placed.groupBy(group, "_part").agg(F.count(F.lit(1)).alias("_n"))
        .select(group, "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    )
    within = Window.partitionBy(group, "_part").orderBy("_pos")
    return (
        placed.withColumn("_row", F.row_number().over(within) - 1)
        .join(offsets, [group, "_part"])
        .select(*plain, (F.col("_offset") + F.col("_row")).cast("long")).toDF(*columns, out)
    )
