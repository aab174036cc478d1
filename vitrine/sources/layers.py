"""The layered table store: ``raw``, ``staging`` and ``marts`` under one root folder.

Each layer is a Spark catalog namespace whose tables are Parquet folders at
``<root>/<layer>/<table>/<version>``. The root must be storage that every executor sees
(on a cluster, the shared folder named by ``spark.checkpoint.dir`` or a
warehouse path); ``work_root`` derives a fresh one from the session.

Every write makes a new version of its table beside the current one and takes
over only when it is complete, so a failed load or merge leaves the old rows.

A table that only ever grows can be kept in named parts instead, at
``<root>/<layer>/<table>/parts/<part>/<attempt>``: adding a part writes its rows
alone, and counts once however often it is tried. Its parts can be dealt into buckets by a
column, so that grouping and joining by that column moves no rows between tasks.
"""

from __future__ import annotations

import re
import time
import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LAYERS = ("raw", "staging", "marts")
# All parts of a table need the same number; a task of a grouping or join takes one bucket.
BUCKETS = 32


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables, from the session."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at storage shared by all executors")
    return base.rstrip("/")


def work_root(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/vitrine/{name}-{uuid.uuid4().hex[:12]}"


class Layers:
    """Namespaced Parquet tables under one root folder.

    ``listed=False`` keeps the tables out of the session's catalog, so that a
    scratch run never takes over the names of shared tables.
    """

    def __init__(self, spark: SparkSession, root: str, listed: bool = True):
        self.spark = spark
        self.root = root.rstrip("/")
        self.listed = listed

    def _complete(self, pattern: str) -> list[str]:
        """Folders that match ``pattern`` under the root and are wholly written, in the order of their names."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{pattern}/_SUCCESS")
        found = path.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(path)
        return sorted(status.getPath().getParent().toString() for status in found or [])

    def _versions(self, layer: str, table: str) -> list[str]:
        """Folders of the table's complete versions, oldest first."""
        return self._complete(f"{layer}/{table}/v*")

    def parts(self, layer: str, table: str) -> dict[str, str]:
        """The folder of each part of the table; of several complete attempts at a part the last one counts."""
        return {path.split("/")[-2]: path for path in self._complete(f"{layer}/{table}/parts/*/*")}

    def add_part(self, layer: str, table: str, part: str, df: DataFrame, by: str | None = None) -> None:
        """Add the rows of ``df`` to the table as ``part``, unless it has that part already; in buckets ``by`` a column."""
        if part not in self.parts(layer, table):
            self.put_part(layer, table, part, df, by)

    def put_part(self, layer: str, table: str, part: str, df: DataFrame, by: str | None = None) -> None:
        """Add the rows of ``df`` to the table as ``part``, in place of the rows that the part had."""
        if not re.fullmatch(r"[\w.-]+", part):
            raise ValueError(f"a part's name may hold letters, digits, '_', '-' and '.': {part!r}")
        path = f"{self.root}/{layer}/{table}/parts/{part}/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        if by is None:
            df.write.option("compression", "zstd").parquet(path)
            return
        # Spark writes buckets only through a catalog entry, which is dropped again; the files stay.
        name = f"part_{uuid.uuid4().hex}"
        df.repartition(BUCKETS, by).write.bucketBy(BUCKETS, by).option("compression", "zstd").option("path", path).saveAsTable(name)
        self.spark.sql(f"DROP TABLE {name}")

    @contextmanager
    def in_buckets(self, layer: str, table: str, schema: T.StructType, by: str) -> Iterator[DataFrame]:
        """All parts of a table that were added in buckets ``by`` a column, for use inside the context.

        ``_part`` holds the name of a row's folder, which sorts by the time when the part was added.
        """
        name, columns = f"parts_{uuid.uuid4().hex}", ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
        self.spark.sql(f"CREATE TABLE {name} ({columns}, _part string) USING parquet PARTITIONED BY (_part) "
                       f"CLUSTERED BY (`{by}`) INTO {BUCKETS} BUCKETS LOCATION '{self.root}/{layer}/{table}/parts'")
        try:
            found = [f"PARTITION (_part='{path.split('/')[-1]}') LOCATION '{path}'" for path in self.parts(layer, table).values()]
            if found:
                self.spark.sql(f"ALTER TABLE {name} ADD {' '.join(found)}")
            yield self.spark.table(name)
        finally:
            self.spark.sql(f"DROP TABLE {name}")

    def _namespace(self, layer: str) -> None:
        # Located under the root, so the session's default warehouse folder is never touched.
        if self.listed:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer} LOCATION '{self.root}/{layer}'")

    def create(self) -> DataFrame:
        """Create the layer namespaces if missing and list them."""
        for layer in LAYERS:
            self._namespace(layer)
        return self.spark.sql("SHOW DATABASES")

    def write(self, layer: str, table: str, df: DataFrame) -> DataFrame:
        """Replace ``layer.table`` with ``df`` and return the written table.

        The rows go to a new version beside the old one, which stays current until
        the new one is complete; a failed write changes nothing. Old versions are kept.
        """
        self._namespace(layer)
        path = f"{self.root}/{layer}/{table}/v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        df.write.option("compression", "zstd").parquet(path)
        written = self.spark.read.parquet(path)
        if self.listed:
            self._list(layer, table, path, written)
        return written

    def _list(self, layer: str, table: str, path: str, written: DataFrame) -> None:
        """Point the catalog's table at a new version, in one step that readers never see half done."""
        name = f"{layer}.{table}"
        if self.spark.catalog.tableExists(name):
            if self.spark.table(name).dtypes == written.dtypes:
                self.spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
                return
            # Its columns have changed, which only a new entry can show. An external table's files stay.
            self.spark.sql(f"DROP TABLE {name}")
        self.spark.catalog.createTable(name, path=path, source="parquet")

    def write_many(self, layer: str, tables: dict[str, DataFrame], parallel: int = 4) -> dict[str, DataFrame]:
        """Replace several tables of one layer, submitting the independent writes as concurrent jobs.

        The driver threads only submit jobs; the data moves on the executors.
        """
        self._namespace(layer)
        with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(tables)))) as pool:
            futures = {name: pool.submit(self.write, layer, name, df) for name, df in tables.items()}
            return {name: f.result() for name, f in futures.items()}

    def read(self, layer: str, table: str) -> DataFrame:
        """The table's current version, or all its parts."""
        found = self._versions(layer, table)[-1:] or list(self.parts(layer, table).values())
        if not found:
            raise ValueError(f"{layer}.{table} has not been written under {self.root}")
        return self.spark.read.parquet(*found)

    def read_if_any(self, layer: str, table: str) -> DataFrame | None:
        """As ``read``, or none for a table never written."""
        return self.read(layer, table) if self._versions(layer, table) or self.parts(layer, table) else None

    def tables(self, layer: str) -> DataFrame:
        return self.spark.sql(f"SHOW TABLES IN {layer}")

    def upsert(self, layer: str, table: str, df: DataFrame, key: str) -> DataFrame:
        """Merge ``df`` into ``layer.table`` by ``key``: its rows replace those with the same key.

        Rows of keys absent from ``df`` stay. Merging the same input again changes
        nothing. ``df`` must hold one row per key.
        """
        if not self._versions(layer, table):
            return self.write(layer, table, df)
        current = self.read(layer, table)
        kept = current.join(df.select(key), key, "left_anti")
        return self.write(layer, table, kept.unionByName(df.select(*current.columns)))


def count_rows(tables: dict[str, DataFrame], name_col: str = "table_name", count_col: str = "rows") -> DataFrame:
    """One row per written table with its row count, read back from storage."""
    parts = [df.agg(F.count(F.lit(1)).alias(count_col)).select(F.lit(n).alias(name_col), count_col)
             for n, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
