"""Loading CSV extracts into the raw layer.

An extract is UTF-8 CSV with one header row and comma separators; fields may be
enclosed in double quotes, with inner quotes doubled. Fields bind to the
table's all-text schema by position (the header is skipped, not matched). An
empty unquoted field is NULL, while a quoted empty field is the empty string.
Commas, quotes and line breaks (LF or CRLF) inside quoted fields are kept as
written. A row with the wrong number of fields fails the load.

Any text field may hold a line break, so small files are parsed whole (``multiLine``),
one task per file. Files larger than ``WHOLE_FILE_BYTES`` are split across tasks
after a look at their quotes (see ``large_extracts``). Tables known to be
free of line breaks can be listed in ``single_line`` to save that look.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.sources.large_extracts import read_large_extract
from vitrine.sources.layers import Layers
from vitrine.sources.raw import FREE_TEXT_TABLES, RAW_COLUMNS, raw_schema

# A NULL marker that cannot occur in text, so that only an empty *unquoted* field reads as NULL.
_NULL_MARK = "\u0000"
# Larger files are split across tasks.
WHOLE_FILE_BYTES = 64 << 20


def csv_options(table: str, single_line: frozenset[str] = frozenset()) -> dict[str, str]:
    """Reader options for one table's extracts."""
    return {
        "header": "true", "enforceSchema": "true", "sep": ",", "quote": '"', "escape": '"',
        "encoding": "UTF-8", "mode": "FAILFAST", "nullValue": _NULL_MARK, "emptyValue": "",
        "multiLine": "false" if table in single_line and table not in FREE_TEXT_TABLES else "true",
        "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    }


def read_extract(spark: SparkSession, path: str, table: str, single_line: frozenset[str] = frozenset()) -> DataFrame:
    """Read the extract file(s) at ``path`` for ``table`` with its all-text schema."""
    schema, options = raw_schema(table), csv_options(table, single_line)
    small, large = _by_size(spark, path) if options["multiLine"] == "true" else ([], [])
    if not large:
        return spark.read.schema(schema).options(**options).csv(path)
    parts = [read_large_extract(spark, file, schema, options) for file in large]
    return reduce(DataFrame.unionByName, parts + ([spark.read.schema(schema).options(**options).csv(small)] if small else []))


def _by_size(spark: SparkSession, path: str) -> tuple[list[str], list[str]]:
    """The files at ``path``: those that one task may parse whole, and the larger ones."""
    found: tuple[list[str], list[str]] = ([], [])
    for file, length in spark.read.format("binaryFile").load(path).select("path", "length").collect():
        found[length > WHOLE_FILE_BYTES].append(file)
    return found


def bulk_load(spark: SparkSession, files: dict[str, str], layers: Layers,
              single_line: frozenset[str] = frozenset()) -> DataFrame:
    """Load each table's extract into the raw layer, replacing the table, and report rows loaded.

    Parsing happens while writing, so a malformed row fails the load before the
    table is replaced; the counts are read back from the written tables. Files of the ``single_line`` tables,
    whose text is known to hold no line breaks, are split across tasks.
    """
    unknown = set(files) - set(RAW_COLUMNS)
    if unknown:
        raise ValueError(f"unknown raw tables {sorted(unknown)}")
    written = layers.write_many("raw", {t: read_extract(spark, p, t, single_line) for t, p in files.items()})
    parts = [df.agg(F.count(F.lit(1)).alias("rows_loaded")).select(F.lit(t).alias("table_name"), "rows_loaded")
             for t, df in written.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def incremental_load(spark: SparkSession, folder: str, table: str, target: str, checkpoint: str,
                     max_files_per_trigger: int | None = None, max_batches: int | None = None) -> None:
    """Load every not-yet-loaded extract file of ``folder`` into the Parquet table at ``target``.

    The streaming file source records in ``checkpoint`` which files it has
    taken, and the file sink commits each batch atomically, so a file is loaded
    exactly once across stops and restarts and readers of ``target`` never see
    a partial batch. Each row keeps its source file name in ``_source_file``.
    Drains the folder, or stops after ``max_batches`` micro-batches.
    """
    from vitrine.streaming.file_ingest import run_until, start_file_ingest

    query = start_file_ingest(spark, table, folder, target, checkpoint, max_files_per_trigger)
    run_until(query, max_batches)


def loaded_files_report(spark: SparkSession, targets: dict[str, str], checkpoints: dict[str, str] | None = None) -> DataFrame:
    """Per table: distinct files loaded so far and rows in the table.

    With each table's ``checkpoints`` folder the files are those that its loads have recorded there, so a file
    without rows counts as well; otherwise they are those that rows of the table came from.
    """
    parts = []
    for table, target in targets.items():
        rows = spark.read.parquet(target).agg(
            F.count_distinct("_source_file").alias("files_loaded"), F.count(F.lit(1)).alias("rows_loaded"))
        if checkpoints:
            taken = spark.read.text(f"{checkpoints[table]}/sources/0").select(
                F.get_json_object("value", "$.path").alias("path"))
            rows = rows.drop("files_loaded").crossJoin(taken.agg(F.count_distinct("path").alias("files_loaded")))
        parts.append(rows.select(F.lit(table).alias("table_name"), "files_loaded", "rows_loaded"))
    return reduce(DataFrame.unionByName, parts)
