"""Exactly-once ingest of extract files that arrive in a watched folder.

A Structured Streaming file source lists the folder and records each file it
takes in the query's checkpoint; the Parquet file sink commits every
micro-batch through its own metadata log. Together they give exactly-once
appends across stops and restarts: a file is read once, and a batch that was
interrupted is redone from the same files without leaving partial output
visible to readers of the sink folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vitrine.sources.csv_extracts import csv_options
from vitrine.sources.raw import RAW_COLUMNS, raw_schema

SOURCE_FILE = "_source_file"

# By default the file source skips files a week older than the newest one it has seen. Extracts may
# arrive late by any margin, so practically no age is too old.
ANY_AGE = {"maxFileAge": "36500d"}


def extract_stream(spark: SparkSession, table: str, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame of the extract files of ``table`` arriving in ``folder``, with their file name."""
    reader = spark.readStream.schema(raw_schema(table)).options(**csv_options(table), **ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.csv(folder).withColumn(SOURCE_FILE, F.col("_metadata.file_path"))


def start_file_ingest(spark: SparkSession, table: str, folder: str, target: str, checkpoint: str,
                      max_files_per_trigger: int | None = None, processing_time: str | None = None) -> StreamingQuery:
    """Start appending the extract files of ``folder`` to the Parquet table at ``target``.

    With ``processing_time`` the query keeps watching the folder; otherwise it
    drains what is there (``availableNow``) and stops.
    """
    stream = extract_stream(spark, table, folder, max_files_per_trigger)
    writer = (stream.writeStream.format("parquet").option("path", target)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    return writer.start()


def run_until(query: StreamingQuery, max_batches: int | None = None) -> None:
    """Wait for a drain query to finish, or stop it after ``max_batches`` micro-batches."""
    if max_batches is None:
        query.awaitTermination()
        return
    first = None
    while query.isActive:
        progress = query.lastProgress
        if progress is not None:
            # Batch numbers go on from run to run; the first one seen may already be this run's second.
            first = query.recentProgress[0]["batchId"] if first is None else first
            if progress["batchId"] - first + 1 >= max_batches:
                break
        query.awaitTermination(0.1)
    if query.exception() is not None:
        raise query.exception()
    query.stop()


def ingested_table(spark: SparkSession, table: str, target: str) -> DataFrame:
    """The ingested raw table at ``target`` with its declared text columns only."""
    return spark.read.parquet(target).select(*RAW_COLUMNS[table])
