"""Reading a large CSV extract with many tasks, although quoted fields may hold line breaks.

A task that starts in the middle of a file can't see whether it is inside a quoted
field. So each line is first told, by patterns, whether a quoted field is open at
its end, both if it starts a record and if it starts inside such a field. Where no
line that starts a record leaves a field open, every line is a record and Spark's
reader may split the file. Otherwise the lines are put on storage, so that their cuts
stay as they are, and each run of lines reports its effect on the open field in one row.
From these follows how each run starts; then all runs put their records together at
once, and only records that lie across two runs or more are joined between tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# All repeats are possessive, so matching takes one pass and no recursion, however long the text.
_INSIDE = r'[^"]*+(?:""[^"]*+)*+'
_FIELDS = rf'(?:(?:"{_INSIDE}"[^,]*+|[^",][^,]*+|),)*+'
OPEN_FROM_RECORD = rf'\A{_FIELDS}"{_INSIDE}\z'
OPEN_FROM_FIELD = rf'\A{_INSIDE}(?:\z|"[^,]*+,{_FIELDS}"{_INSIDE}\z)'


def read_large_extract(spark: SparkSession, path: str, schema: T.StructType, options: dict[str, str]) -> DataFrame:
    """The rows of one extract file, as Spark's reader gives them with ``multiLine``, read by many tasks."""
    lines = spark.read.text(path, lineSep="\n")
    value = F.col("value")
    broken, returns = lines.agg(F.max(value.rlike(OPEN_FROM_RECORD)), F.max(value.contains("\r"))).first()
    if not broken and not returns:
        return spark.read.schema(schema).options(**{**options, "multiLine": "false", "lineSep": "\n"}).csv(path)
    kept = lines.select(value, F.col("_metadata.file_block_start").alias("run"), value.rlike(OPEN_FROM_RECORD).alias("from_record"),
                        value.rlike(OPEN_FROM_FIELD).alias("from_field")).checkpoint()
    starts = _starts(kept.select("run", "from_record", "from_field").mapInArrow(
        _effects, "run long, from_record boolean, from_field boolean, ends_record boolean, ends_field boolean").collect())
    records = kept.mapInArrow(_records(starts, whole=True), "value string, began long, run long").select("value")
    cut = [run for run, began in starts.items() if began is not None]
    if cut:
        pieces = kept.where(F.col("run").isin(sorted({*cut, *(starts[run] for run in cut)}))).mapInArrow(
            _records(starts, whole=False), "value string, began long, run long")
        joined = pieces.groupBy("began").agg(F.array_sort(F.collect_list(F.struct("run", "value"))).alias("pieces"))
        records = records.unionByName(joined.select(F.array_join("pieces.value", "\n").alias("value")))
    record = F.col("value")
    if lines.first().value.endswith("\r"):  # then CRLF ends a line, and Spark's reader gives LF for it inside fields as well
        record = F.regexp_replace(F.regexp_replace(record, r"\r\z", ""), "\r\n", "\n")
    return records.select(record.alias("value")).where("value != ''").select(
        F.from_csv("value", schema.simpleString()[len("struct<"):-1].replace(":", " "), options).alias("row")).select("row.*")


def _after(inside: bool, from_record: np.ndarray, from_field: np.ndarray) -> np.ndarray:
    """Whether a quoted field is open after each line, if one is open before the first line or not."""
    at = np.arange(len(from_record))
    fixed = np.maximum.accumulate(np.where(from_record == from_field, at, -1))  # the last line whose end doesn't depend on its start
    flips = np.cumsum(from_record & ~from_field)
    base = np.where(fixed < 0, inside, from_record[fixed])
    return base ^ ((flips - np.where(fixed < 0, 0, flips[fixed])) % 2 == 1)


def _flags(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return tuple(batch.column(name).to_numpy(zero_copy_only=False) for name in ("from_record", "from_field"))


def _effects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For a run of lines, by how it starts: whether a field is open at its end, and whether any record ends in it."""
    run, state, ends = None, [False, True], [False, False]
    for batch in batches:
        if batch.num_rows:
            run = batch.column("run")[0].as_py() if run is None else run
            for i in (0, 1):
                after = _after(state[i], *_flags(batch))
                state[i], ends[i] = bool(after[-1]), ends[i] or not after.all()
    if run is not None:
        yield pa.RecordBatch.from_pydict(dict(zip(
            ("run", "from_record", "from_field", "ends_record", "ends_field"), ([x] for x in (run, *state, *ends)))))


def _starts(effects: list[T.Row]) -> dict[int, int | None]:
    """For each run of lines the run in which the record open at its start began, or none."""
    starts, began = {}, None
    for run, from_record, from_field, ends_record, ends_field in sorted(effects):
        starts[run] = began
        is_open, ends = (from_record, ends_record) if began is None else (from_field, ends_field)
        began = None if not is_open else run if began is None or ends else began
    return starts


def _records(starts: dict[int, int | None], whole: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Puts lines together to records: those that lie whole in a run, without the header, or the pieces of others."""
    def out(values: pa.Array, began: int | None, run: int) -> pa.RecordBatch:
        n = len(values)
        return pa.RecordBatch.from_arrays([values, pa.array([began] * n, pa.int64()), pa.array([run] * n, pa.int64())], ["value", "began", "run"])

    def put_together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run, began, rest, header = None, None, None, False
        for batch in batches:
            if not batch.num_rows:
                continue
            if run is None:
                run = batch.column("run")[0].as_py()
                began, inside, header = starts[run], starts[run] is not None, run == 0
            after = _after(inside, *_flags(batch))
            inside, lines, last = bool(after[-1]), batch.column("value"), np.flatnonzero(~after) + 1
            if rest is not None:
                lines, last = pa.concat_arrays([rest, lines]), last + 1
            end = int(last[-1]) if len(last) else 0
            found = _join(lines.slice(0, end), [0, *last])
            rest = _join(lines.slice(end), [0, len(lines) - end]) if end < len(lines) else None
            if began is not None and len(found):
                if not whole:
                    yield out(found.slice(0, 1), began, run)
                found, began = found.slice(1), None
            if header:
                found = found.filter(pc.invert(pc.is_in(found, pa.array(["", "\r"], found.type))))
                header, found = not len(found), found.slice(1)
            if whole:
                yield out(found, None, run)
        if rest is not None and not whole:
            yield out(rest, run if began is None else began, run)

    return put_together


def _join(lines: pa.Array, offsets: list[int]) -> pa.Array:
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), lines), "\n")
