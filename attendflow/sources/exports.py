"""Raw CSV exports: numbering their records in file order and landing them.

An export has a header and no column that tells a record's position. Large
files are read in blocks by many tasks, and a record may run over several
lines inside quotes, so a record's number follows from two passes:

1. per block, the quotes and the possible record starts are counted, once for
   a block that begins outside quotes and once for one that begins inside;
2. a running sum over the few blocks of a file says which case holds and how
   many records came before, which numbers every line on its own.

The lines are then shuffled once, to the batch that their record belongs to.
"""

from __future__ import annotations

import csv
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from attendflow.schema import APPOINTMENTS, RAW_COLUMNS, RAW_SCHEMA
from attendflow.sources.landing import is_landed, read_landed, tasks_for, write_delivery
from attendflow.sources.tables import materialize

# Names of the raw columns in an export's header.
EXPORT_NAMES = {
    "PatientId": "patient_id",
    "AppointmentID": "appointment_id",
    "Gender": "gender",
    "ScheduledDay": "scheduled_day",
    "AppointmentDay": "appointment_day",
    "Age": "age",
    "Neighbourhood": "neighbourhood",
    "Scholarship": "scholarship",
    "Hipertension": "hipertension",
    "Diabetes": "diabetes",
    "Alcoholism": "alcoholism",
    "Handcap": "handcap",
    "SMS_received": "sms_received",
    "No-show": "no_show",
}

# A line is hardly ever shorter.
LINE_BYTES = 100

LINE_SCHEMA = "value string, block bigint, line bigint, outside bigint, inside bigint, quotes bigint"


def _lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of a file, with the position where the block that holds them begins."""
    try:
        lines = spark.read.option("lineSep", "\n").text(path)
    except AnalysisException as err:
        raise FileNotFoundError(f"export {path} is logged but cannot be read") from err
    return lines.select("value", F.col("_metadata.file_block_start").alias("block"))


def _tasks(spark: SparkSession, path: str) -> int | None:
    """Number of tasks to deal the records of a file out to."""
    first = spark.read.text(path).select("_metadata.file_size").first()
    return tasks_for(spark, first[0] // LINE_BYTES) if first else None


def _counted_lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add to each line its place in its block and running counts of quotes and record starts.

    ``outside`` counts the lines so far before which the block holds an even
    number of quotes: these start a record if the block begins outside quotes.
    ``inside`` counts the others, which do if it begins inside.
    """
    block, line, even, odd, quotes = None, 0, 0, 0, 0
    for batch in batches:
        own = pc.count_substring(batch["value"], '"').to_numpy(zero_copy_only=False).astype(np.int64)
        blocks = batch["block"].to_numpy(zero_copy_only=False)
        starts = [0, *(np.flatnonzero(blocks[1:] != blocks[:-1]) + 1), len(blocks)]
        for start, end in zip(starts, starts[1:]):
            if start == end:
                continue
            if blocks[start] != block:
                block, line, even, odd, quotes = blocks[start], 0, 0, 0, 0
            upto = quotes + np.cumsum(own[start:end])
            before_even = (upto - own[start:end]) % 2 == 0
            outside, inside = even + np.cumsum(before_even), odd + np.cumsum(~before_even)
            lines = line + np.arange(end - start)
            part = batch.slice(start, end - start)
            columns = [part["value"], part["block"], *(pa.array(c, pa.int64()) for c in (lines, outside, inside, upto))]
            yield pa.RecordBatch.from_arrays(columns, ["value", "block", "line", "outside", "inside", "quotes"])
            line, even, odd, quotes = line + end - start, int(outside[-1]), int(inside[-1]), int(upto[-1])


def _header(lines: DataFrame, path: str) -> tuple[list[str], bool]:
    """Raw column names in the order of the file, and whether its lines end in CR LF."""
    first = lines.where(F.col("block") == 0).first()
    text = first["value"].removeprefix("\ufeff") if first else ""
    names = next(csv.reader([text.removesuffix("\r")]), [])
    wrong = [n for n in names if n not in EXPORT_NAMES]
    missing = [n for n in EXPORT_NAMES if n not in names]
    repeated = sorted({n for n in names if names.count(n) > 1})
    if wrong or missing or repeated:
        raise ValueError(f"header of {path}: unknown {wrong}, missing {missing}, repeated {repeated}")
    return [EXPORT_NAMES[n] for n in names], text.endswith("\r")


def numbered_records(spark: SparkSession, path: str, size: int = APPOINTMENTS.batch_size) -> DataFrame:
    """``line_no`` (from 0, in file order), ``batch_no`` and the text of every record of an export."""
    counted = _lines(spark, path).mapInArrow(_counted_lines, LINE_SCHEMA)
    # One row per block of the file.
    earlier = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = counted.groupBy("block").agg(*(F.max(c).alias(c) for c in ("outside", "inside", "quotes")))
    blocks = blocks.withColumn("open", F.coalesce(F.sum("quotes").over(earlier), F.lit(0)) % 2 == 1)
    starts = F.when(F.col("open"), F.col("inside")).otherwise(F.col("outside"))
    blocks = materialize(blocks.withColumn("earlier", F.coalesce(F.sum(starts).over(earlier), F.lit(0))))
    if blocks.agg(F.sum("quotes") % 2).first()[0]:
        raise ValueError(f"{path}: a quote is never closed")
    started = F.when(F.col("open"), F.col("inside")).otherwise(F.col("outside"))
    # The header is record -1.
    record = (F.col("earlier") + started - 2).alias("line_no")
    placed = counted.join(blocks.select("block", "open", "earlier"), "block").select(record, "block", "line", "value")
    placed = placed.where(F.col("line_no") >= 0).withColumn("batch_no", (F.floor(F.col("line_no") / size) + 1).cast("int"))
    parts = F.array_sort(F.collect_list(F.struct("block", "line", "value")))
    tasks = _tasks(spark, path)
    dealt = placed.repartition(tasks, "batch_no") if tasks else placed.repartition("batch_no")
    whole = dealt.groupBy("batch_no", "line_no").agg(parts.alias("parts"))
    return whole.select("line_no", "batch_no", F.array_join("parts.value", "\n").alias("record"))


def read_export(spark: SparkSession, path: str, size: int = APPOINTMENTS.batch_size) -> DataFrame:
    """``line_no``, ``batch_no`` and the raw columns of an export, text kept exactly.

    Columns are matched by header name. A wrong header fails at once; a record
    that does not fit the columns or their types fails the job that reads it.
    Both errors name the file. An empty field is NULL, ``""`` is empty text.
    """
    names, crlf = _header(_lines(spark, path), path)
    types = {f.name: f.dataType.simpleString() for f in RAW_SCHEMA.fields}
    schema = ", ".join(f"{n} {types[n]}" for n in names) + ", _bad string"
    options = {
        "mode": "PERMISSIVE",
        "columnNameOfCorruptRecord": "_bad",
        "escape": '"',
        "multiLine": "true",  # keeps line breaks inside quotes as they are
        # Stands for an empty field; no text equals it.
        "nullValue": uuid.uuid4().hex,
    }
    text = F.regexp_replace("record", "\r\\z", "") if crlf else F.col("record")
    parsed = numbered_records(spark, path, size).withColumn("record", text).withColumn("r", F.from_csv("record", schema, options))
    message = F.concat(F.lit(f"{path}: record "), "line_no", F.lit(" does not fit the columns: "), F.left("record", F.lit(200)))
    checked = F.when(F.col("r._bad").isNull() & (F.col("record") != ""), F.col("line_no")).otherwise(F.raise_error(message).cast("bigint"))
    return parsed.select(checked.alias("line_no"), "batch_no", *(F.col(f"r.{c}").alias(c) for c in RAW_COLUMNS))


def land_exports(
    spark: SparkSession, exports: str, deliveries: DataFrame, landed_root: str, size: int = APPOINTMENTS.batch_size
) -> list[int]:
    """Land every logged export that has not landed yet; returns their delivery ids.

    ``deliveries`` has one row per export with ``delivery_id``, ``file_name``
    and ``received_at``. Each delivery lands as a whole, so a run that stops
    half-way leaves complete deliveries only, and the next one does the rest.
    """
    landed = []
    for row in deliveries.orderBy("received_at", "delivery_id").collect():
        if not is_landed(spark, landed_root, row.delivery_id):
            path = f"{exports.rstrip('/')}/{row.file_name}"
            write_delivery(spark, read_export(spark, path, size), landed_root, row.delivery_id, _tasks(spark, path))
            landed.append(row.delivery_id)
    return landed


def load_exports(spark: SparkSession, exports: str, deliveries: DataFrame, landed_root: str) -> DataFrame:
    """Land new exports; returns the lines of all landed deliveries as the ingest reads them."""
    land_exports(spark, exports, deliveries, landed_root)
    return read_landed(spark, landed_root).select("delivery_id", "line_no", "batch_no", *RAW_COLUMNS)
