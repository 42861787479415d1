"""Landing deliveries as numbered CSV batch files, and reading them back.

Layout: ``<root>/delivery_id=<K>/batch_no=<N>/part-*.csv``. Each batch folder
holds one CSV file with a header line: ``line_no`` followed by the fourteen raw
columns. The batch number is recorded in the folder name, so batch order is
numeric (batch 1000 follows batch 999), and each delivery has its own folder.

``<root>/_manifests/delivery_id=<K>`` names the number of batches of a delivery,
1 to N. It is written last: a delivery is complete when its manifest exists and
all of its batches are there.

Text is written byte for byte: leading and trailing spaces are kept, empty
text is written as ``""`` and NULL as the marker ``\\N``. A text that looks
like the marker gets one more backslash, which reading takes off again.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from attendflow.operators.batching import with_batch_numbers
from attendflow.schema import LANDED_SCHEMA, POSITION, RAW_COLUMNS
from attendflow.sources.tables import list_names, move, path_exists, read_marker, write_marker

NULL_MARKER = "\\N"

CSV_OPTIONS = {
    "header": "true",
    "nullValue": NULL_MARKER,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}

# Schema of a landed folder: the file columns plus the two folder columns.
LANDED_FOLDER_SCHEMA = T.StructType(
    LANDED_SCHEMA.fields
    + [T.StructField("delivery_id", T.IntegerType()), T.StructField("batch_no", T.IntegerType())]
)


# A task sorts about this many lines in memory.
LINES_PER_TASK = 250_000

TEXT_COLUMNS = [field.name for field in LANDED_SCHEMA.fields if isinstance(field.dataType, T.StringType)]


def marked(lines: DataFrame) -> DataFrame:
    """Put a backslash before texts that consist of backslashes and an N."""
    return lines.withColumns(
        {c: F.when(F.col(c).rlike(r"^\\+N\z"), F.concat(F.lit("\\"), c)).otherwise(F.col(c)) for c in TEXT_COLUMNS}
    )


def unmarked(lines: DataFrame) -> DataFrame:
    """Undo ``marked``."""
    return lines.withColumns(
        {c: F.when(F.col(c).rlike(r"^\\{2,}N\z"), F.expr(f"substring({c}, 2)")).otherwise(F.col(c)) for c in TEXT_COLUMNS}
    )


def tasks_for(spark: SparkSession, lines: int) -> int | None:
    """Number of tasks to deal lines out to; ``None`` if the session's own number is enough."""
    wanted = -(-lines // LINES_PER_TASK)
    return wanted if wanted > int(spark.conf.get("spark.sql.shuffle.partitions")) else None


def land_batches(lines: DataFrame, root: str, size: int = 10_000) -> None:
    """Write every line once into its delivery's numbered batch file.

    ``root`` must not exist yet: a new folder per landing leaves no stale
    batch files behind. Each batch is shuffled to one task, so each batch
    folder gets exactly one file, sorted by ``line_no``.
    """
    tasks = tasks_for(lines.sparkSession, lines.count())
    _write_batches(with_batch_numbers(lines, size, tasks=tasks), root, "delivery_id", "batch_no", tasks=tasks)
    for name in list_names(lines.sparkSession, root):
        if name.startswith("delivery_id="):
            write_manifest(lines.sparkSession, root, int(name.split("=")[1]))


def _write_batches(batched: DataFrame, path: str, *folders: str, tasks: int | None = None) -> None:
    dealt = [tasks, *folders] if tasks else folders
    (
        marked(batched).select(POSITION, *RAW_COLUMNS, *folders)
        .repartition(*dealt)
        .sortWithinPartitions(*folders, POSITION)
        .write.mode("errorifexists")
        .options(**CSV_OPTIONS)
        .partitionBy(*folders)
        .csv(path)
    )


def write_delivery(spark: SparkSession, batched: DataFrame, root: str, delivery_id: int, tasks: int | None = None) -> None:
    """Land one delivery, whose lines carry ``batch_no``, beside those landed earlier.

    The files are written aside and moved into place together, so an attempt
    that fails leaves nothing that readers or streams see.
    """
    folder = f"{root.rstrip('/')}/delivery_id={delivery_id}"
    if not path_exists(spark, folder):  # else only the manifest is missing
        aside = f"{root.rstrip('/')}/_attempts/{uuid.uuid4().hex[:12]}"
        _write_batches(batched, aside, "batch_no", tasks=tasks)
        move(spark, aside, folder)
    write_manifest(spark, root, delivery_id)


def landed_batches(spark: SparkSession, root: str, delivery_id: int) -> set[int]:
    """Numbers of the batches that a delivery has so far."""
    names = list_names(spark, f"{root.rstrip('/')}/delivery_id={delivery_id}")
    return {int(n.split("=")[1]) for n in names if n.startswith("batch_no=")}


def write_manifest(spark: SparkSession, root: str, delivery_id: int) -> None:
    """Declare that no more batches of a delivery will land."""
    count = max(landed_batches(spark, root, delivery_id), default=0)
    write_marker(spark, f"{root.rstrip('/')}/_manifests/delivery_id={delivery_id}", str(count))


def expected_batches(spark: SparkSession, root: str, delivery_id: int) -> set[int] | None:
    """The batches that a delivery's manifest names; ``None`` while it has no manifest."""
    path = f"{root.rstrip('/')}/_manifests/delivery_id={delivery_id}"
    return set(range(1, int(read_marker(spark, path)) + 1)) if path_exists(spark, path) else None


def is_landed(spark: SparkSession, root: str, delivery_id: int) -> bool:
    """Whether all batches of a delivery are there."""
    expected = expected_batches(spark, root, delivery_id)
    return expected is not None and expected <= landed_batches(spark, root, delivery_id)


def batch_file_glob(root: str, delivery_id: int | None = None) -> str:
    """Glob of the batch files of a landed folder (or of one delivery in it)."""
    delivery = "*" if delivery_id is None else str(delivery_id)
    return f"{root.rstrip('/')}/delivery_id={delivery}/batch_no=*/*.csv"


def _scan(spark: SparkSession, root: str, delivery_id: int | None = None) -> DataFrame | None:
    if not path_exists(spark, root):
        return None
    try:
        return (
            spark.read.schema(LANDED_FOLDER_SCHEMA)
            .options(**CSV_OPTIONS)
            .option("basePath", root)
            .option("enforceSchema", "false")
            .option("multiLine", "true")
            .option("mode", "FAILFAST")
            .csv(batch_file_glob(root, delivery_id))
        )
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return None
        raise


def read_landed(spark: SparkSession, root: str, delivery_id: int | None = None) -> DataFrame:
    """Read landed batch files with the declared schema.

    Only ``delivery_id=*/batch_no=*/*.csv`` files are read: completion markers,
    checksums, partial ``.csv.tmp`` files, notes and empty folders are never
    listed. Every file's header must name the declared columns in order;
    otherwise the read fails naming the file. A folder without batch files
    reads as an empty table.
    """
    scanned = _scan(spark, root, delivery_id)
    return unmarked(scanned) if scanned is not None else spark.createDataFrame([], LANDED_FOLDER_SCHEMA)


def csv_scan(spark: SparkSession, root: str) -> DataFrame:
    """Landed lines: ``delivery_id``, ``batch_no``, ``line_no`` and the raw columns."""
    return read_landed(spark, root).select(
        F.col("delivery_id").cast("int"), F.col("batch_no").cast("int"), POSITION, *RAW_COLUMNS
    )


def landing_report(spark: SparkSession, root: str) -> DataFrame:
    """Per landed batch: line count and first and last ``line_no``."""
    return (
        read_landed(spark, root)
        .groupBy("delivery_id", "batch_no")
        .agg(
            F.count("*").alias("line_count"),
            F.min(POSITION).alias("first_line_no"),
            F.max(POSITION).alias("last_line_no"),
        )
    )


def batch_discovery(spark: SparkSession, root: str) -> DataFrame:
    """Batch files of a landed folder in numeric batch order, with line counts."""
    scanned = _scan(spark, root)
    if scanned is None:
        return spark.createDataFrame([], "delivery_id int, batch_no int, line_count bigint")
    files = scanned.select("delivery_id", "batch_no", F.col("_metadata.file_path").alias("_file"))
    return (
        files.groupBy("delivery_id", "batch_no", "_file")
        .agg(F.count("*").alias("line_count"))
        .select("delivery_id", "batch_no", "line_count")
        .orderBy("delivery_id", "batch_no")
    )


def batch_manifest(lines: DataFrame, deliveries: DataFrame, size: int = 10_000) -> DataFrame:
    """Per delivery of the log: file name, batch count and line count.

    Batches are consecutive and full except the last, so the batch count is
    ``ceil(lines / size)`` and needs no ranking.
    """
    counts = lines.groupBy("delivery_id").agg(F.count("*").alias("line_count"))
    joined = deliveries.select("delivery_id", "file_name").join(counts, "delivery_id", "left")
    line_count = F.coalesce(F.col("line_count"), F.lit(0)).cast("bigint")
    return joined.select(
        "delivery_id",
        "file_name",
        F.ceil(line_count / F.lit(size)).cast("bigint").alias("batch_count"),
        line_count.alias("line_count"),
    )
