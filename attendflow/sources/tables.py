"""Parquet tables of a data folder, and scratch folders for job outputs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def shared_root(spark: SparkSession) -> str:
    """Shared folder for intermediate tables: the session's checkpoint folder.

    On a cluster this must be set (``spark.checkpoint.dir``) to storage every
    executor can reach. Only a local-mode session without it gets a fresh
    temporary folder, which also becomes its checkpoint folder.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder on a cluster"
            )
        root = tempfile.mkdtemp(prefix="attendflow-")
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage (reliable checkpoint).

    For an intermediate table read by several branches of a plan: without it
    each branch would rescan and recompute the input. The files go to the
    session's checkpoint folder, which survives the loss of executors.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A folder path no other run uses, under the shared root."""
    return f"{shared_root(spark)}/attendflow/{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists on the path's file system."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(conf).exists(p))


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small marker file (overwriting it) on the path's file system."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    out = p.getFileSystem(conf).create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder to a path that does not exist yet."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    source_path, target_path = jvm.org.apache.hadoop.fs.Path(source), jvm.org.apache.hadoop.fs.Path(target)
    fs = source_path.getFileSystem(conf)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise FileExistsError(f"cannot move {source} to {target}")


def read_marker(spark: SparkSession, path: str) -> str:
    """The text of a marker file."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    file = p.getFileSystem(conf).open(p)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(file, "UTF-8")
    finally:
        file.close()


def table_version(spark: SparkSession, folder: str, *names: str) -> tuple:
    """Path, size and time of change of the files of ``<folder>/<name>.parquet``."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    files = []
    for name in names:
        p = jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{name}.parquet")
        for file in p.getFileSystem(conf).listStatus(p):
            files.append((str(file.getPath()), file.getLen(), file.getModificationTime()))
    return tuple(sorted(files))


def data_files(spark: SparkSession, folder: str) -> list[tuple[str, int]]:
    """Path and size of every Parquet file below a folder."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(folder)
    files, found = p.getFileSystem(conf).listFiles(p, True), []
    while files.hasNext():
        file = files.next()
        if file.getPath().getName().endswith(".parquet"):
            found.append((str(file.getPath()), file.getLen()))
    return found


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names directly inside a folder (empty if it does not exist)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(folder)
    fs = p.getFileSystem(conf)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))
