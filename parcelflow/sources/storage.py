"""Hadoop file system helpers and scratch tables in the cluster's shared storage."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from contextvars import ContextVar
from functools import cache
from typing import Any

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from parcelflow.settings import configured

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def _resolve_hadoop_path(context: SparkContext, path: str) -> tuple[Any, Any]:
    hadoop_path = context._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(context._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark.sparkContext, path)
    return file_system.exists(hadoop_path)


def fingerprint(spark: SparkSession, path: str) -> tuple[str, int, int]:
    """Return the path, size and modification time of a file or folder, for change detection."""
    file_system, hadoop_path = _resolve_hadoop_path(spark.sparkContext, path)
    size = file_system.getContentSummary(hadoop_path).getLength()
    return path, size, file_system.getFileStatus(hadoop_path).getModificationTime()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the files and folders that match a glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(spark.sparkContext, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    ]


def write_line(spark: SparkSession, path: str, line: str = "") -> None:
    """Write a one-line file, such as a marker or a short report."""
    file_system, hadoop_path = _resolve_hadoop_path(spark.sparkContext, path)
    with closing(file_system.create(hadoop_path, True)) as stream:
        stream.write(f"{line}\n".encode())


def read_first_line(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = _resolve_hadoop_path(spark.sparkContext, path)
    java_io = spark.sparkContext._jvm.java.io
    with closing(file_system.open(hadoop_path)) as stream:
        return (
            java_io.BufferedReader(
                java_io.InputStreamReader(stream, "UTF-8")
            ).readLine()
            or ""
        )


def read_first_bytes(spark: SparkSession, path: str, num_bytes: int) -> bytes:
    file_system, hadoop_path = _resolve_hadoop_path(spark.sparkContext, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readNBytes(num_bytes))


def shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if folder:
        return folder
    if not re.fullmatch(r"local(\[.*\])?", context.master):
        raise ValueError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="parcelflow-"))
    return context.getCheckpointDir()


@cache
def _create_application_folder(context: SparkContext, parent: str) -> str:
    """Create a scratch folder for this application that is deleted on exit."""
    path = f"{parent.rstrip('/')}/parcelflow-{uuid.uuid4().hex}"
    file_system, hadoop_path = _resolve_hadoop_path(context, path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return path


def scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the shared folder, valid for the lifetime of the application."""
    return f"{_create_application_folder(spark.sparkContext, shared_folder(spark))}/{uuid.uuid4().hex}"


_scope: ContextVar[list[ScratchTable] | None] = ContextVar(
    "scratch_scope", default=None
)


class ScratchTable:
    """A temporary folder for one intermediate table.

    It is deleted when `release` is called, when the `scratch_scope` it was created in ends, or
    when the application exits.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._path = scratch_path(spark)
        if (tables := _scope.get()) is not None:
            tables.append(self)

    def fill(self, df: DataFrame) -> DataFrame:
        """Write `df` and return a DataFrame backed by the written files."""
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
        )
        writer.parquet(self._path)
        return self._spark.read.schema(df.schema).parquet(self._path)

    def release(self) -> None:
        file_system, hadoop_path = _resolve_hadoop_path(
            self._spark.sparkContext, self._path
        )
        file_system.delete(hadoop_path, True)


class BucketedTable(ScratchTable):
    """A scratch table hash-bucketed by a key, so that grouping by that key needs no shuffle."""

    def __init__(self, spark: SparkSession, key: str, num_buckets: int) -> None:
        super().__init__(spark)
        self.key = key
        self.buckets = min(
            num_buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
        )

    def fill(self, df: DataFrame) -> DataFrame:
        """Write `df` and return a DataFrame backed by the written files.

        Spark reads bucketing metadata only from the catalog, so the folder is registered as an
        external table until the DataFrame is resolved. Dropping the table leaves the files intact.
        """
        table_name = f"parcelflow_{uuid.uuid4().hex}"
        writer = df.write.bucketBy(self.buckets, self.key)
        # With this setting, a task sorts by bucket only if it encounters more than one bucket.
        with configured(self._spark, {"spark.sql.maxConcurrentOutputFileWriters": 2}):
            writer.saveAsTable(table_name, format="parquet", path=self._path)
        try:
            return self._spark.table(table_name)
        finally:
            self._spark.sql(f"DROP TABLE {table_name}")


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, release the scratch tables that this thread created inside the block."""
    tables: list[ScratchTable] = []
    token = _scope.set(tables)
    try:
        yield
    finally:
        _scope.reset(token)
        for table in tables:
            table.release()


def materialise(df: DataFrame) -> DataFrame:
    """Compute `df` once and truncate its lineage. The result survives executor loss."""
    return ScratchTable(df.sparkSession).fill(df)


def observe_metrics(
    df: DataFrame, metrics: Mapping[str, Column]
) -> tuple[DataFrame, Observation]:
    """Attach aggregate metrics to be computed during the next action, without an extra scan."""
    observation = Observation()
    metric_exprs = [metric.alias(name) for name, metric in metrics.items()]
    return df.observe(observation, *metric_exprs), observation


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
