"""Utilities for paths and intermediate tables on the cluster's shared file system."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SCRATCH_CODEC = "zstd"

# Callback that materializes a DataFrame: `materialize` or `Workspace.materialize`.
Materialiser = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class SharedPath:
    """A file or directory on any file system accessible to the Spark session."""

    spark: SparkSession
    uri: str

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self.spark, child(self.uri, name))

    def qualified(self) -> SharedPath:
        """Return the fully qualified path, including the file system scheme."""
        fs, path = self._hadoop()
        return SharedPath(self.spark, fs.makeQualified(path).toString())

    def exists(self) -> bool:
        """Return whether the path exists. Glob patterns are supported."""
        fs, path = self._hadoop()
        return bool(fs.globStatus(path))

    def is_file(self) -> bool:
        fs, path = self._hadoop()
        return fs.isFile(path)

    def child_names(self) -> list[str]:
        fs, path = self._hadoop()
        statuses = fs.listStatus(path) if fs.exists(path) else []
        return [status.getPath().getName() for status in statuses]

    def data_files(self) -> Iterator[tuple[SharedPath, int]]:
        """Recursively yield the path and size in bytes of each file that Spark would read."""
        fs, path = self._hadoop()

        def walk(status: Any) -> Iterator[tuple[SharedPath, int]]:
            if status.isDirectory():
                for child_status in fs.listStatus(status.getPath()):
                    if not child_status.getPath().getName().startswith(("_", ".")):
                        yield from walk(child_status)
            elif status.getLen() and not status.getPath().getName().startswith(
                ("_", ".")
            ):
                yield SharedPath(
                    self.spark, status.getPath().toString()
                ), status.getLen()

        for match in fs.globStatus(path) or []:
            yield from walk(match)

    def parquet_columns(self) -> dict[str, str] | None:
        """Return each column's Parquet type from the footer, or None if the file is not Parquet."""
        parquet = self.spark._jvm.org.apache.parquet
        metadata_filter = (
            parquet.format.converter.ParquetMetadataConverter.SKIP_ROW_GROUPS
        )
        fs, path = self._hadoop()
        try:
            footer = parquet.hadoop.ParquetFileReader.readFooter(
                fs.getConf(), path, metadata_filter
            )
        except Py4JJavaError as error:
            if "is not a Parquet file" in str(error):
                return None
            raise

        def get_type_name(field: Any) -> str:
            if not field.isPrimitive():
                return "GROUP"
            return (
                field.getLogicalTypeAnnotation() or field.getPrimitiveTypeName()
            ).toString()

        return {
            f.getName(): get_type_name(f)
            for f in footer.getFileMetaData().getSchema().getFields()
        }

    def rename(self, target: SharedPath) -> None:
        fs, path = self._hadoop()
        if not fs.rename(path, target._hadoop()[1]):
            raise OSError(f"Cannot rename {self.uri} to {target.uri}")

    def usage(self) -> tuple[int, int]:
        """Return the directory's file count and total size in bytes."""
        fs, path = self._hadoop()
        summary = fs.getContentSummary(path)
        return summary.getFileCount(), summary.getLength()

    def make_folder(self) -> None:
        fs, path = self._hadoop()
        fs.mkdirs(path)

    def write_note(self, text: str) -> None:
        """Write a small text file to this path, overwriting any existing file."""
        fs, path = self._hadoop()
        stream = fs.create(path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_note(self) -> str | None:
        fs, path = self._hadoop()
        if not fs.exists(path):
            return None
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def _hadoop(self) -> tuple[Any, Any]:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.uri)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


def child(folder: str, name: str) -> str:
    """Join `folder` and `name` into a path."""
    return f"{folder.rstrip('/')}/{name}"


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a scratch directory that all executors can access, deleted on application exit."""
    folder = child(_get_shared_folder(spark), f"tipsight-{purpose}-{uuid.uuid4().hex}")
    fs, path = SharedPath(spark, folder)._hadoop()
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return folder


def materialize(frame: DataFrame) -> DataFrame:
    """Write a DataFrame to a temporary Parquet table on shared storage and read it back.

    Unlike a cache, the table survives executor loss and supports column pruning for each reader.
    It is kept until the application exits. Use a `Workspace` for shorter-lived tables.
    """
    return store(
        frame,
        child(create_scratch_folder(frame.sparkSession, "table"), "rows"),
        _SCRATCH_CODEC,
    )


class Workspace:
    """A scratch directory for a job's intermediate tables, deleted when its `with` block exits."""

    def __init__(self, spark: SparkSession) -> None:
        self._folder = SharedPath(spark, create_scratch_folder(spark, "work"))

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.close()

    def materialize(self, frame: DataFrame) -> DataFrame:
        """Materialize a DataFrame. The result is readable until the workspace is closed."""
        return store(frame, (self._folder / uuid.uuid4().hex).uri, _SCRATCH_CODEC)

    def close(self) -> None:
        fs, path = self._folder._hadoop()
        fs.delete(path, True)
        fs.cancelDeleteOnExit(path)


def store(frame: DataFrame, location: str, codec: str | None = None) -> DataFrame:
    """Overwrite the Parquet table at `location` with a DataFrame and read it back."""
    frame.write.parquet(location, mode="overwrite", compression=codec)
    return frame.sparkSession.read.schema(frame.schema).parquet(location)


def release_shuffle_files(spark: SparkSession) -> None:
    """Trigger JVM garbage collection so that Spark cleans up unreferenced shuffle files.

    Spark deletes them only after their plans are garbage collected, which can take 30 minutes.
    Until then, a multi-step job would need disk space for the shuffle output of every step.
    """
    spark._jvm.System.gc()


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    return _get_local_temp_folder()


@cache
def _get_local_temp_folder() -> str:
    return f"file://{tempfile.mkdtemp(prefix='tipsight-')}"
