"""File system operations that Spark's readers and writers do not provide.

They use the Hadoop FileSystem API, so paths resolve the same way as they do in Spark.
"""

from __future__ import annotations

from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from loadstone.session import scratch_folder, override_setting


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.exists(path)


def get_qualified_uri(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI, so that other clients resolve the same location."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.makeQualified(path).toUri().toASCIIString()


def get_size_bytes(spark: SparkSession, location: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.getContentSummary(path).getLength()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths of the files and directories that match a glob pattern."""
    fs, path = _get_fs_and_path(spark, pattern)
    return [match.getPath().toString() for match in fs.globStatus(path) or ()]


def make_folder(spark: SparkSession, location: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, path = _get_fs_and_path(spark, location)
    fs.mkdirs(path)


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small text file."""
    fs, path = _get_fs_and_path(spark, location)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_file_atomically(spark: SparkSession, location: str, text: str) -> None:
    """Write a small text file atomically, raising `FileExistsError` if it already exists."""
    fs, path = _get_fs_and_path(spark, location)
    temp_path = path.suffix(f".{uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(path) or not fs.rename(temp_path, path):
        raise FileExistsError(location)


class TemporaryTables:
    """Intermediate results, materialized in new scratch directories that `close` deletes."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._made: list[str] = []

    def hold(self, rows: DataFrame, rows_per_file: int = 0) -> DataFrame:
        """Materialize `rows` as Parquet and read them back, so Spark plans with their real size."""
        folder = scratch_folder(self._spark, "held")
        rows.write.option("maxRecordsPerFile", rows_per_file).parquet(
            folder, compression="zstd"
        )
        self._made.append(folder)
        return self._spark.read.schema(rows.schema).parquet(folder)

    def settle(self, rows: DataFrame) -> DataFrame:
        """Materialize `rows` and clean up their shuffle files, which are no longer needed."""
        cleanup_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
        with override_setting(self._spark, cleanup_key, "true"):
            return self.hold(rows)

    def supersede(self, rows: DataFrame) -> DataFrame:
        """Materialize `rows` and delete all earlier tables, e.g. to checkpoint a loop iteration."""
        latest_df = self.hold(rows)
        self._remove(len(self._made) - 1)
        return latest_df

    def close(self) -> None:
        """Delete the directories created by `hold`."""
        self._remove(len(self._made))

    def _remove(self, count: int) -> None:
        for _ in range(count):
            fs, path = _get_fs_and_path(self._spark, self._made.pop(0))
            fs.delete(path, True)


def held(rows: DataFrame) -> DataFrame:
    """Materialize `rows` in a scratch table that is not cleaned up, so it can be read later."""
    return TemporaryTables(rows.sparkSession).settle(rows)


def _get_fs_and_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
