"""Read and write CSV files that round-trip losslessly, except that empty strings become null."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Spark's defaults trim whitespace, escape with backslashes and truncate timestamps to milliseconds.
_LOSSLESS_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

# Multiline CSV files cannot be split across tasks, so limit their size.
ROWS_PER_FILE = 1_000_000


def write_csv(df: DataFrame, path: str, partition_by: str) -> None:
    """Write `df` as CSV to a new directory, partitioned by `partition_by`."""
    writer = df.hint("rebalance", partition_by).write.partitionBy(partition_by)
    writer.options(
        **_LOSSLESS_CSV_OPTIONS, emptyValue="", maxRecordsPerFile=ROWS_PER_FILE
    ).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read `write_csv` output, failing on a header or value that does not match the schema."""
    reader = spark.read.schema(schema).options(**_LOSSLESS_CSV_OPTIONS)
    return reader.csv(path, multiLine=True, enforceSchema=False, mode="FAILFAST")
