"""Read and write plain `NAME.parquet` tables: landing zone feeds and pre-existing targets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadstone.session import configure_session
from loadstone.sources import filesystem
from loadstone.tables import Table


def table_path(folder: str, table: Table) -> str:
    """Return the path of a table's file or directory."""
    return f"{folder}/{table.name}.parquet"


def create_empty_df(spark: SparkSession, table: Table) -> DataFrame:
    """Return an empty DataFrame with the table's declared schema."""
    null_exprs = ", ".join(
        f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in table.columns.items()
    )
    return spark.sql(f"SELECT {null_exprs} LIMIT 0")


def read_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read a table with its declared schema."""
    return (
        configure_session(spark)
        .read.schema(table.ddl)
        .parquet(table_path(folder, table))
    )


def has_landed(spark: SparkSession, folder: str, table: Table) -> bool:
    """Return whether a feed's table exists in the landing directory."""
    return filesystem.exists(spark, table_path(folder, table))


def read_landed(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read a feed's landed data, or return an empty DataFrame before its first fetch."""
    if has_landed(spark, folder, table):
        return read_table(spark, folder, table)
    return create_empty_df(configure_session(spark), table)


def read_stream(
    spark: SparkSession, folder: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a streaming file source."""
    reader = configure_session(spark).readStream.schema(table.ddl)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(table_path(folder, table))


def land(rows: DataFrame, folder: str, table: Table) -> None:
    """Append rows to a table."""
    rows.select(*table.columns).write.mode("append").parquet(table_path(folder, table))
