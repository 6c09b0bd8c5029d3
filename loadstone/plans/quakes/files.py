"""Seismic CSV file I/O: stage a landing folder and export the catalog partitioned by year."""

from __future__ import annotations

from http import HTTPStatus

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadstone.functions.values import finite_or_null, coalesce_unknown
from loadstone.plans.quakes.responses import QUAKE_CSV, staged_rows
from loadstone.session import cached, run_concurrently
from loadstone.sources.csv_files import read_csv, write_csv
from loadstone.sources.warehouse import Warehouse
from loadstone.tables import QUAKE_FIELDS, Table

FILE_STAGE = Table("quake_file_stage", "stage", "quake_files")
FILE_LIST = Table("quake_file_list", "stage", FILE_STAGE.group)

_DATE_IN_FILE_NAME = r"(\d{4}-\d\d-\d\d)[^/]*$"


def read_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read a folder's CSV files into the response schema used by all seismic loads.

    The logical date is parsed from the file name, e.g. `2024-01-10_17.csv`. Each file is identified
    by its path, also returned as `source_file`. Files that are not valid UTF-8 have a null body.
    """
    raw_df = spark.read.text(
        folder, wholetext=True, pathGlobFilter="*.csv", recursiveFileLookup=True
    )
    path = F.col("_metadata.file_path")
    responses = raw_df.select(
        F.xxhash64(path).alias("request_id"),
        F.col("_metadata.file_modification_time").alias("fetched_at"),
        F.regexp_extract(path, _DATE_IN_FILE_NAME, 1)
        .try_cast("date")
        .alias("logical_date"),
        F.lit(None).cast("int").alias("probe_year"),
        F.lit(HTTPStatus.OK.value).alias("http_status"),
        F.try_validate_utf8("value").alias("body"),
        path.alias("source_file"),
    )
    # Rebalance because each scan task reads only a few dozen files, too few for a decoding task.
    return responses.hint("rebalance")


def stage_folder(folder: str, warehouse: Warehouse) -> None:
    """Stage a folder's CSV files, parsing each with its own header, and flag malformed files.

    Writes the rows and their `source_file` to `FILE_STAGE`, and one row per file with a `malformed`
    flag to `FILE_LIST`.
    """
    files = read_folder(warehouse.spark, folder)
    lineage_columns = ["source_file", "logical_date"]
    with (
        cached(
            QUAKE_CSV.with_rows(files).select(*lineage_columns, "rows")
        ) as decoded_df,
        warehouse.load(FILE_STAGE.group) as load,
    ):
        file_list_df = decoded_df.select(
            *lineage_columns, F.isnull("rows").alias("malformed")
        )
        run_concurrently(
            load.spark,
            lambda: load.replace(FILE_STAGE, staged_rows(decoded_df, lineage_columns)),
            lambda: load.replace(FILE_LIST, file_list_df),
        )


def summarize_staged_folder(warehouse: Warehouse) -> DataFrame:
    """Summarize the most recently staged folder by logical date."""
    snapshot = warehouse.snapshot(FILE_STAGE.group)
    file_stats = (
        snapshot.read(FILE_LIST)
        .groupBy("logical_date")
        .agg(
            F.count("*").alias("files"),
            F.count_if("malformed").alias("malformed_files"),
        )
    )
    row_stats = (
        snapshot.read(FILE_STAGE)
        .groupBy("logical_date")
        .agg(
            F.count("*").alias("staged_rows"),
            F.count_distinct("id").alias("events"),
            F.max(finite_or_null("mag")).alias("max_mag"),
            F.sum(F.length("place")).alias("place_chars"),
        )
    )
    join_condition = file_stats["logical_date"].eqNullSafe(row_stats["logical_date"])
    summary = file_stats.join(row_stats, join_condition, "left").drop(
        row_stats["logical_date"]
    )
    return summary.fillna(0, ["staged_rows", "events", "place_chars"])


def export_catalog(catalog: DataFrame, folder: str) -> None:
    """Write events and their details to a new folder as feed-format CSV, partitioned by year."""
    select_exprs = (f"`{field.stored}` AS `{field.header}`" for field in QUAKE_FIELDS)
    year = coalesce_unknown(F.year("time").cast("string"))
    write_csv(
        catalog.selectExpr(*select_exprs).withColumn("year", year),
        folder,
        partition_by="year",
    )


def read_exported_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Read an exported catalog with the target column names and the `year` partition column."""
    schema_ddl = ", ".join(
        f"`{field.header}` {field.stored_type}" for field in QUAKE_FIELDS
    )
    exported_df = read_csv(spark, folder, f"{schema_ddl}, year string")
    return exported_df.toDF(*(field.stored for field in QUAKE_FIELDS), "year")
