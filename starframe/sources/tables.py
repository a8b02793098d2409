"""Scans of the catalog's stored tables.

A folder of tables holds one Parquet dataset per table, named ``<table>.parquet``.
Scans select the columns a job needs, so Parquet reads only those column
chunks, and filters on stored columns reach the scan as pushed filters.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from starframe.schema import ARCHIVE_COLUMNS, LEGACY_COLUMNS


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One stored table of a tables folder."""
    return spark.read.parquet(table_path(tables_dir, name))


def table_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A stored Parquet table, with the files in its folders, that may not have been written yet."""
    try:
        return spark.read.schema(schema).option("recursiveFileLookup", True).parquet(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def catalog_scan(spark: SparkSession, path: str, columns: list[str] | None = None,
                 fmt: str = "parquet", options: dict[str, str] | None = None) -> DataFrame:
    """An exported catalog with the archive's 12 columns (or another column list)."""
    df = spark.read.format(fmt).options(**(options or {})).load(path)
    return df.select(*(columns or ARCHIVE_COLUMNS))


def archive_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The archive export: one row per star, 12 columns."""
    return catalog_scan(spark, table_path(tables_dir, "archive_sources"), ARCHIVE_COLUMNS)


def legacy_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The older export with its 11-column set."""
    return catalog_scan(spark, table_path(tables_dir, "legacy_sources"), LEGACY_COLUMNS)


def topic_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw records of the message topic."""
    return read_table(spark, tables_dir, "topic_messages")


def lookup_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A batch of catalog lookups sent by dashboard users."""
    return read_table(spark, tables_dir, "lookup_requests")
