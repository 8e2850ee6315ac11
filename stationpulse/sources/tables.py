"""Batch readers for the telemetry tables stored as Parquet.

A table lives at ``<root>/<name>.parquet`` (a file or a folder of files) or at
``<root>/<name>/``. Columns are selected and cast to the canonical schema, so
the Parquet scan reads only the columns a query uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationpulse.schemas import TABLE_SCHEMAS
from stationpulse.sources import fs


def table_path(spark: SparkSession, root: str, name: str) -> str:
    root = root.rstrip("/")
    candidate = f"{root}/{name}.parquet"
    if fs.exists(spark, candidate):
        return candidate
    return f"{root}/{name}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder of the session and read again.

    Later steps read the table instead of computing it anew, also after the loss
    of an executor.
    """
    spark = df.sparkSession
    path = fs.work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table with its canonical column types."""
    schema = TABLE_SCHEMAS[name]
    df = spark.read.parquet(table_path(spark, root, name))
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def messages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "messages")


def archived_readings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "archived_readings")


def api_responses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "api_responses")


def changelog(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "changelog")


def store_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "store_snapshot")
