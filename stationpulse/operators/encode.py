"""Readings back into producer messages and search documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationpulse.functions import utc_timestamp
from stationpulse.schemas import READING_COLUMNS


def reading_json() -> Column:
    """Compact JSON of a reading in the producers' field order:
    ``station_id, s_no, battery_status, status_timestamp`` and a ``weather``
    object with ``humidity, temperature, wind_speed``."""
    weather = F.struct("humidity", "temperature", "wind_speed").alias("weather")
    return F.to_json(
        F.struct("station_id", "s_no", "battery_status", "status_timestamp", weather),
        {"ignoreNullFields": "false"},
    )


def republish_archive(readings: DataFrame) -> DataFrame:
    """Every archived reading (copies included) as a keyed topic message:
    ``key`` = station id as text, ``value`` = the nested JSON."""
    return readings.select(F.col("station_id").cast("string").alias("key"), reading_json().alias("value"))


def index_documents(readings: DataFrame) -> DataFrame:
    """Flat search documents: the seven columns plus ``timestamp_dt``, the
    reading time as a UTC timestamp."""
    return readings.select(*READING_COLUMNS, utc_timestamp(F.col("status_timestamp")).alias("timestamp_dt"))


def live_documents(accepted: DataFrame) -> DataFrame:
    """Nested live documents of accepted records: ``doc_id`` =
    ``station_id:s_no``, the raw message text as ``document``."""
    return accepted.select(
        F.concat_ws(":", F.col("station_id").cast("string"), F.col("s_no").cast("string")).alias("doc_id"),
        "station_id",
        "s_no",
        F.col("value").alias("document"),
    )
