"""Schemas of the tables the jobs read and write."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The readings topic as landed: producer key, message text and broker metadata.
MESSAGES = StructType(
    [
        StructField("key", StringType()),
        StructField("value", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("arrival_ts", TimestampType()),
    ]
)

# A flat reading: the seven archive columns, never null.
READING_COLUMNS = [
    "station_id",
    "s_no",
    "battery_status",
    "status_timestamp",
    "humidity",
    "temperature",
    "wind_speed",
]

READINGS = StructType(
    [
        StructField("station_id", LongType(), False),
        StructField("s_no", LongType(), False),
        StructField("battery_status", StringType(), False),
        StructField("status_timestamp", LongType(), False),
        StructField("humidity", IntegerType(), False),
        StructField("temperature", IntegerType(), False),
        StructField("wind_speed", IntegerType(), False),
    ]
)

# Polls of the weather web API for external stations.
API_RESPONSES = StructType(
    [
        StructField("poll_id", LongType()),
        StructField("station_id", LongType()),
        StructField("polled_at", LongType()),
        StructField("http_status", IntegerType()),
        StructField("body", StringType()),
    ]
)

# Write log of the latest-value store; offset orders writes.
CHANGELOG = StructType(
    [
        StructField("offset", LongType()),
        StructField("key", StringType()),
        StructField("value", StringType()),
        StructField("write_ts", TimestampType()),
    ]
)

# Compacted store state taken before the changelog starts.
STORE_SNAPSHOT = StructType(
    [
        StructField("key", StringType()),
        StructField("value", StringType()),
        StructField("offset", LongType()),
    ]
)

# Register of stations.
STATIONS = StructType(
    [
        StructField("station_id", LongType()),
        StructField("kind", StringType()),
        StructField("latitude", DoubleType()),
        StructField("longitude", DoubleType()),
    ]
)

# Starts of the stations' producers; s_no counts from 1 again from each on.
PRODUCER_STARTS = StructType(
    [StructField("start_id", LongType()), StructField("station_id", LongType()), StructField("started_at", LongType())]
)

TABLE_SCHEMAS = {
    "messages": MESSAGES,
    "pilot_messages": MESSAGES,
    "producer_starts": PRODUCER_STARTS,
    "archived_readings": READINGS,
    "archived_live": READINGS,
    "stations": STATIONS,
    "api_responses": API_RESPONSES,
    "changelog": CHANGELOG,
    "store_snapshot": STORE_SNAPSHOT,
}

__all__ = [
    "API_RESPONSES",
    "BooleanType",
    "CHANGELOG",
    "DateType",
    "DoubleType",
    "MESSAGES",
    "PRODUCER_STARTS",
    "READINGS",
    "READING_COLUMNS",
    "STORE_SNAPSHOT",
    "TABLE_SCHEMAS",
]
