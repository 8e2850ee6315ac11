"""Rain alerts on the raw topic.

Alerts see every record as it arrived, without validation or deduplication:
a redelivered message alerts again, and a parseable message without ids
alerts as station 0. Fields are read with the lenient coercion of
:mod:`stationpulse.functions.json`, so humidity 70.9 counts as 70.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationpulse.functions import enable_lenient_json, json_int, json_long, parse_json, utc_date

DEFAULT_THRESHOLD = 70
ALERT_FORMAT = "Rain detected at station %d (humidity: %d%%)"


def _now_seconds(now: datetime | Column | None) -> Column:
    if now is None:
        ts = F.current_timestamp()
    elif isinstance(now, Column):
        ts = now
    else:
        ts = F.lit(now).cast("timestamp")
    return F.unix_seconds(ts)


def alert_candidates(records: DataFrame) -> DataFrame:
    """Every record with ``parsed`` (its value is JSON) and the coerced
    ``station_id, s_no, humidity, status_timestamp``. Works on streams."""
    enable_lenient_json(records.sparkSession)
    j = parse_json(F.col("value"))
    return records.withColumn("_json", j).select(
        "key",
        "partition",
        "offset",
        "arrival_ts",
        F.col("_json").isNotNull().alias("parsed"),
        json_long(F.col("_json"), "$.station_id").alias("station_id"),
        json_long(F.col("_json"), "$.s_no").alias("s_no"),
        json_int(F.col("_json"), "$.weather.humidity").alias("humidity"),
        json_long(F.col("_json"), "$.status_timestamp").alias("status_timestamp"),
    )


def is_alert(threshold: int = DEFAULT_THRESHOLD) -> Column:
    return F.col("parsed") & (F.col("humidity") > F.lit(int(threshold)))


def alert_columns(now: datetime | Column | None = None) -> list[Column]:
    """``partition, offset, key, station_id, s_no, humidity, alert_timestamp,
    message`` of an alerting candidate row."""
    return [
        F.col("partition"),
        F.col("offset"),
        F.col("key"),
        F.col("station_id"),
        F.col("s_no"),
        F.col("humidity"),
        _now_seconds(now).alias("alert_timestamp"),
        F.format_string(ALERT_FORMAT, F.col("station_id"), F.col("humidity")).alias("message"),
    ]


def rain_alerts(messages: DataFrame, threshold: int = DEFAULT_THRESHOLD, now: datetime | Column | None = None) -> DataFrame:
    """One alert per record (landed copies once) whose humidity exceeds
    ``threshold``."""
    alerts = alert_candidates(messages).where(is_alert(threshold)).dropDuplicates(["partition", "offset"])
    return alerts.select(*alert_columns(now))


def alert_message(alerts: DataFrame) -> DataFrame:
    """Alerts as keyed topic messages: the record key and the alert as JSON."""
    body = F.to_json(F.struct("station_id", "s_no", "humidity", "alert_timestamp", "message"))
    return alerts.select("key", body.alias("value"))


def rain_alerts_daily(messages: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Alerts per station and UTC day of the reading's own timestamp (null day
    for timestamps outside years 1 to 9999): ``alerts, max_humidity``."""
    alerts = alert_candidates(messages).where(is_alert(threshold)).dropDuplicates(["partition", "offset"])
    return (
        alerts.withColumn("date", utc_date(F.col("status_timestamp")))
        .groupBy("station_id", "date")
        .agg(F.count(F.lit(1)).alias("alerts"), F.max("humidity").alias("max_humidity"))
    )


def alert_storms(messages: DataFrame, threshold: int = DEFAULT_THRESHOLD, multiple: float = 2.0) -> DataFrame:
    """Hours of arrival in which a station alerts more than ``multiple`` times its ``typical`` hourly count.

    ``typical`` is the exact median over the station's hours with alerts. Alerts are
    counted per hour first, so a station's window holds one row per hour.
    """
    alerts = alert_candidates(messages).where(is_alert(threshold)).dropDuplicates(["partition", "offset"])
    hourly = alerts.groupBy("station_id", F.window("arrival_ts", "1 hour").start.alias("window_start")).agg(
        F.count("*").alias("alerts")
    )
    typical = F.percentile("alerts", F.lit(0.5)).over(Window.partitionBy("station_id"))
    return hourly.withColumn("typical", typical).where(F.col("alerts") > multiple * F.col("typical"))
