"""External stations: weather web-API polls turned into station readings.

A poll is *usable* when the API answered 200 with a body that parses as JSON.
Its ``current`` block gives humidity (an integer percentage), temperature
(degrees, not converted) and wind speed; numbers are rounded half up. Each
station's usable polls are numbered ``s_no = 1, 2, ...`` in poll order, the
way a producer counts its messages, and failed polls take no number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationpulse.functions import (
    enable_lenient_json,
    json_double,
    json_int,
    parse_json,
    pct,
    round_half_up,
    utc_date,
)
from stationpulse.operators.encode import reading_json
from stationpulse.operators.ordered import DEFAULT_TIME_BUCKET, bucket_of, with_running_count

EXTERNAL_BATTERY = "N/A"
POLL_ORDER = ["polled_at", "poll_id"]


def with_usable(polls: DataFrame) -> DataFrame:
    """Add ``_json`` (the parsed body) and ``usable``."""
    enable_lenient_json(polls.sparkSession)
    df = polls.withColumn("_json", parse_json(F.col("body")))
    usable = F.coalesce((F.col("http_status") == 200) & F.col("_json").isNotNull(), F.lit(False))
    return df.withColumn("usable", usable)


def measurements(polls: DataFrame) -> DataFrame:
    """Every poll with ``usable`` and the three measurements as integers
    (0 when missing, null or not numeric)."""
    df = with_usable(polls)
    j = F.col("_json")
    return df.select(
        "poll_id",
        "station_id",
        "polled_at",
        "usable",
        json_int(j, "$.current.relative_humidity_2m").alias("humidity"),
        F.coalesce(round_half_up(json_double(j, "$.current.temperature_2m")), F.lit(0)).alias("temperature"),
        F.coalesce(round_half_up(json_double(j, "$.current.wind_speed_10m")), F.lit(0)).alias("wind_speed"),
    )


def normalize_observations(polls: DataFrame) -> DataFrame:
    """Usable polls with ``poll_id, station_id, polled_at, humidity,
    temperature, wind_speed``."""
    return measurements(polls).where(F.col("usable")).drop("usable")


def assign_sequence(
    observations: DataFrame, usable: str | None = None, start_after: DataFrame | None = None
) -> DataFrame:
    """Number each station's observations ``s_no = 1, 2, ...`` in
    ``(polled_at, poll_id)`` order, continuing after ``start_after``
    (``station_id, max_s_no``) when given. With ``usable`` (a boolean column
    name) only those rows take a number and the others are dropped.

    The numbering is a running count split by hour of the poll, so a
    station polled far more often than others is still spread over tasks.
    Filtering after the count keeps the body parse out of a pushed-down
    filter, so each body is parsed once.
    """
    flag = F.col(usable) if usable else F.lit(True)
    numbered = with_running_count(
        observations,
        key=["station_id"],
        order=POLL_ORDER,
        flag=flag,
        bucket=bucket_of("polled_at", DEFAULT_TIME_BUCKET),
        name="s_no",
    )
    if usable:
        numbered = numbered.where(F.col(usable)).drop(usable)
    if start_after is None:
        return numbered
    base = start_after.select("station_id", F.col("max_s_no").alias("_base"))
    return numbered.join(base, "station_id", "left").withColumn(
        "s_no", (F.col("s_no") + F.coalesce(F.col("_base"), F.lit(0))).cast("bigint")
    ).drop("_base")


def external_messages(polls: DataFrame) -> DataFrame:
    """Usable polls as numbered readings in the producers' message shape:
    ``poll_id, station_id, s_no, humidity, temperature, wind_speed, key,
    value``. ``value`` is compact JSON with battery ``N/A`` and the poll time
    as ``status_timestamp``."""
    numbered = assign_sequence(measurements(polls), usable="usable")
    readings = numbered.select(
        "poll_id",
        "station_id",
        "s_no",
        "humidity",
        "temperature",
        "wind_speed",
        F.lit(EXTERNAL_BATTERY).alias("battery_status"),
        F.col("polled_at").alias("status_timestamp"),
    )
    return readings.select(
        "poll_id",
        "station_id",
        "s_no",
        "humidity",
        "temperature",
        "wind_speed",
        F.col("station_id").cast("string").alias("key"),
        reading_json().alias("value"),
    )


def external_poll_failures(polls: DataFrame) -> DataFrame:
    """Per station: ``polls, usable, no_reply, http_error, bad_body`` and
    ``failure_pct``."""
    df = with_usable(polls)
    status = F.col("http_status")
    agg = df.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("polls"),
        F.count_if(F.col("usable")).alias("usable"),
        F.count_if(status.isNull()).alias("no_reply"),
        F.count_if(status.isNotNull() & (status != 200)).alias("http_error"),
        F.count_if((status == 200) & ~F.col("usable")).alias("bad_body"),
    )
    return agg.withColumn("failure_pct", pct(F.col("polls") - F.col("usable"), F.col("polls")))


def poll_date(polls: DataFrame) -> DataFrame:
    """Add ``load_date``: the UTC date of ``polled_at``."""
    return polls.withColumn("load_date", utc_date(F.col("polled_at")))


# --------------------------------------------------------------------------
# Daily loads
# --------------------------------------------------------------------------


def _marks_path(store: str, day) -> str:
    return f"{store.rstrip('/')}/marks/load_date={day.isoformat()}"


def _numbers_path(store: str, day) -> str:
    return f"{store.rstrip('/')}/numbers/load_date={day.isoformat()}"


def number_load(polls: DataFrame, day, store: str) -> bool:
    """Number the usable polls of one UTC day, continuing each station after
    the highest number stored by earlier loads, and store the result.

    The store keeps, per load day, the numbered polls and a small per-station
    high-water mark, so a load reads only the previous day's marks (one row
    per station) rather than the whole history. A load already stored is
    left as it is. Returns True when the load was written.
    """
    from datetime import date

    from stationpulse.sources import fs

    spark = polls.sparkSession
    if fs.exists(spark, f"{_marks_path(store, day)}/_SUCCESS"):
        return False
    earlier = [
        d
        for d in stored_load_days(spark, store)
        if d < day and fs.exists(spark, f"{_marks_path(store, d)}/_SUCCESS")
    ]
    start_after = spark.read.parquet(_marks_path(store, earlier[-1])) if earlier else None
    # A range on the stored column reaches the Parquet scan as a pushed
    # filter, so a load reads only the row groups of its own day.
    start = (day - date(1970, 1, 1)).days * 86400
    one_day = polls.where((F.col("polled_at") >= F.lit(start)) & (F.col("polled_at") < F.lit(start + 86400)))
    load = measurements(one_day)
    numbered = assign_sequence(load, usable="usable", start_after=start_after).select(
        "poll_id", "station_id", F.lit(day).alias("load_date"), "s_no"
    )
    numbered.write.mode("overwrite").parquet(_numbers_path(store, day))
    stored = spark.read.parquet(_numbers_path(store, day))
    marks = stored.groupBy("station_id").agg(F.max("s_no").alias("max_s_no"))
    if start_after is not None:
        # Stations without polls that day keep their earlier mark.
        marks = (
            start_after.unionByName(marks).groupBy("station_id").agg(F.max("max_s_no").alias("max_s_no"))
        )
    marks.write.mode("overwrite").parquet(_marks_path(store, day))
    return True


def stored_load_days(spark: SparkSession, store: str) -> list:
    from datetime import date

    from stationpulse.sources import fs

    days = []
    for name, is_dir in fs.list_dir(spark, f"{store.rstrip('/')}/marks"):
        if is_dir and name.startswith("load_date="):
            days.append(date.fromisoformat(name.split("=", 1)[1]))
    return sorted(days)


def number_loads(polls: DataFrame, store: str) -> list:
    """Run :func:`number_load` for every UTC day present, in date order.
    Collects only the list of distinct days."""
    days = [
        r["load_date"]
        for r in poll_date(polls).select("load_date").where(F.col("load_date").isNotNull()).distinct().collect()
    ]
    days.sort()
    for day in days:
        number_load(polls, day, store)
    return days


def read_numbered_loads(spark: SparkSession, store: str) -> DataFrame:
    """All stored loads: ``poll_id, station_id, load_date, s_no``."""
    from stationpulse.sources import fs

    root = f"{store.rstrip('/')}/numbers"
    if not fs.exists(spark, root):
        return spark.createDataFrame([], "poll_id bigint, station_id bigint, load_date date, s_no bigint")
    df = spark.read.schema("poll_id bigint, station_id bigint, s_no bigint, load_date date").option(
        "basePath", root
    ).parquet(root)
    return df.select("poll_id", "station_id", "load_date", "s_no")
