"""Dashboard and archive analytics over flat readings.

Inputs are DataFrames with the seven reading columns (``station_id, s_no,
battery_status, status_timestamp, humidity, temperature, wind_speed``), such
as the archive or the accepted records of the topic. All aggregations are
declarative ``groupBy``/``agg`` plans with map-side partial aggregation, so a
hot station is pre-combined on every map task before the exchange. Ordered
per-station work goes through :mod:`stationpulse.operators.ordered`.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationpulse.functions import pct, utc_date, utc_timestamp
from stationpulse.operators.ordered import (
    DEFAULT_SEQUENCE_BUCKET,
    DEFAULT_TIME_BUCKET,
    bucket_of,
    with_previous,
    with_running_count,
)
from stationpulse.schemas import READING_COLUMNS

DEFAULT_TOP_TERMS = 5
DEFAULT_TABLE_STATIONS = 10
DEFAULT_HISTOGRAM_SECONDS = 3600
DEFAULT_OUTAGE_SECONDS = 3600
DEFAULT_SILENCE_SECONDS = 21600
DEFAULT_RAIN_THRESHOLD = 70
OTHER_LABEL = "Other"


def with_date(readings: DataFrame) -> DataFrame:
    """Add ``date``: the UTC calendar date of ``status_timestamp``."""
    return readings.withColumn("date", utc_date(F.col("status_timestamp")))


# --------------------------------------------------------------------------
# Filters
# --------------------------------------------------------------------------


def filter_readings(
    readings: DataFrame, station_ids: Iterable[int], start: int, end: int
) -> DataFrame:
    """Readings of the given stations with ``start <= status_timestamp < end``.

    Both predicates are simple comparisons on stored columns, so they reach
    the Parquet scan as pushed filters (row-group skipping). On an archive
    partitioned by ``date``, add :func:`date_bounds` to prune folders.
    """
    ids = [int(s) for s in station_ids]
    if not ids:
        return readings.where(F.lit(False))
    return readings.where(
        F.col("station_id").isin(ids)
        & (F.col("status_timestamp") >= F.lit(int(start)))
        & (F.col("status_timestamp") < F.lit(int(end)))
    )


def date_bounds(start: int, end: int) -> F.Column:
    """Partition-pruning predicate on ``date`` that keeps every day the
    half-open epoch-second range ``[start, end)`` touches."""
    first = utc_date(F.lit(int(start)))
    last = utc_date(F.lit(int(end) - 1))
    return (F.col("date") >= first) & (F.col("date") <= last)


# --------------------------------------------------------------------------
# Battery mix
# --------------------------------------------------------------------------


def battery_distribution(readings: DataFrame) -> DataFrame:
    """``battery_status, readings, pct`` over all readings; exact text."""
    counts = readings.groupBy("battery_status").agg(F.count(F.lit(1)).alias("readings"))
    # The grouped table has one row per distinct status, so the total is a
    # window over a handful of rows.
    total = F.sum("readings").over(Window.partitionBy())
    return counts.select("battery_status", "readings", pct(F.col("readings"), total).alias("pct"))


def top_terms(
    df: DataFrame, column: str, n: int = DEFAULT_TOP_TERMS, other_label: str = OTHER_LABEL
) -> DataFrame:
    """The ``n`` most frequent values of ``column`` (ties by value) and an
    ``Other`` row pooling the rest: ``rank, label, is_other, readings, pct``.
    Null values are left out, as a terms panel does."""
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("readings"))
    # Distributed top-k: at most n rows leave the map tasks.
    best = counts.orderBy(F.desc("readings"), F.col(column)).limit(n)
    top = best.select(
        F.row_number().over(Window.orderBy(F.desc("readings"), F.col(column))).cast("int").alias("rank"),
        F.col(column).alias("label"),
        F.lit(False).alias("is_other"),
        "readings",
    )
    # The broadcast side holds at most n values.
    rest = (
        counts.join(F.broadcast(best.select(column)), column, "left_anti")
        .groupBy()
        .agg(F.sum("readings").alias("readings"), F.count(F.lit(1)).alias("_values"))
        .where(F.col("_values") > 0)
        .select(
            F.lit(n + 1).cast("int").alias("rank"),
            F.lit(other_label).alias("label"),
            F.lit(True).alias("is_other"),
            F.col("readings").cast("bigint").alias("readings"),
        )
    )
    # At most n + 1 rows remain, and together they hold every counted row.
    total = F.sum("readings").over(Window.partitionBy())
    return top.unionByName(rest).withColumn("pct", pct(F.col("readings"), total))


def battery_panel(readings: DataFrame, n: int = DEFAULT_TOP_TERMS) -> DataFrame:
    """Pie panel: the ``n`` most frequent battery statuses plus ``Other``."""
    return top_terms(readings, "battery_status", n)


# --------------------------------------------------------------------------
# Message loss
# --------------------------------------------------------------------------


def _drop_figures(min_s: F.Column, max_s: F.Column, received: F.Column) -> list[F.Column]:
    attempts = (max_s - min_s + F.lit(1)).cast("bigint")
    dropped = (attempts - received).cast("bigint")
    return [
        attempts.alias("total_attempts"),
        received.cast("bigint").alias("received"),
        dropped.alias("dropped"),
        pct(dropped, attempts).alias("drop_rate_pct"),
    ]


def drop_rate(readings: DataFrame, by: Iterable[str] = ("station_id",)) -> DataFrame:
    """Per group: ``total_attempts = max(s_no) - min(s_no) + 1``, ``received``
    (rows), ``dropped = total_attempts - received`` (never clamped) and
    ``drop_rate_pct``."""
    keys = list(by)
    agg = readings.groupBy(*keys).agg(
        F.min("s_no").alias("_min"), F.max("s_no").alias("_max"), F.count(F.lit(1)).alias("_n")
    )
    return agg.select(*keys, *_drop_figures(F.col("_min"), F.col("_max"), F.col("_n")))


def drop_rate_daily(readings: DataFrame) -> DataFrame:
    """Drop figures per station and UTC day of ``status_timestamp``."""
    return drop_rate(with_date(readings), by=("station_id", "date"))


def drop_rate_table(readings: DataFrame, n: int = DEFAULT_TABLE_STATIONS) -> DataFrame:
    """Table panel: drop figures of the ``n`` lowest station ids (``rank``
    1..n, ``label`` the id) and an ``Other`` row summing the per-station
    figures of all remaining stations."""
    per_station = drop_rate(readings)
    # Distributed top-k: every task keeps its n lowest ids; at most n rows come out.
    lowest = per_station.orderBy("station_id").limit(n)
    ranked = lowest.select(
        F.row_number().over(Window.orderBy("station_id")).cast("int").alias("rank"),
        F.col("station_id").cast("string").alias("label"),
        "total_attempts",
        "received",
        "dropped",
        "drop_rate_pct",
    )
    # The broadcast side holds at most n station ids.
    rest = per_station.join(F.broadcast(lowest.select("station_id")), "station_id", "left_anti")
    other = (
        rest.groupBy()
        .agg(
            F.sum("total_attempts").alias("total_attempts"),
            F.sum("received").alias("received"),
            F.sum("dropped").alias("dropped"),
            F.count(F.lit(1)).alias("_stations"),
        )
        .where(F.col("_stations") > 0)
        .select(
            F.lit(n + 1).cast("int").alias("rank"),
            F.lit(OTHER_LABEL).alias("label"),
            F.col("total_attempts").cast("bigint").alias("total_attempts"),
            F.col("received").cast("bigint").alias("received"),
            F.col("dropped").cast("bigint").alias("dropped"),
            pct(F.col("dropped"), F.col("total_attempts")).alias("drop_rate_pct"),
        )
    )
    return ranked.unionByName(other)


def sequence_gaps(readings: DataFrame, bucket_width: int = DEFAULT_SEQUENCE_BUCKET) -> DataFrame:
    """Missing ``s_no`` ranges per station over its distinct sequence numbers:
    ``station_id, gap_start, gap_end, missing``."""
    seqs = readings.select("station_id", "s_no")
    paired = with_previous(
        seqs,
        key=["station_id"],
        order=["s_no"],
        carry=["s_no"],
        bucket=bucket_of("s_no", bucket_width),
        distinct=True,
    )
    return paired.where(F.col("s_no") - F.col("prev_s_no") > 1).select(
        "station_id",
        (F.col("prev_s_no") + 1).alias("gap_start"),
        (F.col("s_no") - 1).alias("gap_end"),
        (F.col("s_no") - F.col("prev_s_no") - 1).alias("missing"),
    )


def sequence_restarts(readings: DataFrame, bucket_seconds: int = DEFAULT_TIME_BUCKET) -> DataFrame:
    """Stations whose ``s_no`` goes down in ``(status_timestamp, s_no)``
    order: ``station_id, restarts, first_restart_ts``."""
    rows = readings.select("station_id", "status_timestamp", "s_no")
    paired = with_previous(
        rows,
        key=["station_id"],
        order=["status_timestamp", "s_no"],
        carry=["s_no"],
        bucket=bucket_of("status_timestamp", bucket_seconds),
        distinct=True,
    )
    restarts = paired.where(F.col("s_no") < F.col("prev_s_no"))
    return restarts.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("restarts"),
        utc_timestamp(F.min("status_timestamp")).alias("first_restart_ts"),
    )


# --------------------------------------------------------------------------
# Time profile
# --------------------------------------------------------------------------


def readings_histogram(readings: DataFrame, interval_seconds: int = DEFAULT_HISTOGRAM_SECONDS) -> DataFrame:
    """Readings per ``interval_seconds`` bucket of ``status_timestamp``,
    aligned to 1970-01-01 00:00 UTC: ``bucket_start, readings``."""
    start = F.floor(F.col("status_timestamp") / F.lit(interval_seconds)).cast("bigint") * F.lit(interval_seconds)
    return (
        readings.select(start.alias("_start"))
        .groupBy("_start")
        .agg(F.count(F.lit(1)).alias("readings"))
        .select(utc_timestamp(F.col("_start")).alias("bucket_start"), "readings")
    )


def archive_manifest(readings: DataFrame) -> DataFrame:
    """Readings per ``(station_id, date)``: one row per archive partition."""
    return with_date(readings).groupBy("station_id", "date").agg(F.count(F.lit(1)).alias("readings"))


def archive_distinct(readings: DataFrame) -> DataFrame:
    """One row per distinct reading with ``copies``, the number of stored
    rows equal to it."""
    return readings.groupBy(*READING_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def station_activity(readings: DataFrame) -> DataFrame:
    """Per station: ``readings, distinct_s_no, first_ts, last_ts,
    active_days``."""
    return with_date(readings).groupBy("station_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_distinct("s_no").alias("distinct_s_no"),
        utc_timestamp(F.min("status_timestamp")).alias("first_ts"),
        utc_timestamp(F.max("status_timestamp")).alias("last_ts"),
        F.count_distinct("date").alias("active_days"),
    )


def daily_weather_summary(readings: DataFrame) -> DataFrame:
    """Per station and UTC day: readings, min/max/mean temperature and
    humidity, and peak wind. Units are left as stored."""
    return with_date(readings).groupBy("station_id", "date").agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("temperature").alias("min_temperature"),
        F.max("temperature").alias("max_temperature"),
        F.avg("temperature").alias("avg_temperature"),
        F.min("humidity").alias("min_humidity"),
        F.max("humidity").alias("max_humidity"),
        F.avg("humidity").alias("avg_humidity"),
        F.max("wind_speed").alias("max_wind_speed"),
    )


def station_outages(
    readings: DataFrame,
    threshold_seconds: int = DEFAULT_OUTAGE_SECONDS,
    bucket_seconds: int = DEFAULT_TIME_BUCKET,
) -> DataFrame:
    """Silences longer than ``threshold_seconds`` between consecutive distinct
    non-zero reading times of a station."""
    # Repeats go before the exchange by station: a bucket then has at most one row a second.
    times = readings.where(F.col("status_timestamp") != 0).select("station_id", "status_timestamp").dropDuplicates()
    paired = with_previous(
        times,
        key=["station_id"],
        order=["status_timestamp"],
        carry=["status_timestamp"],
        bucket=bucket_of("status_timestamp", bucket_seconds),
    )
    gap = F.col("status_timestamp") - F.col("prev_status_timestamp")
    return paired.where(gap > threshold_seconds).select(
        "station_id",
        utc_timestamp(F.col("prev_status_timestamp")).alias("outage_start"),
        utc_timestamp(F.col("status_timestamp")).alias("outage_end"),
        gap.cast("bigint").alias("gap_seconds"),
    )


def rain_episodes(
    readings: DataFrame, threshold: int = DEFAULT_RAIN_THRESHOLD, bucket_seconds: int = DEFAULT_TIME_BUCKET
) -> DataFrame:
    """Maximal runs of consecutive readings with ``humidity > threshold`` per
    station, in ``(status_timestamp, s_no, humidity)`` order over distinct
    rows with a non-zero timestamp."""
    rows = readings.where(F.col("status_timestamp") != 0)
    high = F.col("humidity") > F.lit(threshold)
    # A run is identified by the number of low readings before it.
    counted = with_running_count(
        rows,
        key=["station_id"],
        order=["status_timestamp", "s_no", "humidity"],
        flag=~high,
        bucket=bucket_of("status_timestamp", bucket_seconds),
        distinct=True,
        name="_lows_before",
    )
    return (
        counted.where(high)
        .groupBy("station_id", "_lows_before")
        .agg(
            F.min("status_timestamp").alias("_start"),
            F.max("status_timestamp").alias("_end"),
            F.count(F.lit(1)).alias("readings"),
            F.max("humidity").alias("max_humidity"),
        )
        .select(
            "station_id",
            utc_timestamp(F.col("_start")).alias("episode_start"),
            utc_timestamp(F.col("_end")).alias("episode_end"),
            "readings",
            "max_humidity",
        )
    )


def silent_stations(readings: DataFrame, now: int, threshold_seconds: int = DEFAULT_SILENCE_SECONDS) -> DataFrame:
    """Stations whose latest reading is older than ``now - threshold_seconds``
    (epoch seconds): ``station_id, last_ts, silent_seconds``."""
    last = readings.groupBy("station_id").agg(F.max("status_timestamp").alias("_last"))
    return last.where(F.col("_last") < F.lit(int(now) - int(threshold_seconds))).select(
        "station_id",
        utc_timestamp(F.col("_last")).alias("last_ts"),
        (F.lit(int(now)) - F.col("_last")).cast("bigint").alias("silent_seconds"),
    )


# --------------------------------------------------------------------------
# Sketches
# --------------------------------------------------------------------------

# Accuracy of percentile_approx: the rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10000
# Relative standard deviation of the HyperLogLog++ distinct count.
DISTINCT_RSD = 0.01


def humidity_quantiles(readings: DataFrame) -> DataFrame:
    """Per station: ``readings`` and approximate ``p50``, ``p90`` of humidity.
    The sketches merge map-side, so a hot station costs no more than others."""
    q = F.percentile_approx("humidity", [0.5, 0.9], QUANTILE_ACCURACY)
    return (
        readings.groupBy("station_id")
        .agg(F.count(F.lit(1)).alias("readings"), q.alias("_q"))
        .select(
            "station_id",
            "readings",
            F.col("_q")[0].cast("int").alias("p50"),
            F.col("_q")[1].cast("int").alias("p90"),
        )
    )


def approx_station_count_daily(readings: DataFrame) -> DataFrame:
    """Per UTC day: exact ``readings`` and an HLL++ estimate of distinct
    ``stations`` (about 1 % standard error)."""
    return with_date(readings).groupBy("date").agg(
        F.count(F.lit(1)).alias("readings"),
        F.approx_count_distinct("station_id", DISTINCT_RSD).alias("stations"),
    )
