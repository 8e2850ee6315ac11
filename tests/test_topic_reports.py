"""Reports over the topic and the archive on small made-up readings, with the expected rows written out."""

import datetime as dt
import json

import pytest

from stationpulse.operators import alerts, analytics, ingest, latest
from stationpulse.schemas import READINGS
from tests.helpers import BASE, messages

START = int(BASE.replace(tzinfo=dt.timezone.utc).timestamp())
DAY = 86400


def reading(station, number, at=START, humidity=50, battery="high", wind=1):
    weather = {"humidity": humidity, "temperature": 60, "wind_speed": wind}
    return json.dumps({"station_id": station, "s_no": number, "battery_status": battery, "status_timestamp": at, "weather": weather})


def rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def topic(spark):
    """Station 1 repeats number 1 once alike and once changed; one message is no JSON; one record is landed twice."""
    values = [reading(1, 1), reading(1, 1), reading(1, 1, humidity=51), reading(1, 2), reading(2, 1), "{", reading(2, 2)]
    records = messages(spark, values, keys=["1", "1", "1", None, "2", "2", "x"], seconds=[0, 1, 2, 3, 4, 5, DAY])
    return records.unionByName(records.where("offset = 1"))


def test_alerts_count_on_the_day_of_the_reading(spark):
    values = [reading(1, 1, humidity=70), reading(1, 2, humidity=71), reading(1, 2, humidity=71), reading(1, 3, at=START - 1, humidity=90)]
    assert rows(alerts.rain_alerts_daily(messages(spark, values))) == [
        (1, dt.date(2026, 3, 1), 1, 90), (1, dt.date(2026, 3, 2), 2, 71),
    ]


def test_low_battery_is_judged_by_the_latest_reading(spark):
    values = [reading(1, 1, battery="low"), reading(1, 2), reading(2, 1), reading(2, 2, battery="low"), reading(3, 1, battery="Low")]
    accepted = ingest.kept_records(messages(spark, values)).where("outcome = 'accepted'")
    assert rows(latest.low_battery_stations(accepted)) == [(2, 2, START)]


def test_archive_quantiles_and_station_counts(spark):
    data = [(1, n, "high", START + n, n, 0, 0) for n in range(1, 11)] + [(2, 1, "high", START + DAY, 7, 0, 0)]
    archive = spark.createDataFrame(data, READINGS)
    assert rows(analytics.humidity_quantiles(archive)) == [(1, 10, 5, 9), (2, 1, 7, 7)]
    assert rows(analytics.approx_station_count_daily(archive)) == [(dt.date(2026, 3, 2), 10, 1), (dt.date(2026, 3, 3), 1, 1)]


@pytest.mark.parametrize("report", [analytics.sequence_restarts, analytics.station_outages, analytics.rain_episodes])
def test_bucket_width_does_not_change_ordered_reports(spark, report):
    data = [(s, n % 40, "high", START + n * n * 977 % 900_000, n * 31 % 100, 0, 0) for s in (1, 2) for n in range(120)]
    archive = spark.createDataFrame(data + data[:9], READINGS)
    narrow = rows(report(archive, bucket_seconds=60))
    assert narrow and narrow == rows(report(archive, bucket_seconds=10_000_000))
