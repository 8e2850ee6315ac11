"""Archive repair, alert storms, battery history and neighbour reports on small inputs."""

import datetime as dt
import json

import pytest

from stationpulse.operators import alerts, latest
from stationpulse.plans import jobs
from stationpulse.schemas import CHANGELOG, READINGS
from stationpulse.sources import fs
from stationpulse.sources.archive import ArchiveNotFound
from tests.helpers import BASE, messages

START = int(BASE.replace(tzinfo=dt.timezone.utc).timestamp())


def reading(station, number, at=START, humidity=50):
    weather = {"humidity": humidity, "temperature": 70, "wind_speed": 3}
    return json.dumps({"station_id": station, "s_no": number, "battery_status": "low", "status_timestamp": at, "weather": weather})


def test_dead_letters_in_other_units_are_rescaled(spark, tmp_root, monkeypatch):
    monkeypatch.setattr(fs, "work_dir", lambda spark, name: f"{tmp_root}/{name}")
    week = 7 * 86400
    times = [START * 1000 + 999, START * 10**6 + 7, (START - week) * 1000 - 1, -(2**63), 2**63 - 1, START]
    messages(spark, [reading(1, n, at) for n, at in enumerate(times)], seconds=[0] * 6).write.parquet(f"{tmp_root}/t/messages.parquet")
    rows = jobs.repair_dead_letters(spark, f"{tmp_root}/t").orderBy("offset").collect()
    assert [(r.unit, r.status_timestamp) for r in rows] == [("ms", START), ("us", START), *[(None, t) for t in times[2:5]]]
    assert spark.read.parquet(f"{tmp_root}/repaired/archive").count() == 2
    assert spark.read.parquet(f"{tmp_root}/repaired/dead-letter").count() == 3


def test_storms_exceed_a_multiple_of_the_median_hour(spark):
    # Station 1 alerts 1, 2 and 5 times in three hours; station 2 once, then three times: its median is 2.
    hours = {1: [1, 2, 5], 2: [1, 3]}
    sent = [(s, h) for s, counts in hours.items() for h, n in enumerate(counts) for _ in range(n)]
    topic = messages(spark, [reading(s, 1, humidity=71) for s, _ in sent] + [reading(1, 1, humidity=70)] * 9,
                     seconds=[h * 3600 for _, h in sent] + [0] * 9)
    storms = alerts.alert_storms(topic.unionByName(topic)).collect()  # landed copies count once
    assert [(r.station_id, r.alerts, r.typical) for r in storms] == [(1, 5, 2.0)]


@pytest.mark.parametrize("width", [2, 1000])
def test_battery_history_joins_equal_neighbours(spark, width):
    full, low, none = '{"battery_status":"full"}', '{"battery_status":"low"}', "no json"
    writes = [(1, "a", full), (2, "b", low), (3, "a", full), (5, "a", none), (6, "a", None), (7, "a", "[1]"), (9, "a", full)]
    log = spark.createDataFrame([(o, k, v, BASE - dt.timedelta(seconds=o)) for o, k, v in writes], CHANGELOG)
    rows = latest.battery_history(log, width).orderBy("key", "first_offset").collect()
    assert [(r.key, r.first_offset, r.next_offset, r.battery_status, r.writes) for r in rows] == [
        ("a", 1, 5, "full", 2), ("a", 5, 9, None, 3), ("a", 9, None, "full", 1), ("b", 2, None, "low", 1),
    ]
    assert rows[0].valid_from == BASE - dt.timedelta(seconds=1)


def test_backfill_counts_files_rows_and_documents(spark, tmp_root):
    row = (1, 2, "low", START, 50, 70, 3)
    path = f"{tmp_root}/t/archived_readings.parquet"
    spark.createDataFrame([row] * 6, READINGS).repartition(3).write.parquet(path)
    counts = jobs.backfill_counts(spark, f"{tmp_root}/t").first()
    assert tuple(counts) == (len(spark.read.parquet(path).inputFiles()), 6, 6, 0, 6)
    spark.createDataFrame([], READINGS).write.parquet(f"{tmp_root}/empty/archived_readings.parquet")
    with pytest.raises(ArchiveNotFound):
        jobs.backfill_counts(spark, f"{tmp_root}/empty")
