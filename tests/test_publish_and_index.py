"""Jobs that hand messages or documents on, and stream deduplication, on small topics."""

import glob
import json
import os
import subprocess
import sys

import pytest

from stationpulse.functions import enable_lenient_json, parse_json
from stationpulse.functions.json import json_int, json_long
from stationpulse.plans import jobs
from stationpulse.schemas import READINGS
from stationpulse.sources import fs
from stationpulse.sources.archive import read_archive, rewrite_archive
from tests.helpers import messages, reading


@pytest.fixture()
def work_dirs(monkeypatch, tmp_root):
    """Jobs write to ``<tmp_root>/<name>`` in these tests."""
    monkeypatch.setattr(fs, "work_dir", lambda spark, name: f"{tmp_root}/{name}")
    return tmp_root


@pytest.fixture()
def topic(spark, tmp_root):
    values = [reading(1, 1), "not json", reading(2, 5, at=9 * 10**18), reading(1, 1, humidity=80), reading(1, 2)]
    messages(spark, values, keys=["1", None, "2", "1", "1"]).write.parquet(f"{tmp_root}/tables/messages.parquet")
    return f"{tmp_root}/tables"


@pytest.mark.parametrize("job, folder", [("invalid_envelopes", "invalid"), ("dead_letter_envelopes", "dead-letter")])
def test_rejects_are_published_under_their_key(spark, topic, work_dirs, job, folder):
    rows = getattr(jobs, job)(spark, topic).collect()
    sent = spark.read.parquet(f"{work_dirs}/{folder}/topic").collect()
    assert len(rows) == 1
    assert [(m.key, m.value) for m in sent] == [(r.original_key, r.envelope) for r in rows]


def test_archive_is_published_as_messages(spark, work_dirs):
    row = (1, 2, "low", 1772500000, 50, 70, 3)
    spark.createDataFrame([row, row], READINGS).write.parquet(f"{work_dirs}/t/archived_readings.parquet")
    jobs.republish_archive(spark, f"{work_dirs}/t")
    sent = spark.read.parquet(f"{work_dirs}/republished/topic").collect()
    assert [(m.key, m.value) for m in sent] == [("1", reading(1, 2))] * 2


RETRIED_TASK = """
import os, sys
from pyspark.sql import SparkSession
from stationpulse.sources.search_index import FileBulkTransport, backfill_index

folder = sys.argv[1]

class FailsOnce(FileBulkTransport):
    def send(self, actions, sources, name):
        sent = super().send(actions, sources, name)
        mark = f"{self.directory}.failed"
        if name.endswith("-00001-000002") and not os.path.exists(mark):
            open(mark, "w").close()
            raise OSError("connection lost after the chunk was stored")
        return sent

spark = SparkSession.builder.master("local[2,3]").config("spark.ui.enabled", "false").getOrCreate()
documents = spark.range(0, 2000, 1, 2).selectExpr("id station_id")
print(tuple(backfill_index(documents, lambda: FailsOnce(folder), "weather", 100).first()))
"""


def test_only_whole_numbers_in_range_are_read(spark):
    enable_lenient_json(spark)
    texts = ['"7d"', '"7f"', '" 7 "', "9223372036854775808", "2147483648", "2.9", "-2.9", '"1e2"', "true", "null"]
    rows = spark.createDataFrame([(i, f'{{"n":{t}}}') for i, t in enumerate(texts)], "i int, t string").orderBy("i")
    got = rows.select(json_long(parse_json("t"), "$.n"), json_int(parse_json("t"), "$.n")).collect()
    assert [r[0] for r in got] == [0, 0, 7, 0, 2147483648, 2, -2, 100, 1, 0]
    assert [r[1] for r in got] == [0, 0, 7, 0, 0, 2, -2, 100, 1, 0]


def test_archive_files_follow_the_target_size(spark, tmp_root):
    rows = spark.range(0, 60_000, 1, 8).selectExpr(
        "id % 50 station_id", "id s_no", "'low' battery_status", "1772500000 + (id % 4) * 86400 status_timestamp",
        "50 humidity", "70 temperature", "3 wind_speed",
    )
    files = {}
    for size in (50_000, 500_000_000):
        rewrite_archive(rows, f"{tmp_root}/{size}", target_file_bytes=size)
        files[size] = len(glob.glob(f"{tmp_root}/{size}/**/*.parquet", recursive=True))
    assert files[50_000] > files[500_000_000]


def test_archive_root_with_mixed_folders_is_read_whole(spark, tmp_root):
    for i, folder in enumerate(["station_1", "2", "."]):
        one = spark.createDataFrame([(i, 1, "low", 1772500000, 50, 70, 3)], READINGS)
        one.write.mode("append").parquet(os.path.normpath(f"{tmp_root}/archive/{folder}"))
    assert sorted(r.station_id for r in read_archive(spark, f"{tmp_root}/archive").collect()) == [0, 1, 2]
