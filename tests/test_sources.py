"""Archive layouts, rewrite, bulk index sending and external numbering."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from stationpulse.operators import external
from stationpulse.operators.encode import index_documents
from stationpulse.schemas import API_RESPONSES, READING_COLUMNS, READINGS
from stationpulse.sources import archive

ROWS = [
    (1, 1, "low", 1704067199, 50, 70, 5),
    (1, 2, "", 1704067200, 0, 0, 0),
    (1, 2, "", 1704067200, 0, 0, 0),
    (99, 7, "N/A", 0, 81, 12, 14),
]


def _legacy_layout(root, rows):
    for sid in {r[0] for r in rows}:
        for day in {r[3] // 86400 for r in rows if r[0] == sid}:
            folder = os.path.join(root, f"station_{sid}", f"date={day}")
            os.makedirs(folder, exist_ok=True)
            part = [r for r in rows if r[0] == sid and r[3] // 86400 == day]
            cols = list(zip(*part, strict=True))
            table = pa.table({name: list(vals) for name, vals in zip(READING_COLUMNS, cols, strict=True)})
            pq.write_table(table, os.path.join(folder, "batch_0000.parquet"), compression="snappy")


def _bag(df):
    return sorted(tuple(r) for r in df.select(*READING_COLUMNS, "date").collect())


def test_both_layouts_read_the_same_rows(spark, tmp_root):
    df = spark.createDataFrame(ROWS, READINGS)
    archive.write_archive(df, f"{tmp_root}/hive")
    _legacy_layout(f"{tmp_root}/legacy", ROWS)
    a = archive.read_archive(spark, f"{tmp_root}/hive")
    b = archive.read_archive(spark, f"{tmp_root}/legacy")
    assert _bag(a) == _bag(b)
    assert len(_bag(a)) == 4
    dates = {r.status_timestamp: str(r.date) for r in a.collect()}
    assert dates[1704067199] == "2023-12-31" and dates[1704067200] == "2024-01-01" and dates[0] == "1970-01-01"
    # Appending a second batch never loses the first.
    archive.write_archive(df, f"{tmp_root}/hive")
    assert archive.read_archive(spark, f"{tmp_root}/hive").count() == 8


def test_many_stations_share_few_archive_files(spark, tmp_root):
    rows = [(station, 1, "low", day * 86400, 50, 70, 5) for station in range(100) for day in (20000, 20001)]
    archive.write_archive(spark.createDataFrame(rows, READINGS), f"{tmp_root}/a")
    files = [f for _, _, names in os.walk(f"{tmp_root}/a") for f in names if f.endswith(".parquet")]
    assert len(files) <= 2 * archive.STATION_GROUPS
    _legacy_layout(f"{tmp_root}/legacy", rows)
    assert _bag(archive.read_archive(spark, f"{tmp_root}/a")) == _bag(archive.read_archive(spark, f"{tmp_root}/legacy"))


def test_missing_or_empty_archive_fails(spark, tmp_root):
    with pytest.raises(archive.ArchiveNotFound):
        archive.read_archive(spark, f"{tmp_root}/nothing")
    os.makedirs(f"{tmp_root}/empty/station_1")
    with pytest.raises(archive.ArchiveNotFound):
        archive.read_archive(spark, f"{tmp_root}/empty")


def test_date_partition_pruning(spark, tmp_root):
    df = spark.createDataFrame(ROWS, READINGS)
    archive.write_archive(df, f"{tmp_root}/a")
    plan = (
        archive.read_archive(spark, f"{tmp_root}/a")
        .where(F.col("date") == F.lit("2024-01-01").cast("date"))
        ._jdf.queryExecution().executedPlan().toString()
    )
    assert "PartitionFilters" in plan


def test_rewrite_keeps_rows_and_switches_only_complete_versions(spark, tmp_root):
    df = spark.createDataFrame(ROWS, READINGS)
    table, v = archive.rewrite_archive(df, f"{tmp_root}/v", target_file_bytes=1 << 20)
    assert table.latest() == v
    assert _bag(archive.read_archive_version(table)) == _bag(archive.read_archive(spark, _write(spark, df, tmp_root)))
    os.makedirs(table.path(v + 1).replace("file:", ""))  # an unfinished version
    assert table.latest() == v


def _write(spark, df, tmp_root):
    archive.write_archive(df, f"{tmp_root}/plain")
    return f"{tmp_root}/plain"


def test_external_numbering_and_rounding(spark, tmp_root):
    body = '{"current":{"time":"x","interval":900,"temperature_2m":%s,"relative_humidity_2m":%s,"wind_speed_10m":%s}}'
    polls = [
        (1, 99, 100, 200, body % ("2.5", "81", "14.3")),
        (2, 99, 50, 200, body % ("-2.5", "80.6", "0.5")),
        (3, 99, 150, 503, "<html>"),
        (4, 99, 150, None, None),
        (5, 99, 160, 200, '{"current":{"temperature_2m":null'),
        (6, 99, 170, 200, '{"nope":1}'),
        (7, 500001, 10, 200, body % ("12.5", "null", '"7.5"')),
        (8, 99, 86400 + 5, 200, body % ("0.4", "1", "1")),
    ]
    df = spark.createDataFrame(polls, API_RESPONSES)
    got = {r.poll_id: r for r in external.external_messages(df).collect()}
    assert sorted(got) == [1, 2, 6, 7, 8]
    assert (got[2].s_no, got[2].temperature, got[2].humidity, got[2].wind_speed) == (1, -2, 80, 1)
    assert (got[1].s_no, got[1].temperature, got[1].wind_speed) == (2, 3, 14)
    assert (got[6].s_no, got[6].temperature) == (3, 0)
    assert got[8].s_no == 4 and got[7].s_no == 1 and got[7].wind_speed == 8
    assert got[2].value == (
        '{"station_id":99,"s_no":1,"battery_status":"N/A","status_timestamp":50,'
        '"weather":{"humidity":80,"temperature":-2,"wind_speed":1}}'
    )
    f = external.external_poll_failures(df).where("station_id = 99").first()
    assert (f.polls, f.usable, f.no_reply, f.http_error, f.bad_body) == (7, 4, 1, 1, 1)

    store = f"{tmp_root}/loads"
    external.number_loads(df, store)
    loads = {r.poll_id: r.s_no for r in external.read_numbered_loads(spark, store).collect()}
    assert loads == {k: v.s_no for k, v in got.items()}
    external.number_loads(df, store)  # rerunning stored loads changes nothing
    assert external.read_numbered_loads(spark, store).count() == 5
