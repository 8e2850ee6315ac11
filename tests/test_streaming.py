"""Streams over landed topic files equal the batch jobs, across a restart
from the checkpoint and a replayed micro-batch."""

import glob
import json
import os
import random
import time

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from stationpulse.operators import latest
from stationpulse.operators.encode import live_documents
from stationpulse.plans import jobs
from stationpulse.sources import fs
from stationpulse.streaming import pipelines
from stationpulse.streaming.arrivals import STRETCH_NUMBERS, FirstArrivals
from stationpulse.streaming.sinks import UpsertSink
from tests.compare import assert_same_rows
from tests.helpers import messages, reading


def _split_topic(data_dir, folder, parts=3):
    """Land the sf0.001 topic as several files, in arrival order."""
    table = pq.read_table(os.path.join(data_dir, "sf0.001", "messages.parquet")).sort_by("arrival_ts")
    os.makedirs(folder, exist_ok=True)
    n = table.num_rows
    step = (n + parts - 1) // parts
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), os.path.join(folder, f"part-{i:03d}.parquet"))
    return table


def _land(batch, folder, ranges):
    """One file for each range of offsets, in this order; each becomes a micro-batch of its own."""
    for i, (start, end) in enumerate(ranges):
        part = batch.where(f"offset >= {start} and offset < {end}")
        part.coalesce(1).write.mode("append").parquet(folder)
        for name in glob.glob(f"{folder}/*.parquet"):
            os.utime(name, (time.time(), min(os.path.getmtime(name), 1_000_000 + i)))


def test_batches_read_only_records_with_numbers_near_their_own(spark, tmp_root):
    arrivals = FirstArrivals(f"{tmp_root}/arrivals")
    arrivals.keep(messages(spark, [reading(1, 1), reading(1, 5 * STRETCH_NUMBERS)]), 0)
    far = glob.glob(f"{tmp_root}/arrivals/records/batch_id=0/stretch=5/*.parquet")
    assert far
    for name in far:
        with open(name, "wb") as file:
            file.write(b"not readable")
    kept = arrivals.keep(messages(spark, [reading(1, 1), reading(1, 2)], seconds=[5, 6]), 1)
    assert [r.s_no for r in kept.collect()] == [2]


def test_versions_share_the_parts_that_did_not_change(spark, tmp_root):
    sink = UpsertSink(f"{tmp_root}/t", key=["id"], part=F.col("id").cast("string"))

    def rows(*values):
        return spark.createDataFrame(values, "id long, n long")

    sink.write(rows((1, 1), (2, 1), (3, 1)), 0)
    first = sink.table(spark).manifest(0)["parts"]
    sink.write(rows((2, 5)), 1)
    second = sink.table(spark).manifest(1)["parts"]
    assert {p for p in first if first[p] != second[p]} == {"2"}
    for version in range(2, 6):
        sink.write(rows((2, version), (4, version)), version)
    sink.write(rows((2, 7)), 5)  # a replayed micro-batch
    assert_same_rows(sink.read(spark).collect(), [(1, 1), (2, 7), (3, 1), (4, 4)])
    # Only parts that the last versions refer to are left.
    assert not os.path.exists(f"{tmp_root}/t/{first['2']}") and os.path.exists(f"{tmp_root}/t/{first['1']}")


def test_latest_from_changelog_stream(spark, data_dir, tmp_root):
    src = f"{tmp_root}/log"
    os.makedirs(src)
    table = pq.read_table(os.path.join(data_dir, "sf0.001", "changelog.parquet"))
    # Writes reach the job out of offset order: newest files first.
    table = table.sort_by([("offset", "descending")])
    step = (table.num_rows + 2) // 3
    for i in range(3):
        pq.write_table(table.slice(i * step, step), os.path.join(src, f"part-{i}.parquet"))
    reader = spark.readStream.schema("offset bigint, key string, value string, write_ts timestamp").option(
        "maxFilesPerTrigger", 1
    )
    _, sink = pipelines.run_latest_from_changelog(reader.parquet(src), f"{tmp_root}/out")
    got = sink.read(spark).select("key", "value", "offset").collect()
    want = latest.changelog_latest(spark.read.parquet(src)).collect()
    assert_same_rows(got, want)


@pytest.mark.parametrize("job", ["dedup_with_horizon", "run_alerts", "run_ingest"])
def test_jobs_stream_tables_of_several_files(spark, tmp_root, monkeypatch, job):
    monkeypatch.setattr(fs, "shared_dir", lambda spark: f"{tmp_root}/shared")
    topic = messages(spark, [reading(1, i, humidity=80) for i in range(6)])
    topic.repartition(3).write.parquet(f"{tmp_root}/messages.parquet")
    found = getattr(jobs, job)(spark, tmp_root)
    assert sorted(row.offset for row in found.collect()) == list(range(6))


def test_index_follows_a_topic_of_several_files(spark, tmp_root, monkeypatch):
    monkeypatch.setattr(fs, "shared_dir", lambda spark: f"{tmp_root}/shared")
    messages(spark, [reading(1, i) for i in range(6)]).repartition(3).write.parquet(f"{tmp_root}/messages.parquet")
    report = jobs.search_index_sync(spark, tmp_root).collect()
    assert [(row.documents, row.indexed, row.failed) for row in report] == [(6, 6, 0)]
