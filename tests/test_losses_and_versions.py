"""Loss reports, station ids taken from record keys, and summary versions against plain loops."""

import datetime as dt
import os
import re
from collections import defaultdict
from itertools import groupby

import pytest
from stationpulse.operators import ingest, losses
from stationpulse.plans import jobs
from stationpulse.schemas import PRODUCER_STARTS, READINGS
from stationpulse.sources import fs, tables
from tests.compare import assert_same_rows
from tests.helpers import BASE, messages, reading

UTC = dt.timezone.utc
START = int(BASE.replace(tzinfo=UTC).timestamp())
WEEK = 7 * 86400


@pytest.fixture(params=["sf0.001", "odd"])
def root(request, data_dir, monkeypatch, tmp_root):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no tables {request.param}")
    monkeypatch.setattr(fs, "work_dir", lambda spark, name: f"{tmp_root}/{name}")
    return path


def arrival(row):
    return int(row.arrival_ts.replace(tzinfo=UTC).timestamp() // 1)


def utc_day(seconds):
    return dt.date(1970, 1, 1) + dt.timedelta(days=seconds // 86400)


def plain_windows(accepted, archive, least):
    held = {(r.station_id, r.s_no) for r in archive}
    seconds = defaultdict(list)
    for r in accepted:
        if abs(r.status_timestamp - arrival(r)) <= WEEK:
            seconds[r.status_timestamp].append(r)
    lost = [(t, all((r.station_id, r.s_no) not in held for r in seconds[t])) for t in sorted(seconds)]
    for is_lost, run in groupby(lost, key=lambda s: s[1]):
        times = [t for t, _ in run]
        rows = [r for t in times for r in seconds[t]]
        if is_lost and len(rows) >= least:
            first, last = (dt.datetime.fromtimestamp(t, UTC).replace(tzinfo=None) for t in (times[0], times[-1]))
            arrivals = [r.arrival_ts for r in rows]
            yield first, last, len(rows), len({r.station_id for r in rows}), min(arrivals), max(arrivals)


@pytest.mark.parametrize("least", [1, 5])
def test_loss_windows_equal_a_plain_loop(spark, root, least, tmp_root, monkeypatch):
    monkeypatch.setattr(fs, "work_dir", lambda spark, name: f"{tmp_root}/{name}-{least}")
    topic, archive = tables.messages(spark, root), tables.read_table(spark, root, "archived_live")
    expected = list(plain_windows(ingest.accepted_records(topic).collect(), archive.collect(), least))
    found = losses.archive_loss_windows(topic, archive, least, bucket_seconds=7200)
    assert expected and found.columns == ["loss_start", "loss_end", "readings", "stations", "replay_from", "replay_to"]
    assert_same_rows(found.collect(), expected)


def plain_stages(records, archive, starts):
    started = defaultdict(set)
    for s in starts:
        started[s.station_id].add(s.started_at)
    best = {}

    def see(r, time, stage):
        run = max((t for t in started[r.station_id] if t is not None and t <= time), default=None)
        numbers = best.setdefault((r.station_id, run), {})
        numbers[r.s_no] = min(stage, numbers.get(r.s_no, stage))

    for r in archive:
        see(r, r.status_timestamp, 0)
    for r in records:
        near = abs(r.status_timestamp - arrival(r)) <= WEEK
        see(r, r.status_timestamp if near else arrival(r), {"accepted": 1, "dead_letter": 2, "duplicate": 3}[r.outcome])
    for (station, run), numbers in best.items():
        if station != 0:
            attempted = max(numbers) - min(numbers) + 1
            stages = [list(numbers.values()).count(i) for i in range(4)]
            yield station, run, attempted, *stages, attempted - len(numbers)


def test_losses_by_stage_equal_a_plain_loop(spark, root):
    topic = tables.messages(spark, root).unionByName(tables.read_table(spark, root, "pilot_messages"))
    records = ingest.record_outcomes(topic).where("kind = 'valid'").collect()
    archive, starts = (tables.read_table(spark, root, t).collect() for t in ("archived_live", "producer_starts"))
    found = jobs.loss_by_stage(spark, root)
    assert found.columns[3:] == [*losses.STAGES, "not_received"]
    rows = found.collect()
    assert_same_rows(rows, plain_stages(records, archive, starts))
    assert all(r.attempted == sum(r[3:]) for r in rows)


def test_each_number_counts_in_its_first_stage(spark):
    far = 10**15  # made-up time that archiving refuses
    values = [reading(1, 1, at=START), reading(1, 2, at=START), reading(1, 3, at=far), reading(1, 1, at=START + 50), reading(0, 9)]
    archive = spark.createDataFrame([(1, 1, "low", START, 1, 1, 1), (1, 6, "low", START + 1, 1, 1, 1)], READINGS)
    starts = spark.createDataFrame([(1, 1, START + 50), (2, 1, START + 50)], PRODUCER_STARTS)
    rows = losses.loss_by_stage(messages(spark, values), archive, starts).collect()
    assert sorted(map(tuple, rows), key=str) == [(1, START + 50, 1, 0, 0, 0, 1, 0), (1, None, 6, 2, 1, 1, 0, 2)]
    assert losses.loss_by_stage(messages(spark, []), archive.limit(0), starts).count() == 0


def plain_versions(accepted):
    loads = defaultdict(lambda: defaultdict(list))
    for r in accepted:
        loads[utc_day(arrival(r))][r.station_id, utc_day(r.status_timestamp)].append(r)
    so_far = defaultdict(list)
    for load in sorted(loads):
        for (station, date), rows in loads[load].items():
            known = so_far[station, date]
            known += rows
            mean = [sum(r[c] for r in known) / len(known) for c in ("temperature", "humidity")]
            yield station, date, load, len(rows), len(known), *mean, max(r.wind_speed for r in known)
