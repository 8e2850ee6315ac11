"""Laws of the latest-value store, over write logs drawn at random.

A log's keys are few and differ only in spacing, case or a prefix, so that writes
meet often and inexact comparison would show. Values are made up.
"""

import datetime as dt
import random

import pytest

from stationpulse.operators import latest
from stationpulse.sources.csv_export import export_snapshot_csv, read_snapshot_csv
from stationpulse.plans import jobs
from stationpulse.sources import fs
from stationpulse.sources.versioned import VersionedTable

KEYS = ["7", " 7", "7 ", "07", "station_7", "Station_7", "41", "é41"]
WRITE = "offset bigint, key string, value string, write_ts timestamp"
ENTRY = "key string, value string, offset bigint"


def drawn_log(seed, size, first=100):
    """Offsets have gaps and the clock sometimes steps back, as in a real log."""
    rng = random.Random(seed)
    rows, offset, clock = [], first, dt.datetime(2026, 3, 9, 6)
    for _ in range(size):
        offset += rng.randint(1, 4)
        clock += dt.timedelta(milliseconds=rng.randint(-3, 20))
        rows.append((offset, rng.choice(KEYS), f"reading {rng.randint(0, 9)}", clock))
    rng.shuffle(rows)
    return rows


def newest(entries):
    """Plain-Python model: (offset, key, value) entries to the newest of each key."""
    return {key: (value, offset) for offset, key, value in sorted(entries)}


def entries(df):
    return {r.key: (r.value, r.offset) for r in df.collect()}


@pytest.mark.parametrize("seed", [1, 2])
def test_restored_table_is_the_newest_entry_of_snapshot_and_log(spark, seed):
    early, late = drawn_log(seed, 30), drawn_log(seed + 10, 25, first=1000)
    snapshot = latest.changelog_latest(spark.createDataFrame(early, WRITE)).select("key", "value", "offset")
    log = spark.createDataFrame(late, WRITE)
    restored = latest.restore_latest(snapshot, log)
    expected = newest([r[:3] for r in early + late])
    assert entries(restored) == expected
    assert entries(latest.restore_latest(restored, log)) == expected
    assert [r.key for r in latest.station_keys(restored).orderBy("key").collect()] == sorted(expected)
    assert latest.station_count(restored).first()[0] == len(expected)


def test_log_or_snapshot_may_be_empty(spark):
    log = spark.createDataFrame(drawn_log(3, 12), WRITE)
    nothing = spark.createDataFrame([], ENTRY)
    assert entries(latest.restore_latest(nothing, log)) == entries(latest.changelog_latest(log))
    snapshot = spark.createDataFrame([("41", "old", 5)], ENTRY)
    assert entries(latest.restore_latest(snapshot, log.limit(0))) == {"41": ("old", 5)}
    assert latest.station_count(latest.restore_latest(nothing, log.limit(0))).first()[0] == 0


@pytest.mark.parametrize("closed", [0.0, 0.4, 1.0])
def test_compaction_keeps_the_open_tail_and_the_result(spark, closed):
    rows = drawn_log(4, 40)
    offsets = sorted(r[0] for r in rows)
    cutoff = offsets[0] - 1 if closed == 0 else offsets[int(closed * len(offsets)) - 1]
    log = spark.createDataFrame(rows, WRITE)
    kept = [tuple(r) for r in latest.compact_changelog(log, cutoff).select("offset", "key", "value", "write_ts").collect()]
    survivors = {offset for _, offset in newest([r[:3] for r in rows if r[0] <= cutoff]).values()}
    assert sorted(kept) == sorted(r for r in rows if r[0] > cutoff or r[0] in survivors)
    assert newest([r[:3] for r in kept]) == newest([r[:3] for r in rows])


def test_lookup_is_exact_and_gives_a_key_once(spark):
    store = spark.createDataFrame([(key, f"value {i}", i) for i, key in enumerate(KEYS)], ENTRY)
    found = latest.station_lookup(store, ["7 ", "7 ", "STATION_7", "41"]).collect()
    assert sorted((r.key, r.value) for r in found) == [("41", "value 6"), ("7 ", "value 2")]


def test_exported_file_gives_back_every_character(spark, tmp_root):
    texts = ["", " leading", "trailing ", "two\nlines", 'a "quoted" word', "back\\slash", "comma, semicolon;", "x" * 70_000]
    store = spark.createDataFrame([(f"{k} {i}", t, i) for i, (k, t) in enumerate(zip(KEYS, texts, strict=True))], ENTRY)
    store = store.unionByName(spark.createDataFrame([(" 1", "a", 90), ("1 ", "b", 91)], ENTRY))
    path = export_snapshot_csv(store, f"{tmp_root}/export")
    assert sorted(map(tuple, read_snapshot_csv(spark, path).collect())) == sorted((r.key, r.value) for r in store.collect())


def test_a_version_stays_readable_until_the_next_is_complete(spark, tmp_root):
    table = VersionedTable(spark, f"{tmp_root}/latest")
    old = spark.createDataFrame([("41", "old", 1)], ENTRY)
    first = table.write(old, table.next_version())
    reader = table.read()
    second = table.write(spark.createDataFrame([("41", "new", 2)], ENTRY), table.next_version())
    assert second > first
    assert entries(reader) == {"41": ("old", 1)}
    assert entries(table.read()) == {"41": ("new", 2)}


def test_lookup_reads_only_row_groups_that_may_hold_the_key(spark, tmp_root):
    table = VersionedTable(spark, f"{tmp_root}/latest")
    store = spark.range(40_000).selectExpr("cast(id * 2 as string) key", "repeat(md5(cast(id as string)), 4) value", "id offset")
    table.write_for_lookup(store, table.next_version(), "key", row_group_bytes=1 << 18)

    def rows_read(key):
        found = jobs.station_lookup(spark, tmp_root, [key], table)
        found.collect()
        plan = found._jdf.queryExecution().executedPlan()
        return found.count(), plan.collectLeaves().head().metrics().apply("numOutputRows").value()

    count, read = rows_read("2468")
    assert count == 1 and 0 < read < 10_000
    # An odd number lies between stored keys; the Bloom filters rule it out.
    assert rows_read("24681") == (0, 0)
