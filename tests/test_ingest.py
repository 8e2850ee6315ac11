"""Validation, decoding, dedup, retry and envelopes on hand-built records.

All message texts below are made up for the tests.
"""

import json
import re

from pyspark.sql import functions as F

from stationpulse.operators import alerts, ingest
from tests.helpers import messages, reading

MISSING = "Missing required fields: station_id or s_no"


def kinds(spark, values):
    rows = ingest.validate_messages(messages(spark, values)).orderBy("offset").collect()
    return [(r.kind, r.reason) for r in rows]


def test_validation_follows_presence_not_type(spark):
    values = [
        '{"station_id":1,"s_no":1,"weather":{"humidity":70}}',
        '{"station_id":null,"s_no":2,"battery_status":null}',
        '{"station_id":"7","s_no":2.9}',
        '{"weather":{"humidity":90}}',
        "[1,2]",
        "42",
        "null",
        "",
        "   ",
        "{bad",
        "{'station_id':1,'s_no':2}",
        None,
        '{"station_id":1,"s_no":5} junk',
        '  {"station_id":1,"s_no":6}  ',
        '{"station_id":1,"s_no":7,"s_no":8}',
        '{"Station_id":1,"s_no":9}',
        '{"w":{"station_id":1,"s_no":9}}',
        '{\n  "s_no": 10,\n  "station_id": 1\n}',
    ]
    got = kinds(spark, values)
    expect_kind = [
        "valid",
        "valid",
        "valid",
        "missing_fields",
        "missing_fields",
        "missing_fields",
        "missing_fields",
        "missing_fields",
        "missing_fields",
        "parse_error",
        "parse_error",
        "parse_error",
        "valid",
        "valid",
        "valid",
        "missing_fields",
        "missing_fields",
        "valid",
    ]
    assert [k for k, _ in got] == expect_kind
    for kind, reason in got:
        if kind == "valid":
            assert reason is None
        elif kind == "missing_fields":
            assert reason == MISSING
        else:
            assert reason.startswith("JSON parse error: ")


def test_decoding_coerces_leniently(spark):
    values = [
        '{"station_id":1,"s_no":3,"weather":{"humidity":70.9}}',
        '{"station_id":1,"s_no":4}',
        '{"station_id":"7","s_no":2.9,"weather":{"humidity":"80"}}',
        '{"station_id":null,"s_no":2,"battery_status":null}',
        '{"station_id":" 9 ","s_no":true,"battery_status":" Low","weather":[1]}',
        '{"station_id":-3.7,"s_no":false,"battery_status":12,"status_timestamp":"1e3"}',
        '{"station_id":99999999999999999999,"s_no":1,"battery_status":{"a":1},"weather":{"humidity":3000000000}}',
        '{"station_id":1,"s_no":1,"battery_status":"medium","status_timestamp":1772500000,'
        '"weather":{"humidity":65,"temperature":-12,"wind_speed":"x"},"note":"ü\\"x"}',
    ]
    rows = ingest.decode_readings(messages(spark, values)).orderBy("offset").collect()
    got = [
        (r.station_id, r.s_no, r.battery_status, r.status_timestamp, r.humidity, r.temperature, r.wind_speed)
        for r in rows
    ]
    assert got == [
        (1, 3, "", 0, 70, 0, 0),
        (1, 4, "", 0, 0, 0, 0),
        (7, 2, "", 0, 80, 0, 0),
        (0, 2, "null", 0, 0, 0, 0),
        (9, 1, " Low", 0, 0, 0, 0),
        (-3, 0, "12", 1000, 0, 0, 0),
        (0, 1, "", 0, 0, 0, 0),
        (1, 1, "medium", 1772500000, 65, -12, 0),
    ]


def test_dedup_keeps_first_arrival_whatever_the_storage_order(spark):
    values = [
        '{"station_id":1,"s_no":2,"battery_status":"late"}',  # arrives third
        '{"station_id":1,"s_no":2,"battery_status":"first"}',  # arrives first
        '{"station_id":1,"s_no":2,"battery_status":"second"}',
        '{"station_id":1,"s_no":3}',
    ]
    df = messages(spark, values, seconds=[30, 10, 20, 40])
    kept = ingest.dedup_readings(df).collect()
    assert sorted((r.s_no, r.battery_status) for r in kept) == [(2, "first"), (3, "")]
    # Splitting the input differently does not change the result.
    kept2 = ingest.dedup_readings(df.repartition(3)).collect()
    assert sorted(kept) == sorted(kept2)


def test_retry_dead_letters_out_of_range_timestamps(spark):
    values = [
        '{"station_id":1,"s_no":1,"status_timestamp":9000000000000000000}',
        '{"station_id":1,"s_no":2,"status_timestamp":-100}',
        '{"station_id":1,"s_no":3,"status_timestamp":253402300799}',
        '{"station_id":1,"s_no":4,"status_timestamp":253402300800}',
        '{"station_id":1,"s_no":1,"status_timestamp":5}',
    ]
    rows = ingest.process_with_retry(messages(spark, values)).orderBy("offset").collect()
    assert [(r.s_no, r.outcome, r.attempts) for r in rows] == [
        (1, "dead_letter", 3),
        (2, "accepted", 1),
        (3, "accepted", 1),
        (4, "dead_letter", 3),
    ]
    assert all(r.error for r in rows if r.outcome == "dead_letter")
    assert all(r.error is None for r in rows if r.outcome == "accepted")


def test_invalid_envelope_round_trips_awkward_text(spark):
    import datetime as dt

    nasty = "{bad \"quote\" back\\slash\nnewline ü 🌧"
    df = messages(spark, [nasty, None], keys=[None, "k"])
    now = dt.datetime(2026, 3, 20, 0, 0, 0)
    rows = ingest.invalid_envelopes(df, now).orderBy("offset").collect()
    first = json.loads(rows[0].envelope)
    assert first["original_key"] == "null"
    assert first["original_value"] == nasty
    assert first["reason"].startswith("JSON parse error: ")
    assert set(first) == {"original_key", "original_value", "reason", "timestamp"}
    second = json.loads(rows[1].envelope)
    assert second["original_value"] is None and second["original_key"] == "k"


def test_dead_letter_envelope_embeds_the_message(spark):
    v = '{"station_id":5,"s_no":1,"status_timestamp":1772500000000,"note":"a\\"b"}'
    rows = ingest.dead_letter_envelopes(messages(spark, [v], keys=[None])).collect()
    env = json.loads(rows[0].envelope)
    assert env["original_value"] == json.loads(v)
    assert env["attempts"] == 3 and env["error"] and env["original_key"] == "null"


def test_alerts_see_the_raw_stream(spark):
    import datetime as dt

    values = [
        '{"station_id":1,"s_no":1,"weather":{"humidity":70}}',
        '{"station_id":1,"s_no":2,"weather":{"humidity":71}}',
        '{"station_id":1,"s_no":2,"weather":{"humidity":71}}',
        '{"station_id":1,"s_no":3,"weather":{"humidity":70.9}}',
        '{"station_id":"7","s_no":2.9,"weather":{"humidity":"80"}}',
        '{"weather":{"humidity":90}}',
        "{bad",
        "42",
    ]
    now = dt.datetime(2026, 3, 20)
    rows = alerts.rain_alerts(messages(spark, values), now=now).orderBy("offset").collect()
    assert [(r.station_id, r.s_no, r.humidity) for r in rows] == [(1, 2, 71), (1, 2, 71), (7, 2, 80), (0, 0, 90)]
    assert rows[0].message == "Rain detected at station 1 (humidity: 71%)"
    assert rows[0].alert_timestamp == int(now.replace(tzinfo=dt.timezone.utc).timestamp())


def test_latest_status_is_last_to_arrive(spark):
    from stationpulse.operators.latest import latest_status, stale_latest_stations

    values = ['{"station_id":1,"s_no":1}', '{"station_id":1,"s_no":3}', '{"station_id":1,"s_no":2}']
    acc = ingest.accepted_records(messages(spark, values))
    row = latest_status(acc).first()
    assert (row.key, row.s_no) == ("1", 2)
    stale = stale_latest_stations(acc).collect()
    assert [(r.station_id, r.latest_s_no, r.max_s_no) for r in stale] == [(1, 2, 3)]


def test_decode_is_exact_inverse_of_republish(spark):
    from stationpulse.operators.encode import republish_archive
    from stationpulse.schemas import READINGS

    rows = [
        (1, 1, "low", 1772500000, 50, -3, 0),
        (0, 0, "", 0, 0, 0, 0),
        (7, 2, 'we"ird\\ bat\n', -5, 139, 120, -4),
        (99, 9, "N/A", 253402300799, 100, 30, 150),
    ]
    readings = spark.createDataFrame(rows, READINGS)
    msgs = republish_archive(readings).select(
        "key", "value", F.lit(0).alias("partition"), F.monotonically_increasing_id().alias("offset"),
        F.current_timestamp().alias("arrival_ts"),
    )
    back = ingest.decode_readings(msgs).drop("partition", "offset").collect()
    assert sorted(tuple(r) for r in back) == sorted(rows)


def test_decoding_is_short_enough_for_the_jvm_to_compile(spark, tmp_root, capsys):
    messages(spark, [reading(1, 1)]).write.parquet(f"{tmp_root}/messages")
    ingest.with_decoded(spark.read.parquet(f"{tmp_root}/messages")).drop("_json").explain("codegen")
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000  # longer methods stay interpreted
