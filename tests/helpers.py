"""Small hand-built topic records for tests."""

from __future__ import annotations

import datetime as dt
import json

from stationpulse.schemas import MESSAGES

BASE = dt.datetime(2026, 3, 2, 0, 0, 0)


def messages(spark, values, keys=None, partitions=None, seconds=None):
    """One record per value: partition 0, offset i, arrival i seconds after BASE
    unless given."""
    rows = []
    for i, v in enumerate(values):
        key = keys[i] if keys is not None else "1"
        part = partitions[i] if partitions is not None else 0
        sec = seconds[i] if seconds is not None else i
        rows.append((key, v, part, i, BASE + dt.timedelta(seconds=sec)))
    return spark.createDataFrame(rows, MESSAGES)


def reading(station, number, humidity=50, at=1772500000, battery="low"):
    """Text of a made-up reading as producers write it."""
    weather = {"humidity": humidity, "temperature": 70, "wind_speed": 3}
    body = {"station_id": station, "s_no": number, "battery_status": battery, "status_timestamp": at, "weather": weather}
    return json.dumps(body, separators=(",", ":"))
