"""Regional rain events and the index mapping check against plain loops."""

import json
import math
import os
import random
from collections import Counter

import pytest

from stationpulse.operators.analytics import rain_episodes
from stationpulse.plans import jobs


def km(a, b):
    (lat, lon), (lat2, lon2) = (tuple(map(math.radians, p)) for p in (a, b))
    half = math.sin((lat2 - lat) / 2) ** 2 + math.cos(lat) * math.cos(lat2) * math.sin((lon2 - lon) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(half))


def plain_events(episodes, places):
    root = list(range(len(episodes)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(episodes):
        for j, b in enumerate(episodes[:i]):
            near = a.station_id == b.station_id or (
                a.station_id in places and b.station_id in places and km(places[a.station_id], places[b.station_id]) <= 50
            )
            if near and a.episode_start <= b.episode_end and b.episode_start <= a.episode_end:
                root[find(i)] = find(j)
    events = {}
    for i, e in enumerate(episodes):
        events.setdefault(find(i), []).append(e)
    return [
        (*min((e.episode_start, e.station_id) for e in es), max(e.episode_end for e in es), len({e.station_id for e in es}), len(es), max(e.max_humidity for e in es))
        for es in events.values()
    ]


def test_every_episode_is_in_one_event(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    events = jobs.rain_events(spark, tables).collect()
    assert sum(e.episodes for e in events) == jobs.rain_episodes(spark, tables).count()


def test_mapping_check_counts_the_accepted_records(spark, data_dir):
    from stationpulse.operators.ingest import accepted_records
    from stationpulse.sources import tables

    root = os.path.join(data_dir, "sf0.001")
    counts = Counter()
    for row in accepted_records(tables.messages(spark, root)).select("value").collect():
        body, _ = json.JSONDecoder().raw_decode(row.value.strip())
        counts.update(k for k, v in body.items() if v is not None and not isinstance(v, dict))
    found = {r.field: r.documents for r in jobs.index_mapping_check(spark, root).collect()}
    assert {f: n for f, n in found.items() if "." not in f and n} == counts
