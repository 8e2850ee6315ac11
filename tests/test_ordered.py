"""Bucketed ordered helpers against a brute-force computation, with buckets
small enough that neighbours sit in different buckets."""

import random

from stationpulse.operators import analytics
from stationpulse.schemas import READINGS


def test_sequence_gaps_law_and_examples(spark):
    rows = [(1, s, "low", 100 + s, 50, 70, 5) for s in [1, 2, 5, 6, 10]]
    df = spark.createDataFrame(rows, READINGS)
    gaps = analytics.sequence_gaps(df, bucket_width=2).orderBy("gap_start").collect()
    assert [(g.gap_start, g.gap_end, g.missing) for g in gaps] == [(3, 4, 2), (7, 9, 3)]
    d = analytics.drop_rate(df).first()
    assert (d.total_attempts, d.received, d.dropped, d.drop_rate_pct) == (10, 5, 5, 50.0)
    assert sum(g.missing for g in gaps) == d.dropped


def test_drop_rate_is_not_clamped(spark):
    rows = [(1, s, "low", 100, 50, 70, 5) for s in [1, 1, 2]]
    d = analytics.drop_rate(spark.createDataFrame(rows, READINGS)).first()
    assert d.dropped == -1


def test_rain_episodes_cross_day_boundaries(spark):
    day = 86400
    hum = [80, 90, 10, 75, 76, 77, 20, 95]
    times = [day - 20, day - 10, day + 5, 2 * day - 1, 2 * day, 3 * day + 7, 3 * day + 8, 5 * day]
    rows = [(1, i + 1, "x", t, h, 0, 0) for i, (t, h) in enumerate(zip(times, hum, strict=True))]
    eps = analytics.rain_episodes(spark.createDataFrame(rows, READINGS)).orderBy("episode_start").collect()
    got = [(int(e.episode_start.timestamp()), int(e.episode_end.timestamp()), e.readings, e.max_humidity) for e in eps]
    assert [(g[2], g[3]) for g in got] == [(2, 90), (3, 77), (1, 95)]


def test_sequence_restarts_and_outages(spark):
    rows = [(1, s, "x", t, 1, 1, 1) for s, t in [(5, 100), (6, 200), (1, 300), (2, 10000), (1, 10001)]]
    df = spark.createDataFrame(rows, READINGS)
    r = analytics.sequence_restarts(df).first()
    assert r.restarts == 2 and int(r.first_restart_ts.timestamp()) == 300
    outs = analytics.station_outages(df, threshold_seconds=3600).collect()
    assert [(o.gap_seconds) for o in outs] == [9700]


def test_top_terms_pools_the_rest(spark):
    vals = ["a"] * 5 + ["b"] * 4 + ["c"] * 3 + ["d"] * 2 + ["e"] * 2 + ["f"] + ["", ""]
    rows = [(1, i, v, 0, 0, 0, 0) for i, v in enumerate(vals)]
    panel = analytics.battery_panel(spark.createDataFrame(rows, READINGS)).orderBy("rank").collect()
    assert [(p.rank, p.label, p.is_other, p.readings) for p in panel] == [
        (1, "a", False, 5), (2, "b", False, 4), (3, "c", False, 3), (4, "", False, 2), (5, "d", False, 2),
        (6, "Other", True, 3),
    ]
    assert abs(sum(p.pct for p in panel) - 100.0) < 1e-9
