"""Latest-value store as table operators.

The store keeps, for every key, the value of its newest write. Here the write
log is a DataFrame ``(offset, key, value, write_ts)`` where ``offset`` orders
writes (larger is newer), and the store itself is the DataFrame ``(key,
value, offset)`` with one row per key. Keys compare as exact text.

Every reduction is ``groupBy(key).agg(max_by(...))``: map tasks pre-reduce
their rows to one per key, so a key written a third of the time costs one row
per task in the exchange. Values of any length pass through unchanged.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationpulse.functions import enable_lenient_json, is_object, json_text, parse_json, utc_date
from stationpulse.operators.ordered import DEFAULT_SEQUENCE_BUCKET, bucket_of, with_previous, with_running_count


def latest_by_key(
    df: DataFrame,
    key: str = "key",
    order: Iterable[str] = ("offset",),
    keep: Iterable[str] = ("value", "offset"),
) -> DataFrame:
    """One row per ``key`` holding the ``keep`` columns of its row that is
    greatest in ``order`` (compared as a tuple)."""
    keep = list(keep)
    order_cols = list(order)
    newest = F.max_by(F.struct(*[F.col(c) for c in keep]), F.struct(*[F.col(c) for c in order_cols]))
    return df.groupBy(key).agg(newest.alias("_newest")).select(
        key, *[F.col("_newest").getField(c).alias(c) for c in keep]
    )


def changelog_latest(changelog: DataFrame) -> DataFrame:
    """``key, value, offset`` of each key's write with the largest offset."""
    return latest_by_key(changelog.select("key", "value", "offset"))


def restore_latest(snapshot: DataFrame, changelog: DataFrame) -> DataFrame:
    """Rebuild the latest table from a compacted snapshot plus later writes.

    Equal to :func:`changelog_latest` over the union of both inputs; replaying
    the same writes again changes nothing, since only the newest offset per
    key survives.
    """
    entries = snapshot.select("key", "value", "offset").unionByName(changelog.select("key", "value", "offset"))
    return latest_by_key(entries)


def compact_changelog(changelog: DataFrame, cutoff: int) -> DataFrame:
    """Reduce writes with ``offset <= cutoff`` to the newest one per key and
    keep later writes unchanged. Kept rows keep their own offset, value and
    write time."""
    cols = ["offset", "key", "value", "write_ts"]
    closed = changelog.where(F.col("offset") <= F.lit(int(cutoff)))
    tail = changelog.where(F.col("offset") > F.lit(int(cutoff))).select(*cols)
    reduced = latest_by_key(closed, keep=("offset", "value", "write_ts")).select(*cols)
    return reduced.unionByName(tail)


def daily_cutoffs(changelog: DataFrame) -> DataFrame:
    """The largest offset of each UTC day of ``write_ts``, ascending: the
    cutoffs of a compactor that closes the log once a day."""
    day = utc_date(F.floor(F.unix_micros("write_ts") / F.lit(1_000_000)).cast("bigint"))
    return changelog.groupBy(day.alias("day")).agg(F.max("offset").alias("cutoff")).orderBy("day")


def station_lookup(latest: DataFrame, keys: Iterable[str] | DataFrame) -> DataFrame:
    """Rows of the requested keys that exist; exact text match.

    ``keys`` may be a list (kept as an ``IN`` filter) or a DataFrame with a
    ``key`` column for long request lists (a left-semi join).
    """
    if isinstance(keys, DataFrame):
        return latest.join(keys.select("key").distinct(), "key", "left_semi")
    wanted = sorted({str(k) for k in keys})
    if not wanted:
        return latest.where(F.lit(False))
    return latest.where(F.col("key").isin(wanted))


def station_keys(latest: DataFrame) -> DataFrame:
    """Every key held by the store."""
    return latest.select("key").distinct()


def station_count(latest: DataFrame) -> DataFrame:
    """One row: ``keys``, the number of distinct keys (0 when empty)."""
    return latest.agg(F.count_distinct("key").alias("keys"))


def latest_status(accepted: DataFrame) -> DataFrame:
    """Each station's last-arriving accepted record: ``key`` (station id as
    text), ``value`` (raw text), ``s_no, partition, offset``. Arrival order is
    ``(arrival_ts, partition, offset)``; a late reading that arrives last wins
    even with a smaller ``s_no``."""
    newest = latest_by_key(
        accepted,
        key="station_id",
        order=("arrival_ts", "partition", "offset"),
        keep=("value", "s_no", "partition", "offset", "battery_status", "status_timestamp"),
    )
    return newest.select(
        F.col("station_id").cast("string").alias("key"),
        "value",
        "s_no",
        "partition",
        "offset",
        "station_id",
        "battery_status",
        "status_timestamp",
    )


def stale_latest_stations(accepted: DataFrame) -> DataFrame:
    """Stations whose latest status is not their highest accepted ``s_no``."""
    arrival = F.struct("arrival_ts", "partition", "offset")
    per_station = accepted.groupBy("station_id").agg(
        F.max_by("s_no", arrival).alias("latest_s_no"), F.max("s_no").alias("max_s_no")
    )
    return per_station.where(F.col("latest_s_no") != F.col("max_s_no"))


def low_battery_stations(accepted: DataFrame) -> DataFrame:
    """Stations whose latest status reports exactly ``low``."""
    latest = latest_status(accepted)
    return latest.where(F.col("battery_status") == "low").select("station_id", "s_no", "status_timestamp")


def battery_history(changelog: DataFrame, bucket_width: int = DEFAULT_SEQUENCE_BUCKET) -> DataFrame:
    """Runs of consecutive writes of a key with the same battery status.

    A run holds from ``first_offset`` up to ``next_offset``, where the key's next
    run begins (null for its last). The status is null where the value is no JSON object.
    """
    enable_lenient_json(changelog.sparkSession)
    parsed = changelog.withColumn("_json", parse_json(F.col("value")))
    status = F.when(is_object(F.col("_json")), json_text(F.col("_json"), "$.battery_status"))
    writes = parsed.select("key", "offset", "write_ts", status.alias("battery_status"))
    bucket = bucket_of("offset", bucket_width)
    writes = with_previous(writes, ["key"], ["offset"], ["offset", "battery_status"], bucket)
    changed = F.col("prev_offset").isNull() | ~F.col("battery_status").eqNullSafe(F.col("prev_battery_status"))
    runs = (
        with_running_count(writes, ["key"], ["offset"], changed, bucket, name="run")
        .groupBy("key", "run", "battery_status")
        .agg(
            F.min("offset").alias("first_offset"),
            F.min_by("write_ts", "offset").alias("valid_from"),
            F.count("*").alias("writes"),
        )
        .withColumn("back", -F.col("first_offset"))
    )
    # Seen backwards, a run's successor is its predecessor.
    runs = with_previous(runs, ["key"], ["back"], ["first_offset"], bucket_of("back", bucket_width), prefix="next_")
    return runs.select(
        "key", "first_offset", F.col("next_first_offset").alias("next_offset"), "battery_status", "valid_from", "writes"
    )
