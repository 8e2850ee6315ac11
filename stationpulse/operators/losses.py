"""Where readings were lost: whole buffers missing from the archive, and losses by stage of the ingest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationpulse.functions import epoch_seconds, utc_timestamp
from stationpulse.operators import ingest
from stationpulse.operators.ordered import DEFAULT_TIME_BUCKET, bucket_of, with_latest_event, with_running_count
from stationpulse.sources.tables import stored

DEFAULT_TOLERANCE_SECONDS = 7 * 86400
DEFAULT_MIN_READINGS = 5

# Stages in the order in which they claim a sequence number.
STAGES = ["archived", "not_archived", "dead_lettered", "discarded"]


def near_arrival(tolerance_seconds: int) -> Column:
    """True if a record's own time is believable: within ``tolerance_seconds`` of its arrival."""
    arrival = epoch_seconds(F.col("arrival_ts"))
    return F.col("status_timestamp").between(arrival - tolerance_seconds, arrival + tolerance_seconds)


def archive_loss_windows(
    messages: DataFrame,
    archive: DataFrame,
    min_readings: int = DEFAULT_MIN_READINGS,
    tolerance_seconds: int = DEFAULT_TOLERANCE_SECONDS,
    bucket_seconds: int = DEFAULT_TIME_BUCKET,
) -> DataFrame:
    """Periods in which the archive lacks every accepted reading of all stations, with the arrivals to replay.

    A crashed ingest loses its whole buffer, so all readings of some neighbouring seconds are
    missing. Windows with fewer than ``min_readings`` readings are left out, as single rows get
    lost too. Records whose time is more than ``tolerance_seconds`` from their arrival take no part.

    Seconds are summed up before they are put in order, so the ordered part has at most one
    row a second however many stations report.
    """
    accepted = ingest.accepted_records(messages).where(near_arrival(tolerance_seconds))
    held = archive.select(*ingest.DEDUP_KEY).distinct().withColumn("held", F.lit(True))
    readings = accepted.select(*ingest.DEDUP_KEY, "status_timestamp", "arrival_ts").join(held, ingest.DEDUP_KEY, "left")
    # Stored, as both the seconds and the readings of the windows come from it.
    readings = stored(readings.select("station_id", "status_timestamp", "arrival_ts", F.col("held").isNotNull().alias("held")), "held")

    seconds = readings.groupBy("status_timestamp").agg(F.bool_or("held").alias("any_held"))
    # Neighbouring lost seconds have the same number of seconds with an archived reading before them.
    numbered = with_running_count(
        seconds, [], ["status_timestamp"], F.col("any_held"), bucket_of("status_timestamp", bucket_seconds), name="window"
    )
    lost = numbered.where(~F.col("any_held")).select("status_timestamp", "window")
    windows = readings.where(~F.col("held")).join(lost, "status_timestamp").groupBy("window").agg(
        utc_timestamp(F.min("status_timestamp")).alias("loss_start"),
        utc_timestamp(F.max("status_timestamp")).alias("loss_end"),
        F.count("*").alias("readings"),
        F.count_distinct("station_id").alias("stations"),
        F.min("arrival_ts").alias("replay_from"),
        F.max("arrival_ts").alias("replay_to"),
    )
    return windows.where(F.col("readings") >= min_readings).drop("window")


def loss_by_stage(
    messages: DataFrame, archive: DataFrame, starts: DataFrame, tolerance_seconds: int = DEFAULT_TOLERANCE_SECONDS
) -> DataFrame:
    """Per station and run of its producer: the sequence numbers attempted, and how far each one came.

    A number counts as ``archived``; else as ``not_archived`` if the ingest accepted it, as
    ``dead_lettered``, as ``discarded`` if deduplication dropped all its records in this run, or
    as ``not_received`` if the topic has none. The five add up to ``attempted``. Runs begin at the
    station's ``started_at``; readings before its first start have a null ``run_start``.
    Readings without a station id (station 0) are left out. A record whose own time is more than
    ``tolerance_seconds`` from its arrival is placed by its arrival.
    """
    records = ingest.record_outcomes(messages).where(F.col("kind") == ingest.VALID)
    stage = F.when(F.col("outcome") == ingest.ACCEPTED, 1).when(F.col("outcome") == ingest.DEAD_LETTER, 2).otherwise(3)
    time = F.when(near_arrival(tolerance_seconds), F.col("status_timestamp")).otherwise(epoch_seconds(F.col("arrival_ts")))
    seen = records.select(*ingest.DEDUP_KEY, time.alias("time"), stage.alias("stage")).unionByName(
        archive.select(*ingest.DEDUP_KEY, F.col("status_timestamp").alias("time"), F.lit(0).alias("stage"))
    )
    runs = with_latest_event(
        seen.where("station_id != 0"), starts.select("station_id", F.col("started_at").alias("run_start")), ["station_id"], "time", "run_start"
    )
    numbers = runs.groupBy("station_id", "run_start", "s_no").agg(F.min("stage").alias("stage"))
    attempted = (F.max("s_no") - F.min("s_no") + 1).alias("attempted")
    counts = [F.count_if(F.col("stage") == i).alias(name) for i, name in enumerate(STAGES)]
    found = numbers.groupBy("station_id", "run_start").agg(attempted, *counts, F.count("*").alias("received"))
    return found.withColumn("not_received", F.col("attempted") - F.col("received")).drop("received")
