"""Readings that deduplication took for copies because a restarted producer counted from 1 again."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationpulse.functions import in_timestamp_range
from stationpulse.operators import ingest
from stationpulse.operators.ordered import with_latest_event
from stationpulse.sources.tables import stored


def restarted_readings(messages: DataFrame, starts: DataFrame) -> DataFrame:
    """Genuine readings that :func:`ingest.dedup_readings` drops, with the start of their producer's run.

    A reading belongs to its station's latest start at or before its own time; those
    before the first start form a run with a null ``started_at``. Within a run, the
    first arrival of a sequence number is genuine and later ones are copies. Readings
    with a time outside years 1 to 9999 are left out, as archiving refuses them.
    """
    valid = ingest.with_decoded(messages).where(F.col("kind") == ingest.VALID)
    # Stored, as the search for starts reads the records twice and decoding them is the larger part of the work.
    valid = stored(valid.select(*ingest.ARRIVAL_ORDER, *ingest.DECODED_COLUMNS), "decoded")
    runs = with_latest_event(valid, starts.select("station_id", "started_at"), ["station_id"], "status_timestamp", "started_at")

    number = Window.partitionBy(*ingest.DEDUP_KEY).orderBy(*ingest.ARRIVAL_ORDER)
    number_of_run = Window.partitionBy(*ingest.DEDUP_KEY, "started_at").orderBy(*ingest.ARRIVAL_ORDER)
    # One exchange serves both; a record landed twice comes first only once.
    ranked = runs.repartition(*ingest.DEDUP_KEY).withColumns(
        {"_arrival": F.row_number().over(number), "_arrival_of_run": F.row_number().over(number_of_run)}
    )
    found = ranked.where("_arrival_of_run = 1 and _arrival > 1").where(in_timestamp_range(F.col("status_timestamp")))
    return found.select(*ingest.RECORD_ID, *ingest.DECODED_COLUMNS, "started_at")
