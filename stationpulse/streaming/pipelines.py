"""Structured Streaming pipelines over the readings topic and the store log.

Every pipeline reads a streaming DataFrame (Kafka, or landed files through
:func:`stationpulse.sources.topic.read_messages_stream`), applies the same
column expressions as the batch operators and writes through the idempotent
sinks of :mod:`stationpulse.streaming.sinks`, so a restart from the checkpoint
or a replayed micro-batch never loses or doubles output. Repeated readings are
dropped by :mod:`stationpulse.streaming.arrivals`, which keeps first arrivals.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationpulse.functions import utc_date
from stationpulse.operators import alerts as alert_ops
from stationpulse.operators.encode import live_documents
from stationpulse.operators.ingest import (
    ACCEPTED,
    DEAD_LETTER,
    DECODED_COLUMNS,
    VALID,
    envelope_dead_letter,
    envelope_invalid,
)
from stationpulse.operators.latest import latest_by_key
from stationpulse.sources.archive import STATION_GROUP, station_group
from stationpulse.sources.topic import write_messages
from stationpulse.streaming.alert_log import AlertLog, Notifications
from stationpulse.streaming.arrivals import FirstArrivals
from stationpulse.streaming.sinks import BatchFolderSink, UpsertSink, run_available

DEFAULT_TRIGGER = "30 seconds"


def _start(df: DataFrame, sink, checkpoint: str, mode: str, available_now: bool, trigger: str | None):
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(sink)
    if available_now:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=trigger or DEFAULT_TRIGGER)
    return writer.start()


# --------------------------------------------------------------------------
# Ingest
# --------------------------------------------------------------------------


@dataclass
class IngestOutputs:
    """Folders written by :func:`run_ingest` under one output root."""

    root: str

    @property
    def archive(self) -> BatchFolderSink:
        return BatchFolderSink(
            f"{self.root}/archive",
            partition_by=(STATION_GROUP, "date"),
            transform=lambda readings: readings.withColumn(STATION_GROUP, station_group()),
            sort_by=("station_id", "s_no"),
        )

    @property
    def invalid(self) -> BatchFolderSink:
        return BatchFolderSink(f"{self.root}/invalid")

    @property
    def dead_letter(self) -> BatchFolderSink:
        return BatchFolderSink(f"{self.root}/dead_letter")

    @property
    def index(self) -> BatchFolderSink:
        return BatchFolderSink(f"{self.root}/index")

    @property
    def latest(self) -> UpsertSink:
        order = F.struct("arrival_ts", "partition", "offset")
        newest = [F.max_by(c, order).alias(c) for c in ("value", "s_no", "partition", "offset", "arrival_ts")]
        return UpsertSink(f"{self.root}/latest", key=["key"], combine=newest)

    @property
    def arrivals(self) -> FirstArrivals:
        return FirstArrivals(f"{self.root}/_arrivals")

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"


def update_figures(
    arrivals: FirstArrivals, sink: UpsertSink, figures: Callable[[DataFrame], DataFrame], fresh: DataFrame, batch_id: int
) -> None:
    """Add the ``figures`` of a micro-batch's accepted records to a keyed table.

    ``figures`` groups records by the table's key. Where an earlier arrival has replaced
    a record, the figures of its key are counted anew from all records.
    """
    spark = fresh.sparkSession
    updates = figures(fresh.where(F.col("outcome") == ACCEPTED))
    replaced = arrivals.replaced(spark, batch_id).drop("batch_id")
    recounted = None
    if not replaced.isEmpty():
        blank = {c: F.lit(None) for c in ("value", "status_timestamp", "humidity", "temperature", "wind_speed")}
        keys = figures(replaced.withColumns(blank)).select(*sink.key)
        whole = figures(arrivals.current(spark, batch_id).where(F.col("outcome") == ACCEPTED))
        recounted = keys, whole.join(keys, sink.key, "left_semi")
    sink.write(updates, batch_id, recounted)


def newest_by_station(accepted: DataFrame) -> DataFrame:
    """The last arrival of each station, with the station id as text for ``key``."""
    return latest_by_key(
        accepted.withColumn("key", F.col("station_id").cast("string")),
        key="key",
        order=("arrival_ts", "partition", "offset"),
        keep=("value", "s_no", "partition", "offset", "arrival_ts"),
    )


def ingest_batch(outputs: IngestOutputs, now: datetime | Column | None = None, index_writer=None):
    """The ``foreachBatch`` body of the ingest: archive accepted readings
    under their own date, route rejects and dead letters, index accepted
    documents and upsert the latest-value table.

    The index gets a document without text for one that it shall no longer hold."""
    arrivals, latest = outputs.arrivals, outputs.latest

    def write(batch: DataFrame, batch_id: int) -> None:
        fresh = arrivals.keep(batch, batch_id)
        accepted = fresh.where(F.col("outcome") == ACCEPTED)
        archive_rows = accepted.select(
            "partition", "offset", *DECODED_COLUMNS, utc_date(F.col("status_timestamp")).alias("date")
        )
        outputs.archive.write(archive_rows, batch_id)

        invalid = fresh.where(F.col("kind") != VALID).select("key", "value", "partition", "offset", "reason")
        outputs.invalid.write(envelope_invalid(invalid, now), batch_id)

        dead = fresh.where(F.col("outcome") == DEAD_LETTER)
        outputs.dead_letter.write(envelope_dead_letter(dead, now), batch_id)

        # An accepted record has the id of the one it replaces; a dead letter leaves none.
        replaced = arrivals.replaced(batch.sparkSession, batch_id).where(F.col("outcome") == ACCEPTED)
        gone = replaced.join(dead.select("station_id", "s_no"), ["station_id", "s_no"], "left_semi")
        docs = live_documents(accepted).unionByName(live_documents(gone.withColumn("value", F.lit(None).cast("string"))))
        if index_writer is not None:
            index_writer(docs, batch_id)
        else:
            outputs.index.write(docs, batch_id)

        update_figures(arrivals, latest, newest_by_station, fresh, batch_id)

    return write


def run_ingest(
    messages: DataFrame,
    output_root: str,
    now: datetime | Column | None = None,
    available_now: bool = True,
    trigger: str | None = None,
    index_writer=None,
):
    """Start the ingest stream; returns the query (finished when
    ``available_now``) and the :class:`IngestOutputs`."""
    outputs = IngestOutputs(output_root.rstrip("/"))
    body = ingest_batch(outputs, now, index_writer)
    q = _start(messages, body, outputs.checkpoint, "append", available_now, trigger)
    if available_now:
        run_available(q)
    return q, outputs


def read_ingest_archive(spark: SparkSession, outputs: IngestOutputs) -> DataFrame:
    """The archived readings, less those that an earlier arrival replaced."""
    schema = (
        "partition int, offset bigint, station_id bigint, s_no bigint, battery_status string, "
        "status_timestamp bigint, humidity int, temperature int, wind_speed int, date date, batch_id bigint"
    )
    rows = outputs.arrivals.without_replaced(outputs.archive.read(spark, schema))
    return rows.select("partition", "offset", *DECODED_COLUMNS, "date")


def read_ingest_dead_letters(spark: SparkSession, outputs: IngestOutputs) -> DataFrame:
    """The dead letters, less those that an earlier arrival replaced."""
    return outputs.arrivals.without_replaced(outputs.dead_letter.read(spark)).drop("batch_id")


def read_ingest_index(spark: SparkSession, outputs: IngestOutputs) -> DataFrame:
    """The documents that the index holds, one for each id."""
    newest = latest_by_key(
        outputs.index.read(spark), key="doc_id", order=("batch_id",), keep=("station_id", "s_no", "document")
    )
    return newest.where(F.col("document").isNotNull())


def read_ingest_latest(spark: SparkSession, outputs: IngestOutputs) -> DataFrame | None:
    return outputs.latest.read(spark)


# --------------------------------------------------------------------------
# Alerts
# --------------------------------------------------------------------------


def run_alerts(
    messages: DataFrame,
    output_root: str,
    threshold: int = alert_ops.DEFAULT_THRESHOLD,
    now: datetime | Column | None = None,
    available_now: bool = True,
    trigger: str | None = None,
    publish: Callable[[DataFrame, int], None] | None = None,
):
    """Start the alert stream. Alerts go to ``<root>/alerts/batch_id=<n>`` and, as keyed
    messages, to ``publish(messages, batch_id)``, by default the topic folder
    ``<root>/topic/batch_id=<n>``."""
    root = output_root.rstrip("/")
    log, sink = AlertLog(root, threshold), BatchFolderSink(f"{root}/alerts")
    publish = publish or publish_to_folder(f"{root}/topic")

    def write(batch: DataFrame, batch_id: int) -> None:
        alerts = log.keep(batch, batch_id).select(*alert_ops.alert_columns(now))
        sink.write(alerts, batch_id)
        publish(alert_ops.alert_message(alerts), batch_id)

    q = _start(messages, write, f"{root}/_checkpoint", "append", available_now, trigger)
    if available_now:
        run_available(q)
    return q, sink


def publish_to_folder(root: str) -> Callable[[DataFrame, int], None]:
    """Publish the messages of each micro-batch to a folder of its own, which a replay replaces."""
    return lambda messages, batch_id: write_messages(messages, f"{root}/batch_id={batch_id}", mode="overwrite")


def run_alerts_per_hour(
    messages: DataFrame,
    output_root: str,
    threshold: int = alert_ops.DEFAULT_THRESHOLD,
    available_now: bool = True,
    trigger: str | None = None,
):
    """Alert counts per station and hour of arrival, updated each batch. No record is ever too late."""
    root = output_root.rstrip("/")
    log = AlertLog(root, threshold)
    # A batch updates recent hours, so it rewrites the parts of few days.
    day = F.date_format("window_start", "yyyy-MM-dd")
    key = ["window_start", "window_end", "station_id"]
    sink = UpsertSink(f"{root}/alerts_per_hour", key=key, combine=[F.sum("alerts").alias("alerts")], part=day)

    def write(batch: DataFrame, batch_id: int) -> None:
        hour = F.window("arrival_ts", "1 hour")
        counts = log.keep(batch, batch_id).groupBy(hour.alias("w"), "station_id").agg(F.count("*").alias("alerts"))
        counts = counts.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "station_id", "alerts")
        sink.write(counts, batch_id)

    q = _start(messages, write, f"{root}/_checkpoint", "append", available_now, trigger)
    if available_now:
        run_available(q)
    return q, sink


def run_notifications(
    messages: DataFrame,
    output_root: str,
    cooldown_seconds: int = 1800,
    threshold: int = alert_ops.DEFAULT_THRESHOLD,
    available_now: bool = True,
    trigger: str | None = None,
    publish: Callable[[DataFrame, int], None] | None = None,
):
    """Notify about a station's rain alerts, then stay silent about it for the cool-down.

    Returns the query and the :class:`Notifications`, whose ``read`` gives the notified
    alerts. Each is published once, like the messages of :func:`run_alerts`."""
    root = output_root.rstrip("/")
    log, notifications = AlertLog(root, threshold), Notifications(root, cooldown_seconds)
    publish = publish or publish_to_folder(f"{root}/topic")

    def write(batch: DataFrame, batch_id: int) -> None:
        fresh = log.keep(batch, batch_id)
        if not fresh.isEmpty():
            new = notifications.decide(log, fresh, batch_id)
            publish(alert_ops.alert_message(new.select(*alert_ops.alert_columns(F.col("arrival_ts")))), batch_id)

    q = _start(messages, write, f"{root}/_checkpoint", "append", available_now, trigger)
    if available_now:
        run_available(q)
    return q, notifications


# --------------------------------------------------------------------------
# Dashboards and the store
# --------------------------------------------------------------------------


def _run_figures(messages, root, name, key, combine, figures, available_now, trigger):
    """Keep ``figures`` of the accepted readings in a keyed table, updated each batch."""
    arrivals, sink = FirstArrivals(f"{root}/_arrivals"), UpsertSink(f"{root}/{name}", key=key, combine=combine)

    def write(batch: DataFrame, batch_id: int) -> None:
        update_figures(arrivals, sink, figures, arrivals.keep(batch, batch_id), batch_id)

    q = _start(messages, write, f"{root}/_checkpoint", "append", available_now, trigger)
    if available_now:
        run_available(q)
    return q, sink


def run_battery_distribution(messages: DataFrame, output_root: str, available_now: bool = True, trigger=None):
    """Running counts of accepted readings per battery status."""

    def figures(accepted: DataFrame) -> DataFrame:
        return accepted.groupBy("battery_status").agg(F.count(F.lit(1)).alias("readings"))

    so_far = [F.sum("readings").alias("readings")]
    return _run_figures(
        messages, output_root.rstrip("/"), "battery", ["battery_status"], so_far, figures, available_now, trigger
    )


def run_drop_rate(messages: DataFrame, output_root: str, available_now: bool = True, trigger=None):
    """Running per-station ``min(s_no), max(s_no)`` and count of accepted
    readings; drop figures are derived when reading the table."""

    def figures(accepted: DataFrame) -> DataFrame:
        return accepted.groupBy("station_id").agg(
            F.min("s_no").alias("min_s_no"), F.max("s_no").alias("max_s_no"), F.count(F.lit(1)).alias("received")
        )

    so_far = [F.min("min_s_no").alias("min_s_no"), F.max("max_s_no").alias("max_s_no"), F.sum("received").alias("received")]
    return _run_figures(
        messages, output_root.rstrip("/"), "drop_rate", ["station_id"], so_far, figures, available_now, trigger
    )


def run_latest_from_changelog(changelog: DataFrame, output_root: str, available_now: bool = True, trigger=None):
    """Latest value per key of a write-log stream, whatever order the writes
    reach the job in: the table keeps the largest offset per key."""
    root = output_root.rstrip("/")
    newest = [F.max_by("value", "offset").alias("value"), F.max("offset").alias("offset")]
    sink = UpsertSink(f"{root}/latest", key=["key"], combine=newest)

    def write(batch: DataFrame, batch_id: int) -> None:
        sink.write(latest_by_key(batch), batch_id)

    q = _start(changelog, write, f"{root}/_checkpoint", "append", available_now, trigger)
    if available_now:
        run_available(q)
    return q, sink


def run_dedup_with_horizon(
    messages: DataFrame, output_root: str, horizon_seconds: int = 3600, available_now: bool = True, trigger=None
):
    """Valid decoded records with repeats removed while their key is remembered.

    Read the result with :func:`read_dedup_with_horizon`. Keys kept more than
    ``horizon_seconds`` before a batch's first arrival are no longer read, so what a
    batch has to compare with stays bounded."""
    root = output_root.rstrip("/")
    arrivals, sink = FirstArrivals(f"{root}/_arrivals", horizon_seconds), BatchFolderSink(f"{root}/kept")

    def write(batch: DataFrame, batch_id: int) -> None:
        fresh = arrivals.keep(batch, batch_id)
        sink.write(fresh.where(F.col("kind") == VALID).select("partition", "offset", *DECODED_COLUMNS), batch_id)

    q = _start(messages, write, f"{root}/_checkpoint", "append", available_now, trigger)
    if available_now:
        run_available(q)
    return q, sink


def read_dedup_with_horizon(spark: SparkSession, output_root: str) -> DataFrame:
    """The records kept so far, less those that an earlier arrival replaced."""
    root = output_root.rstrip("/")
    schema = (
        "partition int, offset bigint, station_id bigint, s_no bigint, battery_status string, "
        "status_timestamp bigint, humidity int, temperature int, wind_speed int, batch_id bigint"
    )
    kept = BatchFolderSink(f"{root}/kept").read(spark, schema).drop("batch_id")
    return FirstArrivals(f"{root}/_arrivals").without_replaced(kept)
