"""Named jobs over a folder of telemetry tables.

Each job takes a SparkSession and the folder holding the tables
(``messages``, ``archived_readings``, ``api_responses``, ``changelog``,
``store_snapshot``) and returns the job's result as a DataFrame. Jobs that
maintain state -- streams, versioned tables, exports -- write it below the
session's shared checkpoint folder (``spark.checkpoint.dir``) and return what
they wrote, read back.

Time parameters default to the data itself so reruns agree: ``now`` is the
newest arrival on the topic for topic jobs and the newest reading in the
archive for archive jobs.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stationpulse.functions import pct
from stationpulse.operators import alerts as alert_ops
from stationpulse.operators import analytics, encode, external, ingest, latest, losses, mapping_check, neighbours, repair, restarts
from stationpulse.operators import rain_events as events
from stationpulse.operators import summary_versions, topic_quality
from stationpulse.operators import weather_map as maps
from stationpulse.sources import archive as archive_io
from stationpulse.sources import csv_export, fs, tables
from stationpulse.sources.parted import PartedTable
from stationpulse.sources.search_index import LIVE_FIELDS, FileBulkTransport, IndexSync, backfill_index, mapping_for
from stationpulse.sources.topic import read_messages_stream, table_stream_location, write_messages
from stationpulse.sources.versioned import VersionedTable
from stationpulse.streaming import pipelines

# --------------------------------------------------------------------------
# Helpers
# --------------------------------------------------------------------------


def topic_as_of(messages: DataFrame) -> datetime:
    """Newest arrival on the topic (one scalar): the report time of topic jobs."""
    ts = messages.agg(F.max("arrival_ts")).first()[0]
    return ts if ts is not None else datetime(1970, 1, 1, tzinfo=timezone.utc)


def archive_as_of(readings: DataFrame) -> int:
    """Newest reading time in the archive, epoch seconds (one scalar)."""
    v = readings.agg(F.max("status_timestamp")).first()[0]
    return int(v or 0)


def _messages(spark: SparkSession, root: str) -> DataFrame:
    return tables.messages(spark, root)


def _readings(spark: SparkSession, root: str) -> DataFrame:
    return tables.archived_readings(spark, root)


def _published(spark: SparkSession, name: str, rows: DataFrame, key: str, value: str) -> DataFrame:
    """Store ``rows``, publish ``key`` and ``value`` of each as a message, and return the stored rows.

    Both lie in a new folder ``name-...`` of the shared folder: ``rows`` and ``topic``.
    """
    out = fs.work_dir(spark, name)
    rows.write.parquet(f"{out}/rows")
    stored = spark.read.parquet(f"{out}/rows")
    write_messages(stored.select(F.col(key).alias("key"), F.col(value).alias("value")), f"{out}/topic")
    return stored


def _store(spark: SparkSession, root: str) -> DataFrame:
    return latest.restore_latest(tables.store_snapshot(spark, root), tables.changelog(spark, root))


def _message_stream(spark: SparkSession, root: str) -> DataFrame:
    folder, pattern = table_stream_location(spark, root, "messages")
    return read_messages_stream(spark, folder, file_pattern=pattern)


# --------------------------------------------------------------------------
# Topic: read, validate, decode, dedup, retry, envelopes
# --------------------------------------------------------------------------


def read_messages(spark: SparkSession, root: str) -> DataFrame:
    """Every record of the topic once, columns unchanged."""
    return ingest.distinct_records(_messages(spark, root))


def validate_messages(spark: SparkSession, root: str) -> DataFrame:
    return ingest.validate_messages(_messages(spark, root))


def decode_readings(spark: SparkSession, root: str) -> DataFrame:
    return ingest.decode_readings(_messages(spark, root))


def dedup_readings(spark: SparkSession, root: str) -> DataFrame:
    return ingest.dedup_readings(_messages(spark, root))


def process_with_retry(spark: SparkSession, root: str) -> DataFrame:
    return ingest.process_with_retry(_messages(spark, root))


def invalid_envelopes(spark: SparkSession, root: str) -> DataFrame:
    m = _messages(spark, root)
    return _published(spark, "invalid", ingest.invalid_envelopes(m, topic_as_of(m)), "original_key", "envelope")


def dead_letter_envelopes(spark: SparkSession, root: str) -> DataFrame:
    m = _messages(spark, root)
    envelopes = ingest.dead_letter_envelopes(m, topic_as_of(m))
    return _published(spark, "dead-letter", envelopes, "original_key", "envelope")


def latest_status(spark: SparkSession, root: str) -> DataFrame:
    return latest.latest_status(ingest.accepted_records(_messages(spark, root))).select(
        "key", "value", "s_no", "partition", "offset"
    )


def ingest_counters(spark: SparkSession, root: str) -> DataFrame:
    return topic_quality.ingest_counters(_messages(spark, root))


def index_live_documents(spark: SparkSession, root: str) -> DataFrame:
    """Index the accepted records as bulk files in the shared folder; return the documents."""
    out = fs.work_dir(spark, "index-live")
    encode.live_documents(ingest.accepted_records(_messages(spark, root))).write.parquet(f"{out}/documents")
    documents = spark.read.parquet(f"{out}/documents")
    IndexSync(lambda: FileBulkTransport(f"{out}/index"), "weather", report_root=f"{out}/report")(documents, 0)
    return documents


def index_mapping_check(spark: SparkSession, root: str) -> DataFrame:
    """Check the accepted records against the live index's mapping, with which the index is made if it is absent."""
    out = fs.work_dir(spark, "mapping-check")
    mapping = mapping_for(StructType.fromDDL(LIVE_FIELDS))
    FileBulkTransport(f"{out}/index").create_index("weather", mapping)
    return mapping_check.index_mapping_check(ingest.accepted_records(_messages(spark, root)), mapping)


def stale_latest_stations(spark: SparkSession, root: str) -> DataFrame:
    return latest.stale_latest_stations(ingest.accepted_records(_messages(spark, root)))


def low_battery_stations(spark: SparkSession, root: str) -> DataFrame:
    return latest.low_battery_stations(ingest.accepted_records(_messages(spark, root)))


def duplicate_stats(spark: SparkSession, root: str) -> DataFrame:
    return topic_quality.duplicate_stats(_messages(spark, root))


def conflicting_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return topic_quality.conflicting_duplicates(_messages(spark, root))


def message_outcomes_daily(spark: SparkSession, root: str) -> DataFrame:
    return topic_quality.message_outcomes_daily(_messages(spark, root))


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    return topic_quality.late_arrivals(_messages(spark, root))


def key_mismatch(spark: SparkSession, root: str) -> DataFrame:
    return topic_quality.key_mismatch(_messages(spark, root))


def reading_range_violations(spark: SparkSession, root: str) -> DataFrame:
    return topic_quality.reading_range_violations(_messages(spark, root))


def arrival_lag_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return topic_quality.arrival_lag_quantiles(_messages(spark, root))


def busiest_stations(spark: SparkSession, root: str) -> DataFrame:
    return topic_quality.busiest_stations(_messages(spark, root))


def rain_alerts_daily(spark: SparkSession, root: str) -> DataFrame:
    return alert_ops.rain_alerts_daily(_messages(spark, root))


def alert_storms(spark: SparkSession, root: str) -> DataFrame:
    return alert_ops.alert_storms(_messages(spark, root))


def repair_dead_letters(spark: SparkSession, root: str) -> DataFrame:
    """Restore mis-scaled timestamps of dead letters; return every dead letter.

    Repaired readings are appended to ``archive`` in a new folder of the shared
    folder, the others published to ``dead-letter`` beside it.
    """
    m = _messages(spark, root)
    out = fs.work_dir(spark, "repaired")
    repair.rescale_dead_letters(m).write.parquet(f"{out}/rows")
    rows = spark.read.parquet(f"{out}/rows")
    archive_io.write_archive(rows.where("unit is not null").select(*ingest.DECODED_COLUMNS), f"{out}/archive")
    dead = ingest.envelope_dead_letter(rows.where("unit is null"), topic_as_of(m))
    write_messages(dead.select(F.col("original_key").alias("key"), F.col("envelope").alias("value")), f"{out}/dead-letter")
    return rows.select("partition", "offset", *ingest.DECODED_COLUMNS, "unit")


def repair_station_ids(spark: SparkSession, root: str) -> DataFrame:
    """Archive readings without a station id under the station of their record key; return them.

    The archive, a table in a new folder of the shared folder, first holds the accepted readings
    as the ingest leaves them. Its second version lacks the rows that the repaired records left
    under station 0 and has them under their own station. Parts that hold neither stay as they are.
    """
    messages = _messages(spark, root)
    out = fs.work_dir(spark, "station-ids")
    repair.readings_by_key(messages).write.parquet(f"{out}/rows")
    repaired = spark.read.parquet(f"{out}/rows")

    archive = PartedTable(spark, f"{out}/archive", F.col("origin"))
    accepted = ingest.accepted_records(messages).select(*ingest.RECORD_ID, *ingest.DECODED_COLUMNS)
    origin = F.when(F.col("station_id") == 0, "without-station").otherwise("with-station")
    archive.write(accepted.withColumn("origin", origin), 0, ["without-station", "with-station"])
    left = archive.read(0, ["without-station"]).join(repaired.select(*ingest.RECORD_ID), ingest.RECORD_ID, "left_anti")
    archive.write(left.unionByName(repaired.withColumn("origin", F.lit("repaired"))), 1, ["without-station", "repaired"])
    return repaired


def daily_summary_versions(spark: SparkSession, root: str) -> DataFrame:
    """Summarize accepted readings by station and day, one load per UTC day of arrival; return every version."""
    out = fs.work_dir(spark, "summaries")
    totals = summary_versions.load_totals(ingest.accepted_records(_messages(spark, root)))
    totals.hint("rebalance", "load_date").write.partitionBy("load_date").parquet(f"{out}/totals")
    summary_versions.store_loads(spark.read.parquet(f"{out}/totals"), f"{out}/versions")
    return summary_versions.daily_summary_versions(spark, f"{out}/versions")


def archive_loss_windows(spark: SparkSession, root: str) -> DataFrame:
    return losses.archive_loss_windows(_messages(spark, root), tables.read_table(spark, root, "archived_live"))


def loss_by_stage(spark: SparkSession, root: str) -> DataFrame:
    topic = _messages(spark, root).unionByName(tables.read_table(spark, root, "pilot_messages"))
    archive = tables.read_table(spark, root, "archived_live")
    return losses.loss_by_stage(topic, archive, tables.read_table(spark, root, "producer_starts"))


# --------------------------------------------------------------------------
# Streams (run to completion over the table, results read back)
# --------------------------------------------------------------------------


def run_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Stream the topic through the ingest and return the archived rows."""
    now = topic_as_of(_messages(spark, root))
    out = fs.work_dir(spark, "ingest")
    _, outputs = pipelines.run_ingest(_message_stream(spark, root), out, now=now)
    return pipelines.read_ingest_archive(spark, outputs)


def search_index_sync(spark: SparkSession, root: str) -> DataFrame:
    """Stream the topic through the ingest with the index kept in step by
    bulk requests (a file transport under the checkpoint folder stands in for
    the index server); returns the per-batch index report."""
    out = fs.work_dir(spark, "index-sync")
    sync = IndexSync(lambda: FileBulkTransport(f"{out}/index"), "weather", report_root=f"{out}/report")
    now = topic_as_of(_messages(spark, root))
    pipelines.run_ingest(_message_stream(spark, root), f"{out}/ingest", now=now, index_writer=sync)
    return spark.read.parquet(f"{out}/report").select("batch_id", "documents", "indexed", "failed")


def run_alerts(spark: SparkSession, root: str) -> DataFrame:
    now = topic_as_of(_messages(spark, root))
    out = fs.work_dir(spark, "alerts")
    _, sink = pipelines.run_alerts(_message_stream(spark, root), out, now=now)
    schema = (
        "partition int, offset bigint, key string, station_id bigint, s_no bigint, humidity int, "
        "alert_timestamp bigint, message string, batch_id bigint"
    )
    return sink.read(spark, schema).drop("batch_id")


def alert_notifications(spark: SparkSession, root: str) -> DataFrame:
    """Stream the topic into rain notifications, at most one for a station in half an hour."""
    out = fs.work_dir(spark, "notifications")
    _, notifications = pipelines.run_notifications(_message_stream(spark, root), out)
    message = F.format_string(alert_ops.ALERT_FORMAT, F.col("station_id"), F.col("humidity"))
    return notifications.read(spark).select(
        "partition", "offset", "station_id", "arrival_ts", "humidity", message.alias("message")
    )


def alerts_per_hour(spark: SparkSession, root: str) -> DataFrame:
    out = fs.work_dir(spark, "alerts-per-hour")
    _, sink = pipelines.run_alerts_per_hour(_message_stream(spark, root), out)
    df = sink.read(spark)
    if df is None:
        return spark.createDataFrame(
            [], "window_start timestamp, window_end timestamp, station_id bigint, alerts bigint"
        )
    return df.select("window_start", "window_end", "station_id", "alerts")


def dedup_with_horizon(spark: SparkSession, root: str) -> DataFrame:
    out = fs.work_dir(spark, "dedup-horizon")
    pipelines.run_dedup_with_horizon(_message_stream(spark, root), out)
    return pipelines.read_dedup_with_horizon(spark, out)


def battery_distribution_stream(spark: SparkSession, root: str) -> DataFrame:
    out = fs.work_dir(spark, "battery-stream")
    _, sink = pipelines.run_battery_distribution(_message_stream(spark, root), out)
    df = sink.read(spark)
    if df is None:
        return spark.createDataFrame([], "battery_status string, readings bigint, pct double")
    total = F.sum("readings").over(Window.partitionBy())
    return df.select("battery_status", "readings", pct(F.col("readings"), total).alias("pct"))


def drop_rate_stream(spark: SparkSession, root: str) -> DataFrame:
    out = fs.work_dir(spark, "drop-rate-stream")
    _, sink = pipelines.run_drop_rate(_message_stream(spark, root), out)
    df = sink.read(spark)
    if df is None:
        return spark.createDataFrame(
            [], "station_id bigint, total_attempts bigint, received bigint, dropped bigint, drop_rate_pct double"
        )
    attempts = (F.col("max_s_no") - F.col("min_s_no") + 1).cast("bigint")
    dropped = (attempts - F.col("received")).cast("bigint")
    return df.select(
        "station_id",
        attempts.alias("total_attempts"),
        F.col("received").cast("bigint").alias("received"),
        dropped.alias("dropped"),
        pct(dropped, attempts).alias("drop_rate_pct"),
    )


def latest_status_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream the store's write log into the latest table."""
    folder, pattern = table_stream_location(spark, root, "changelog")
    reader = spark.readStream.schema(tables.TABLE_SCHEMAS["changelog"])
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    out = fs.work_dir(spark, "latest-stream")
    _, sink = pipelines.run_latest_from_changelog(reader.parquet(folder), out)
    df = sink.read(spark)
    if df is None:
        return spark.createDataFrame([], "key string, value string, offset bigint")
    return df.select("key", "value", "offset")


# --------------------------------------------------------------------------
# Archive
# --------------------------------------------------------------------------


def read_archive(spark: SparkSession, root: str) -> DataFrame:
    return archive_io.read_archive(spark, tables.table_path(spark, root, "archived_readings"))


def filter_readings(
    spark: SparkSession,
    root: str,
    station_ids: list[int] | None = None,
    start: int | None = None,
    end: int | None = None,
) -> DataFrame:
    """Readings of the hot simulated and external stations (1 and 99) in the
    week from 2026-01-05 unless other stations or bounds are given."""
    ids = [1, 99] if station_ids is None else station_ids
    lo = 1767571200 if start is None else start  # 2026-01-05T00:00:00Z
    hi = lo + 7 * 86400 if end is None else end
    return analytics.filter_readings(_readings(spark, root), ids, lo, hi)


def battery_distribution(spark: SparkSession, root: str) -> DataFrame:
    return analytics.battery_distribution(_readings(spark, root))


def battery_panel(spark: SparkSession, root: str) -> DataFrame:
    return analytics.battery_panel(_readings(spark, root))


def drop_rate(spark: SparkSession, root: str) -> DataFrame:
    return analytics.drop_rate(_readings(spark, root))


def drop_rate_table(spark: SparkSession, root: str) -> DataFrame:
    return analytics.drop_rate_table(_readings(spark, root))


def drop_rate_daily(spark: SparkSession, root: str) -> DataFrame:
    return analytics.drop_rate_daily(_readings(spark, root))


def sequence_gaps(spark: SparkSession, root: str) -> DataFrame:
    return analytics.sequence_gaps(_readings(spark, root))


def sequence_restarts(spark: SparkSession, root: str) -> DataFrame:
    return analytics.sequence_restarts(_readings(spark, root))


def readings_histogram(spark: SparkSession, root: str) -> DataFrame:
    return analytics.readings_histogram(_readings(spark, root))


def archive_manifest(spark: SparkSession, root: str) -> DataFrame:
    return analytics.archive_manifest(_readings(spark, root))


def archive_distinct(spark: SparkSession, root: str) -> DataFrame:
    return analytics.archive_distinct(_readings(spark, root))


def station_activity(spark: SparkSession, root: str) -> DataFrame:
    return analytics.station_activity(_readings(spark, root))


def daily_weather_summary(spark: SparkSession, root: str) -> DataFrame:
    return analytics.daily_weather_summary(_readings(spark, root))


def station_outages(spark: SparkSession, root: str) -> DataFrame:
    return analytics.station_outages(_readings(spark, root))


def rain_episodes(spark: SparkSession, root: str) -> DataFrame:
    return analytics.rain_episodes(_readings(spark, root))


def rain_events(spark: SparkSession, root: str) -> DataFrame:
    return events.rain_events(_readings(spark, root), tables.read_table(spark, root, "stations"))


def silent_stations(spark: SparkSession, root: str) -> DataFrame:
    r = _readings(spark, root)
    return analytics.silent_stations(r, archive_as_of(r))


def humidity_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return analytics.humidity_quantiles(_readings(spark, root))


def approx_station_count_daily(spark: SparkSession, root: str) -> DataFrame:
    return analytics.approx_station_count_daily(_readings(spark, root))


def republish_archive(spark: SparkSession, root: str) -> DataFrame:
    return _published(spark, "republished", encode.republish_archive(_readings(spark, root)), "key", "value")


def index_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Load the archive into a new index, as bulk files in the shared folder; return the documents.

    The counts of rows read and documents indexed, failed and stored lie beside them.
    """
    out = fs.work_dir(spark, "index-backfill")
    documents = encode.index_documents(_readings(spark, root))
    report = backfill_index(documents, lambda: FileBulkTransport(f"{out}/index"), "weather-archive")
    report.write.parquet(f"{out}/report")
    return documents


def backfill_counts(spark: SparkSession, root: str) -> DataFrame:
    """Reload the index from the archive and report files, rows and documents in one row."""
    readings = _readings(spark, root)
    if readings.isEmpty():
        raise archive_io.ArchiveNotFound(f"no archived readings under {root}")
    out = fs.work_dir(spark, "backfill-counts")
    documents = encode.index_documents(readings)
    report = backfill_index(documents, lambda: FileBulkTransport(f"{out}/index"), "weather-archive")
    return report.select(
        F.lit(len(readings.inputFiles())).cast("bigint").alias("files_found"),
        "rows_read",
        F.col("indexed").alias("documents_indexed"),
        F.col("failed").alias("documents_failed"),
        F.col("stored").alias("documents_stored"),
    )


def archive_gap_fill(spark: SparkSession, root: str) -> DataFrame:
    """Add the readings that only the topic still holds to a repaired archive; return them."""
    archive = tables.read_table(spark, root, "archived_live")
    out = fs.work_dir(spark, "gap-fill")
    repair.missing_readings(_messages(spark, root), archive).write.parquet(f"{out}/added")
    added = spark.read.parquet(f"{out}/added")
    archive_io.write_archive(archive.unionByName(added.select(*archive.columns)), f"{out}/archive")
    return added


def recover_restarted_readings(spark: SparkSession, root: str) -> DataFrame:
    """Archive the readings that were dropped only because a restarted producer reused their numbers; return them."""
    topic = _messages(spark, root).unionByName(tables.read_table(spark, root, "pilot_messages"))
    out = fs.work_dir(spark, "restarted")
    restarts.restarted_readings(topic, tables.read_table(spark, root, "producer_starts")).write.parquet(f"{out}/rows")
    found = spark.read.parquet(f"{out}/rows")
    archive_io.write_archive(found.select(*ingest.DECODED_COLUMNS), f"{out}/archive")
    return found


def external_vs_simulated_humidity(spark: SparkSession, root: str) -> DataFrame:
    stations = tables.read_table(spark, root, "stations")
    return neighbours.external_vs_simulated_humidity(_readings(spark, root), stations)


def weather_map(spark: SparkSession, root: str) -> DataFrame:
    return maps.weather_map(_readings(spark, root), tables.read_table(spark, root, "stations"))


def archive_rewrite(spark: SparkSession, root: str) -> DataFrame:
    """Rewrite the archive as a new date-partitioned version and read it back."""
    table, version = archive_io.rewrite_archive(_readings(spark, root), fs.work_dir(spark, "archive-rewrite"))
    return archive_io.read_archive_version(table, version)


# --------------------------------------------------------------------------
# External stations
# --------------------------------------------------------------------------


def ingest_external_observations(spark: SparkSession, root: str) -> DataFrame:
    return _published(spark, "external", external.external_messages(tables.api_responses(spark, root)), "key", "value")


def external_poll_failures(spark: SparkSession, root: str) -> DataFrame:
    return external.external_poll_failures(tables.api_responses(spark, root))


def incremental_sequence(spark: SparkSession, root: str) -> DataFrame:
    """Number usable polls load by load (one load per UTC day of polling),
    storing each load before the next."""
    store = fs.work_dir(spark, "external-sequence")
    external.number_loads(tables.api_responses(spark, root), store)
    return external.read_numbered_loads(spark, store)


# --------------------------------------------------------------------------
# Latest-value store
# --------------------------------------------------------------------------


def changelog_latest(spark: SparkSession, root: str) -> DataFrame:
    return latest.changelog_latest(tables.changelog(spark, root))


def restore_latest(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the latest table, publish it as a new version ready for lookups, read it back."""
    table = VersionedTable(spark, fs.work_dir(spark, "latest"))
    v = table.write_for_lookup(_store(spark, root), table.next_version(), "key")
    return table.read(v).select("key", "value", "offset")


def compact_changelog(spark: SparkSession, root: str, cutoff: int | None = None) -> DataFrame:
    """Compact the log up to ``cutoff`` (default: the median offset, so half
    of the log is closed) as a new version and read it back."""
    log = tables.changelog(spark, root)
    if cutoff is None:
        cutoff = int(log.agg(F.percentile_approx("offset", 0.5, 10000)).first()[0] or 0)
    table = VersionedTable(spark, fs.work_dir(spark, "changelog"))
    v = table.write(latest.compact_changelog(log, cutoff), table.next_version())
    return table.read(v).select("offset", "key", "value", "write_ts")


def compaction_rounds(spark: SparkSession, root: str) -> DataFrame:
    """Compact the log once per UTC day of ``write_ts``, each round on the previous round's
    output, and store each round's log as a new version.

    The log is stored in segments, one for each round that closes writes. A round moves its
    segment into the compacted part; its version shares the open segments with earlier ones.
    """
    log = tables.changelog(spark, root)
    cutoffs = sorted(int(r["cutoff"]) for r in latest.daily_cutoffs(log).collect())
    table = PartedTable(spark, fs.work_dir(spark, "compaction"), F.col("segment"))
    earlier = F.filter(F.array(*map(F.lit, cutoffs)).cast("array<bigint>"), lambda cutoff: cutoff < F.col("offset"))
    table.write(log.withColumn("segment", F.size(earlier).cast("string")), 0, map(str, range(len(cutoffs))))
    for i, cutoff in enumerate(cutoffs):
        changed = ["compacted", str(i)]
        closed = latest.compact_changelog(table.read(i, changed), cutoff)
        table.write(closed.withColumn("segment", F.lit("compacted")), i + 1, changed)
    return table.read().select("offset", "key", "value", "write_ts")


def battery_history(spark: SparkSession, root: str) -> DataFrame:
    return latest.battery_history(tables.changelog(spark, root))


def station_lookup(
    spark: SparkSession, root: str, keys: list[str] | None = None, published: VersionedTable | None = None
) -> DataFrame:
    """Latest values of the requested keys (default: the hot stations ``1``
    and ``99``, a legacy-style key and a key that does not exist).

    With a ``published`` latest table, as :func:`restore_latest` writes it, only the row
    groups that may hold the keys are read; else the store is restored for these keys."""
    wanted = ["1", "99", "station_1", "no-such-station"] if keys is None else keys
    store = _store(spark, root) if published is None else published.read().select("key", "value", "offset")
    return latest.station_lookup(store, wanted)


def station_keys(spark: SparkSession, root: str) -> DataFrame:
    return latest.station_keys(_store(spark, root))


def station_count(spark: SparkSession, root: str) -> DataFrame:
    return latest.station_count(_store(spark, root))


def export_snapshot_csv(spark: SparkSession, root: str) -> DataFrame:
    """Export the latest table to a time-stamped CSV file and read it back."""
    out = fs.work_dir(spark, "export")
    path = csv_export.export_snapshot_csv(_store(spark, root), out)
    return csv_export.read_snapshot_csv(spark, path)

