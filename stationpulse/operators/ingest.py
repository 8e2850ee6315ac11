"""Ingest stages over the readings topic: validate, decode, deduplicate, retry.

Every function takes a DataFrame with the topic schema (``key, value,
partition, offset, arrival_ts``) and returns a DataFrame. The stateless ones
(``with_validation``, ``with_decoded``, the envelopes) also work on streaming
DataFrames.

A *record* is identified by ``(partition, offset)``; rows landed twice are
whole-row copies and count once. *Arrival order* is ``(arrival_ts, partition,
offset)``.

Shuffles: the JSON is parsed and decoded on the map side, before any
exchange, and only the columns a query uses cross the network. Deduplication
shuffles once on ``(station_id, s_no)``, a key with one row per reading, so a
station that sends a third of all messages is still spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationpulse.functions import (
    enable_lenient_json,
    epoch_millis,
    has_field,
    in_timestamp_range,
    is_blank_json_text,
    json_int,
    json_long,
    json_text,
    parse_json,
)

VALID = "valid"
PARSE_ERROR = "parse_error"
MISSING_FIELDS = "missing_fields"
DUPLICATE = "duplicate"
ACCEPTED = "accepted"
DEAD_LETTER = "dead_letter"

PARSE_ERROR_PREFIX = "JSON parse error: "
MISSING_FIELDS_REASON = "Missing required fields: station_id or s_no"

DEFAULT_MAX_ATTEMPTS = 3

ARRIVAL_ORDER = ["arrival_ts", "partition", "offset"]
RECORD_ID = ["partition", "offset"]
DEDUP_KEY = ["station_id", "s_no"]
DECODED_COLUMNS = [
    "station_id",
    "s_no",
    "battery_status",
    "status_timestamp",
    "humidity",
    "temperature",
    "wind_speed",
]


def _now_column(now: datetime | Column | None) -> Column:
    if now is None:
        return F.current_timestamp()
    if isinstance(now, Column):
        return now
    return F.lit(now).cast("timestamp")


# --------------------------------------------------------------------------
# Stateless stages (batch or stream)
# --------------------------------------------------------------------------


def with_validation(messages: DataFrame) -> DataFrame:
    """Add ``_json`` (the parsed VARIANT), ``kind`` and ``reason``.

    ``kind`` is ``valid`` when the value is a JSON object holding both
    ``station_id`` and ``s_no`` (a JSON null counts as present),
    ``parse_error`` when it is null or not JSON, and ``missing_fields`` when it
    is empty, blank, not an object, or lacks a field.
    """
    enable_lenient_json(messages.sparkSession)
    value = F.col("value")
    j = parse_json(value)
    df = messages.withColumn("_json", j)
    j = F.col("_json")
    kind = (
        F.when(value.isNull(), F.lit(PARSE_ERROR))
        .when(is_blank_json_text(value), F.lit(MISSING_FIELDS))
        .when(j.isNull(), F.lit(PARSE_ERROR))
        .when(has_field(j, "$.station_id") & has_field(j, "$.s_no"), F.lit(VALID))
        .otherwise(F.lit(MISSING_FIELDS))
    )
    df = df.withColumn("kind", kind)
    reason = (
        F.when(
            F.col("kind") == PARSE_ERROR,
            F.concat(
                F.lit(PARSE_ERROR_PREFIX),
                F.when(value.isNull(), F.lit("value is null")).otherwise(
                    F.lit("not a well-formed JSON value")
                ),
            ),
        ).when(F.col("kind") == MISSING_FIELDS, F.lit(MISSING_FIELDS_REASON))
    )
    return df.withColumn("reason", reason)


def decoded_columns(j: Column) -> list[Column]:
    """The seven reading columns read from a parsed message with lenient
    coercion (see :mod:`stationpulse.functions.json`)."""
    return [
        json_long(j, "$.station_id").alias("station_id"),
        json_long(j, "$.s_no").alias("s_no"),
        json_text(j, "$.battery_status").alias("battery_status"),
        json_long(j, "$.status_timestamp").alias("status_timestamp"),
        json_int(j, "$.weather.humidity").alias("humidity"),
        json_int(j, "$.weather.temperature").alias("temperature"),
        json_int(j, "$.weather.wind_speed").alias("wind_speed"),
    ]


def with_decoded(messages: DataFrame) -> DataFrame:
    """Validation plus the seven decoded columns (null for invalid records)."""
    df = with_validation(messages)
    is_valid = F.col("kind") == VALID
    decoded = decoded_columns(F.col("_json"))
    return df.select(
        "*",
        *[F.when(is_valid, d).alias(n) for d, n in zip(decoded, DECODED_COLUMNS, strict=True)],
    )


# --------------------------------------------------------------------------
# Validation and decoding (batch)
# --------------------------------------------------------------------------


def distinct_records(messages: DataFrame) -> DataFrame:
    """One row per record: whole-row copies share ``(partition, offset)``."""
    return messages.dropDuplicates(RECORD_ID)


def validate_messages(messages: DataFrame) -> DataFrame:
    """``partition, offset, kind, reason`` for every record.

    The classification runs on the map side; only the four small columns are
    shuffled to drop landed copies.
    """
    return (
        with_validation(messages)
        .select("partition", "offset", "kind", "reason")
        .dropDuplicates(RECORD_ID)
    )


def decode_readings(messages: DataFrame) -> DataFrame:
    """Valid records flattened to ``partition, offset`` and the seven reading
    columns."""
    return (
        with_decoded(messages)
        .select("partition", "offset", "kind", *DECODED_COLUMNS)
        .dropDuplicates(RECORD_ID)
        .where(F.col("kind") == VALID)
        .drop("kind")
    )


# --------------------------------------------------------------------------
# Deduplication, retry and outcomes
# --------------------------------------------------------------------------


def _rank_by_arrival(df: DataFrame, key: list[Column | str]) -> DataFrame:
    """Within each key, ``_rank`` numbers distinct records in arrival order
    (copies of one record share a rank) and ``_first_copy`` marks one row per
    record. One window, so one exchange on the key."""
    w = Window.partitionBy(*key).orderBy(*[F.col(c) for c in ARRIVAL_ORDER])
    prev_p = F.lag("partition").over(w)
    prev_o = F.lag("offset").over(w)
    return df.withColumn("_rank", F.dense_rank().over(w)).withColumn(
        "_first_copy",
        prev_p.isNull() | (prev_p != F.col("partition")) | (prev_o != F.col("offset")),
    )


def valid_records(messages: DataFrame) -> DataFrame:
    """Every valid record once, with decoded columns, ``value``, ``key``,
    ``arrival_ts`` and ``is_duplicate`` (an earlier record had the same
    ``(station_id, s_no)``)."""
    return (
        record_outcomes(messages)
        .where(F.col("kind") == VALID)
        .withColumn("is_duplicate", F.col("outcome") == DUPLICATE)
    )


def kept_records(messages: DataFrame, max_attempts: int = DEFAULT_MAX_ATTEMPTS) -> DataFrame:
    """First-arriving valid record of each ``(station_id, s_no)``, with
    ``outcome``, ``attempts`` and ``error`` of the retry stage."""
    return record_outcomes(messages, max_attempts).where(F.col("outcome").isin(ACCEPTED, DEAD_LETTER))


def dedup_readings(messages: DataFrame) -> DataFrame:
    """Keep the first-arriving valid record of each ``(station_id, s_no)``."""
    return kept_records(messages).select("partition", "offset", *DECODED_COLUMNS)


def timestamp_guard_error(status_timestamp: Column) -> Column:
    """Failure text of one processing attempt, null when it succeeds: archiving
    needs ``status_timestamp`` as an instant within years 1 to 9999."""
    return F.when(
        ~in_timestamp_range(status_timestamp),
        F.concat(
            F.lit("status_timestamp out of range for an instant: "),
            status_timestamp.cast("string"),
        ),
    )


def with_retry_outcome(
    deduped: DataFrame,
    max_attempts: int = DEFAULT_MAX_ATTEMPTS,
    error: Callable[[DataFrame], Column] | None = None,
) -> DataFrame:
    """Add ``outcome``, ``attempts`` and ``error`` to deduplicated records.

    A record is tried up to ``max_attempts`` times without backoff. The default
    check is deterministic (a timestamp outside years 1 to 9999 fails every
    attempt), so it is evaluated once as a column expression: a failing record
    is dead-lettered after ``max_attempts`` attempts, any other is accepted on
    attempt 1. ``error`` may supply another deterministic check as a function
    of the DataFrame returning the failure text column.
    """
    err = error(deduped) if error is not None else timestamp_guard_error(F.col("status_timestamp"))
    return (
        deduped.withColumn("error", err)
        .withColumn(
            "outcome", F.when(F.col("error").isNull(), F.lit(ACCEPTED)).otherwise(F.lit(DEAD_LETTER))
        )
        .withColumn(
            "attempts",
            F.when(F.col("error").isNull(), F.lit(1)).otherwise(F.lit(max_attempts)).cast("int"),
        )
    )


def process_with_retry(messages: DataFrame, max_attempts: int = DEFAULT_MAX_ATTEMPTS) -> DataFrame:
    """Per deduplicated record: ``partition, offset, station_id, s_no,
    outcome, attempts, error``."""
    return kept_records(messages, max_attempts).select(
        "partition", "offset", "station_id", "s_no", "outcome", "attempts", "error"
    )


def accepted_records(messages: DataFrame) -> DataFrame:
    """Accepted records with ``key, value, partition, offset, arrival_ts`` and
    the seven decoded columns."""
    return (
        record_outcomes(messages)
        .where(F.col("outcome") == ACCEPTED)
        .select("key", "value", "partition", "offset", "arrival_ts", *DECODED_COLUMNS)
    )


def record_outcomes(messages: DataFrame, max_attempts: int = DEFAULT_MAX_ATTEMPTS) -> DataFrame:
    """Every record once with its single outcome: ``parse_error``,
    ``missing_fields``, ``duplicate``, ``dead_letter`` or ``accepted``.

    Valid records are ranked by ``(station_id, s_no)`` and invalid ones by
    their own ``(partition, offset)`` inside the same window, so the whole
    classification costs one exchange.
    """
    df = with_decoded(messages).drop("_json")
    is_valid = F.col("kind") == VALID
    df = (
        df.withColumn("_k0", is_valid)
        .withColumn("_k1", F.when(is_valid, F.col("station_id")).otherwise(F.col("partition").cast("bigint")))
        .withColumn("_k2", F.when(is_valid, F.col("s_no")).otherwise(F.col("offset")))
    )
    ranked = _rank_by_arrival(df, ["_k0", "_k1", "_k2"]).where(F.col("_first_copy"))
    guarded = ranked.withColumn(
        "error", F.when(is_valid & (F.col("_rank") == 1), timestamp_guard_error(F.col("status_timestamp")))
    )
    outcome = (
        F.when(~is_valid, F.col("kind"))
        .when(F.col("_rank") > 1, F.lit(DUPLICATE))
        .when(F.col("error").isNotNull(), F.lit(DEAD_LETTER))
        .otherwise(F.lit(ACCEPTED))
    )
    attempts = F.when(F.col("outcome") == DEAD_LETTER, F.lit(max_attempts)).when(
        F.col("outcome") == ACCEPTED, F.lit(1)
    )
    return (
        guarded.withColumn("outcome", outcome)
        .withColumn("attempts", attempts.cast("int"))
        .drop("_k0", "_k1", "_k2", "_rank", "_first_copy")
    )


# --------------------------------------------------------------------------
# Reject envelopes
# --------------------------------------------------------------------------


def invalid_envelopes(messages: DataFrame, now: datetime | Column | None = None) -> DataFrame:
    """Invalid records wrapped for the invalid-message output."""
    invalid = (
        with_validation(messages)
        .select("key", "value", "partition", "offset", "kind", "reason")
        .where(F.col("kind") != VALID)
        .dropDuplicates(RECORD_ID)
    )
    return envelope_invalid(invalid, now)


def envelope_invalid(invalid: DataFrame, now: datetime | Column | None = None) -> DataFrame:
    """``original_key, original_value, reason, timestamp`` and the JSON
    ``envelope`` for rows carrying ``key, value, partition, offset, reason``."""
    df = invalid.select(
        "partition",
        "offset",
        F.coalesce(F.col("key"), F.lit("null")).alias("original_key"),
        F.col("value").alias("original_value"),
        F.col("reason"),
        epoch_millis(_now_column(now)).alias("timestamp"),
    )
    env = F.to_json(
        F.struct("original_key", "original_value", "reason", "timestamp"),
        {"ignoreNullFields": "false"},
    )
    return df.withColumn("envelope", env)


def dead_letter_envelopes(messages: DataFrame, now: datetime | Column | None = None) -> DataFrame:
    """Dead-lettered records wrapped for the dead-letter output."""
    dead = record_outcomes(messages).where(F.col("outcome") == DEAD_LETTER)
    return envelope_dead_letter(dead, now)


def envelope_dead_letter(dead: DataFrame, now: datetime | Column | None = None) -> DataFrame:
    """Envelope rows carrying ``key, value, partition, offset, error,
    attempts``; the original value is embedded as parsed JSON."""
    enable_lenient_json(dead.sparkSession)
    err = F.col("error")
    df = dead.select(
        "partition",
        "offset",
        F.coalesce(F.col("key"), F.lit("null")).alias("original_key"),
        F.col("value").alias("original_value"),
        F.when(err.isNull() | (err == ""), F.lit("unknown")).otherwise(err).alias("error"),
        F.col("attempts").cast("int").alias("attempts"),
        epoch_millis(_now_column(now)).alias("timestamp"),
    )
    env = F.to_json(
        F.struct(
            F.col("original_key"),
            parse_json(F.col("original_value")).alias("original_value"),
            F.col("error"),
            F.col("attempts"),
            F.col("timestamp"),
        ),
        {"ignoreNullFields": "false"},
    )
    return df.withColumn("envelope", env)
