"""Column expressions shared by the operators: lenient JSON access, epoch
conversions and rounding."""

from stationpulse.functions.json import (
    enable_lenient_json,
    field,
    has_field,
    is_blank_json_text,
    is_object,
    json_double,
    json_int,
    json_long,
    json_text,
    parse_json,
)
from stationpulse.functions.math import pct, round_half_up
from stationpulse.functions.time import (
    MAX_EPOCH_SECONDS,
    MIN_EPOCH_SECONDS,
    epoch_millis,
    epoch_seconds,
    epoch_seconds_exact,
    in_timestamp_range,
    utc_date,
    utc_timestamp,
)

__all__ = [
    "MAX_EPOCH_SECONDS",
    "MIN_EPOCH_SECONDS",
    "enable_lenient_json",
    "epoch_millis",
    "epoch_seconds",
    "epoch_seconds_exact",
    "field",
    "has_field",
    "in_timestamp_range",
    "is_blank_json_text",
    "is_object",
    "json_double",
    "json_int",
    "json_long",
    "json_text",
    "parse_json",
    "pct",
    "round_half_up",
    "utc_date",
    "utc_timestamp",
]
