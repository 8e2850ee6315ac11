"""Numeric helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_up(x: Column, sql_type: str = "int") -> Column:
    """Round to the nearest integer with halves toward +infinity
    (2.5 gives 3, -2.5 gives -2), unlike ``round`` which rounds halves away
    from zero. Values outside the target type give null."""
    return F.floor(x + F.lit(0.5)).try_cast(sql_type)


def pct(part: Column, whole: Column) -> Column:
    """part / whole * 100 as a double; null when whole is 0."""
    return F.when(whole != 0, part.cast("double") / whole.cast("double") * F.lit(100.0))
