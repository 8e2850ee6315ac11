"""Export of the latest-value table as CSV.

Format: header ``key,value``; every field enclosed in double quotes; a double
quote inside a field is doubled; line breaks stay inside the quotes. Reading
the file back with the same rules (:func:`read_snapshot_csv`) returns the
rows unchanged, including empty and very long values.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from stationpulse.sources import fs

CSV_OPTIONS = {
    "header": "true",
    "quoteAll": "true",
    "quote": '"',
    "escape": '"',
    "emptyValue": "",
    "lineSep": "\n",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def export_name(now: datetime) -> str:
    stamp = now.astimezone(timezone.utc).strftime("%Y%m%dT%H%M%SZ")
    return f"snapshot-{stamp}.csv"


def export_snapshot_csv(latest: DataFrame, out_dir: str, now: datetime | None = None) -> str:
    """Write ``key, value`` rows as one CSV file named by the export time and
    return its path.

    One file means one writer: the rows are gathered into a single write task.
    The latest table holds one row per key, so its size follows the number of
    stations, not the message volume.
    """
    spark = latest.sparkSession
    now = now or datetime.now(timezone.utc)
    staging = f"{out_dir.rstrip('/')}/_staging-{export_name(now)[:-4]}"
    (
        latest.select("key", "value")
        .repartition(1)  # unlike coalesce, this leaves the work before the write parallel
        .write.mode("overwrite")
        .options(**CSV_OPTIONS)
        .csv(staging)
    )
    part = next(name for name, is_dir in fs.list_dir(spark, staging) if not is_dir and name.startswith("part-"))
    target = f"{out_dir.rstrip('/')}/{export_name(now)}"
    fs.rename(spark, f"{staging}/{part}", target)
    fs.delete(spark, staging)
    return target


def read_snapshot_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported snapshot back with the export's quoting rules."""
    # Every field is quoted, so an empty field is an empty string; no text
    # stands for null.
    return (
        spark.read.options(**CSV_OPTIONS)
        .option("multiLine", "true")
        .option("nullValue", "\u0000")
        .schema("key string, value string")
        .csv(path)
    )
