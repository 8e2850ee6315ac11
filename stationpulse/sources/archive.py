"""The reading archive: flat readings as Snappy Parquet.

Three folder layouts are read:

* ``<root>/station_<id>/date=<day>/<file>.parquet`` -- files hold all seven
  columns; the station folder is not in ``key=value`` form, so the folders
  are listed recursively and ``date`` is derived from ``status_timestamp``;
* ``<root>/station_id=<id>/date=<day>/`` -- Hive-style partitions with a folder
  for each station, where ``station_id`` and ``date`` come from the folder names;
* ``<root>/station_group=<n>/date=<day>/`` -- Hive-style partitions in which
  stations share a fixed number of groups (also below a ``batch_id=<n>`` level
  when written by the streaming ingest).

Writes always use the last layout, so that the number of files follows the amount
of data, not the number of stations. Files are sorted by station, so a station's
readings of a day lie together. Writes append new files and never delete earlier
batches. Rewrites go to a new :class:`VersionedTable` version.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructField, StructType

from stationpulse.functions import utc_date
from stationpulse.schemas import READING_COLUMNS, READINGS
from stationpulse.sources import fs
from stationpulse.sources.versioned import VersionedTable

DEFAULT_BATCH_ROWS = 10_000
DEFAULT_TARGET_FILE_BYTES = 128 * 1024 * 1024
STATION_GROUP = "station_group"
STATION_GROUPS = 16
ADVISORY_SIZE_CONF = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


class ArchiveNotFound(FileNotFoundError):
    pass


def station_group() -> Column:
    """The archive folder of a station: stations take turns over the groups by their id."""
    return F.pmod(F.col("station_id"), F.lit(STATION_GROUPS)).cast("int")


def _flat(df: DataFrame) -> DataFrame:
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in READINGS.fields]
    return df.select(*cols).withColumn("date", utc_date(F.col("status_timestamp")))


def _hive_schema(extra: Iterable[str]) -> StructType:
    fields = list(READINGS.fields)
    for name in extra:
        if name == "batch_id":
            fields.append(StructField("batch_id", LongType()))
    if not any(f.name == "date" for f in fields):
        fields.append(StructField("date", DateType()))
    return StructType(fields)


def read_archive(spark: SparkSession, root: str) -> DataFrame:
    """Every stored reading with ``date``, whatever the layout.

    Raises :class:`ArchiveNotFound` when ``root`` is missing or holds no
    Parquet file.
    """
    root = root.rstrip("/")
    if not fs.exists(spark, root):
        raise ArchiveNotFound(f"archive root does not exist: {root}")
    if fs.is_file(spark, root):
        # A single Parquet file is an archive without folders.
        return _flat(spark.read.parquet(root))
    if not fs.has_data_files(spark, root):
        raise ArchiveNotFound(f"archive root holds no parquet files: {root}")

    entries = [name for name, is_dir in fs.list_dir(spark, root) if is_dir]
    parts: list[DataFrame] = []
    hive = [e for e in entries if e.startswith("station_id=") or e.startswith("batch_id=")]
    grouped = [e for e in entries if e.startswith(f"{STATION_GROUP}=")]
    other = [name for name, is_dir in fs.list_dir(spark, root) if name not in hive + grouped and not name.startswith(("_", "."))]
    other = [name for name in other if name in entries or name.endswith(".parquet")]
    if hive:
        extra = ["batch_id"] if any(e.startswith("batch_id=") for e in hive) else []
        df = (
            spark.read.schema(_hive_schema(extra))
            .option("basePath", root)
            .parquet(*[f"{root}/{e}" for e in hive])
        )
        parts.append(_flat(df))
    if grouped:
        df = spark.read.schema(_hive_schema([])).option("basePath", root).parquet(*[f"{root}/{e}" for e in grouped])
        parts.append(_flat(df))
    if not parts:
        # One recursive listing covers every folder, however many stations there are.
        df = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").parquet(root)
        parts.append(_flat(df))
    elif other:
        df = (
            spark.read.option("recursiveFileLookup", "true")
            .option("pathGlobFilter", "*.parquet")
            .parquet(*[f"{root}/{name}" for name in other])
        )
        parts.append(_flat(df))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_archive(
    readings: DataFrame,
    root: str,
    partition_by: Iterable[str] = (STATION_GROUP, "date"),
    max_records_per_file: int = DEFAULT_BATCH_ROWS,
    mode: str = "append",
) -> None:
    """Append readings as Snappy Parquet in Hive-style partitions, by station and UTC date.

    Rows are clustered by the partition columns first (a rebalance, which
    adaptive execution splits when one station-day is far larger than the
    rest), so each task writes few, full files instead of one small file per
    partition it happens to hold. ``max_records_per_file`` bounds a file like
    the archive batch does.
    """
    parts = list(partition_by)
    df = readings if "date" in readings.columns else readings.withColumn("date", utc_date(F.col("status_timestamp")))
    if STATION_GROUP in parts:
        df = df.withColumn(STATION_GROUP, station_group())
    df = df.hint("rebalance", *parts).sortWithinPartitions(*parts, "station_id", "s_no") if parts else df
    writer = (
        df.write.mode(mode)
        .option("compression", "snappy")
        .option("maxRecordsPerFile", int(max_records_per_file))
    )
    if parts:
        writer = writer.partitionBy(*parts)
    writer.parquet(root)


def rewrite_archive(
    readings: DataFrame,
    target_root: str,
    target_file_bytes: int = DEFAULT_TARGET_FILE_BYTES,
    version: int | None = None,
) -> tuple[VersionedTable, int]:
    """Write a new archive version partitioned by ``date`` with files of about
    ``target_file_bytes``.

    Rows are rebalanced by date while the job runs: days that are small share a
    task, and a day beyond the target is split. The size is measured on the rows in
    transit; compressed columns make files somewhat smaller. Rows inside a file are
    sorted by station, so station filters skip row groups. Readers switch to the
    version only once its commit marker exists.
    """
    spark = readings.sparkSession
    table = VersionedTable(spark, target_root)
    v = table.next_version() if version is None else version
    flat = readings.select(*READING_COLUMNS).withColumn("date", utc_date(F.col("status_timestamp")))
    before = spark.conf.get(ADVISORY_SIZE_CONF, None)
    spark.conf.set(ADVISORY_SIZE_CONF, str(int(target_file_bytes)))
    try:
        ordered = flat.hint("rebalance", "date").sortWithinPartitions("date", "station_id", "s_no")
        table.write(ordered, v, partition_by=["date"])
    finally:
        if before is None:
            spark.conf.unset(ADVISORY_SIZE_CONF)
        else:
            spark.conf.set(ADVISORY_SIZE_CONF, before)
    return table, v


def read_archive_version(table: VersionedTable, version: int | None = None) -> DataFrame:
    """Rows of a rewritten archive version (the newest complete by default)."""
    schema = StructType(list(READINGS.fields) + [StructField("date", DateType())])
    df = table.read(version, schema=schema)
    if df is None:
        raise ArchiveNotFound(f"no complete archive version under {table.root}")
    return df.select(*READING_COLUMNS, "date")
