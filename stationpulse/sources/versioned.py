"""Versioned tables on plain Parquet.

Each version is written to its own folder ``<root>/v=<n>/`` and is complete
once Spark's commit marker ``_SUCCESS`` is in place. Readers always take the
newest complete version, so a table can be read while its next version is
being written, and a crashed write is simply ignored. Writing version ``n``
again (a replayed micro-batch) overwrites only that version's folder.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from stationpulse.sources import fs

_PREFIX = "v="
_MARKER = "_SUCCESS"


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, version: int) -> str:
        return f"{self.root}/{_PREFIX}{version:08d}"

    def versions(self) -> list[int]:
        """Complete versions, ascending."""
        out = []
        for name, is_dir in fs.list_dir(self.spark, self.root):
            if is_dir and name.startswith(_PREFIX):
                v = int(name[len(_PREFIX) :])
                if fs.exists(self.spark, f"{self.path(v)}/{_MARKER}"):
                    out.append(v)
        return sorted(out)

    def latest(self) -> int | None:
        vs = self.versions()
        return vs[-1] if vs else None

    def latest_before(self, version: int) -> int | None:
        vs = [v for v in self.versions() if v < version]
        return vs[-1] if vs else None

    def is_complete(self, version: int) -> bool:
        return fs.exists(self.spark, f"{self.path(version)}/{_MARKER}")

    def read(self, version: int | None = None, schema=None) -> DataFrame | None:
        """The given or newest complete version; None when there is none."""
        v = self.latest() if version is None else version
        if v is None:
            return None
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(v))

    def write(
        self,
        df: DataFrame,
        version: int,
        partition_by: Iterable[str] = (),
        max_records_per_file: int | None = None,
        options: dict[str, str] | None = None,
    ) -> int:
        """Write ``df`` as ``version`` (replacing an earlier attempt of the
        same version) and return the version number."""
        writer = df.write.mode("overwrite").option("compression", "snappy").options(**(options or {}))
        if max_records_per_file:
            writer = writer.option("maxRecordsPerFile", int(max_records_per_file))
        parts = list(partition_by)
        if parts:
            writer = writer.partitionBy(*parts)
        writer.parquet(self.path(version))
        return version

    def next_version(self) -> int:
        v = self.latest()
        return 0 if v is None else v + 1

    def write_for_lookup(self, df: DataFrame, version: int, key: str, row_group_bytes: int = 16 << 20) -> int:
        """Write ``df`` so that a search for few values of ``key`` reads little of it.

        Rows are sorted by the key over all files, and each row group has a Bloom filter
        of its keys. A filter on the key then skips every row group that cannot hold it.
        """
        ordered = df.repartitionByRange(key).sortWithinPartitions(key)
        options = {f"parquet.bloom.filter.enabled#{key}": "true", "parquet.block.size": str(row_group_bytes)}
        return self.write(ordered, version, options=options)
