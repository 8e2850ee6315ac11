"""Idempotent ``foreachBatch`` sinks.

A micro-batch can run twice (a failure after the sink wrote but before the
checkpoint committed). Every sink here therefore writes a batch to a location
derived from its batch id and replaces what an earlier attempt left there:

* :class:`BatchFolderSink` appends by writing ``<root>/batch_id=<n>/``;
* :class:`UpsertSink` keeps a keyed result table as versions, where version
  ``n`` is the newest version below ``n`` with the batch's rows replacing
  those of the same keys. Only the parts of the table that hold such keys are
  written anew.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stationpulse.sources.parted import PartedTable, hash_part


class BatchFolderSink:
    def __init__(
        self,
        root: str,
        partition_by: Iterable[str] = (),
        transform: Callable[[DataFrame], DataFrame] | None = None,
        max_records_per_file: int | None = None,
        sort_by: Iterable[str] = (),
    ):
        self.root = root.rstrip("/")
        self.partition_by = list(partition_by)
        self.transform = transform
        self.max_records_per_file = max_records_per_file
        self.sort_by = list(sort_by)

    def path(self, batch_id: int) -> str:
        return f"{self.root}/batch_id={batch_id}"

    def write(self, df: DataFrame, batch_id: int) -> None:
        out = self.transform(df) if self.transform else df
        if self.partition_by:
            # Rows of a folder meet in one task, so a micro-batch writes few files;
            # a folder far larger than the rest is split over several tasks.
            out = out.hint("rebalance", *self.partition_by).sortWithinPartitions(*self.partition_by, *self.sort_by)
        writer = out.write.mode("overwrite").option("compression", "snappy")
        if self.max_records_per_file:
            writer = writer.option("maxRecordsPerFile", int(self.max_records_per_file))
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        writer.parquet(self.path(batch_id))

    __call__ = write

    def read(self, spark: SparkSession, schema=None) -> DataFrame:
        reader = spark.read.option("basePath", self.root)
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.root)


class UpsertSink:
    """Keyed result table updated by micro-batches.

    By default a batch carries the full current row of every key it touched. With
    ``combine`` it carries figures of its own rows only, and these aggregates join
    them to the figures so far. ``part`` deals rows to parts of the table; keys that are
    updated together should share one.
    """

    def __init__(self, root: str, key: Iterable[str], combine: Iterable[Column] = (), part: Column | None = None):
        self.root = root.rstrip("/")
        self.key = list(key)
        self.combine = list(combine)
        self.part = hash_part(self.key) if part is None else part
        self._table: PartedTable | None = None

    def table(self, spark: SparkSession) -> PartedTable:
        if self._table is None:
            self._table = PartedTable(spark, self.root, self.part)
        return self._table

    def write(self, updates: DataFrame, batch_id: int, recounted: tuple[DataFrame, DataFrame] | None = None) -> None:
        """Merge ``updates``. ``recounted`` names keys and gives their rows as they shall be from now on."""
        table = self.table(updates.sparkSession)
        updates = updates.persist()
        try:
            touched = updates.select(*self.key)
            if recounted is not None:
                touched = touched.unionByName(recounted[0].select(*self.key))
            changed = [row[0] for row in touched.select(self.part).distinct().collect()]  # at most all parts
            before = table.latest_before(batch_id)
            merged = updates if before is None else self._merge(table.read(before, changed), updates)
            if recounted is not None:
                keys, rows = recounted
                merged = merged.join(keys.select(*self.key).distinct(), self.key, "left_anti").unionByName(rows)
            table.write(merged, batch_id, changed)
        finally:
            updates.unpersist()

    __call__ = write

    def _merge(self, previous: DataFrame, updates: DataFrame) -> DataFrame:
        if self.combine:
            return previous.unionByName(updates).groupBy(*self.key).agg(*self.combine)
        # One pass over the updates: of a key's two rows the batch's own wins.
        values = [c for c in updates.columns if c not in self.key]
        both = previous.withColumn("_new", F.lit(0)).unionByName(updates.withColumn("_new", F.lit(1)))
        newest = both.groupBy(*self.key).agg(F.max_by(F.struct(*values), "_new").alias("_row"))
        return newest.select(*self.key, "_row.*")

    def read(self, spark: SparkSession) -> DataFrame | None:
        return self.table(spark).read()


def run_available(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query to finish and surface its failure."""
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise exc
    return query
