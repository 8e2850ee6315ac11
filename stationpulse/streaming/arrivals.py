"""First arrivals of a topic stream, exact however the topic is cut into micro-batches.

Spark's own stream deduplication keeps whichever copy of a key reaches the state store
first. Here each micro-batch is ranked by arrival, as in the batch jobs, and compared
with the records that earlier micro-batches kept. A record that arrived before the one
kept so far takes its place: it is kept too, and the other one is listed as replaced.
Each micro-batch writes to folders of its own, which a replay replaces and never reads.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationpulse.operators.ingest import (
    ARRIVAL_ORDER,
    DECODED_COLUMNS,
    DUPLICATE,
    RECORD_ID,
    VALID,
    record_outcomes,
)
from stationpulse.sources import fs

KEY = ["_valid", "_id", "_number"]
DEFAULT_LANDING_DELAY = 86_400
#: Kept records lie in folders by stretches of their numbers; stretches this many apart share one.
STRETCH_NUMBERS, STRETCH_FOLDERS = 1 << 16, 256
#: What is known of a record that was replaced.
REPLACED = [*ARRIVAL_ORDER, "station_id", "s_no", "battery_status", "outcome"]
RECORDS = (
    "key string, value string, partition int, offset bigint, arrival_ts timestamp, kind string, reason string, "
    "station_id bigint, s_no bigint, battery_status string, status_timestamp bigint, humidity int, temperature int, "
    "wind_speed int, error string, outcome string, attempts int, _valid boolean, _id bigint, _number bigint, batch_id bigint, stretch int"
)
REPLACED_SCHEMA = (
    "arrival_ts timestamp, partition int, offset bigint, station_id bigint, s_no bigint, battery_status string, "
    "outcome string, batch_id bigint"
)


class FirstArrivals:
    """Keeps the first arrival of each valid ``(station_id, s_no)`` and each invalid record once.

    Stations count upwards, so the records of a micro-batch lie in few stretches of numbers.
    It is compared only with what earlier ones kept in the same stretches, and its cost
    does not follow the length of the history.

    With ``horizon_seconds`` a key is remembered only that long: a micro-batch compares
    itself with records kept at most so long before its own first arrival. Folders whose
    records are past the horizon are removed if this object wrote them, but not before
    ``landing_delay_seconds``, by which a file may land later than others of its time.
    """

    def __init__(self, root: str, horizon_seconds: int | None = None, landing_delay_seconds: int = DEFAULT_LANDING_DELAY):
        self.records = f"{root.rstrip('/')}/records"
        self.replaced_root = f"{root.rstrip('/')}/replaced"
        self.horizon_seconds = horizon_seconds
        self.landing_delay_seconds = landing_delay_seconds
        self.last_arrival: dict[str, int] = {}

    def _read(self, spark: SparkSession, root: str, schema: str) -> DataFrame:
        if not fs.exists(spark, root):
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).option("basePath", root).parquet(root)

    def keep(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """The records that this micro-batch adds, with their outcome, as stored."""
        spark = batch.sparkSession
        valid = F.col("kind") == VALID
        first = record_outcomes(batch).where(F.col("outcome") != DUPLICATE).withColumns({
            "_valid": valid,
            "_id": F.when(valid, F.col("station_id")).otherwise(F.col("partition").cast("long")),
            "_number": F.when(valid, F.col("s_no")).otherwise(F.col("offset")),
        })
        stretch = F.pmod(F.floor(F.col("_number") / STRETCH_NUMBERS), F.lit(STRETCH_FOLDERS)).cast("int")
        first = first.withColumn("stretch", stretch).persist()
        try:
            touched = [row.stretch for row in first.select("stretch").distinct().collect()]  # at most STRETCH_FOLDERS
            known = self._read(spark, self.records, RECORDS).where((F.col("batch_id") < batch_id) & F.col("stretch").isin(touched))
            if self.horizon_seconds is not None:
                known = self._within_horizon(batch, batch_id, known)
            earliest = known.groupBy(*KEY).agg(F.min(F.struct(*REPLACED)).alias("_known"))
            arrived_before = F.struct(*ARRIVAL_ORDER) < F.struct(*[F.col("_known")[c] for c in ARRIVAL_ORDER])
            found = first.join(earliest, KEY, "left").where(F.col("_known").isNull() | arrived_before)
            folder = f"{self.records}/batch_id={batch_id}"
            found.hint("rebalance", "stretch").write.mode("overwrite").partitionBy("stretch").parquet(folder)
        finally:
            first.unpersist()
        stored = spark.read.schema(found.schema).parquet(folder)
        replaced = stored.where("_known is not null")
        if self.horizon_seconds is not None:
            # One kept long after this record may stay.
            distance = F.unix_micros("_known.arrival_ts") - F.unix_micros("arrival_ts")
            replaced = replaced.where(distance <= self.horizon_seconds * 1_000_000)
        replaced.select("_known.*").write.mode("overwrite").parquet(f"{self.replaced_root}/batch_id={batch_id}")
        return stored.drop("_known", "stretch")

    def _within_horizon(self, batch: DataFrame, batch_id: int, known: DataFrame) -> DataFrame:
        """The known records that can matter to ``batch``; removes folders that can matter to none."""
        arrivals = batch.agg(F.min(F.unix_micros("arrival_ts")), F.max(F.unix_micros("arrival_ts"))).first()
        if arrivals[0] is None:
            return known
        self.last_arrival[f"{self.records}/batch_id={batch_id}"] = arrivals[1]
        expired = max(self.last_arrival.values()) - (self.horizon_seconds + self.landing_delay_seconds) * 1_000_000
        for folder in [f for f, last in self.last_arrival.items() if last < expired]:
            fs.delete(batch.sparkSession, folder)
            del self.last_arrival[folder]
        return known.where(F.col("arrival_ts") >= F.timestamp_micros(F.lit(arrivals[0] - self.horizon_seconds * 1_000_000)))

    def replaced(self, spark: SparkSession, batch_id: int | None = None) -> DataFrame:
        """Records that lost their place to an earlier arrival, in all micro-batches or in one."""
        rows = self._read(spark, self.replaced_root, REPLACED_SCHEMA)
        return rows if batch_id is None else rows.where(F.col("batch_id") == batch_id)

    def without_replaced(self, rows: DataFrame, up_to: int | None = None) -> DataFrame:
        """``rows`` with ``partition, offset`` less those that were replaced up to a micro-batch."""
        gone = self.replaced(rows.sparkSession)
        gone = gone if up_to is None else gone.where(F.col("batch_id") <= up_to)
        return rows.join(gone.select(*RECORD_ID), RECORD_ID, "left_anti")

    def current(self, spark: SparkSession, up_to: int, columns: Iterable[str] = ("value", *REPLACED, *DECODED_COLUMNS)) -> DataFrame:
        """All records kept up to a micro-batch and not replaced."""
        rows = self._read(spark, self.records, RECORDS).where(F.col("batch_id") <= up_to)
        return self.without_replaced(rows.select(*dict.fromkeys(columns)), up_to)
