"""Rain alerts of a topic stream, each record once, and the notifications that follow from them.

The log keeps one folder for each micro-batch, so a replay replaces its own alerts, and
a stream needs no state in the executors' memory.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationpulse.operators.alerts import DEFAULT_THRESHOLD, alert_candidates, is_alert
from stationpulse.operators.ingest import RECORD_ID
from stationpulse.sources import fs

ALERTS = (
    "key string, partition int, offset bigint, arrival_ts timestamp, station_id bigint, s_no bigint, humidity int, "
    "batch_id bigint"
)
REDONE = "station_id bigint, since timestamp, batch_id bigint"


def _read(spark: SparkSession, root: str, schema: str) -> DataFrame:
    if not fs.exists(spark, root):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", root).parquet(root)


class AlertLog:
    """Alerting records; one that lands again in a later micro-batch is left out."""

    def __init__(self, root: str, threshold: int = DEFAULT_THRESHOLD):
        self.root = f"{root.rstrip('/')}/_alerts"
        self.threshold = threshold

    def read(self, spark: SparkSession) -> DataFrame:
        return _read(spark, self.root, ALERTS)

    def keep(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Store and return the alerts that ``batch`` adds."""
        spark = batch.sparkSession
        alerts = alert_candidates(batch).where(is_alert(self.threshold)).drop("parsed", "status_timestamp")
        # Copies of a record share its arrival, so only alerts of the same span can be copies.
        first, last = batch.agg(F.min("arrival_ts"), F.max("arrival_ts")).first()
        known = self.read(spark).where(F.col("batch_id") < batch_id).where(F.col("arrival_ts").between(first, last))
        new = alerts.dropDuplicates(RECORD_ID).join(known.select(*RECORD_ID), RECORD_ID, "left_anti")
        folder = f"{self.root}/batch_id={batch_id}"
        new.write.mode("overwrite").parquet(folder)
        return spark.read.schema(new.schema).parquet(folder)


class Notifications:
    """Alerts that are notified: a station's first, and each that arrives more than the cool-down after its last.

    If a micro-batch brings alerts from before ones already decided, the station's
    decisions from there on are made anew and the old ones no longer count.
    """

    def __init__(self, root: str, cooldown_seconds: int):
        self.root = root.rstrip("/")
        self.cooldown = F.make_dt_interval(secs=F.lit(cooldown_seconds))
        self.cooldown_micros = cooldown_seconds * 1_000_000

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """The notified alerts so far, or those decided before a micro-batch."""
        rows = _read(spark, f"{self.root}/notified", ALERTS)
        redone = _read(spark, f"{self.root}/redone", REDONE)
        if before is not None:
            rows, redone = rows.where(F.col("batch_id") < before), redone.where(F.col("batch_id") < before)
        redone = redone.withColumnRenamed("batch_id", "redone_by").withColumnRenamed("station_id", "redone_station")
        later = (F.col("redone_station") == F.col("station_id")) & (F.col("redone_by") > F.col("batch_id"))
        return rows.join(redone, later & (F.col("arrival_ts") >= F.col("since")), "left_anti")

    def decide(self, log: AlertLog, fresh: DataFrame, batch_id: int) -> DataFrame:
        """Decide on the alerts that a micro-batch added; return those newly notified."""
        spark = fresh.sparkSession
        firsts = fresh.groupBy("station_id").agg(F.min("arrival_ts").alias("since"))
        earliest = fresh.agg(F.min("arrival_ts")).first()[0]
        decided = self.read(spark, before=batch_id).where(F.col("arrival_ts") >= F.lit(earliest) - self.cooldown)
        touched = decided.join(firsts, "station_id")
        silent = touched.where("arrival_ts < since").groupBy("station_id").agg(F.max("arrival_ts").alias("notified_ts"))
        alerts = log.read(spark).where((F.col("batch_id") <= batch_id) & (F.col("arrival_ts") >= F.lit(earliest)))
        alerts = alerts.drop("batch_id").join(firsts, "station_id").where("arrival_ts >= since").drop("since")
        ordered = (
            alerts.join(silent, "station_id", "left")
            .withColumns({"at": F.unix_micros("arrival_ts"), "notified_at": F.unix_micros("notified_ts")})
            .drop("notified_ts")
            .repartition("station_id")
            .sortWithinPartitions("station_id", "arrival_ts", "partition", "offset")
        )
        chosen = ordered.mapInPandas(self._choose(), ordered.schema).drop("at", "notified_at")
        chosen.write.mode("overwrite").parquet(f"{self.root}/notified/batch_id={batch_id}")
        redone = touched.where("arrival_ts >= since").select("station_id", "since").distinct()
        redone.write.mode("overwrite").parquet(f"{self.root}/redone/batch_id={batch_id}")
        stored = spark.read.schema(chosen.schema).parquet(f"{self.root}/notified/batch_id={batch_id}")
        return stored.join(decided.select(*RECORD_ID), RECORD_ID, "left_anti")

    def _choose(self):
        cooldown = self.cooldown_micros

        def choose(batches: Iterator) -> Iterator:
            """Rows come by station and arrival; only the last notification is remembered between batches."""
            station, last = None, None
            for rows in batches:
                times, stations = rows["at"].to_numpy(), rows["station_id"].to_numpy()
                taken, i = [], 0
                while i < len(rows):
                    if stations[i] != station:
                        station, before = stations[i], rows["notified_at"].iloc[i]
                        last = None if before != before or before is None else int(before)
                    end = i + int(stations[i:].searchsorted(station, "right"))
                    if last is not None:
                        i += int(times[i:end].searchsorted(last + cooldown, "right"))
                    if i < end:
                        taken.append(i)
                        last = int(times[i])
                        i += 1
                yield rows.iloc[taken]

        return choose
