"""Daily weather by one-degree cell, over stations that measure in different units."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationpulse.functions import utc_date


def weather_map(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Per cell and UTC day: reporting stations, mean temperature (Celsius) and humidity, peak wind.

    Simulated stations report Fahrenheit, external ones Celsius. Every station weighs the same,
    however often it reports. Readings stored several times count once; those without a time (0)
    and those of stations of another kind or without a place are left out. A cell is named by its
    south-west corner; longitude 180 is the same line as -180.
    """
    timed = readings.where("status_timestamp != 0").dropDuplicates()
    daily = timed.groupBy("station_id", utc_date(F.col("status_timestamp")).alias("date")).agg(
        F.avg("temperature").alias("temperature"), F.avg("humidity").alias("humidity"), F.max("wind_speed").alias("wind_speed")
    )
    placed = stations.where("kind in ('simulated', 'external') and latitude is not null and longitude is not null").select(
        "station_id",
        "kind",
        F.floor("latitude").cast("int").alias("lat_cell"),
        F.floor(F.when(F.col("longitude") == 180, -180).otherwise(F.col("longitude"))).cast("int").alias("lon_cell"),
    )
    celsius = F.when(F.col("kind") == "simulated", (F.col("temperature") - 32) * 5 / 9).otherwise(F.col("temperature"))
    return daily.join(placed, "station_id").groupBy("lat_cell", "lon_cell", "date").agg(
        F.count("*").alias("stations"),
        F.avg(celsius).alias("temperature_c"),
        F.avg("humidity").alias("humidity"),
        F.max("wind_speed").alias("max_wind_speed"),
    )
