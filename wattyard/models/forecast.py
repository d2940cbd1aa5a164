"""Hourly load forecasts from each station's level and the fleet's daily seasonality.

    forecast = level(station) + size(station) * swing(hour of day)

The seasonal factor (``swing``) is scaled by station size, because a hub's evening peak is many times that
of a single rack. Levels are estimated from seasonally adjusted load, so a station that reported mostly at
night is not underestimated.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattyard.functions import clock
from wattyard.operators.load import extract_load_samples
from wattyard.sources import sinks


def aggregate_hourly_load(history: DataFrame) -> DataFrame:
    """Compute the mean load ``actual_kw`` per station and UTC hour."""
    return (
        extract_load_samples(history)
        .groupBy(
            "station_id",
            clock.period_start("created_at", clock.HOUR).alias("hour_start"),
        )
        .agg(F.avg("load_kw").alias("actual_kw"))
    )


def _with_hour_of_day(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "hour_of_day", F.pmod(clock.period_index("hour_start", clock.HOUR), F.lit(24))
    )


@dataclass(frozen=True)
class LoadModel:
    """A fitted model stored as two tables: one row per station, and up to 24 rows of hour-of-day seasonality."""

    stations: DataFrame
    rhythm: DataFrame

    @classmethod
    def train(cls, hourly_load: DataFrame) -> LoadModel:
        """Fit the model to the output of :func:`aggregate_hourly_load`."""
        station_stats = hourly_load.groupBy("station_id").agg(
            F.avg("actual_kw").alias("mean_kw"),
            F.avg(F.abs("actual_kw")).alias("size_kw"),
        )
        load_with_stats = _with_hour_of_day(hourly_load).join(
            station_stats, "station_id"
        )
        seasonality = load_with_stats.groupBy("hour_of_day").agg(
            # Shrink the seasonal factor toward zero for hours with few observations.
            F.expr(
                "try_divide(sum(actual_kw - mean_kw), sum(size_kw)) * count(*) / (count(*) + 1) as swing"
            ),
            F.expr("avg(actual_kw - mean_kw) as deviation_kw"),
        )
        stations = (
            load_with_stats.join(F.broadcast(seasonality), "hour_of_day")
            .groupBy("station_id", "mean_kw", "size_kw")
            .agg(F.expr("avg(actual_kw - size_kw * coalesce(swing, 0)) as level_kw"))
        )
        return cls(stations, seasonality)

    def save(self, path: str) -> None:
        sinks.overwrite_table(self.stations, f"{path}/stations")
        sinks.overwrite_table(self.rhythm, f"{path}/rhythm")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LoadModel:
        return cls(
            spark.read.parquet(f"{path}/stations"), spark.read.parquet(f"{path}/rhythm")
        )

    def forecast(self, station_hours: DataFrame) -> DataFrame:
        """Add ``forecast_kw`` and the simple additive ``baseline_kw``. Stations unseen in training are dropped."""
        return (
            _with_hour_of_day(station_hours)
            .join(self.stations, "station_id")
            .join(F.broadcast(self.rhythm), "hour_of_day", "left")
            .selectExpr(
                *station_hours.columns,
                "level_kw + size_kw * coalesce(swing, 0) as forecast_kw",
                "mean_kw + coalesce(deviation_kw, 0) as baseline_kw",
            )
        )

    def outlook(self, start_date: dt.date, days: int = 7) -> DataFrame:
        """Forecast every known station's hourly load for ``days`` days from ``start_date``."""
        start_micros = F.unix_micros(clock.midnight(start_date))
        hour_offsets = self.stations.selectExpr(
            "station_id", f"explode(sequence(0L, {days * 24 - 1}L)) as hour"
        )
        future_hours = hour_offsets.select(
            "station_id",
            F.timestamp_micros(start_micros + F.col("hour") * clock.HOUR).alias(
                "hour_start"
            ),
        )
        return self.forecast(future_hours).drop("baseline_kw")


def quality(forecasts: DataFrame) -> DataFrame:
    """Return one row with the mean absolute error of the forecast and of the baseline."""
    return forecasts.selectExpr(
        "count(*) as station_hours",
        "avg(abs(forecast_kw - actual_kw)) as mae",
        "avg(abs(baseline_kw - actual_kw)) as baseline_mae",
    )
