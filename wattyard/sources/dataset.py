"""Access to a folder of input tables stored under their standard names."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from wattyard.sources import schemas, tables


@dataclass(frozen=True)
class Dataset:
    """Paths and readers for the input tables, each a Parquet file or folder named ``<table>.parquet``."""

    spark: SparkSession
    folder: str

    @property
    def messages_path(self) -> str:
        return f"{self.folder}/broker_messages.parquet"

    @property
    def history_path(self) -> str:
        return f"{self.folder}/telemetry_history.parquet"

    @property
    def readings_path(self) -> str:
        return f"{self.folder}/slot_readings.parquet"

    @property
    def requests_path(self) -> str:
        return f"{self.folder}/trace_requests.parquet"

    @property
    def layout_path(self) -> str:
        return f"{self.folder}/rack_layout.parquet"

    @property
    def charge_traces_path(self) -> str:
        return f"{self.folder}/charge_traces.parquet"

    @property
    def charge_reviews_path(self) -> str:
        return f"{self.folder}/charge_reviews.parquet"

    def messages(self) -> DataFrame:
        return tables.read_messages(self.spark, self.messages_path)

    def message_stream(self) -> DataFrame:
        # The streaming file source rejects a single-file path but accepts a glob that matches one file.
        return tables.read_parquet_stream(
            self.spark, f"{self.folder}/{{broker_messages.parquet}}", schemas.MESSAGES
        )

    def history(self, day: dt.date | None = None) -> DataFrame:
        return tables.read_history(self.spark, self.history_path, day)

    def readings(self, day: dt.date | None = None) -> DataFrame:
        return tables.read_slot_readings(self.spark, self.readings_path, day)

    def pack_requests(self, day: dt.date | None = None) -> DataFrame:
        """Return the trace requests that specify a pack, optionally filtered to ``day``."""
        requests_df = tables.read_trace_requests(self.spark, self.requests_path).filter(
            "bms_id is not null"
        )
        return (
            requests_df
            if day is None
            else requests_df.filter(f"target_date = date '{day}'")
        )

    def layout(self) -> DataFrame:
        return tables.read_rack_layout(self.spark, self.layout_path)
