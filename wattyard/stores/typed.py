"""Typed history partitioned by day, with an inverted index from each pack to the days on which it was seen."""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattyard.functions import clock, slots, topics
from wattyard.functions.clock import TIME_ORDER
from wattyard.operators import sorting, typed
from wattyard.operators.joins import salted_join
from wattyard.session import cached
from wattyard.sources import schemas, sinks, tables
from wattyard.sources.files import Folder

#: Maximum number of requested serials to push down as a filter for Parquet page skipping. Larger sets use a join.
MAX_FILTER_SERIALS = 200
_INDEX_ORDER = ("bms_id", "station_id")


class TypedHistory:
    """A directory containing the ``messages`` and ``pack_index`` tables, both partitioned by day.

    Within a partition, messages are sorted by type, pack, station and time, and the index by pack. This lets Parquet
    skip pages that hold other message types or packs. To recover from an interruption, retry the call.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self.messages_path = f"{folder}/messages"
        self.index_path = f"{folder}/pack_index"
        self._order = (topics.message_type(), "bms_id", *sinks.STATION_TIME_ORDER)

    def read(self, day: dt.date | None = None) -> DataFrame:
        """Read the typed messages, optionally for a single day."""
        return tables.read_table(self._spark, self.messages_path, schemas.TYPED, day)

    def read_days(self, days: Collection[dt.date]) -> DataFrame:
        """Read the typed messages for the given days without listing files in other partitions."""
        messages = tables.read_days(
            self._spark, self.messages_path, days, schemas.TYPED
        )
        return messages.withColumn("event_date", clock.utc_date())

    def pack_index(self) -> DataFrame:
        """Read the index, which has one row per station, day and ``bms_id`` seen in slot messages."""
        if not Folder(self._spark, self.index_path).exists():
            return tables.empty(self._spark, schemas.PACK_INDEX)
        return tables.read_table(self._spark, self.index_path, schemas.PACK_INDEX)

    def convert(self, history: DataFrame, day: dt.date | None = None) -> None:
        """Convert ``history`` and overwrite the partitions it covers, or only ``day``. Other partitions are unchanged."""
        history = tables.filter_by_day(history, day)
        sinks.replace_days(
            typed.build_typed_messages(history), self.messages_path, day, self._order
        )
        days = (
            [day]
            if day
            else tables.collect_event_dates(history.select(clock.event_date()))
        )
        # Build the index from the written columns to avoid parsing again. A day may no longer have any packs.
        with cached(
            typed.run_page_query("distinct_packs", self.read_days(days))
        ) as index_entries:
            sinks.replace_days(index_entries, self.index_path, day, _INDEX_ORDER)
            empty_days = set(days) - set(tables.collect_event_dates(index_entries))
        sinks.truncate_partitions(
            self._spark,
            self.index_path,
            empty_days,
            index_entries.drop("event_date").schema,
        )

    def append(self, history: DataFrame) -> None:
        """Append the messages whose ``seq`` is not stored yet, for any dates. Only the affected partitions are read.

        The index is written first, so a message is never stored without its index entry.
        """
        with cached(
            typed.build_typed_messages(
                sinks.filter_new_rows(history, self.messages_path)
            )
        ) as new_messages:
            existing_entries = self.pack_index().filter(
                F.col("event_date").isin(tables.collect_event_dates(new_messages))
            )
            new_entries = typed.run_page_query("distinct_packs", new_messages).join(
                existing_entries, existing_entries.columns, "left_anti"
            )
            sinks.append_days(new_entries, self.index_path, _INDEX_ORDER)
            sinks.append_days(new_messages, self.messages_path, self._order)

    def pack_lives(self, requests: DataFrame) -> DataFrame:
        """Return the full history of each valid pack in the ``bms_id`` column, ordered by pack and time.

        The index is used for partition pruning: only the days on which these packs were seen are read.
        """
        requested_packs = (
            requests.filter(slots.is_valid_pack()).select("bms_id").distinct()
        )
        serials = [serial for (serial,) in requested_packs.take(MAX_FILTER_SERIALS + 1)]

        def filter_requested_packs(df: DataFrame, *salt_columns: str) -> DataFrame:
            if len(serials) <= MAX_FILTER_SERIALS:
                return df.filter(F.col("bms_id").isin(serials))
            return salted_join(
                df, requested_packs, ["bms_id"], "left_semi", salt_columns
            )

        days = tables.collect_event_dates(
            filter_requested_packs(self.pack_index(), "station_id", "event_date")
        )
        return sorting.in_order(
            typed.pack_lives(filter_requested_packs(self.read_days(days), "seq")),
            "bms_id",
            *TIME_ORDER,
        )
