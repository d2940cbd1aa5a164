"""Message history bucketed and sorted by station, for calculations over each station's full history.

Rows are shuffled by station once, at write time. Latest values, running energy and forward-filled uptimes then read
each bucket in one task without a shuffle. A hub would skew its bucket and cause a straggler task in every such job, so
hubs are stored in a separate, unbucketed table, and the operators split them as they do in any other table.

A station can be promoted to a hub on any append. Its existing rows are not moved: bucketed reads filter them out from
then on, and hub reads load them from the same files as an unbucketed table. Files are sorted by station, so Parquet
skips most row groups in both cases.

Spark cannot add buckets to a table. A history that has outgrown its buckets is therefore rewritten as a new
*generation*, and a small pointer file switches readers and writers over to it.
"""

from __future__ import annotations

import hashlib
import json
import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattyard.session import run_concurrent_writes
from wattyard.sources import schemas, sinks, tables
from wattyard.sources.files import Folder

#: Maximum average row count per bucket before an append triggers rebucketing.
ROWS_PER_BUCKET = 20_000_000
#: Rebucketing sizes for this multiple of the current row count, so all rewrites combined cost little more than the last.
HEADROOM_FACTOR = 4
_LAYOUT = "_layout"
_SWITCH = "_switch"


class _Generation:
    """A directory with ``stations`` (fixed bucket count), ``hubs`` (partitioned by day) and layout metadata files."""

    def __init__(self, spark: SparkSession, folder: Folder):
        self._spark, self._folder = spark, folder
        self._stations, self._hubs = self._folder.child("stations"), self._folder.child(
            "hubs"
        )

    def _notes(self) -> list[str]:
        """List the layout file names, oldest first. Each layout's hubs are a strict superset of the previous one's."""
        return [name for name in self._folder.names() if name.startswith(_LAYOUT)]

    def layout(self) -> dict:
        """Return the current bucket count (``buckets``) and hub station IDs (``hubs``)."""
        return self._layout_at(-1)

    def _layout_at(self, index: int) -> dict:
        if not (layout_files := self._notes()):
            raise FileNotFoundError(f"{self._folder.path} holds no history by station")
        return json.loads(self._folder.read_text(layout_files[index]))

    def _is_promoted(self) -> Column:
        """Return a predicate for stations promoted to hubs after the first append, which may still have bucketed rows."""
        return F.col("station_id").isin(
            sorted(set(self.layout()["hubs"]) - set(self._layout_at(0)["hubs"]))
        )

    def _unbucketed(self, table: Folder) -> DataFrame:
        """Read either table's files without bucketing, so Spark can split them across any number of tasks."""
        if not table.exists():
            return tables.empty(self._spark, schemas.HISTORY)
        return tables.read_history(self._spark, table.path)

    def _promote(self, layout: dict, new_rows: DataFrame) -> list[str]:
        """Record and return the hubs, adding each station that exceeds the average bucket size with ``new_rows`` included.

        The number of stations that large at one time is always below the bucket count. Hubs are never demoted, so no
        rows have to move back.
        """
        existing_rows = self._unbucketed(self._stations).unionByName(
            self._unbucketed(self._hubs)
        )
        row_counts = existing_rows.unionByName(new_rows).groupBy("station_id").count()
        skewed_stations = row_counts.filter(
            F.col("count") * layout["buckets"] > row_counts.agg(F.sum("count")).scalar()
        ).collect()
        hubs = sorted({*layout["hubs"], *(station for station, _ in skewed_stations)})
        if hubs != layout["hubs"] or not self._notes():
            self._folder.publish_text(
                f"{_LAYOUT}_{len(hubs):09}.json", json.dumps(layout | {"hubs": hubs})
            )
        return hubs

    def _table(self) -> str:
        """Register the bucketed table and return its name. Spark reads bucketing metadata only from the catalog."""
        location = self._stations.sql_literal()
        num_buckets = self.layout()["buckets"]
        name = f"wattyard_stations_{hashlib.sha256(location.encode()).hexdigest()[:16]}_{num_buckets}"
        self._spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {name} ({schemas.HISTORY.toDDL()}) USING parquet
                CLUSTERED BY (station_id) SORTED BY ({", ".join(sinks.STATION_TIME_ORDER)}) INTO {num_buckets} BUCKETS
                LOCATION {location}"""
        )
        self._spark.catalog.refreshTable(name)
        return name

    def append(self, history: DataFrame, num_buckets: int | None) -> None:
        """Append rows not yet stored. Hubs are recorded before any row is written, so an interrupted append can be retried."""
        initial_layout = {
            "buckets": num_buckets
            or int(self._spark.conf.get("spark.sql.shuffle.partitions")),
            "hubs": [],
        }
        layout = self.layout() if self._notes() else initial_layout
        if num_buckets not in (None, layout["buckets"]):
            raise ValueError(
                f"{self._folder.path} has {layout['buckets']} buckets; rebucket it to change that"
            )
        rows = sinks.filter_new_rows(
            history.select(*schemas.MESSAGE_COLUMNS), self._stations.path
        )
        was_hub = F.col("station_id").isin(layout["hubs"])
        new_rows = rows.filter(~was_hub).unionByName(
            sinks.filter_new_rows(rows.filter(was_hub), self._hubs.path)
        )
        is_hub = F.col("station_id").isin(self._promote(layout, new_rows))

        def append_stations() -> None:
            sinks.create_append_writer(
                rows.filter(~is_hub).repartition(layout["buckets"], "station_id")
            ).insertInto(self._table())

        run_concurrent_writes(
            self._spark,
            append_stations,
            lambda: sinks.append_days(new_rows.filter(is_hub), self._hubs.path),
        )

    def stations(self) -> DataFrame:
        """Return the messages of non-hub stations, already partitioned by station."""
        return self._spark.table(self._table()).filter(~self._is_promoted())

    def hubs(self) -> DataFrame:
        """Return all hub messages, including those written before promotion."""
        return self._unbucketed(self._hubs).unionByName(
            self._unbucketed(self._stations).filter(self._is_promoted())
        )


class StationHistory:
    """A single-writer history store bucketed by station. Every call operates on the current generation."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = Folder(spark, folder)

    def _switches(self) -> list[str]:
        return [name for name in self._folder.names() if name.startswith(_SWITCH)]

    def _current(self) -> _Generation:
        """Return the generation named by the latest pointer file. The first generation is in the root directory."""
        if pointer_files := self._switches():
            return _Generation(
                self._spark,
                self._folder.child(self._folder.read_text(pointer_files[-1])),
            )
        return _Generation(self._spark, self._folder)

    def layout(self) -> dict:
        """Return the current bucket count (``buckets``) and hub station IDs (``hubs``)."""
        return self._current().layout()

    def append(
        self,
        history: DataFrame,
        num_buckets: int | None = None,
        rows_per_bucket: int = ROWS_PER_BUCKET,
    ) -> None:
        """Idempotently append the messages whose ``seq`` is not stored yet, as one sorted file per bucket.

        ``num_buckets`` sets the bucket count of a new history and must match that of an existing one. If omitted, the
        history starts with one bucket per shuffle partition and is rebucketed whenever the average bucket size exceeds
        ``rows_per_bucket``.
        """
        generation = self._current()
        generation.append(history, num_buckets)
        if (
            num_buckets is None
            and (required_buckets := generation.stations().count() / rows_per_bucket)
            > generation.layout()["buckets"]
        ):
            self.rebucket(math.ceil(HEADROOM_FACTOR * required_buckets))

    def rebucket(self, num_buckets: int) -> None:
        """Rewrite all messages into ``num_buckets`` buckets, recomputing the hubs for that bucket count.

        This also compacts the appended files and moves hubs that are no longer large back into the buckets. An
        interrupted call has no effect. The previous generation stays on disk for jobs that are still reading it.
        """
        if num_buckets < 1:
            raise ValueError("a history needs at least one bucket")
        staging = Folder(self._spark, self._folder.path)
        pointer_file = f"{_SWITCH}_{len(self._switches()):09}"
        generation_name = staging.reserve("generation")
        try:
            _Generation(self._spark, staging.child(generation_name)).append(
                self.read(), num_buckets
            )
        except BaseException:
            staging.discard_own()
            raise
        self._folder.publish_text(pointer_file, generation_name)

    def stations(self) -> DataFrame:
        """Return the messages of non-hub stations, already partitioned by station."""
        return self._current().stations()

    def hubs(self) -> DataFrame:
        """Return all hub messages."""
        return self._current().hubs()

    def read(self) -> DataFrame:
        """Return all messages."""
        return self.per_station(lambda messages: messages)

    def per_station(self, operator: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Apply an operator that processes each station independently. Only hub rows are shuffled."""
        generation = self._current()
        return operator(generation.stations()).unionByName(operator(generation.hubs()))
