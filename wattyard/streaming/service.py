"""State management across micro-batches. With every strategy, a batch writes only the keys that it changes.

* Order-independent state per station or slot is a streaming aggregate in Spark's RocksDB state store
  (:func:`start_stateful_upsert`). Map-side partial aggregation keeps a busy station from becoming a hot key.
* State per day or window is merged into its output table (:func:`start_incremental_merge`). The key space is
  unbounded, and the state store could never evict keys, as that needs a watermark and late rows must not be dropped.
* Order-dependent calculations persist a few state rows per key between batches (:class:`StatefulBatchProcessor`).
  A grouped state function would send all of a busy station's rows through one task. With state rows, each batch
  is an ordinary scan, which splits a skewed station into pre-aggregated chunks and stays in the JVM.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wattyard.operators.joins import salted_join
from wattyard.session import cached, default_settings, run_concurrent_writes
from wattyard.sources import sinks, tables
from wattyard.sources.changes import ChangeTable
from wattyard.sources.files import Folder

_log = logging.getLogger(__name__)

#: Sort order for the result of :func:`union_state_with_batch`: state rows first, then batch rows in arrival order.
STATE_THEN_BATCH_ORDER = ("fresh", "seq")
_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
#: Defaults that the session can override: store keyed state off-heap and checkpoint only each batch's changes.
STATE_STORE_CONFIG = {
    f"{_STATE_STORE_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.boundedMemoryUsage": "true",
}
#: Target number of changed keys per write task.
KEYS_PER_TASK = 50_000

View = Callable[[DataFrame], DataFrame]


class Output(NamedTuple):
    """A target table's upsert ``keys``, and the ``rows`` transform that maps state changes to the rows to upsert."""

    keys: Sequence[str]
    rows: View = lambda changes: changes


def get_checkpoint_path(output: str) -> str:
    """Return the checkpoint location of the service that writes under ``output``."""
    return f"{output}/checkpoint"


def create_stream_writer(
    stream: DataFrame, output: str, every: str | None
) -> DataStreamWriter:
    """Create a stream writer with the service's trigger and a checkpoint location under ``output``."""
    trigger = {"availableNow": True} if every is None else {"processingTime": every}
    writer = stream.writeStream.queryName(f"wattyard {output}")
    return writer.option("checkpointLocation", get_checkpoint_path(output)).trigger(
        **trigger
    )


def start_foreach_batch(
    stream: DataFrame,
    output: str,
    every: str | None,
    process_batch: Callable[[DataFrame, int], object],
    condense: View | None = None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` with each cached micro-batch and its batch ID.

    ``condense``, if given, is applied before caching. A streaming aggregate's batch contains only the updated keys.
    """

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(condense(batch) if condense else batch) as cached_batch:
            process_batch(cached_batch, batch_id)

    return (
        create_stream_writer(stream, output, every)
        .outputMode("update")
        .foreachBatch(run_batch)
        .start()
    )


def _upserts(
    spark: SparkSession, output: str, targets: Mapping[str, Output]
) -> list[Callable[[DataFrame, int], None]]:
    """Return one upsert function per target table, each taking the state changes and a batch ID."""

    def upsert(
        table: ChangeTable, transform: View, changes: DataFrame, batch_id: int
    ) -> None:
        table.upsert(transform(changes), batch_id)

    return [
        partial(
            upsert, ChangeTable(spark, f"{output}/{name}", target.keys), target.rows
        )
        for name, target in targets.items()
    ]


def start_stateful_upsert(
    aggregate: DataFrame, output: str, every: str | None, **targets: Output
) -> StreamingQuery:
    """Maintain a streaming ``aggregate`` in the state store and upsert each batch's changes into the target tables.

    The number of state partitions is fixed by ``spark.sql.shuffle.partitions`` on the first run. It affects only
    parallelism: keys are read and written individually, regardless of partition size.
    """
    spark = aggregate.sparkSession
    upserts = _upserts(spark, output, targets)

    def process_batch(changes: DataFrame, batch_id: int) -> None:
        # count() also forces the state commit for a replayed batch, whose upserts may all be skipped.
        coalesced = changes.coalesce(changes.count() // KEYS_PER_TASK + 1)
        run_concurrent_writes(
            spark, *(partial(upsert, coalesced, batch_id) for upsert in upserts)
        )

    def clear_output_ordering(batch: DataFrame) -> DataFrame:
        # Spark fails to cache a sort aggregate's batch because its ordering references columns of the streaming plan.
        return batch.coalesce(
            int(batch.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        )

    with default_settings(spark, STATE_STORE_CONFIG):
        return start_foreach_batch(
            aggregate, output, every, process_batch, condense=clear_output_ordering
        )


def merge_into(
    table: ChangeTable, partials: DataFrame, merge: View, batch_id: int
) -> None:
    """Merge a batch's partial aggregates with the table's pre-batch rows for the same keys, and upsert the result."""
    existing = table.held_for(
        partials.select(*table.keys), before=batch_id, like=partials
    )
    table.upsert(merge(partials.unionByName(existing)), batch_id)


def start_incremental_merge(
    partials: DataFrame,
    output: str,
    every: str | None,
    table_name: str,
    keys: Sequence[str],
    merge: View,
) -> StreamingQuery:
    """Incrementally merge partial aggregates into ``table_name``. ``merge`` reduces them to one partial per key."""
    table = ChangeTable(partials.sparkSession, f"{output}/{table_name}", keys)
    return start_foreach_batch(
        partials,
        output,
        every,
        lambda batch, batch_id: merge_into(table, batch, merge, batch_id),
        condense=merge,
    )


@dataclass(frozen=True)
class BatchResult:
    """The outputs of one micro-batch of an order-dependent service."""

    #: The intermediate result that the other outputs derive from. It is cached while they are written.
    shared: DataFrame
    #: State updates to persist for later batches.
    carried: DataFrame
    #: Rows to append, by table name. Each row is identified by ``seq``.
    appended: Mapping[str, DataFrame] = field(default_factory=dict)
    #: Tables appended in ``seq`` order for downstream services to consume. The rest are partitioned by day.
    in_order: Sequence[str] = ()


def union_state_with_batch(carried: DataFrame, batch: DataFrame) -> DataFrame:
    """Union the ``carried`` state rows with a batch, adding a ``fresh`` flag that is true for batch rows."""
    state_rows = carried.withColumn("fresh", F.lit(False))
    return batch.withColumn("fresh", F.lit(True)).unionByName(
        state_rows, allowMissingColumns=True
    )


def is_out_of_order(batch: DataFrame, carried: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether any batch row has a ``seq`` at or below the highest ``seq`` in the state for its key."""
    overlaps = F.expr(
        "min(if(fresh, seq, null)) <= max(if(fresh, null, seq)) as overlaps"
    )
    combined = union_state_with_batch(
        carried.select(*keys, "seq"), batch.select(*keys, "seq")
    )
    return not combined.groupBy(*keys).agg(overlaps).filter("overlaps").isEmpty()


def enforce_arrival_order(
    batch: DataFrame, carried: DataFrame, keys: Sequence[str], output: str
) -> DataFrame:
    """Filter a batch flagged by :func:`is_out_of_order` to the rows above their key's highest ``seq`` in the state.

    The other rows should have arrived in an earlier batch and would corrupt all subsequent results. They are
    quarantined in the ``out_of_order`` table, and an error is logged.
    """
    high_water_marks = carried.groupBy(*keys).agg(F.max("seq").alias("_reached"))
    joined = salted_join(batch, high_water_marks, keys, "left", spread_by=["seq"])
    is_late = F.expr("(seq <= _reached) is true")
    sinks.append_missing(
        joined.filter(is_late).select(*batch.columns), f"{output}/out_of_order"
    )
    _log.error(
        "some rows came after ones with a higher seq, and were set aside in %s/out_of_order",
        output,
    )
    return joined.filter(~is_late).select(*batch.columns)


class StatefulBatchProcessor:
    """Runs ``step(batch, carried)`` on each micro-batch and writes every appended row exactly once.

    Rows must arrive in order per key (see :func:`enforce_arrival_order`). ``step`` receives only the state rows for
    the batch's ``keys``, and its updates are upserted into the ``state`` table, so idle keys cause no writes.
    ``within`` distinguishes multiple state rows for one key. The same updates are also applied to any ``targets``.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        state_schema: str,
        step: Callable[[DataFrame, DataFrame], BatchResult],
        keys: Sequence[str] = ("station_id",),
        within: Sequence[str] = (),
        **targets: Output,
    ):
        self._spark = spark
        self._output = output
        self._step = step
        self._keys = keys
        self._nothing = tables.empty(spark, state_schema)
        self._state = ChangeTable(spark, f"{output}/state", [*keys, *within])
        self._upserts = [self._state.upsert, *_upserts(spark, output, targets)]
        started_batch_ids = map(
            int,
            filter(str.isdigit, Folder(spark, f"{output}/checkpoint/offsets").names()),
        )
        self._last_begun = max([self._state.version(), *started_batch_ids])

    def is_repeat(self, batch_id: int) -> bool:
        """Return whether this batch is a replay that an earlier run may have partly or fully written."""
        return batch_id <= self._last_begun

    def _plan(self, batch: DataFrame, carried: DataFrame, batch_id: int) -> BatchResult:
        """Plan the step for a batch. Out-of-order rows are rare, so planning runs concurrently with the order check."""
        if not batch_id:
            return self._step(batch, carried)
        check_order = partial(is_out_of_order, batch, carried, self._keys)
        result, out_of_order = run_concurrent_writes(
            self._spark, partial(self._step, batch, carried), check_order
        )
        if out_of_order:
            return self._step(
                enforce_arrival_order(batch, carried, self._keys, self._output), carried
            )
        return result

    def process(
        self,
        batch: DataFrame,
        batch_id: int,
        append: Callable[[DataFrame, str], object] | None = None,
    ) -> dict:
        """Process one batch and return the append results by table. ``append`` overrides the day-partitioned writer."""

        def write_table(result: BatchResult, name: str) -> object:
            rows = result.appended[name]
            path = f"{self._output}/{name}"
            write = (
                sinks.append_in_order
                if name in result.in_order
                else append or sinks.append_days
            )
            return write(
                sinks.filter_new_rows(rows, path) if self.is_repeat(batch_id) else rows,
                path,
            )

        with cached(
            self._state.held_for(
                batch.select(*self._keys), before=batch_id, like=self._nothing
            )
        ) as state_rows:
            result = self._plan(batch, state_rows, batch_id)
            appends = [partial(write_table, result, name) for name in result.appended]
            upserts = [
                partial(upsert, result.carried, batch_id) for upsert in self._upserts
            ]
            with cached(result.shared):
                return dict(
                    zip(
                        result.appended,
                        run_concurrent_writes(self._spark, *appends, *upserts),
                    )
                )

    def start(self, stream: DataFrame, every: str | None) -> StreamingQuery:
        return start_foreach_batch(stream, self._output, every, self.process)
