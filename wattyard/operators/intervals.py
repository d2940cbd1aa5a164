"""Sweep-line operators for time intervals that avoid all-pairs comparisons."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattyard.operators.ordered import (
    RunningAggregate,
    running_count,
    running_sum,
    scan,
)
from wattyard.session import materialize

#: Amounts below this magnitude are summed as decimals, so subtracting one leaves no floating-point error.
_EXACT_BELOW = 1e10
#: Number of consecutive intervals that share a join key in the overlap join.
_SPANS_PER_BLOCK = 32


def to_tick(timestamp_col: str, offset_micros: int = 0) -> Column:
    """Convert a timestamp plus ``offset_micros`` to half-microsecond ticks.

    Timestamps map to even ticks, so ``to_tick(...) + 1`` sorts after all rows at that timestamp and before the next.
    """
    return F.expr(f"2 * (unix_micros({timestamp_col}) + {offset_micros})")


def running_balance(
    changes: DataFrame,
    keys: Sequence[str],
    running: Mapping[str, RunningAggregate] | None = None,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Compute a running count and total of active amounts per key, ordered by ``tick`` and ``seq``.

    Each row adds the amount ``added`` and subtracts the amount ``removed``; either may be null.
    Two new columns, ``open_count`` and ``open_total``, hold the state after the row is applied.
    The cost is linear in the row count, whereas a sliding window would re-sum its whole frame for each row.
    ``running`` and ``sized_by`` are forwarded to :func:`scan`.
    """

    def net_change(template: str) -> Column:
        added, removed = (
            f"coalesce({template.format(col_name)}, 0)"
            for col_name in ("added", "removed")
        )
        return F.expr(f"{added} - {removed}")

    exceeds_limit = f"abs({{0}}) >= {_EXACT_BELOW:e}"
    running = {
        **(running or {}),
        "open_count": running_sum(net_change("int({0} is not null)")),
        "_exact": running_sum(
            net_change(f"if({exceeds_limit}, null, cast({{0}} as decimal(25, 15)))")
        ),
        "_outsize_count": running_sum(net_change(f"int({exceeds_limit})")),
        "_outsize": running_sum(net_change(f"if({exceeds_limit}, {{0}}, null)")),
    }
    return (
        scan(changes, keys, ("tick", "seq"), running=running, sized_by=sized_by)
        .withColumn(
            "open_total", F.expr("double(_exact) + if(_outsize_count > 0, _outsize, 0)")
        )
        .drop("_exact", "_outsize_count", "_outsize")
    )


def find_overlapping_pairs(
    intervals: DataFrame, keys: Sequence[str], name: str
) -> DataFrame:
    """Return each pair of overlapping intervals within a key once, as the structs ``earlier`` and ``later``.

    Intervals run from ``started_at`` to ``ended_at`` inclusive, and ``name`` is their unique integer ID column.
    When ranked by start time, an interval overlaps exactly those from the next rank up to the last one that
    starts by its end. A single sweep finds both ranks, so the cost scales with the number of overlaps
    rather than quadratically with the number of intervals per key.
    """
    endpoints = F.array(
        F.struct(to_tick("started_at").alias("tick"), F.lit(True).alias("opens")),
        F.struct((to_tick("ended_at") + 1).alias("tick"), F.lit(False).alias("opens")),
    )
    events = materialize(intervals, "spans").select("*", F.inline(endpoints))
    scanned = scan(
        events, keys, ("tick", name), running={"started": running_count(F.col("opens"))}
    )
    ranked = materialize(
        scanned.groupBy(*intervals.columns).agg(
            F.min("started").alias("rank"), F.max("started").alias("reach")
        ),
        "ranked-spans",
    )
    interval = F.struct(*intervals.columns)
    blocks = F.expr(
        f"explode(sequence((rank + 1) div {_SPANS_PER_BLOCK}, reach div {_SPANS_PER_BLOCK}))"
    )
    earlier = ranked.filter("reach > rank").select(
        *keys,
        blocks.alias("block"),
        interval.alias("earlier"),
        F.col("rank").alias("own_rank"),
        "reach",
    )
    later = ranked.select(
        *keys,
        F.expr(f"rank div {_SPANS_PER_BLOCK} as block"),
        interval.alias("later"),
        "rank",
    )
    return (
        earlier.join(later, [*keys, "block"])
        .filter("rank > own_rank and rank <= reach")
        .select(*keys, "earlier", "later")
    )
