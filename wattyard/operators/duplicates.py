"""Detect duplicate messages caused by double writes or broker redelivery.

Messages are compared by a SHA-256 digest truncated to 128 bits, so sorts move 16 bytes instead of the full payload.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattyard.functions import clock, payload
from wattyard.functions.clock import ARRIVAL_ORDER
from wattyard.operators.energy import LOGGER_KEYS
from wattyard.operators.ordered import (
    running_max,
    running_min,
    scan,
    micros_since_previous,
)

#: Maximum delay between the two writers storing the same message.
DOUBLE_WRITE_S = 2


def fingerprint(content: Column) -> Column:
    """Hash a message's topic and ``content``. Null and empty content produce different digests."""
    # The length prefix delimits the topic, and the sign flags whether the content is null.
    header = F.concat(
        F.length("topic").cast("string"),
        F.when(content.isNull(), "-").otherwise("+"),
        "topic",
    )
    message = F.concat(
        header.cast("binary"), F.coalesce(content.cast("binary"), F.lit(b""))
    )
    return F.unhex(F.substring(F.sha2(message, 256), 1, 32))


def compute_content_digests(history: DataFrame) -> DataFrame:
    """Compute a ``digest`` of each stored message's topic and content.

    JSON objects are canonicalised, excluding the energy keys that each writer computes with its own formula.
    Other payloads are compared as text.
    """
    canonical = payload.with_canonical_content(history, ignoring=LOGGER_KEYS)
    return canonical.select(
        "seq", "station_id", "created_at", fingerprint(F.col("content")).alias("digest")
    )


def find_double_writes(
    digests: DataFrame, within_s: float = DOUBLE_WRITE_S
) -> DataFrame:
    """Return the ``seq`` of each row at most ``within_s`` after one (``twin_seq``) with the same station and digest."""
    return (
        scan(digests, ["station_id", "digest"], previous=["created_at", "seq"])
        .filter(micros_since_previous() <= within_s * clock.SECOND)
        .selectExpr("seq", "previous.seq as twin_seq")
    )


def find_redeliveries(digests: DataFrame, within_s: int) -> DataFrame:
    """Return the ``seq`` of each row within ``within_s`` of an earlier arrival with the same station and ``digest``.

    Rows are assigned to time buckets of ``within_s`` and replicated into the two adjacent buckets. Scanning a
    bucket in arrival order, a row is a duplicate if and only if the latest timestamp seen from this or the
    previous bucket, or the earliest seen from the next bucket, is within the tolerance.
    Many copies of one message therefore need only a sort instead of a pairwise comparison.
    """
    tolerance_us = within_s * clock.SECOND
    bucketed = digests.withColumn(
        "shift", F.expr("explode(array(-1, 0, 1))")
    ).withColumn(
        "period", clock.period_index("created_at", tolerance_us) + F.col("shift")
    )
    running = {
        "from_below": running_max(
            F.expr("if(shift >= 0, created_at, null)")
        ).before_row(),
        "from_above": running_min(
            F.expr("if(shift < 0, created_at, null)")
        ).before_row(),
    }
    min_gap_us = F.least(
        clock.micros_between("from_below", "created_at"),
        clock.micros_between("created_at", "from_above"),
    )
    scanned = scan(
        bucketed, ["station_id", "digest", "period"], ARRIVAL_ORDER, running=running
    )
    return scanned.filter((F.col("shift") == 0) & (min_gap_us <= tolerance_us)).select(
        "seq"
    )
