"""Column expressions for classifying and parsing ``topic``. Matching is case-sensitive, with no trimming."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# MQTT topics the station firmware publishes to.
ROOT = "SMN"
METER = "SMN/EDU"
HEARTBEAT = "SMN/HEARTBEAT"
RACK_PREFIX = "SMN/DCU/"
RACK_SLOT_PATTERN = "SMN/DCU/%/SLOT/%"
SLOT_MARKER = "SLOT"

_ADDRESS_PATTERN = r"\A[^/]*/[^/]*/[0-9]{1,9}/[^/]*/[0-9]{1,9}(/|\z)"


def is_subscribed(root: str = ROOT) -> Column:
    """Check whether the topic matches the MQTT filter ``root/#``, which includes the root itself."""
    return (F.col("topic") == root) | F.col("topic").startswith(f"{root}/")


def is_meter() -> Column:
    """Check whether the message is from the station's power meter."""
    return F.col("topic") == METER


def is_heartbeat() -> Column:
    """Check whether the message is a station controller heartbeat."""
    return F.col("topic") == HEARTBEAT


def is_slot() -> Column:
    """Check whether the topic refers to a slot, even if its address cannot be parsed."""
    return F.col("topic").contains(SLOT_MARKER)


def is_rack_slot() -> Column:
    """Check whether the topic matches ``SMN/DCU/*/SLOT/*``. The redundant prefix filter is pushed down to Parquet."""
    return F.col("topic").startswith(RACK_PREFIX) & F.col("topic").like(
        RACK_SLOT_PATTERN
    )


def has_slot_address() -> Column:
    """Check for a slot topic whose third and fifth segments are unsigned integers."""
    return is_slot() & F.col("topic").rlike(_ADDRESS_PATTERN)


def address() -> dict[str, Column]:
    """Parse the rack and slot IDs from a topic with a slot address; ``03`` and ``3`` are the same slot."""
    return {
        name: F.expr(
            f"try_cast(substring_index(substring_index(topic, '/', {segment}), '/', -1) as bigint)"
        )
        for name, segment in [("dcu_id", 3), ("slot_id", 5)]
    }


def message_type() -> Column:
    """Classify the message as ``edu``, ``heartbeat``, ``slot`` or ``other``."""
    return (
        F.when(is_meter(), "edu")
        .when(is_heartbeat(), "heartbeat")
        .when(is_slot(), "slot")
        .otherwise("other")
    )
