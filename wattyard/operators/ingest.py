"""Validation, topic routing and field extraction for incoming messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattyard.functions import meter, payload, topics
from wattyard.session import materialize
from wattyard.sources.schemas import MESSAGE_COLUMNS

_ENVELOPE_COLUMNS = ("seq", "station_id", "created_at", "topic")
#: Content errors, rejected in strict mode. Lenient mode rejects only payloads that cannot be parsed.
_CONTENT_REJECTION_REASONS = ("not_object", "bad_number")


def validate_messages(messages: DataFrame, strict: bool = True) -> DataFrame:
    """Validate messages on subscribed topics, adding a rejection ``reason`` that is null for valid rows.

    ``payload`` is decoded to text, ``received`` holds the raw bytes, and ``body`` is the parsed value. Every
    payload must be UTF-8 JSON. With ``strict``, meter messages and heartbeats must also be objects whose
    power or uptime, if present, is numeric, because the energy totals are computed from those fields.
    """
    decoded = messages.filter(topics.is_subscribed()).selectExpr(
        *_ENVELOPE_COLUMNS,
        "binary(payload) as received",
        "try_validate_utf8(string(payload)) as payload",
    )
    reason = F.when(F.expr("received is not null and payload is null"), "bad_utf8")
    reason = reason.when(~payload.is_valid_json(), "bad_json")
    if strict:
        reason = (
            reason.when(
                (topics.is_meter() | topics.is_heartbeat()) & ~payload.is_object(),
                "not_object",
            )
            .when(topics.is_meter() & meter.watts().isNull(), "bad_number")
            .when(topics.is_heartbeat() & meter.uptime_s().isNull(), "bad_number")
        )
    return payload.extract(decoded, reason=reason)


def validate_and_extract_fields(
    messages: DataFrame, strict: bool = True, **fields: Column
) -> DataFrame:
    """Run :func:`validate_messages` and extract ``fields``, so rows materialized for reuse are parsed only once.

    The extracted ``fields`` replace ``body``, and raw bytes are retained only for rejected messages.
    """
    return (
        validate_messages(messages, strict)
        .withColumns({**fields, "received": F.expr("nvl2(reason, received, null)")})
        .drop(payload.BODY)
    )


def select_rejected(validated: DataFrame) -> DataFrame:
    """Select the messages that failed :func:`validate_messages`, with their raw payload bytes."""
    is_content_error = F.col("reason").isin(*_CONTENT_REJECTION_REASONS)
    return validated.filter("reason is not null").select(
        *_ENVELOPE_COLUMNS,
        F.col("received").alias("payload"),
        "reason",
        is_content_error.alias("kept_if_lenient"),
    )


def valid_messages(messages: DataFrame, strict: bool = True) -> DataFrame:
    """Return the messages that pass validation, retaining ``body`` to avoid reparsing downstream."""
    return (
        validate_messages(messages, strict)
        .filter("reason is null")
        .select(*MESSAGE_COLUMNS, payload.BODY)
    )


def rejected_messages(messages: DataFrame, strict: bool = True) -> DataFrame:
    """Return the messages on subscribed topics that :func:`valid_messages` filters out."""
    return select_rejected(validate_messages(messages, strict))


def route_topics(messages: DataFrame) -> DataFrame:
    """Add the message type as ``kind``, plus the rack and slot IDs if the topic has a valid slot address."""
    address = {
        name: F.when(topics.has_slot_address(), part)
        for name, part in topics.address().items()
    }
    return messages.withColumns({"kind": topics.message_type(), **address})


def add_slot_address(messages: DataFrame) -> DataFrame:
    """Filter to messages with a valid slot address and add it as ``dcu_id`` and ``slot_id``."""
    return messages.filter(topics.has_slot_address()).withColumns(topics.address())


def extract_meter_fields(messages: DataFrame, **fields: Column) -> DataFrame:
    """Project meter messages to ``seq``, station, timestamp and the given payload fields."""
    extracted = payload.extract(messages.filter(topics.is_meter()), **fields)
    return extracted.select("seq", "station_id", "created_at", *fields)


def extract_slot_fields(messages: DataFrame, **fields: Column) -> DataFrame:
    """Project messages with a valid slot address to ``seq``, station, timestamp, address and payload fields."""
    extracted = payload.extract(add_slot_address(messages), **fields)
    return extracted.select(
        "seq", "station_id", "created_at", "dcu_id", "slot_id", *fields
    )


def profile_payload_keys(messages: DataFrame) -> DataFrame:
    """Profile top-level payload keys per message type: JSON types, frequency, and first and last occurrence.

    ``share`` is relative to all object payloads of the message type. Schema drift, such as new firmware
    renaming a field or changing its type, appears as a new row.
    """
    parsed = valid_messages(messages, strict=False).filter(payload.is_object())
    entries = parsed.select(
        topics.message_type().alias("kind"),
        "station_id",
        "created_at",
        F.posexplode_outer(payload.entries()).alias("position", "payload_key", "value"),
    )
    per_station = entries.groupBy(
        "kind",
        "payload_key",
        payload.json_type("value").alias("json_type"),
        "station_id",
    ).agg(
        F.count("*").alias("messages"),
        # Count each payload once: at its first key, or at the null row emitted for an empty object.
        F.expr("count_if(coalesce(position, 0) = 0) as payloads"),
        F.min("created_at").alias("first_seen"),
        F.max("created_at").alias("last_seen"),
    )
    per_key = per_station.groupBy("kind", "payload_key", "json_type").agg(
        F.sum("messages").alias("messages"),
        F.count("*").alias("stations"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("payloads").alias("payloads"),
    )
    profile = materialize(per_key, "key-profile")
    totals_by_type = profile.groupBy("kind").agg(F.sum("payloads").alias("of_kind"))
    return (
        profile.filter("payload_key is not null")
        .join(F.broadcast(totals_by_type), "kind")
        .withColumn("share", F.expr("messages / of_kind"))
        .drop("payloads", "of_kind")
    )
