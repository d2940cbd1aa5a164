"""Schemas for the input tables and the logs that services append to.

``seq`` is a row's arrival sequence number and ``created_at`` its receive time. Late rows make the two orders differ.
"""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_ENVELOPE_FIELDS = {
    "seq": LongType(),
    "station_id": StringType(),
    "created_at": TimestampType(),
}

#: Raw messages from the broker. The payload may be arbitrary bytes or null.
MESSAGES = _build_schema(**_ENVELOPE_FIELDS, topic=StringType(), payload=BinaryType())

#: Stored messages, with the payload as JSON text.
HISTORY = _build_schema(**_ENVELOPE_FIELDS, topic=StringType(), payload=StringType())

#: Payload keys extracted into columns of the typed history, by message type.
METER_KEYS = _build_schema(
    **dict.fromkeys(
        ["p_total", "active_load", "energy", "hw_energy", "hw"], DoubleType()
    ),
    **dict.fromkeys(
        ["sw_calculated_energy", "sw_energy", "sw", "v1", "v2", "v3", "i1", "i2", "i3"],
        DoubleType(),
    ),
)
HEARTBEAT_KEYS = _build_schema(uptime=LongType(), system=StringType())
SLOT_KEYS = _build_schema(
    **dict.fromkeys(["bms_id", "status"], StringType()),
    **dict.fromkeys(
        ["soc", "soh", "bms_v", "bms_i", "bms_temp", "instantaneous_slot_efficiency"],
        DoubleType(),
    ),
)

#: Stored messages with the payload keys above as typed columns. Also readable as :data:`HISTORY`.
TYPED = StructType(
    [
        *_build_schema(**_ENVELOPE_FIELDS, event_date=DateType(), topic=StringType()),
        *METER_KEYS,
        *HEARTBEAT_KEYS,
        *SLOT_KEYS,
        *_build_schema(unusable_keys=ArrayType(StringType()), payload=StringType()),
    ]
)

#: Index of the stations and dates on which each pack was seen.
PACK_INDEX = _build_schema(
    bms_id=StringType(), station_id=StringType(), event_date=DateType()
)

#: Typed per-slot readings. Rows with the same ``seq`` are exact duplicates.
SLOT_READINGS = _build_schema(
    **_ENVELOPE_FIELDS,
    dcu_id=LongType(),
    slot_id=LongType(),
    bms_id=StringType(),
    soc=DoubleType(),
    soh=DoubleType(),
    bms_v=DoubleType(),
    bms_i=DoubleType(),
    instantaneous_slot_efficiency=DoubleType(),
)

#: Operator requests for pack traces, by station, date and pack.
TRACE_REQUESTS = _build_schema(
    station_id=StringType(),
    target_date=DateType(),
    bms_id=StringType(),
    requested_at=TimestampType(),
)

#: Operator reviews of charges. ``trace_seq`` is the ``seq`` of any reading in the charge.
CHARGE_REVIEWS = _build_schema(
    review_id=LongType(),
    trace_seq=LongType(),
    abnormal=BooleanType(),
    reviewed_at=TimestampType(),
)

#: The slots shown on the live dashboard for every station.
RACK_LAYOUT = _build_schema(topic=StringType(), dcu_id=LongType(), slot_id=LongType())

#: Messages that passed the redelivery filter. Also readable as :data:`MESSAGES`.
FILTERED_MESSAGES = StructType([*MESSAGES, StructField("overdue", BooleanType())])

#: Messages from append-only logs, with each line's file and start offset. Also readable as :data:`MESSAGES`.
LOGGED_MESSAGES = StructType(
    [*MESSAGES, *_build_schema(log_file=StringType(), byte_offset=LongType())]
)

#: Log of slots entering and leaving a fault state.
FAULT_ALERTS = _build_schema(
    seq=LongType(),
    station_id=StringType(),
    dcu_id=LongType(),
    slot_id=LongType(),
    created_at=TimestampType(),
    alert=StringType(),
    bms_id=StringType(),
    status=StringType(),
)

MESSAGE_COLUMNS = tuple(MESSAGES.names)
