"""Message history with payload keys parsed into typed columns, and the page queries that run on it.

Each payload is parsed once, during conversion. Queries then benefit from column pruning and Parquet predicate
pushdown. They are written in SQL so that DataFrames and the published views share the same definitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattyard.functions import clock, meter, payload, topics
from wattyard.operators.ingest import route_topics
from wattyard.operators.ordered import running_count, scan
from wattyard.sources import schemas

_PARSERS_BY_TYPE = {
    "double": payload.number,
    "bigint": payload.whole_number,
    "string": payload.text,
}
_IS_METER = f"topic = '{topics.METER}'"
_IS_PACK_MESSAGE = f"topic LIKE '{topics.RACK_PREFIX}%' AND topic LIKE '{topics.RACK_SLOT_PATTERN}' AND bms_id IS NOT NULL"

#: SQL templates over a typed ``{history}`` table. Each returns the same rows as the query it is named after.
PAGE_QUERIES = {
    "latest_per_topic": """
        SELECT station_id, topic, newest.*
        FROM (SELECT station_id, topic, max_by(struct(seq, created_at, payload), struct(created_at, seq)) AS newest
              FROM {history} GROUP BY station_id, topic)""",
    "station_history": f"""
        SELECT seq, station_id, created_at, event_date,
               coalesce({", ".join(meter.LOAD_KEYS)}, 0) / 1000 AS p_total_kw,
               coalesce({", ".join(meter.REGISTER_KEYS)}, 0) / 1000 AS raw_energy_kwh,
               coalesce({", ".join(meter.SOFTWARE_ENERGY_KEYS)}, 0) AS sw_energy_kwh
        FROM {{history}} WHERE {_IS_METER}""",
    "production_history": f"""
        SELECT seq, station_id, created_at, event_date, p_total / 1000 AS p_total_kw, energy AS raw_energy_wh,
               energy / 1000 AS raw_energy_kwh, sw_calculated_energy AS sw_energy_kwh
        FROM {{history}} WHERE {_IS_METER}""",
    "distinct_packs": f"SELECT DISTINCT station_id, event_date, bms_id FROM {{history}} WHERE {_IS_PACK_MESSAGE}",
    "battery_trace": f"""
        SELECT seq, station_id, event_date, bms_id, created_at, soc, bms_v AS voltage, bms_i AS `current`
        FROM {{history}} WHERE {_IS_PACK_MESSAGE}""",
}


def build_typed_messages(history: DataFrame) -> DataFrame:
    """Parse each message type's known payload keys into columns of the same name, keeping the raw payload.

    No aliases, defaults or unit conversions are applied. A key that is present but parses to null, such as a
    malformed number, is listed in ``unusable_keys`` to distinguish it from a missing key.
    """
    message_types = [
        (topics.is_meter(), schemas.METER_KEYS),
        (topics.is_heartbeat(), schemas.HEARTBEAT_KEYS),
    ]
    field_exprs, unusable_exprs = {}, {}
    for is_type, fields in [*message_types, (topics.is_slot(), schemas.SLOT_KEYS)]:
        for field in fields:
            field_exprs[field.name] = F.when(
                is_type, _PARSERS_BY_TYPE[field.dataType.simpleString()](field.name)
            )
            unusable_exprs[field.name] = F.when(
                is_type & F.isnull(field.name) & payload.has_key(field.name), field.name
            )
    unusable_keys = F.array_compact(
        F.array(*(unusable_exprs[name] for name in sorted(unusable_exprs)))
    )
    typed_df = payload.extract(history.select(*schemas.MESSAGE_COLUMNS), **field_exprs)
    return typed_df.withColumns(
        {"event_date": clock.utc_date(), "unusable_keys": unusable_keys}
    ).select(*schemas.TYPED.names)


def run_page_query(query_name: str, typed_df: DataFrame) -> DataFrame:
    """Run one of the :data:`PAGE_QUERIES` over all stations and days in ``typed_df``."""
    return typed_df.sparkSession.sql(PAGE_QUERIES[query_name], history=typed_df)


def pack_lives(typed_df: DataFrame) -> DataFrame:
    """Return the readings of every pack reported in slot messages, across all stations and days.

    ``visit`` numbers a pack's station visits from 1, incrementing when the station differs from the previous reading's.
    """
    readings = route_topics(typed_df.filter(_IS_PACK_MESSAGE)).selectExpr(
        *(
            "seq",
            "bms_id",
            "station_id",
            "event_date",
            "created_at",
            "dcu_id",
            "slot_id",
        ),
        *("soc", "bms_v as voltage", "bms_i as `current`"),
    )
    visit_number = running_count(
        F.expr("station_id is distinct from previous.station_id")
    )
    with_visits = scan(
        readings, ["bms_id"], previous=["station_id"], running={"visit": visit_number}
    )
    return with_visits.select("seq", "bms_id", "visit", *readings.columns[2:])
