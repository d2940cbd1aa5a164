"""SQL views and table functions for the stored history, the slot readings and the six page queries.

Each query is a view over all stations and days, and also a table function of the same name with filter arguments::

    SELECT * FROM wattyard.battery_trace WHERE event_date = DATE '2024-02-12' AND bms_id = 'BMS-0007'
    USE wattyard
    SELECT * FROM battery_trace('ST000042', DATE '2024-02-12', 'BMS-0007')
    SELECT * FROM distinct_packs(day => DATE '2024-02-12')

Spark resolves table functions only in the current database. An omitted or null argument applies no filter.
In both forms, a date filter reads only that day's files, and no payload is parsed. The views reference directories
rather than file lists, so rows written later are visible without a refresh.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wattyard.functions import clock
from wattyard.functions.slots import MEASUREMENTS
from wattyard.operators import typed
from wattyard.sources import journal, schemas, sinks, tables
from wattyard.sources.files import Folder
from wattyard.stores.typed import TypedHistory

DATABASE = "wattyard"
#: The SQL type and filter column of each table function parameter.
_FILTER_PARAMETERS = {
    "station": ("STRING", "station_id"),
    "day": ("DATE", "event_date"),
    "pack": ("STRING", "bms_id"),
}
_QUERY_PARAMETERS = {
    "latest_per_topic": ("station",),
    "station_history": ("station", "day"),
    "production_history": ("station", "day"),
    "distinct_packs": ("station", "day"),
    "battery_trace": ("station", "day", "pack"),
    "slot_history": ("station", "day", "pack"),
}
_UTC_DATE_SQL = (
    f"date_from_unix_date(int(floor(unix_micros(created_at) / {clock.DAY}BD)))"
)

#: The union of all query results for the distinct station days in ``{requests}``, labeled with the query name.
REQUEST_RESULTS_SQL = """
WITH asked_packs AS (SELECT DISTINCT station_id, target_date AS event_date, bms_id FROM {requests}),
     asked AS (SELECT DISTINCT station_id, event_date FROM asked_packs)
SELECT 'latest_per_topic' AS question, station_id, event_date AS target_date, seq,
       string(NULL) AS bms_id, double(NULL) AS value
FROM {database}.latest_per_topic JOIN asked USING (station_id)
UNION ALL
SELECT 'station_history', station_id, event_date, seq, NULL, p_total_kw
FROM {database}.station_history SEMI JOIN asked USING (station_id, event_date)
UNION ALL
SELECT 'production_history', station_id, event_date, seq, NULL, p_total_kw
FROM {database}.production_history SEMI JOIN asked USING (station_id, event_date)
UNION ALL
SELECT 'distinct_packs', station_id, event_date, NULL, bms_id, NULL
FROM {database}.distinct_packs SEMI JOIN asked USING (station_id, event_date)
UNION ALL
SELECT 'battery_trace', station_id, event_date, seq, bms_id, soc
FROM {database}.battery_trace SEMI JOIN asked_packs USING (station_id, event_date, bms_id)
UNION ALL
SELECT 'slot_history', station_id, event_date, seq, bms_id, soc
FROM {database}.slot_history SEMI JOIN asked USING (station_id, event_date)
"""


def _build_select_sql(spark: SparkSession, path: str, schema: StructType) -> str:
    """Build a SELECT statement for a table's schema columns and its ``event_date``."""
    folder = Folder(spark, path)
    if folder.exists() and not folder.data_files():
        # A view infers its schema from the data files, so write an empty partition if there are none.
        sinks.replace_days(tables.empty(spark, schema), path, dt.date(1970, 1, 1))
    columns = [name for name in schema.names if name != "event_date"]
    date_expr = (
        "event_date" if journal.days(folder) else f"{_UTC_DATE_SQL} AS event_date"
    )
    return f"SELECT {', '.join(columns)}, {date_expr} FROM parquet.`{folder.qualified_path().replace('`', '``')}`"


def register_catalog_objects(
    spark: SparkSession, history_path: str, readings_path: str, database: str = DATABASE
) -> None:
    """Register ``telemetry_history``, ``slot_readings`` and the six page queries in a catalog database.

    ``history_path`` is the directory of a :class:`~wattyard.stores.typed.TypedHistory`, and ``readings_path`` is a
    table of slot readings, ideally partitioned by day. The objects are visible to every session that shares the
    catalog: permanently with a metastore, otherwise for the lifetime of this application. The ``slot_history`` view
    exposes ``event_date`` for filtering.
    """
    if not database.isidentifier():
        raise ValueError(f"not a plain database name: {database!r}")
    finite_exprs = {
        name: f"if(abs({name}) < double('inf'), {name}, NULL) AS {name}"
        for name in MEASUREMENTS
    }
    cleaned_columns = [
        finite_exprs.get(name, name) for name in schemas.SLOT_READINGS.names
    ]
    views = {
        "telemetry_history": _build_select_sql(
            spark, TypedHistory(spark, history_path).messages_path, schemas.TYPED
        ),
        "slot_readings": _build_select_sql(spark, readings_path, schemas.SLOT_READINGS),
        **{
            name: template.format(history=f"{database}.telemetry_history")
            for name, template in typed.PAGE_QUERIES.items()
        },
        "slot_history": f"SELECT {', '.join(cleaned_columns)}, event_date FROM {database}.slot_readings",
    }
    location = Folder(spark, f"{history_path}/_database").sql_literal()
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {location}")
    for name, select_sql in views.items():
        spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS {select_sql}")
    for name, params in _QUERY_PARAMETERS.items():
        signature = ", ".join(
            f"{param} {_FILTER_PARAMETERS[param][0]} DEFAULT NULL" for param in params
        )
        predicate = " AND ".join(
            f"({param} IS NULL OR {_FILTER_PARAMETERS[param][1]} = {param})"
            for param in params
        )
        columns = "* EXCEPT (event_date)" if name == "slot_history" else "*"
        spark.sql(
            f"CREATE OR REPLACE FUNCTION {database}.{name}({signature}) RETURNS TABLE "
            f"RETURN SELECT {columns} FROM {database}.{name} WHERE {predicate}"
        )


def run_request_queries(requests: DataFrame, database: str = DATABASE) -> DataFrame:
    """Run all six queries for each requested station and day, using :data:`REQUEST_RESULTS_SQL` on the catalog views.

    The dates are inlined as literals for partition pruning, so other days are scanned only for the latest messages.
    """
    date_literals = (
        ", ".join(f"DATE '{day}'" for day in tables.collect_requested_dates(requests))
        or "NULL"
    )
    results_sql = REQUEST_RESULTS_SQL.replace("{database}", database)
    return requests.sparkSession.sql(
        f"SELECT * FROM ({results_sql}) WHERE target_date IN ({date_literals})",
        requests=requests,
    )
