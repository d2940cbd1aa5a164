"""JDBC reader for message history stored in a relational database."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattyard.sources import schemas, tables


def read_database_history(
    spark: SparkSession,
    url: str,
    table: str,
    connections: int = 32,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read the history from a database table in parallel, range-partitioned by ``seq``.

    ``table`` may be a parenthesised subquery with an alias. Use this to supply ``seq`` and
    ``station_id`` for a single station's database, which has only topic, payload and time. Each database needs
    a non-overlapping ``seq`` range, such as the station number times 2**40 plus the row number.
    The JDBC driver jar must be on Spark's classpath; pass credentials in ``properties``.
    """
    properties = {"fetchsize": "10000", **(properties or {})}
    bounds_query = (
        f"(SELECT min(seq) AS lowest, max(seq) AS highest FROM {table}) extent"
    )
    min_seq, max_seq = spark.read.jdbc(url, bounds_query, properties=properties).first()
    history_df = spark.read.jdbc(
        url,
        table,
        column="seq",
        lowerBound=min_seq or 0,
        upperBound=max_seq or 0,
        numPartitions=connections,
        properties=properties,
    )
    tables.require_columns(history_df, schemas.HISTORY)
    return history_df.select(
        *(F.col(field.name).cast(field.dataType) for field in schemas.HISTORY)
    )
