"""Filter stored rows to the stations, days and packs requested by operators."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from wattyard.functions import clock
from wattyard.operators.history import PACK_DAY, STATION_DAY
from wattyard.operators.joins import salted_join
from wattyard.session import Store, materialize

#: Broadcast threshold for the deduplicated requests. Above this size, a salted shuffle join is used.
BROADCAST_BYTES = 32 << 20
_ROW_BYTES_SQL = (
    "48 + ifnull(octet_length(station_id), 0) + ifnull(octet_length(bms_id), 0)"
)


class TraceRequests:
    """Trace requests, read and deduplicated once. Repeated requests do not duplicate the matching rows."""

    def __init__(self, requests: DataFrame, store: Store = materialize):
        distinct_requests = requests.selectExpr(
            "station_id", "target_date as event_date", "bms_id"
        ).distinct()
        observation = Observation()
        metrics = (
            "collect_set(event_date) as days",
            f"ifnull(sum({_ROW_BYTES_SQL}), 0) as bytes",
        )
        self._asked = store(
            distinct_requests.observe(observation, *map(F.expr, metrics)), "requests"
        )
        self._are_small = observation.get["bytes"] <= BROADCAST_BYTES
        #: The requested dates. Data for other dates does not need to be read.
        self.days: list[dt.date] = sorted(observation.get["days"])

    def _matching(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        if self._are_small:
            return df.join(
                F.broadcast(self._asked.select(*keys)), list(keys), "left_semi"
            )
        # Exact duplicates share a seq, so the salt also needs the input partition ID to spread them.
        return salted_join(
            df,
            self._asked.select(*keys).distinct(),
            keys,
            "left_semi",
            ["seq", F.spark_partition_id()],
        )

    def at_stations(self, df: DataFrame) -> DataFrame:
        """Filter to the requested station and date pairs. Apply before parsing, so that fewer payloads are parsed."""
        return self._matching(
            df.withColumn("event_date", clock.utc_date()), STATION_DAY
        ).select(*df.columns)

    def of_packs(self, df: DataFrame) -> DataFrame:
        """Filter to the rows whose station, ``event_date`` and pack match a request."""
        return self._matching(df, PACK_DAY).select(*df.columns)
