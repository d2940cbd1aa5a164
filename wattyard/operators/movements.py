"""Pack movements between stations, derived from slot readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattyard.functions import clock, slots
from wattyard.operators import graph
from wattyard.operators.joins import salted_join
from wattyard.operators.ordered import running_count, scan, micros_since_previous
from wattyard.session import materialize

ROUTE_KEYS = ("from_station", "to_station")
#: Probability that a pack follows an observed route instead of jumping to a random station.
DAMPING_FACTOR = 0.85


def detect_pack_moves(readings: DataFrame) -> DataFrame:
    """Return one row per station change between a pack's consecutive readings, with ``away`` in microseconds."""
    pack_readings = readings.filter(slots.is_valid_pack()).select(
        "seq", "created_at", "bms_id", "station_id"
    )
    return (
        scan(
            pack_readings,
            ["bms_id"],
            previous=["station_id", "created_at"],
            distinct=True,
        )
        .filter("station_id != previous.station_id")
        .withColumn("away", micros_since_previous())
        .selectExpr(
            "seq",
            "bms_id",
            "previous.station_id as from_station",
            "station_id as to_station",
            "away",
        )
    )


def summarise_pack_transfers(readings: DataFrame) -> DataFrame:
    """Compute the move count, distinct pack count and exact median time away for each route.

    The median is selected by rank because Spark's built-in median would collect all of a route's values in one task.
    """
    moves = materialize(detect_pack_moves(readings), "moves")
    routes = moves.groupBy(*ROUTE_KEYS).agg(
        F.count("*").alias("moves"), F.count_distinct("bms_id").alias("packs")
    )
    ranked = scan(
        moves, ROUTE_KEYS, ("away", "seq"), running={"rank": running_count(F.lit(True))}
    )
    return (
        salted_join(ranked, routes, ROUTE_KEYS, "inner", spread_by=["seq"])
        .filter("rank between (moves + 1) div 2 and moves div 2 + 1")
        .groupBy(*ROUTE_KEYS, "moves", "packs")
        .agg((F.avg("away") / clock.SECOND).alias("median_away_s"))
    )


def find_sharing_networks(readings: DataFrame) -> DataFrame:
    """Group stations into networks: connected components of stations that share packs, directly or transitively.

    Each pack's stations are linked to their minimum station ID rather than pairwise, so the edge count stays linear.
    """
    distinct_pairs = (
        readings.filter(slots.is_valid_pack()).select("bms_id", "station_id").distinct()
    )
    pack_stations = materialize(distinct_pairs, "visits")
    min_stations = pack_stations.groupBy("bms_id").agg(
        F.min("station_id").alias("home")
    )
    edges = salted_join(
        pack_stations, min_stations, ["bms_id"], "inner", spread_by=["station_id"]
    )
    components = graph.connected_components(
        edges.selectExpr("station_id as a", "home as b")
    )

    pack_counts = min_stations.groupBy(F.col("home").alias("station_id")).agg(
        F.count("*").alias("packs")
    )
    members = (
        readings.select("station_id")
        .distinct()
        .join(components.withColumnRenamed("node", "station_id"), "station_id", "left")
        .join(pack_counts, "station_id", "left")
        .withColumn("network_id", F.coalesce("component", "station_id"))
    )
    networks = members.groupBy("network_id").agg(
        F.count("*").alias("network_stations"),
        F.expr("coalesce(sum(packs), 0) as network_packs"),
    )
    return salted_join(
        members, networks, ["network_id"], "inner", spread_by=["station_id"]
    ).select("station_id", "network_id", "network_stations", "network_packs")


def compute_flow_steady_state(
    readings: DataFrame, damping_factor: float = DAMPING_FACTOR
) -> DataFrame:
    """Compute each station's steady-state ``share`` of packs (weighted PageRank over the observed moves).

    A pack that does not follow a route restarts at a random station. The shares are therefore proportional to
    the expected visit counts of random walks that start once from every station and end at their first restart.
    """
    routes = materialize(
        detect_pack_moves(readings)
        .groupBy(*ROUTE_KEYS)
        .agg(F.count("*").alias("moves")),
        "routes",
    )
    endpoints = routes.selectExpr(
        "stack(2, from_station, moves, 0L, to_station, 0L, moves) as (station_id, moves_out, moves_in)"
    )
    stations = materialize(
        readings.selectExpr("station_id", "0L as moves_out", "0L as moves_in")
        .unionByName(endpoints)
        .groupBy("station_id")
        .agg(
            F.sum("moves_out").alias("moves_out"), F.sum("moves_in").alias("moves_in")
        ),
        "stations",
    )
    visits = graph.compute_expected_visits(
        stations.selectExpr("station_id as node", "moves_out as out_weight"),
        routes.selectExpr(
            "from_station as source", "to_station as target", "moves as weight"
        ),
        damping_factor,
    )
    share = F.col("visits") / visits.agg(F.sum("visits")).scalar()
    return stations.join(
        visits.select(F.col("node").alias("station_id"), share.alias("share")),
        "station_id",
    )
