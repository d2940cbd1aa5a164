"""Tests for pack movements and the underlying graph algorithms."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.building import make_reading, readings, sorted_records, values
from wattyard.operators import graph, movements
from wattyard.plans import packs
from wattyard.sources.dataset import Dataset

COLUMNS = "station_id moves_out moves_in share"


def reference_steady_state(rows, damping=0.85):
    """Compute the expected steady-state distribution from the dense transition matrix."""
    stations = sorted({row["station_id"] for row in rows})
    moves = np.zeros((len(stations), len(stations)))
    last_seen = {}
    for row in sorted(rows, key=lambda row: (row["created_at"], row["seq"])):
        pack = row["bms_id"]
        station_index = stations.index(row["station_id"])
        if (
            pack not in (None, "", "Unknown")
            and last_seen.get(pack, station_index) != station_index
        ):
            moves[last_seen[pack], station_index] += 1
        last_seen[pack] = station_index
    uniform = np.full(len(stations), 1 / len(stations))
    transition = np.array(
        [
            (
                damping * out / out.sum() + (1 - damping) * uniform
                if out.any()
                else uniform
            )
            for out in moves
        ]
    )
    shares = uniform @ np.linalg.matrix_power(transition, 512)
    return [
        (
            station,
            moves[index].sum(),
            moves[:, index].sum(),
            pytest.approx(shares[index], rel=1e-9),
        )
        for index, station in enumerate(stations)
    ]


@pytest.mark.parametrize("fleet", ["sample_dir", "awkward_dir"])
def test_steady_state_matches_transition_matrix_reference(spark, request, fleet):
    data_dir = request.getfixturevalue(fleet)
    expected = reference_steady_state(
        sorted_records(Dataset(spark, data_dir).readings())
    )
    assert (
        values(packs.pack_flow_steady_state(spark, data_dir), COLUMNS, by="station_id")
        == expected
    )


def test_steady_state_handles_rings_chains_and_partitioned_hub(spark, monkeypatch):
    monkeypatch.setattr(graph, "EDGES_PER_PART", 10)
    routes = [
        [f"ring {stop % 13}" for stop in range(14)],
        [*(f"chain {stop}" for stop in range(25)), "ring 0"],
    ]
    routes += [
        [f"spoke {spoke}", "hub", f"spoke {spoke // 2}"] for spoke in range(60)
    ] + [["hub", "dead end"]]
    readings_df = readings(
        spark,
        [
            make_reading(0, f"P{pack}", station)
            for pack, route in enumerate(routes)
            for station in route
        ],
    )
    shares_df = movements.compute_flow_steady_state(readings_df)
    assert values(shares_df, COLUMNS, by="station_id") == reference_steady_state(
        sorted_records(readings_df)
    )


def test_steady_state_is_uniform_without_moves(spark):
    shares_df = movements.compute_flow_steady_state(
        readings(spark, [make_reading(0, None, station) for station in "ABCD"])
    )
    assert values(shares_df, "moves_out moves_in share", by=None) == [(0, 0, 0.25)] * 4


def test_each_long_chain_forms_one_connected_component(spark):
    nodes = [f"{number:03}" for number in range(300)]
    random.Random(2).shuffle(nodes)
    chains = [sorted(nodes[:150]), nodes[150:298], nodes[298:]]
    edges = [{"a": a, "b": b} for chain in chains for a, b in zip(chain, chain[1:])] + [
        {"a": "x", "b": "x"}
    ]
    components_df = graph.connected_components(
        spark.createDataFrame(pa.Table.from_pylist(edges))
    )
    expected = sorted(
        (node, min(chain)) for chain in chains for node in chain if node != min(chain)
    )
    assert values(components_df, "node component", by="node") == expected


def test_placeholder_serials_do_not_link_stations(spark):
    pack_stations = [
        ("P", "C"),
        ("P", "B"),
        ("Q", "C"),
        ("Q", "D"),
        ("Unknown", "D"),
        ("Unknown", "A"),
        ("", "A"),
    ]
    networks_df = movements.find_sharing_networks(
        readings(
            spark, [make_reading(0, pack, station) for pack, station in pack_stations]
        )
    )
    assert values(
        networks_df, "network_id network_stations network_packs", by="station_id"
    ) == [
        ("A", 1, 0),
        *[("B", 3, 2)] * 3,
    ]


def test_median_of_even_count_averages_middle_values(spark):
    rows = [make_reading(0, pack, "A") for pack in "PQRS"]
    rows += [
        make_reading(away_s, pack, "B") for pack, away_s in zip("PQRS", [1, 100, 2, 5])
    ]
    transfers_df = movements.summarise_pack_transfers(readings(spark, rows))
    assert values(
        transfers_df, "from_station to_station moves packs median_away_s", by=None
    ) == [("A", "B", 4, 4, 3.5)]
