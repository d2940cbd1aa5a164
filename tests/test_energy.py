"""Test the energy formulas and meter checks against hand-computed results."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.building import (
    DAY,
    HEARTBEAT,
    METER,
    timestamp_at,
    date_at,
    history,
    make_message,
    values,
)
from wattyard.operators import energy, load, metering

#: Each case is (seconds, payload, guarded total, its difference from the meter, unguarded total).
INTEGRATION_CASES = [
    (0, {"p_total": 36000, "energy": 0}, 0, 0, 0),
    (
        2,
        {"p_total": 72000, "energy": 10},
        0.02,
        0.01,
        0.02,
    ),  # Integrates the previous power, not the current one.
    (
        2,
        {"p_total": 18000, "energy": 20},
        0.02,
        0,
        0.02,
    ),  # A tied timestamp adds no energy but updates the power.
    (6, {"p_total": 36000, "energy": 50}, 0.04, -0.01, 0.04),
    (
        11,
        {"p_total": 72000, "energy": 60},
        0.04,
        -0.02,
        0.09,
    ),  # A gap of exactly five seconds is an outage.
    (12, {"active_load": 9000}, 0.06, 0.06, 0.11),
    (
        14,
        {"p_total": 36000, "energy": "x"},
        0.06,
        None,
        0.11,
    ),  # The legacy active_load key above is ignored.
    (74, {"p_total": -36000, "energy": 80}, 0.06, -0.02, 0.71),
    (75, {}, 0.05, 0.05, 0.70),
]


@pytest.mark.parametrize("start", [0, DAY - 4], ids=["within a day", "across midnight"])
def test_software_energy_integrates_power_over_time(spark, start):
    history_df = history(
        spark,
        [
            make_message(start + seconds, METER, payload)
            for seconds, payload, *_ in INTEGRATION_CASES
        ],
    )
    guarded_df = energy.software_energy(history_df)
    unguarded_df = energy.software_energy(history_df, max_gap_s=None)
    assert values(guarded_df, "sw_calculated_energy energy_difference") == [
        case[2:4] for case in INTEGRATION_CASES
    ]
    assert values(unguarded_df, "sw_calculated_energy") == [
        case[4] for case in INTEGRATION_CASES
    ]


def test_software_energy_orders_by_event_time_and_partitions_by_station(spark):
    rows = [
        make_message(0, METER, {"p_total": 36000}),
        make_message(1, METER, {"p_total": 99000}, station="B"),
        make_message(8, METER, {}),
        make_message(4, METER, {"p_total": 72000}),
    ]
    assert values(
        energy.software_energy(history(spark, rows)), "sw_calculated_energy"
    ) == [0, 0, 0.12, 0.04]


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.floats(0, 90), st.integers(0, 10**6)), min_size=20, max_size=60
    )
)
def test_guarded_total_is_nondecreasing_and_at_most_unguarded_for_nonnegative_power(
    spark, samples
):
    history_df = history(
        spark,
        [make_message(time, METER, {"p_total": watts}) for time, watts in samples],
    ).repartition(3)
    guarded_totals, unguarded_totals = (
        values(
            energy.software_energy(history_df, max_gap_s),
            "sw_calculated_energy",
            by="created_at seq",
        )
        for max_gap_s in (5, None)
    )
    assert guarded_totals == sorted(guarded_totals) and all(
        a <= b for a, b in zip(guarded_totals, unguarded_totals)
    )


def test_uptime_energy_uses_forward_filled_uptime(spark):
    cases = [
        (METER, {"p_total": 2000, "uptime": 7}, 0, 0),
        (HEARTBEAT, {"uptime": 1800}, 1800, None),
        (METER, {"p_total": "2000"}, 1800, 1.0),
        (HEARTBEAT, {"uptime": "x"}, 1800, None),
        (HEARTBEAT, "[1]", 1800, None),
        (METER, {"p_total": 1000}, 1800, 0.5),
        (METER, {"p_total": None}, 1800, None),
        (METER, "5", 1800, None),
        (HEARTBEAT, {}, 0, None),
        (METER, {"p_total": 1000}, 0, 0),
    ]
    history_df = history(
        spark, [make_message(0, topic, payload) for topic, payload, *_ in cases]
    )
    assert values(energy.uptime_carry_forward(history_df), "uptime_s") == [
        case[2] for case in cases
    ]
    assert values(
        energy.uptime_energy(history_df), "uptime_s sw_calculated_energy"
    ) == [case[2:] for case in cases if case[0] == METER]


def test_interval_is_attributed_to_end_date_and_starting_power_source(spark):
    rows = [
        make_message(-1, METER, {"p_total": 36000, "gen2_mask": 1}),
        make_message(2, METER, {"p_total": 72000, "gen2_mask": 3}),
        make_message(3, METER, {"gen1_mask": 1}),
    ]
    energy_by_source_df = energy.compute_energy_by_power_source(history(spark, rows))
    assert values(
        energy_by_source_df,
        "event_date power_source metered_s energy_kwh time_share",
        by="power_source",
    ) == [
        (date_at(0), "GENERATOR ON", 3.0, 0.03, 0.75),
        (date_at(0), "GRID UTILITY ACTIVE", 1.0, 0.02, 0.25),
    ]


def test_outage_energy_uses_register_delta_unless_register_decreased(spark):
    samples = [(0, 1000), (4, 1100), (104, 1600), (109, 0)]
    outages_df = metering.compute_outage_energy(
        history(
            spark,
            [
                make_message(time, METER, {"p_total": 36000, "hw": wh})
                for time, wh in samples
            ],
        )
    )
    assert values(outages_df, "outage_s metered_kwh held_kwh") == [
        (100, 0.5, 1),
        (5, None, 0.05),
    ]


def test_late_message_causes_logger_drift(spark):
    history_df = history(
        spark, [make_message(time, METER, {"p_total": 36000}) for time in (0, 8, 4)]
    )
    assert values(
        metering.compute_logger_drift(history_df),
        "logged_kwh rebuilt_kwh drift_kwh",
        by=None,
    ) == [(0, 0.08, -0.08)]


def test_restart_is_detected_only_when_total_drops_below_half(spark):
    rows = [
        make_message(
            n, METER, {"sw_calculated_energy": total, "energy_difference": None}
        )
        for n, total in enumerate([8, 4, 1, 6, 0, -1])
    ]
    other_writer_row = make_message(0.5, METER, {"sw_calculated_energy": 0})
    stitched_df = metering.stitch_stored_energy(
        history(spark, [*rows, other_writer_row])
    )
    assert values(stitched_df, "restarts continuous_kwh") == [
        (0, 8),
        (0, 4),
        (1, 5),
        (1, 10),
        (2, 10),
        (2, 9),
    ]


def test_peak_demand_window_includes_ties_and_previous_day_but_excludes_lower_bound(
    spark,
):
    samples = [(-900, 500), (-899, 40), (0, 70), (0, 10), (900, 30)]
    peaks_df = load.peak_demand(
        history(
            spark,
            [make_message(time, METER, {"p_total": kw * 1000}) for time, kw in samples],
        )
    )
    assert values(
        peaks_df, "samples peak_load_kw peak_demand_kw peak_at", by="event_date"
    ) == [
        (2, 500, 500, timestamp_at(-900)),
        (3, 70, 40, timestamp_at(0)),
    ]
