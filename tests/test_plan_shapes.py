"""Tests for the physical plan properties that determine how the operators scale."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from tests.building import date_at, save
from tests.comparing import assert_same_rows
from wattyard.jobs import ingest
from wattyard.operators import (
    charging,
    conversion,
    energy,
    history,
    live,
    load,
    requests,
)
from wattyard.plans.catalog import named_queries
from wattyard.sources import schemas, sinks, tables

#: Queries that return their full lazy plan rather than a materialized table.
LAZY_QUERIES = [
    "battery_trace",
    "charge_sessions",
    "energy_formula_comparison",
    "enrich_payload",
    "fault_power_context",
    "generator_runs",
    "hottest_packs",
    "pack_trace_resample",
    "peak_demand",
    "rack_day_end_snapshots",
    "rack_grid_current",
    "station_power_balance",
    "uptime_energy",
]


@pytest.mark.parametrize("name", LAZY_QUERIES)
def test_plan_has_no_python_udfs_or_cross_joins(
    spark, awkward_dir, plan, small_pieces, name
):
    assert not re.search(
        "Python|Pandas|Cartesian|NestedLoop",
        plan(named_queries()[name](spark, awkward_dir)),
    )


def test_payload_is_parsed_once_across_multiple_filters(data, plan):
    assert plan(load.compute_phase_imbalance(data.history())).count("parseJson") == 1
    assert plan(energy.reconcile_daily_energy(data.messages())).count("parseJson") == 1


@pytest.mark.parametrize("job", [ingest.backfill, ingest.health_report])
def test_job_reads_and_parses_raw_payloads_once(
    spark, data, output, monkeypatch, small_pieces, job
):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans.append(writer._df._jdf.queryExecution().sparkPlan().toString())
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    job(spark, data.messages_path, output)
    assert (
        "".join(plans).count("payload:binary") == "".join(plans).count("parseJson") == 1
    )


@pytest.mark.parametrize("grid", [live.rack_grid_status, live.rack_grid_current])
def test_rack_grid_scans_history_once(data, plan, grid):
    assert (
        plan(grid(data.history(), data.layout())).count("telemetry_history.parquet")
        == 1
    )


@pytest.mark.parametrize("grid", [live.rack_grid_status, live.rack_grid_current])
def test_rack_grid_aggregates_history_before_explode(data, plan, grid):
    physical_plan = plan(grid(data.history(), data.layout()))
    assert physical_plan.index("partial_max_by") < physical_plan.index(") Generate")
    assert physical_plan.count("hashpartitioning(station_id") == 2


def test_topic_filters_are_pushed_down_through_validation(data, plan):
    assert "EqualTo(topic,SMN/EDU)" in plan(energy.software_energy(data.messages()))
    assert "StringStartsWith(topic,SMN/DCU/)" in plan(
        history.distinct_packs(data.history())
    )


def test_date_filter_prunes_partitions_and_row_groups(spark, data, plan, output):
    sinks.append_days(data.history(), output)
    day_df = tables.read_history(spark, output, date_at(0))
    assert re.search(r"PartitionFilters: .*event_date#\d+ = 2024-02-29", plan(day_df))
    assert "GreaterThanOrEqual(created_at" in plan(data.readings(date_at(0)))


@pytest.mark.parametrize("broadcast_up_to", [0, 1000])
@pytest.mark.parametrize(
    ("name", "table"),
    [("battery_trace", "telemetry_history"), ("pack_timeline", "slot_readings")],
)
def test_unrequested_date_partitions_are_pruned(
    spark, data, tmp_path, monkeypatch, name, table, broadcast_up_to
):
    monkeypatch.setattr(requests, "BROADCAST_BYTES", broadcast_up_to)
    sinks.append_days(
        spark.read.parquet(f"{data.folder}/{table}.parquet"),
        f"{tmp_path}/{table}.parquet",
    )
    for file in tmp_path.rglob("part-*.parquet"):
        if str(date_at(0)) not in file.parent.name:
            file.write_bytes(b"spoiled for this test")
    request = {"station_id": "HUB", "target_date": date_at(0), "bms_id": "P-1"}
    save(tmp_path / "trace_requests.parquet", [request], schemas.TRACE_REQUESTS)
    query = named_queries()[name]
    expected = (
        query(spark, data.folder, date_at(0), "P-1")
        .where("station_id = 'HUB'")
        .toArrow()
    )
    assert expected.num_rows > 0
    assert_same_rows(query(spark, str(tmp_path)), expected)


def test_parses_payloads_only_for_requested_station_days(spark, awkward_dir, plan):
    physical_plan = plan(named_queries()["battery_trace"](spark, awkward_dir))
    assert physical_plan.index("Join type: LeftSemi") < physical_plan.index("parseJson")


@pytest.mark.parametrize("name", ["battery_trace", "pack_timeline"])
def test_small_request_table_is_read_once_and_not_salted(
    spark, awkward_dir, plan, name
):
    assert not re.search(
        "trace_requests|_salt", plan(named_queries()[name](spark, awkward_dir))
    )


def test_scan_and_downstream_aggregate_share_one_shuffle(data, plan):
    assert plan(load.generator_runs(data.history())).count("hashpartitioning") == 1
    assert (
        plan(charging.charge_sessions(data.readings())).count("hashpartitioning") == 1
    )


def test_unused_payload_columns_are_pruned_before_shuffle(data, plan, small_pieces):
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput.*", plan(conversion.station_power_balance(data.history()))
    )
    assert shuffle_inputs and not any(
        re.search("payload|body", columns) for columns in shuffle_inputs
    )


def test_skewed_station_is_split_and_summary_filter_is_pushed_down(
    data, plan, small_pieces
):
    physical_plan = plan(energy.software_energy(data.history()))
    assert re.search(r"hashpartitioning\(station_id#\d+, _piece", physical_plan)
    assert re.search(
        r"PushedFilters: .*(In|EqualTo)\(station_id,[^)]*HUB", physical_plan
    )


def test_latest_per_topic_uses_partial_aggregation(data, plan):
    assert "partial_max_by" in plan(live.latest_per_topic(data.history()))
