"""Tests for batch job outputs, idempotency and failure recovery."""

import json
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.building import (
    DAY,
    METER,
    SLOT_1,
    date_at,
    history,
    make_message,
    make_reading,
    save,
    values,
)
from tests.comparing import assert_same_rows, run_reference_sql
from tests.interrupting import power_cut
from wattyard.jobs import compaction, incremental, ingest, reports
from wattyard.jobs import history as history_jobs
from wattyard.plans.catalog import named_queries
from wattyard.sources import replay, schemas, sinks, tables
from wattyard.sources.dataset import Dataset
from wattyard.sources.versioned import VersionedTable


@pytest.fixture
def data(spark, awkward_dir):
    return Dataset(spark, awkward_dir)


def expected_result(query_name, dataset):
    return run_reference_sql(named_queries()[query_name], dataset.folder)


def data_files(directory):
    return {str(file) for file in Path(directory).rglob("*.parquet")}


def test_backfill_is_idempotent(spark, data, output):
    with power_cut(sinks, "replace_days", at_call=2):
        ingest.backfill(spark, data.messages_path, output)
    ingest.backfill(spark, data.messages_path, output)
    stored_df = ingest.backfill(spark, data.messages_path, output)
    assert_same_rows(
        stored_df.drop("payload"),
        expected_result("valid_messages", data).drop_columns("payload"),
    )
    assert_same_rows(
        spark.read.parquet(f"{output}/quarantine").drop("event_date"),
        expected_result("rejected_messages", data),
    )


def test_corrected_backfill_removes_stale_history_and_quarantine_rows(
    spark, tmp_path, output
):
    for name, payloads in [("first", ["{", "{}", "{"]), ("second", ["{}", "{"])]:
        rows = [
            make_message(day_offset * DAY, METER, payload)
            for day_offset, payload in enumerate(payloads)
        ]
        stored_df = ingest.backfill(
            spark, save(tmp_path / name, rows, schemas.MESSAGES), output
        )
    assert values(stored_df, "seq") == [1]
    assert values(spark.read.parquet(f"{output}/quarantine"), "seq") == [2, 3]


def test_unguarded_backfill_adds_only_cumulative_energy(spark, tmp_path, output):
    source = save(
        tmp_path / "in.parquet",
        [make_message(0, METER, {"v1": "230"})],
        schemas.MESSAGES,
    )
    (payload,) = values(
        ingest.backfill(spark, source, output, unguarded=True), "payload"
    )
    assert json.loads(payload) == {"v1": "230", "sw_calculated_energy": 0}


def test_interrupted_import_resumes_on_rerun(spark, data, output):
    with power_cut(sinks, "append_days", at_call=2, after=True):
        history_jobs.import_history(spark, data.history_path, output, batches=3)
    # Simulate a crash partway through committing a batch's files.
    Path(min(data_files(output))).unlink()
    assert_same_rows(
        history_jobs.import_history(spark, data.history_path, output), data.history()
    )
    files = data_files(output)
    history_jobs.import_history(spark, data.history_path, output)
    assert data_files(output) == files


@pytest.mark.parametrize("seconds", [0, DAY])
def test_import_rejects_sequence_numbers_used_by_another_station(
    spark, output, seconds
):
    history_jobs.import_rows(
        history(spark, [make_message(0, METER, "{}", "A")] * 3), output
    )
    conflicting_df = history(spark, [make_message(seconds, METER, "{}", "B")] * 4)
    files = data_files(output)
    with pytest.raises(history_jobs.ConflictingImport):
        history_jobs.import_rows(conflicting_df, output)
    assert data_files(output) == files
    with pytest.raises(history_jobs.IncompleteImport, match="-4 rows"):
        history_jobs.verify_import(conflicting_df, f"{output}/history")


def test_import_rejects_missing_column(spark, data, tmp_path, output):
    data.history().drop("topic").write.parquet(str(tmp_path / "in"))
    with pytest.raises(ValueError, match="topic"):
        history_jobs.import_history(spark, str(tmp_path / "in"), output)
    save(
        tmp_path / "in" / "a-complete-file.parquet",
        [make_message(0, METER, "{}")],
        schemas.HISTORY,
    )
    with pytest.raises(ValueError, match="some input rows lack"):
        history_jobs.import_history(spark, str(tmp_path / "in"), output)


@pytest.mark.parametrize(
    ("stored", "complaint"), [([1], "-1 rows"), ([1, 2, 2], r"\+1 rows")]
)
def test_verify_import_detects_missing_and_duplicate_rows(
    spark, output, stored, complaint
):
    def build_history(seqs):
        return history(spark, [make_message(0, METER, "{}", seq=seq) for seq in seqs])

    sinks.append_days(build_history([*stored, 7]), output)
    history_jobs.verify_import(build_history([1]), output)
    with pytest.raises(
        history_jobs.IncompleteImport, match=f"{date_at(0)}: {complaint}"
    ):
        history_jobs.verify_import(build_history([1, 2]), output)


def test_deduplication_accounts_for_all_rows_and_is_idempotent(spark, data, output):
    removed_df = history_jobs.remove_double_writes(spark, data.history_path, output)
    deduped_df = tables.read_history(spark, f"{output}/history")
    assert_same_rows(
        deduped_df.unionByName(removed_df.select(*deduped_df.columns)), data.history()
    )
    assert history_jobs.remove_double_writes(
        spark, f"{output}/history", f"{output}/again"
    ).isEmpty()
    with pytest.raises(ValueError, match="its own source"):
        history_jobs.remove_double_writes(spark, f"file:{output}/history/", output)


def test_slot_and_unaddressed_tables_cover_all_slot_messages(spark, data, output):
    history_jobs.build_slot_table(spark, data.history_path, output)
    slots_df = history_jobs.build_slot_table(spark, data.history_path, output)
    combined_df = slots_df.select("seq").union(
        spark.read.parquet(f"{output}/unaddressed").select("seq")
    )
    assert_same_rows(
        combined_df, data.history().filter("topic like '%SLOT%'").select("seq")
    )
    assert not reports.pack_report(
        spark, f"{output}/slots", output, date_at(0)
    ).isEmpty()


def test_compaction_skips_recent_partitions_and_is_idempotent(spark, data, output):
    sinks.append_days(data.history(), output)
    recent_files = data_files(f"{output}/event_date={date_at(-4)}")
    compaction.compact(spark, output)
    files = data_files(output)
    assert recent_files and recent_files <= files
    compaction.compact(spark, output)
    assert data_files(output) == files
    assert_same_rows(
        tables.read_history(spark, output), expected_result("history_compaction", data)
    )


def test_crash_between_partition_delete_and_replace_loses_no_data(
    spark, data, tmp_path, output
):
    sinks.append_days(data.history(), output)
    with power_cut(sinks, "replace_days"):
        compaction.compact(spark, output)
    shutil.rmtree(f"{output}/event_date={date_at(-9)}")
    assert_same_rows(
        tables.read_history(spark, output), expected_result("history_compaction", data)
    )
    full_report_df, compacted_report_df = (
        reports.station_report(spark, source, str(tmp_path / name), date_at(-9)).drop(
            "meter_messages", "packs_logged"
        )
        for name, source in [("whole", data.history_path), ("thinned", output)]
    )
    assert not full_report_df.isEmpty()
    assert_same_rows(compacted_report_df, full_report_df)
    compaction.compact(spark, output)
    assert_same_rows(
        tables.read_history(spark, output), expected_result("history_compaction", data)
    )


def test_compaction_rejects_table_not_partitioned_by_date(spark, data):
    with pytest.raises(ValueError, match="by day"):
        compaction.compact(spark, data.history_path)


def test_compaction_reprocesses_partition_with_late_rows(spark, output):
    sinks.append_days(
        history(
            spark, [make_message(1, METER, "{}"), make_message(7 * DAY, METER, "{}")]
        ),
        output,
    )
    compaction.compact(spark, output)
    sinks.append_days(history(spark, [make_message(2, METER, "{}", seq=3)]), output)
    assert values(compaction.compact(spark, output), "seq") == [2, 3]


def test_single_day_station_report_overwrites_only_that_partition(
    spark, tmp_path, output
):
    rows = [make_message(n * DAY, METER, {"energy": 1000}) for n in (0, 1)]
    rows += [make_message(n * DAY, SLOT_1, {"bms_id": "P"}) for n in (0, 1)]
    reports.station_report(
        spark, save(tmp_path / "first.parquet", rows, schemas.HISTORY), output
    )
    other_day_files = {file for file in data_files(output) if str(date_at(1)) in file}
    corrected_rows = [make_message(n * DAY, METER, {"energy": 2000}) for n in (0, 1)]
    source = save(tmp_path / "second.parquet", corrected_rows, schemas.HISTORY)
    report_df = reports.station_report(spark, source, output, date_at(0))
    assert values(report_df, "final_hw_energy_kwh packs_logged", by="event_date") == [
        (2, 0),
        (1, 1),
    ]
    assert len(other_day_files) == 4 and other_day_files <= data_files(output)
    for table in ("pack_list", "pack_traces"):
        assert values(
            spark.read.parquet(f"{output}/{table}"), "event_date", by=None
        ) == [date_at(1)]


def test_report_detail_tables_are_complete_and_sorted_by_time(spark, data, output):
    reports.station_report(spark, data.history_path, output)
    report_df = reports.pack_report(spark, data.readings_path, output)
    assert_same_rows(
        spark.read.parquet(f"{output}/load_series"),
        expected_result("station_history", data),
    )
    assert_same_rows(
        spark.read.parquet(f"{output}/pack_list"),
        expected_result("distinct_packs", data),
    )
    assert spark.read.parquet(f"{output}/pack_timelines").count() == sum(
        values(report_df, "readings", by=None)
    )
    for table, series_keys in [
        ("load_series", []),
        ("pack_traces", ["bms_id"]),
        ("pack_timelines", ["bms_id"]),
    ]:
        for partition_dir in Path(output, table).glob("event_date=*"):
            rows = [
                row
                for file in sorted(data_files(partition_dir))
                for row in pq.ParquetFile(file).read().to_pylist()
            ]
            sort_keys = [
                [
                    row[name]
                    for name in ["station_id", *series_keys, "created_at", "seq"]
                ]
                for row in rows
            ]
            assert sort_keys == sorted(sort_keys)


@pytest.mark.parametrize("table", ["overview", "rack_grid"])
def test_failed_refresh_leaves_versioned_table_unchanged(
    spark, data, tmp_path, output, table
):
    def refresh(source):
        if table == "overview":
            return reports.station_overview(spark, source, output)
        return reports.rack_grid(spark, source, data.layout_path, output)

    before_df = refresh(data.history_path)
    (tmp_path / "spoiled.parquet").write_bytes(b"spoiled for this test")
    with pytest.raises(Exception, match="spoiled.parquet"):
        refresh(str(tmp_path / "spoiled.parquet"))
    assert_same_rows(VersionedTable(spark, f"{output}/{table}").read(), before_df)
    after_df = refresh(
        save(
            tmp_path / "new.parquet",
            [make_message(0, METER, "{}", "NEW")],
            schemas.HISTORY,
        )
    )
    assert (
        set(values(after_df, "station_id", by=None)) == {"NEW"}
        and not before_df.isEmpty()
    )


def test_sag_audit_rerun_leaves_no_duplicate_or_stale_alerts(spark, tmp_path, output):
    sag_rows = [make_message(0, METER, {"sw": 9})]
    source = save(tmp_path / "first.parquet", sag_rows, schemas.HISTORY)
    assert [reports.sag_audit(spark, source, output).count() for _ in range(2)] == [
        1,
        1,
    ]
    updated_source = save(
        tmp_path / "second.parquet",
        [*sag_rows, make_message(1, METER, {})],
        schemas.HISTORY,
    )
    assert reports.sag_audit(spark, updated_source, output).isEmpty()


def test_archive_pages_return_pack_or_reason_it_is_missing(spark, tmp_path, output):
    source = save(
        tmp_path / "h",
        [make_message(0, METER, {"p_total": 500}, name) for name in "AM"],
        schemas.HISTORY,
    )
    rows = [
        make_reading(5, "Q", soc=1, soh=99),
        make_reading(5, "P", soc=2),
        make_reading(9, "Q", slot=None),
        make_reading(DAY, "R"),
    ]
    readings_path = save(
        tmp_path / "r", [*rows, make_reading(0, "Unknown", "N")], schemas.SLOT_READINGS
    )
    requests = [
        ("A", None),
        ("A", "Unknown"),
        ("A", "P"),
        ("A", "R"),
        ("M", "P"),
        ("N", None),
        ("Z", None),
    ]
    requests = [
        {"station_id": station, "target_date": date_at(0), "bms_id": pack}
        for station, pack in requests
    ]
    pages_df = reports.archive_pages(
        spark,
        source,
        readings_path,
        output,
        save(tmp_path / "q", requests, schemas.TRACE_REQUESTS),
    )
    assert values(
        pages_df,
        "outcome packs shown_pack timeline_rows peak_soc last_soh",
        "station_id requested_pack",
    ) == [
        ("shown", 2, "Q", 2, 1, None),
        ("shown", 2, "P", 1, 2, None),
        ("pack_not_found", 2, *[None] * 4),
        *(
            (outcome, 0, *[None] * 4)
            for outcome in ("no_readings", "no_packs", "no_records")
        ),
    ]
    assert values(
        spark.read.parquet(f"{output}/pack_list"), "bms_id", by="list_position"
    ) == ["Q", "P"]

    for station, expected_stations, sample_count in [
        (None, ["A", "M", "N"], 2),
        ("A", ["A"], 1),
    ]:
        pages_df = reports.archive_pages(
            spark,
            source,
            readings_path,
            output,
            day=date_at(0),
            station=station,
            pack="Q",
        )
        assert values(pages_df, "station_id", by="station_id") == expected_stations
        assert values(spark.read.parquet(f"{output}/pack_timelines"), "seq") == [1, 3]
        assert (
            values(spark.read.parquet(f"{output}/energy_series"), "p_total_kw")
            == [0.5] * sample_count
        )
    with pytest.raises(ValueError, match="either"):
        reports.archive_pages(spark, source, readings_path, output)


def test_watchdog_writes_stalls_as_warnings(spark, data, output):
    periods_df = ingest.watchdog(spark, data.messages_path, output)
    assert_same_rows(
        spark.read.parquet(f"{output}/warnings"),
        periods_df.filter("stalled").drop("packets", "stalled"),
    )


def test_weekly_pack_counts_use_stored_sketches(spark, tmp_path, output):
    for day_offset, packs in [(0, "PQ"), (6, "QR"), (7, "S")]:
        rows = [make_reading(day_offset * DAY, pack) for pack in [*packs, "Unknown"]]
        source = save(tmp_path / f"{day_offset}.parquet", rows, schemas.SLOT_READINGS)
        counts_df = reports.active_packs(spark, source, output, date_at(day_offset))
    assert values(counts_df, "packs_day packs_7d", by="event_date") == [
        (2, 2),
        (2, 3),
        (1, 3),
    ]


def test_daily_energy_merge_is_order_independent_and_idempotent(spark, data, output):
    daily_table = VersionedTable(spark, f"{output}/daily")
    samples_path = f"{output}/samples"
    first_df, second_df, third_df = replay.split_into_arrival_batches(
        data.messages(), 3
    )
    incremental.merge_daily_energy(third_df, samples_path, daily_table)
    with power_cut(sinks, "append_days", after=True):
        incremental.merge_daily_energy(first_df, samples_path, daily_table)
    for batch_df in (first_df, third_df, second_df):
        incremental.merge_daily_energy(batch_df, samples_path, daily_table)
    assert_same_rows(daily_table.read(), expected_result("daily_energy_refresh", data))


def test_late_message_just_before_midnight_updates_next_day(spark, tmp_path, output):
    on_time_rows = [
        make_message(-3, METER, {"p_total": 36000}),
        make_message(1, METER, {}),
        make_message(DAY, METER, {}),
    ]
    late_rows = [make_message(-1, METER, {"p_total": 360000}, seq=9)]
    for name, rows in [("on_time", on_time_rows), ("late", late_rows)]:
        daily_df = incremental.refresh_daily_energy(
            spark, save(tmp_path / name, rows, schemas.MESSAGES), output
        )
    assert values(daily_df, "day_kwh total_kwh", by="event_date") == [
        (0.02, 0.02),
        (0.2, 0.22),
        (0, 0.22),
    ]
