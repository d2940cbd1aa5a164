"""Services give the same result however the stream is cut into batches, and wherever they are stopped."""

import json
import os
import time
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.building import (
    DAY,
    HEARTBEAT,
    METER,
    SLOT_1,
    timestamp_at,
    date_at,
    history,
    layout_rows,
    make_message,
    messages,
    make_reading,
    save,
    values,
)
from tests.comparing import assert_same_rows, run_reference_sql
from tests.interrupting import power_cut
from wattyard.plans import ingest as ingest_queries
from wattyard.plans import streams
from wattyard.sources import landing, replay, schemas, sinks, tables
from wattyard.sources.changes import ChangeTable
from wattyard.sources.files import Folder
from wattyard.streaming import alerts, ingest, live, service, stalls, summaries

APPEND_STREAMS = [
    "ingest_logger_stream",
    "ingest_uptime_stream",
    "stream_redelivery_filter",
    "stream_fault_alerts",
]
UPDATE_STREAMS = [
    "stream_logger_status",
    "stream_latest_state",
    "stream_ingest_counters",
    "stream_live_views",
    "stream_link_sessions",
    "stream_load_windows",
    "stream_pack_daily_stats",
    "stream_meter_sag_alerts",
]


@pytest.fixture
def feed(spark, tmp_path, output):
    """Deliver some messages to a service, and run it until it has caught up."""
    inbox, delivered = str(tmp_path / "inbox"), []

    def deliver(start, *rows):
        numbered = [
            {**row, "seq": seq} for seq, row in enumerate(rows, len(delivered) + 1)
        ]
        delivered.extend(numbered)
        messages(spark, numbered).coalesce(1).write.mode("append").parquet(inbox)
        if start:
            start(
                tables.read_parquet_stream(spark, inbox, schemas.MESSAGES), output
            ).awaitTermination()
        return inbox

    return deliver


@pytest.mark.parametrize("name", APPEND_STREAMS + UPDATE_STREAMS)
def test_a_service_that_is_killed_within_a_batch_resumes_exactly(
    spark, awkward_dir, tmp_path, monkeypatch, name
):
    def replay_with_power_cuts(rows, start):
        def run():
            start(
                tables.read_parquet_stream(spark, str(tmp_path), rows.schema)
            ).awaitTermination()

        for number, delivery in enumerate(replay.split_into_arrival_batches(rows, 3)):
            delivery.write.mode("append").parquet(str(tmp_path))
            if number == 1:
                with power_cut(Folder, "publish_text", after=True):
                    run()
            if number == 2 and name in APPEND_STREAMS:
                append = (
                    "append_in_order"
                    if name == "stream_redelivery_filter"
                    else "append_days"
                )
                with power_cut(sinks, append, after=True):
                    run()
            run()

    monkeypatch.setattr(streams, "replay", replay_with_power_cuts)
    query = getattr(streams, name)
    assert_same_rows(query(spark, awkward_dir), run_reference_sql(query, awkward_dir))


@pytest.mark.parametrize("losing_executors", [False, True])
def test_the_logger_takes_many_batches_in_one_run(
    spark, awkward_dir, tmp_path, output, monkeypatch, losing_executors
):
    append = sinks.append_days

    def append_after_losing_all_cached_blocks(rows, path):
        spark.catalog.clearCache()
        append(rows, path)

    if losing_executors:
        monkeypatch.setattr(sinks, "append_days", append_after_losing_all_cached_blocks)
    inbox = str(tmp_path / "inbox")
    for delivery in replay.split_into_arrival_batches(
        tables.read_messages(spark, f"{awkward_dir}/broker_messages.parquet"), 4
    ):
        delivery.coalesce(1).write.mode("append").parquet(inbox)
    ingest.start_logger(
        tables.read_parquet_stream(spark, inbox, schemas.MESSAGES, max_bytes=1), output
    ).awaitTermination()
    assert ChangeTable(spark, f"{output}/state").version() == 3

    defined = run_reference_sql(streams.ingest_logger_stream, awkward_dir).to_pylist()
    stored = values(
        tables.read_history(spark, f"{output}/history").filter(f"topic = '{METER}'"),
        "seq payload",
    )
    assert {seq: json.loads(text)["sw_calculated_energy"] for seq, text in stored} == {
        row["seq"]: row["sw_calculated_energy"]
        for row in defined
        if row["topic"] == METER
    }
    quarantine = spark.read.parquet(f"{output}/quarantine").drop("event_date")
    assert_same_rows(
        quarantine, run_reference_sql(ingest_queries.rejected_messages, awkward_dir)
    )


def test_a_late_message_adds_nothing_but_starts_the_next_interval(spark, feed, output):
    feed(
        ingest.start_logger,
        make_message(10, METER, {"p_total": 36000}),
        make_message(12, METER, {"p_total": 36000}),
    )
    feed(ingest.start_logger, make_message(9, METER, {"p_total": 72000}))
    feed(ingest.start_logger, make_message(13, METER, {}))
    stored = values(tables.read_history(spark, f"{output}/history"), "payload")
    assert [json.loads(text)["sw_calculated_energy"] for text in stored] == [
        0,
        0.02,
        0.02,
        0.1,
    ]


def test_the_redelivery_filter_remembers_just_long_enough(spark, feed, output):
    start = ingest.start_redelivery_filter
    feed(
        start,
        make_message(-1, METER, "old"),
        make_message(0, METER, None),
        make_message(610, METER, "new"),
    )
    assert values(ChangeTable(spark, f"{output}/state").read(), "seq") == [2, 3]
    feed(
        start,
        make_message(10, METER, None),
        make_message(10, METER, ""),
        make_message(9, METER, None),
    )
    assert values(spark.read.parquet(f"{output}/messages"), "seq overdue")[3:] == [
        (5, False),
        (6, True),
    ]


def test_a_late_packet_joins_two_sessions_across_midnight(spark, feed, output):
    table = ChangeTable(spark, f"{output}/link_sessions")
    feed(
        summaries.start_link_sessions,
        make_message(-20, METER, "{}"),
        make_message(40, METER, "{}"),
    )
    assert table.read().count() == 2
    feed(summaries.start_link_sessions, make_message(10, METER, None))
    assert values(table.read(), "started_at ended_at packets unreadable", by=None) == [
        (timestamp_at(-20), timestamp_at(40), 3, 1)
    ]


def test_sag_alerts_follow_a_history_that_is_stored_by_day(spark, tmp_path, output):
    def after(seq, seconds, total):
        sinks.append_days(
            history(spark, [make_message(seconds, METER, {"sw": total}, seq=seq)]),
            str(tmp_path / "in"),
        )
        alerts.start_sag_alerts(
            tables.read_parquet_stream(spark, str(tmp_path / "in"), schemas.HISTORY),
            output,
        ).awaitTermination()
        return values(
            ChangeTable(spark, f"{output}/open_alerts").read(),
            "opened_at times_opened",
            by=None,
        )

    assert after(1, DAY + 10, total=6) == [(timestamp_at(DAY + 10), 1)]
    assert after(2, DAY + 5, total=0) == [(timestamp_at(DAY + 10), 1)]
    assert after(3, DAY + 20, total=5) == []
    assert after(4, DAY + 20, total=7) == [(timestamp_at(DAY + 20), 2)]


def test_stall_alerts_fire_while_the_whole_feed_is_silent_and_survive_a_restart(
    spark, feed, output
):
    def run_until(condition):
        stream = tables.read_parquet_stream(spark, inbox, schemas.MESSAGES)
        query = stalls.start_stall_alerts(
            stream, output, every="200 milliseconds", silence_s=1
        )
        deadline = time.monotonic() + 90
        try:
            while not query.awaitTermination(0.2) and time.monotonic() < deadline:
                if (
                    query.lastProgress
                    and not stalls.read_alerts(spark, output)
                    .filter(condition)
                    .isEmpty()
                ):
                    return
            pytest.fail(f"no alert with {condition}")
        finally:
            query.stop()

    inbox = feed(
        None,
        make_message(0, METER, "{}"),
        make_message(1, METER, None),
        make_message(0, "LAB/PING", "{}", station="B"),
    )
    run_until("warnings = 2")
    feed(None, make_message(2, METER, "{}"))
    run_until("alert = 'stalled' and packets = 3")

    log = stalls.read_alerts(spark, output)
    events = values(
        log, "station_id alert warnings packets last_packet_at", by="raised_at"
    )
    outage = [event[1] for event in events].index("resumed")
    assert events[: outage + 2] == [
        *(
            ("A", "stalled", number, 2, timestamp_at(1))
            for number in range(1, outage + 1)
        ),
        ("A", "resumed", outage, 3, timestamp_at(2)),
        ("A", "stalled", 1, 3, timestamp_at(2)),
    ]
    assert log.filter("alert = 'stalled' and silent_s < warnings").isEmpty()


def test_an_archive_that_no_longer_grows_stalls_every_station(spark, sample_dir):
    counters = run_reference_sql(
        streams.stream_ingest_counters, sample_dir
    ).drop_columns(["accepted", "rejected"])
    log = streams.stream_stall_alerts(spark, sample_dir, observe_s=3, silence_s=1)
    assert_same_rows(
        log.filter("warnings = 1").select(*counters.column_names), counters
    )
    assert log.filter("silent_s not between 1 and 600").isEmpty()


def test_the_stall_query_returns_repeated_warnings_and_the_all_clear(
    spark, tmp_path, output, monkeypatch
):
    def send_again_after_the_second_warning(query, seconds):
        with ThreadPoolExecutor() as pool:
            watching = pool.submit(observe, query, 120)
            for awaited in ("warnings = 2", "alert = 'resumed'"):
                while (
                    not watching.done()
                    and stalls.read_alerts(spark, output).filter(awaited).isEmpty()
                ):
                    time.sleep(0.2)
                draft = save(
                    tmp_path / "draft",
                    [make_message(1, METER, "{}", seq=2)],
                    schemas.MESSAGES,
                )
                os.replace(
                    draft, tmp_path / "broker_messages.parquet" / "second.parquet"
                )
            query.stop()

    observe = stalls.observe
    monkeypatch.setattr(stalls, "observe", send_again_after_the_second_warning)
    monkeypatch.setattr(streams, "scratch_folder", lambda *_: output)
    first = save(
        tmp_path / "broker_messages.parquet" / "first.parquet",
        [make_message(0, METER, "{}")],
        schemas.MESSAGES,
    )
    os.utime(first, (time.time() - DAY,) * 2)
    log = streams.stream_stall_alerts(spark, str(tmp_path), silence_s=1)
    events = values(log, "alert warnings packets", by="raised_at")
    assert events[:2] == [("stalled", 1, 1), ("stalled", 2, 1)]
    assert [packets for alert, _, packets in events if alert == "resumed"] == [2]
    assert log.filter("silent_s > 600").isEmpty()


def test_landed_files_give_the_same_totals_in_one_batch_and_in_many(
    spark, awkward_dir, tmp_path, output
):
    landed = str(tmp_path / "landed")
    landing.land_messages(
        tables.read_messages(spark, f"{awkward_dir}/broker_messages.parquet"),
        landed,
        files=3,
    )
    lines = landing.follow_lines(spark, landed, max_bytes=1)
    ingest.start_logger(
        landing.filter_subscribed_records(lines), output
    ).awaitTermination()
    assert ChangeTable(spark, f"{output}/state").version() == 2
    defined = run_reference_sql(streams.ingest_logger_stream, awkward_dir)
    assert_same_rows(
        streams._read_enriched_history(spark, output, defined.column_names[-2:]),
        defined,
    )


@pytest.mark.parametrize(
    ("start", "schema", "topic", "table"),
    [
        (ingest.start_logger, schemas.MESSAGES, METER, "history"),
        (ingest.start_uptime_logger, schemas.MESSAGES, METER, "history"),
        (ingest.start_redelivery_filter, schemas.MESSAGES, METER, "messages"),
        (alerts.start_fault_alerts, schemas.MESSAGES, SLOT_1, "alerts"),
        (alerts.start_sag_alerts, schemas.HISTORY, METER, None),
    ],
)
def test_rows_that_come_out_of_order_are_set_aside(
    spark, tmp_path, output, caplog, start, schema, topic, table
):
    for number, arrivals in enumerate([[(5, "A")], [(3, "A"), (4, "B")]]):
        rows = [
            make_message(
                seq, topic, {"status": "FAULT", "sw": 9 + seq}, station, seq=seq
            )
            for seq, station in arrivals
        ]
        save(tmp_path / "in" / f"{number}.parquet", rows, schema)
        start(
            tables.read_parquet_stream(spark, str(tmp_path / "in"), schema), output
        ).awaitTermination()
    taken = (
        spark.read.parquet(f"{output}/{table}")
        if table
        else ChangeTable(spark, f"{output}/state").read()
    )
    assert values(taken, "seq") == [4, 5]
    assert values(spark.read.parquet(f"{output}/out_of_order"), "seq station_id") == [
        (3, "A")
    ]
    assert "out_of_order" in caplog.text


@pytest.mark.parametrize(
    ("start", "stations", "written"),
    [
        (
            live.start_live_views,
            100,
            {"latest_state": 2, "audit": 1, "grid": 1, "phases": 3},
        ),
        (
            live.start_live_views,
            100_000,
            {"latest_state": 2, "audit": 1, "grid": 1, "phases": 3},
        ),
        (live.start_latest_state, 100, {"latest_state": 2}),
        (live.start_ingest_counters, 100, {"counters": 1}),
        (summaries.start_load_windows, 100, {"load_windows": 5}),
        (summaries.start_link_sessions, 100, {"link_sessions": 2}),
        (ingest.start_logger, 100, {"state": 1, "status": 1}),
        (ingest.start_uptime_logger, 100, {"state": 1}),
        (ingest.start_redelivery_filter, 100, {"state": 2}),
        (alerts.start_fault_alerts, 100, {"state": 1}),
    ],
)
def test_silent_stations_cost_no_write_whatever_the_first_batch_held(
    spark, tmp_path, output, start, stations, written
):
    def deliver(number, fleet):
        first_seq = f"{number * 10**6} + 2 * id + seq as seq"
        rows = messages(
            spark,
            [
                make_message(600 + number, topic, {"p_total": number})
                for topic in (METER, SLOT_1)
            ],
        )
        copies = (
            spark.range(fleet)
            .join(rows)
            .selectExpr(first_seq, "concat('S', id) as station_id", *rows.columns[2:])
        )
        copies.coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))

    for number, fleet in enumerate([1, stations, 1]):
        deliver(number, fleet)
    layout = (
        [spark.createDataFrame(layout_rows(1, 2))]
        if start is live.start_live_views
        else []
    )
    query = start(
        tables.read_parquet_stream(
            spark, str(tmp_path / "in"), schemas.MESSAGES, max_bytes=1
        ),
        *layout,
        output,
        None,
    )
    query.awaitTermination()
    for name, rows in written.items():
        table = ChangeTable(spark, f"{output}/{name}")
        assert (
            table.log.read(["2"]).count() == rows and table.read().count() >= stations
        )
    if start.__module__ == live.__name__:
        (state,) = query.lastProgress.stateOperators
        assert (
            state.numRowsUpdated <= 2 < stations <= state.numRowsTotal
            and "rocksdbPutCount" in state.customMetrics
        )
        assert all(
            spark.conf.get(name, None) is None for name in service.STATE_STORE_CONFIG
        )


def test_the_logger_status_holds_counts_energy_and_uptime_across_restarts(
    spark, feed, output
):
    def status():
        columns = "packets stored last_packet_age_s software_energy_kwh runtime"
        return values(
            ingest.read_logger_status(spark, output), columns, by="station_id"
        )

    first = [
        make_message(10, METER, {"p_total": 36000}),
        make_message(20, HEARTBEAT, {"uptime": 60}),
    ]
    feed(ingest.start_logger, *first, make_message(7.5, METER, "{", "B"))
    assert status() == [(2, 2, 0, 0, "0 hr 01 min"), (1, 0, 12.5, 0, "0 hr 00 min")]
    late_heartbeat = make_message(1, HEARTBEAT, {"uptime": 90061})
    refused = make_message(2, HEARTBEAT, {"uptime": "x"})
    feed(
        ingest.start_logger,
        make_message(12, METER, {}),
        late_heartbeat,
        refused,
        make_message(30, METER, {}, "B"),
    )
    assert status() == [(5, 4, 10, 0.02, "25 hr 01 min"), (2, 1, 0, 0, "0 hr 00 min")]


def test_the_uptime_logger_remembers_the_last_usable_heartbeat_that_arrived(
    spark, feed, output
):
    start = ingest.start_uptime_logger
    two_kw = make_message(0, METER, {"p_total": 2000})
    feed(start, two_kw, make_message(99, HEARTBEAT, {"uptime": 5400.9}))
    unusable = [
        make_message(0, HEARTBEAT, {"uptime": "x"}),
        make_message(0, HEARTBEAT, "[1]"),
    ]
    feed(
        start,
        *unusable,
        make_message(0, METER, {"p_total": None}),
        two_kw,
        make_message(0, HEARTBEAT, {}),
        two_kw,
    )
    stored = values(
        tables.read_history(spark, f"{output}/history").filter(f"topic = '{METER}'"),
        "payload",
    )
    assert [json.loads(text).get("sw_calculated_energy") for text in stored] == [
        0,
        None,
        3,
        0,
    ]


@pytest.mark.parametrize("start", [ingest.start_logger, ingest.start_uptime_logger])
def test_a_logger_keeps_odd_values_beside_a_stale_total(spark, feed, output, start):
    others = rf'"big":1e999,"long":{"9" * 43},"half":"\ud800"'
    feed(start, make_message(0, METER, f'{{"sw_calculated_energy":7,{others}}}'))
    (stored,) = values(tables.read_history(spark, f"{output}/history"), "payload")
    assert stored.startswith(f'{{{others},"sw_calculated_energy":0.0')


def test_the_latest_state_goes_by_time_and_then_by_arrival(spark, feed, output):
    start = live.start_latest_state
    feed(
        start,
        make_message(5, METER, "1"),
        make_message(5, "SMN/DCU/1/SLOT/3", "2"),
        make_message(5, "SMN/LOG", "3"),
    )
    feed(
        start,
        make_message(4, METER, "4"),
        make_message(5, "SMN/DCU/1/SLOT/03", "5"),
        make_message(6, METER, "{"),
    )
    state = ChangeTable(spark, f"{output}/latest_state").read()
    assert values(state, "state_key payload") == [("edu", "1"), ("1_3", "5")]


def test_counters_count_packets_before_decoding_and_however_late(spark, feed, output):
    feed(
        live.start_ingest_counters,
        make_message(0, METER, "{}"),
        make_message(9, METER, None),
        make_message(99, "LAB/PING", "{}"),
    )
    feed(
        live.start_ingest_counters,
        make_message(0, METER, "{}"),
        make_message(-2 * DAY, METER, "[1]"),
    )
    counters = ChangeTable(spark, f"{output}/counters").read()
    assert values(counters, "packets accepted rejected last_packet_at", by=None) == [
        (4, 2, 2, timestamp_at(9))
    ]


def test_the_live_views_drop_what_a_newer_message_no_longer_has(spark, feed, output):
    def shown(*rows):
        layout = spark.createDataFrame(layout_rows(1, 3))
        feed(lambda stream, to: live.start_live_views(stream, layout, to, None), *rows)
        columns = "sw_energy_kwh system_status charging_slots standby_slots empty_slots phase_rows"
        return values(live.read_live_summary(spark, output), columns, by=None)

    slots = [
        make_message(0, f"SMN/DCU/1/SLOT/{slot}", {"bms_i": amps})
        for slot, amps in [(1, 0.6), ("02", 0.5), (4, 9)]
    ]
    power = [
        make_message(0, METER, {"p_total": 3000}),
        make_message(0, HEARTBEAT, {"uptime": 7200}),
    ]
    assert shown(*power, *slots) == [(6, "OFFLINE", 1, 1, 1, 3)]
    assert shown(make_message(1, METER, {}), make_message(1, SLOT_1, {})) == [
        (0, "OFFLINE", 0, 2, 1, 0)
    ]


@pytest.mark.parametrize("missed", ["totals", "doubled"])
def test_a_table_that_alone_missed_a_batch_gets_it_once(
    spark, feed, output, monkeypatch, missed
):
    def start(stream, to):
        totals = stream.groupBy("station_id").count().toDF("station_id", "n")
        doubled = service.Output(
            ["station_id"], lambda rows: rows.selectExpr("station_id", "2 * n as n")
        )
        return service.start_stateful_upsert(
            totals, to, None, totals=service.Output(["station_id"]), doubled=doubled
        )

    def publish_the_other(folder, name, text, publish=Folder.publish_text):
        if folder.path.endswith(missed):
            raise RuntimeError("power cut")
        publish(folder, name, text)

    fleet = [make_message(0, METER, {}, f"S{number}") for number in range(9)]
    feed(start, *fleet)
    with monkeypatch.context() as patch, pytest.raises(Exception, match="power cut"):
        patch.setattr(Folder, "publish_text", publish_the_other)
        feed(start, *fleet[:2])
    feed(start, fleet[0])
    for name, factor in [("totals", 1), ("doubled", 2)]:
        stored = ChangeTable(spark, f"{output}/{name}").read()
        assert values(stored, "n", by="station_id") == [
            factor * n for n in [3, 2] + [1] * 7
        ]


def test_a_sample_lies_in_five_windows_that_exclude_their_end(spark, feed, output):
    feed(
        summaries.start_load_windows,
        make_message(60, METER, {"p_total": 1000}),
        make_message(61, METER, {}),
    )
    feed(
        summaries.start_load_windows,
        make_message(60 - 1e-6, METER, {"active_load": 3000}),
    )
    windows = ChangeTable(spark, f"{output}/load_windows").read()
    assert values(
        windows, "window_start samples mean_kw min_kw max_kw", by="window_start"
    ) == [
        (timestamp_at(-240), 1, 3, 3, 3),
        *((timestamp_at(start), 2, 2, 1, 3) for start in (-180, -120, -60, 0)),
        (timestamp_at(60), 1, 1, 1, 1),
    ]


def test_pack_days_count_copies_and_keep_a_null_last_health(spark, tmp_path, output):
    late = make_reading(5, "P", soc=80, soh=99, instantaneous_slot_efficiency=93, seq=3)
    on_time = [
        make_reading(DAY - 1e-6, "P", soc=50, instantaneous_slot_efficiency=90),
        make_reading(DAY, "P", soh=97),
    ]
    for number, rows in enumerate([on_time, [late] * 2]):
        save(tmp_path / "in" / f"{number}.parquet", rows, schemas.SLOT_READINGS)
        stream = tables.read_parquet_stream(
            spark, str(tmp_path / "in"), schemas.SLOT_READINGS
        )
        summaries.start_pack_daily_stats(stream, output).awaitTermination()
    pack_days = ChangeTable(spark, f"{output}/pack_days").read()
    assert values(
        pack_days,
        "event_date readings peak_soc avg_efficiency last_soh",
        by="event_date",
    ) == [
        (date_at(0), 3, 80, 92, None),
        (date_at(1), 1, None, None, 97),
    ]


def test_fault_alerts_ignore_outdated_messages_but_not_ties(spark, feed, output):
    def report(seconds, status):
        return make_message(seconds, SLOT_1, {"status": status})

    feed(alerts.start_fault_alerts, report(1, "Fault"), report(10, "CHARGING_FAULT"))
    feed(
        alerts.start_fault_alerts,
        report(9, "FULL"),
        report(10, "FAULT"),
        report(10, None),
    )
    assert values(spark.read.parquet(f"{output}/alerts"), "seq alert") == [
        (2, "raised"),
        (5, "cleared"),
    ]
