"""Test that the CLI dispatches to jobs, services and named queries."""

import pyarrow.parquet as pq
import pytest

from tests.building import DAY, METER, date_at, history, make_message, messages, values
from tests.comparing import assert_same_rows, run_reference_sql
from wattyard import cli
from wattyard.plans import load, streams
from wattyard.sources import database, landing
from wattyard.sources.changes import ChangeTable
from wattyard.sources.dataset import Dataset
from wattyard.streaming import live


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda command: cli.main(command.split())


@pytest.mark.parametrize("command", [*cli.JOBS, *cli.SERVICES, "query"])
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([command, "--help"])
    assert exc_info.value.code == 0 and f"wattyard {command}" in capsys.readouterr().out


def test_job_accepts_day_option(spark, run, awkward_dir, output):
    run(
        f"pack-report --source {awkward_dir}/slot_readings.parquet --output {output} --day {date_at(0)}"
    )
    assert set(
        values(spark.read.parquet(f"{output}/pack_report"), "event_date", by=None)
    ) == {date_at(0)}


def test_job_accepts_as_of_option(spark, run, tmp_path, output):
    messages(
        spark, [make_message(0, METER, "{}"), make_message(99, METER, "{}")]
    ).write.parquet(f"{tmp_path}/in")
    run(
        f"health-report --source {tmp_path}/in --output {output} --as-of 2024-02-29T01:00:30+01:00"
    )
    assert values(
        spark.read.parquet(f"{output}/ingest_health"),
        "packets last_packet_age_s",
        by=None,
    ) == [(1, 30)]


def test_service_reads_landed_files(spark, run, awkward_dir, tmp_path, output):
    dataset = Dataset(spark, awkward_dir)
    landing.land_messages(dataset.messages(), f"{tmp_path}/landed")
    (tmp_path / "landed" / "cut-off.json").write_text('{"seq":')
    run(
        f"live-views --source {tmp_path}/landed --landed --layout {dataset.layout_path} --output {output} --once"
    )
    assert values(spark.read.parquet(f"{output}/unfit_lines"), "line", by=None) == [
        '{"seq":'
    ]
    assert_same_rows(
        live.read_live_summary(spark, output),
        run_reference_sql(streams.stream_live_views, awkward_dir),
    )


def test_service_reads_parquet_files(spark, run, tmp_path, output):
    messages(
        spark, [make_message(0, METER, "{}"), make_message(1, METER, None)]
    ).write.parquet(f"{tmp_path}/in")
    run(
        f"ingest-counters --source {tmp_path}/in --output {output} --once --max-bytes 1000000"
    )
    assert values(
        ChangeTable(spark, f"{output}/counters").read(), "packets accepted", by=None
    ) == [(2, 1)]


def test_sag_alerts_consume_logger_feed_one_file_at_a_time(
    spark, run, tmp_path, output
):
    register_samples = [(0, -9000), (DAY, -9000), (1, 0), (2, -9000), (DAY + 1, 0)]
    rows = [
        make_message(seconds, METER, {"p_total": 0, "energy": wh})
        for seconds, wh in register_samples
    ]
    landing.land_messages(messages(spark, rows), f"{tmp_path}/landed", files=2)
    run(
        f"logger --source {tmp_path}/landed --landed --output {tmp_path}/logger --once --max-bytes 1 --feed"
    )
    feed_df, history_df = (
        spark.read.parquet(f"{tmp_path}/logger/{name}") for name in ("feed", "history")
    )
    assert_same_rows(feed_df, history_df.drop("event_date"))
    files_by_mtime = sorted(
        (tmp_path / "logger" / "feed").glob("*.parquet"),
        key=lambda path: path.stat().st_mtime,
    )
    assert [
        seq for path in files_by_mtime for seq in pq.read_table(path)["seq"].to_pylist()
    ] == [1, 2, 3, 4, 5]
    run(
        f"sag-alerts --source {tmp_path}/logger/feed --output {output} --once --max-bytes 1"
    )
    open_alerts_df = ChangeTable(spark, f"{output}/open_alerts").read()
    assert values(open_alerts_df, "event_date times_opened", by=None) == [
        (date_at(0), 2)
    ]


def test_database_import_reads_connection_properties_from_file(
    spark, run, tmp_path, output, monkeypatch
):
    def fake_read_database_history(_, url, table, connections, properties):
        assert (url, table, connections, properties) == (
            "jdbc:made-up",
            "messages",
            32,
            {"ssl": "true"},
        )
        return history(spark, [make_message(0, METER, "{}")])

    monkeypatch.setattr(database, "read_database_history", fake_read_database_history)
    (tmp_path / "db.json").write_text('{"ssl": "true"}')
    run(
        f"import-database --url jdbc:made-up --table messages --properties {tmp_path}/db.json --output {output}"
    )
    assert values(spark.read.parquet(f"{output}/history"), "seq event_date") == [
        (1, date_at(0))
    ]


def test_named_query_output_matches_reference_sql(spark, run, awkward_dir, output):
    run(f"query generator_runs --data {awkward_dir} --output {output}")
    assert_same_rows(
        spark.read.parquet(output), run_reference_sql(load.generator_runs, awkward_dir)
    )


def test_named_query_applies_day_and_pack_filters_and_rejects_unsupported_option(
    spark, run, awkward_dir, output
):
    run(
        f"query battery_trace --data {awkward_dir} --day {date_at(0)} --pack P-1 --output {output}"
    )
    assert set(values(spark.read.parquet(output), "event_date bms_id")) == {
        (date_at(0), "P-1")
    }
    with pytest.raises(SystemExit, match="does not take --pack"):
        run(
            f"query production_history --data {awkward_dir} --day {date_at(0)} --pack P-1"
        )
