"""Tests for tailing log files as they are written. The malformed lines are synthetic."""

import base64
import json
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.building import METER, timestamp_at, values
from wattyard import cli
from wattyard.sources import landing, log_files, schemas, tables
from wattyard.streaming import ingest, ledger, service


def line(seq, payload=b"{}", station="A", topic=METER):
    record = {
        "seq": seq,
        "station_id": station,
        "created_at": timestamp_at(seq + 1e-6).isoformat(),
        "topic": topic,
    }
    payload_field = (
        {} if payload is None else {"payload": base64.b64encode(payload).decode()}
    )
    return json.dumps(record | payload_field, ensure_ascii=False).encode() + b"\n"


@pytest.fixture
def logs(tmp_path):
    log_dir = tmp_path / "station logs é"
    log_dir.mkdir()
    return log_dir


def extend(path, data):
    with path.open("ab") as log_file:
        log_file.write(data)


@pytest.fixture
def run(spark, logs, output, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda *command: cli.main(
        [*command, "--source", str(logs), "--output", output, "--once"]
    )


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.sampled_from("ab"), st.text("xy\n", max_size=12), st.booleans())
    ),
    st.integers(1, 9),
)
def test_complete_lines_are_read_exactly_once_across_write_and_partition_boundaries(
    tmp_path_factory, writes, task_bytes
):
    log_dir = tmp_path_factory.mktemp("logs")
    reader = log_files.LogFilesDataSource(
        {"path": log_dir.as_uri(), "taskBytes": task_bytes}
    ).streamReader(None)
    offset, actual = reader.initialOffset(), []
    for name, text, should_read in [*writes, ("a", "", True)]:
        extend(log_dir / name, text.encode())
        if should_read:
            start_offset, offset = offset, reader.latestOffset()
            batches = [
                batch
                for partition in reader.partitions(start_offset, offset)
                for batch in reader.read(partition)
            ]
            actual += [
                tuple(row.values()) for batch in batches for row in batch.to_pylist()
            ]
    expected = []
    for path in sorted(log_dir.iterdir()):
        lines = path.read_bytes().split(b"\n")[:-1]
        expected += [
            (path.name, sum(map(len, lines[:index])) + index, text)
            for index, text in enumerate(lines)
        ]
    assert sorted(actual) == expected


def test_lines_are_ingested_exactly_once_across_restarts_and_partial_lines_are_deferred(
    spark, logs, output, run
):
    def ingest_and_collect():
        run("load-logs")
        messages_df = tables.read_table(
            spark, f"{output}/messages", schemas.LOGGED_MESSAGES
        )
        return values(messages_df, "seq created_at payload log_file byte_offset")

    long_payload = b"\n\xff" * 90_000
    malformed_lines = [
        b"",
        b"not json",
        line(8, station="?").replace(b"?", b"\xff")[:-1],
    ]
    first = line(1, None)
    second = line(2, long_payload, "É")
    extend(logs / "a.log", first + second[:-9])
    extend(logs / ".hidden", line(9))
    assert ingest_and_collect() == [(1, timestamp_at(1 + 1e-6), None, "a.log", 0)]
    extend(logs / "a.log", second[-9:] + line(3, topic="LAB/PING") + line(5)[:-1])
    extend(logs / "b.log", line(4, b"") + b"\n".join(malformed_lines) + b"\n")
    assert ingest_and_collect()[1:] == [
        (2, timestamp_at(2 + 1e-6), long_payload, "a.log", len(first)),
        (4, timestamp_at(4 + 1e-6), b"", "b.log", 0),
    ]
    quarantined = values(
        spark.read.parquet(f"{output}/unfit_lines"),
        "log_file byte_offset line",
        by="byte_offset",
    )
    assert quarantined == [
        ("b.log", len(line(4, b"")) + offset, text)
        for offset, text in zip([0, 1, 10], malformed_lines)
    ]


def test_running_stream_reads_appended_lines(spark, logs, output):
    query = ingest.start_landed_messages(
        landing.read_log_lines(spark, str(logs)), output, "100 milliseconds"
    )
    try:
        for seq in (1, 2):
            extend(logs / "a.log", line(seq))
            deadline = time.monotonic() + 120
            while sum(progress.numInputRows for progress in query.recentProgress) < seq:
                assert not query.awaitTermination(0.2) and time.monotonic() < deadline
    finally:
        query.stop()
    assert values(spark.read.parquet(f"{output}/messages"), "seq") == [1, 2]


def test_logger_maintains_cumulative_energy_across_log_appends(
    spark, logs, output, run
):
    first, second = (line(seq, b'{"p_total":36000}') for seq in (1, 3))
    for chunk in (first + second[:20], second[20:]):
        extend(logs / "a.log", chunk)
        run("accounted-logger", "--logs")
    payloads = values(tables.read_history(spark, f"{output}/history"), "payload")
    assert [json.loads(payload)["sw_calculated_energy"] for payload in payloads] == [
        0,
        0.02,
    ]
    assert values(
        ledger.read_batches(spark, output), "written waiting_bytes", by="batch"
    ) == [(1, 0), (1, 0)]


def read_bounded_batch(log_dir, checkpoint_dir, max_bytes):
    """Checkpoint and read the next batch as Spark would after a restart. Return bytes consumed per file and the lines."""
    options = {
        "path": log_dir.as_uri(),
        "checkpoint": checkpoint_dir.as_uri(),
        "maxBytes": max_bytes,
    }
    reader = log_files.LogFilesDataSource(options).streamReader(None)
    offsets_dir = checkpoint_dir / "offsets"
    offsets_dir.mkdir(exist_ok=True)
    start_sizes = log_files.read_checkpoint_offsets(
        options["path"], options["checkpoint"]
    )
    end_offset = reader.latestOffset()
    (offsets_dir / str(len(list(offsets_dir.iterdir())))).write_text(
        "\n".join(["v1", "{}", json.dumps(end_offset)])
    )
    batches = [
        batch
        for partition in reader.partitions({"sizes": start_sizes}, end_offset)
        for batch in reader.read(partition)
    ]
    consumed_bytes = {
        name: size - start_sizes.get(name, 0)
        for name, size in end_offset["sizes"].items()
    }
    return consumed_bytes, [
        (row["log_file"], row["line"]) for batch in batches for row in batch.to_pylist()
    ]


@settings(deadline=None)
@given(
    st.dictionaries(st.sampled_from("abc"), st.text("xy\n", max_size=20)),
    st.integers(1, 9),
)
def test_bounded_batches_fill_byte_limit_and_read_each_file_once_in_order(
    tmp_path_factory, log_contents, max_bytes
):
    log_dir = tmp_path_factory.mktemp("logs")
    checkpoint_dir = tmp_path_factory.mktemp("checkpoint")
    for name, text in log_contents.items():
        extend(log_dir / name, text.encode())
    actual = []
    for backlog_bytes in [
        *range(sum(map(len, log_contents.values())), 0, -max_bytes),
        0,
    ]:
        consumed_bytes, lines = read_bounded_batch(log_dir, checkpoint_dir, max_bytes)
        assert sum(consumed_bytes.values()) == min(backlog_bytes, max_bytes)
        actual += lines
    for name, text in log_contents.items():
        assert [
            raw_line for log_file, raw_line in actual if log_file == name
        ] == text.encode().split(b"\n")[:-1]


def test_hub_backlog_does_not_starve_low_volume_log(logs, tmp_path):
    for name, size in {"a hub": 5000, "another hub": 900, "quiet": 20}.items():
        extend(logs / name, b"x" * size)
    assert read_bounded_batch(logs, tmp_path, 100)[0] == {
        "a hub": 40,
        "another hub": 40,
        "quiet": 20,
    }
    with pytest.raises(ValueError, match="checkpoint"):
        log_files.LogFilesDataSource(
            {"path": logs.as_uri(), "maxBytes": 100}
        ).streamReader(None)


def test_logger_processes_backlog_in_bounded_batches(spark, logs, output, run):
    backlog = b"".join(line(seq, b'{"p_total":36000}') for seq in (1, 3, 5))
    extend(logs / "a.log", backlog)
    run("accounted-logger", "--logs", "--max-bytes", str(len(backlog) - 30))
    payloads = values(tables.read_history(spark, f"{output}/history"), "payload")
    assert [json.loads(payload)["sw_calculated_energy"] for payload in payloads] == [
        0,
        0.02,
        0.04,
    ]
    assert values(
        ledger.read_batches(spark, output), "written waiting_bytes", by="batch"
    ) == [(2, 30), (1, 0)]


def test_running_stream_processes_consecutive_bounded_batches(spark, logs, output):
    extend(logs / "a.log", b"".join(map(line, (1, 2, 3))))
    source = landing.BoundedLogSource(
        spark, str(logs), service.get_checkpoint_path(output), 2 * len(line(1))
    )
    batches = []
    messages_df = landing.filter_subscribed_records(source.lines)
    query = service.start_foreach_batch(
        messages_df,
        output,
        "1 second",
        lambda batch_df, _: batches.append(values(batch_df, "seq")),
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert batches == [[1, 2], [3]]


def test_large_log_is_split_across_partitions(spark, logs):
    extend(logs / "hub.log", b"".join(map(line, range(100))))
    lines_df = landing.read_log_lines(
        spark, str(logs), streaming=False, task_bytes=4000
    )
    rows = values(
        lines_df.selectExpr("record.seq", "spark_partition_id() as task"), "seq task"
    )
    assert [seq for seq, _ in rows] == list(range(100)) and len(
        {partition_id for _, partition_id in rows}
    ) >= 3


def test_counts_backlog_bytes_and_rejects_truncated_log(logs):
    reader = log_files.LogFilesDataSource({"path": logs.as_uri()}).streamReader(None)
    extend(logs / "a.log", line(1))
    offset = reader.latestOffset()
    extend(logs / "a.log", b"123")
    extend(logs / "b.log", b"45")
    assert log_files.get_backlog_bytes(offset) == 5
    (logs / "a.log").write_bytes(b"")
    with pytest.raises(OSError, match="may only grow"):
        reader.partitions(offset, reader.latestOffset())
