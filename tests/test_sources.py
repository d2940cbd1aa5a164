"""Tests for readers, writers and scratch space. The malformed lines and corrupt bytes are synthetic."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameReader
from pyspark.sql import functions as F

from tests.building import DAY, METER, date_at, history, make_message, messages, values
from tests.comparing import assert_same_rows
from wattyard import session
from wattyard.functions import clock
from wattyard.jobs import ingest
from wattyard.sources import database, landing, replay, schemas, sinks, tables
from wattyard.sources.files import Folder
from wattyard.sources.versioned import VersionedTable


def make_history_for_days(spark, *day_offsets):
    rows = [
        make_message(offset * DAY, METER, "{}", seq=offset) for offset in day_offsets
    ]
    return history(spark, rows).select("*", clock.event_date())


def test_landed_messages_round_trip_in_batch_and_streaming(spark, tmp_path):
    payloads = [None, b"", b"\xff\x00\r\n", "é ".encode(), b"x" * 100_000]
    expected = [
        make_message(n + 1e-6, "SMN/TÜR\n", body) for n, body in enumerate(payloads)
    ] + [make_message(-DAY, "SMN", b"1")]
    landing_dir = str(tmp_path / "landed")
    sink_dir = str(tmp_path / "streamed")
    landing.land_messages(
        messages(spark, [*expected, make_message(0, "SMNX/EDU", b"1")]),
        landing_dir,
        files=3,
    )
    assert_same_rows(
        landing.read_landed_messages(spark, landing_dir), messages(spark, expected)
    )

    writer = landing.read_landed_messages(
        spark, landing_dir, streaming=True
    ).writeStream.trigger(availableNow=True)
    writer.start(
        sink_dir, checkpointLocation=str(tmp_path / "checkpoint")
    ).awaitTermination()
    assert_same_rows(spark.read.parquet(sink_dir), messages(spark, expected))


@pytest.mark.parametrize("incremental", [False, True])
def test_malformed_lines_are_quarantined(spark, tmp_path, output, incremental):
    valid = '{"seq":1,"station_id":"A","created_at":"2024-02-29T00:00:00Z","topic":"SMN","payload":"e30="}'
    malformed = [
        valid[:-9],
        valid + valid,
        valid + "}",
        f"[{valid}]",
        "{}",
        "null",
        "junk",
    ]
    malformed += [
        valid.replace("1", '"one"'),
        valid.replace("e30=", "***"),
        valid.replace("2024", "then"),
    ]
    (tmp_path / "landed").mkdir()
    (tmp_path / "landed" / "lines.json").write_text("\n".join([valid, *malformed]))
    assert values(
        ingest.load_landed(spark, str(tmp_path / "landed"), output, incremental),
        "payload",
    ) == [b"{}"]
    (tmp_path / "landed" / "more.json").write_text(valid.replace("1", "2"))
    assert values(
        ingest.load_landed(spark, str(tmp_path / "landed"), output, incremental), "seq"
    ) == [1, 2]
    assert values(
        spark.read.parquet(f"{output}/unfit_lines"), "line", by="line"
    ) == sorted(malformed)


def test_reading_one_day_prunes_other_partitions(spark, output):
    times = [-1e-6, 0, DAY - 1e-6, DAY]
    sinks.append_days(
        history(spark, [make_message(time, METER, "{}") for time in times]), output
    )
    for file in Path(output).glob(f"event_date={date_at(1)}/*.parquet"):
        file.write_bytes(b"spoiled for this test")
    assert values(tables.read_history(spark, output, date_at(0)), "seq") == [2, 3]
    assert values(tables.read_history(spark, output, date_at(9)), "seq") == []


def test_read_days_filters_unpartitioned_table_and_raises_if_missing(spark, output):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        tables.read_days(spark, output, [date_at(0)], schemas.HISTORY)
    times = [-1e-6, 0, DAY, 3 * DAY - 1e-6, 3 * DAY]
    history(spark, [make_message(time, METER, "{}") for time in times]).write.parquet(
        output
    )
    assert values(
        tables.read_days(spark, output, [date_at(0), date_at(2)], schemas.HISTORY),
        "seq",
    ) == [2, 4]


def test_overwrite_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError, match="notes.txt"):
        sinks.overwrite_table(make_history_for_days(spark, 1), str(tmp_path))
    assert (tmp_path / "notes.txt").exists()


@pytest.mark.parametrize("files", [1, 20])
def test_read_history_does_not_shuffle_regardless_of_file_count(
    spark, capsys, output, files
):
    spark.range(100_000, numPartitions=files).toDF("seq").write.parquet(output)
    tables.read_history(spark, output).explain()
    assert "Exchange" not in capsys.readouterr().out


def test_append_missing_skips_existing_rows(spark, output):
    for day_offsets in [(), (1, 2), (2, 3), (), (1, 2, 3)]:
        sinks.append_missing(make_history_for_days(spark, *day_offsets), output)
    assert values(tables.read_history(spark, output), "seq") == [1, 2, 3]


def test_temporary_files_from_aborted_append_are_not_committed(spark, output):
    sinks.append_days(
        make_history_for_days(spark, 1),
        f"{output}/_temporary/0/task_202402290000_0000_m_000000",
    )
    sinks.append_missing(make_history_for_days(spark, 1), output)
    assert values(tables.read_history(spark, output), "seq") == [1]


@pytest.mark.parametrize("size", [0, 1, 100])
def test_arrival_batches_cover_all_rows_in_order(spark, size):
    df = spark.range(size).selectExpr(f"id + {2**60} as seq")
    batches = [
        values(batch, "seq") for batch in replay.split_into_arrival_batches(df, 3)
    ]
    assert len(batches) == 3 and sum(batches, []) == values(df, "seq")


def test_arrival_batches_can_overlap(spark):
    first, second = (
        set(values(b, "seq"))
        for b in replay.split_into_arrival_batches(spark.range(100).toDF("seq"), 2, 0.1)
    )
    assert first | second == set(range(100)) and len(first & second) == 5


def test_versioned_table_overwrites_only_specified_partitions(spark, output):
    table = VersionedTable(spark, output)
    partition_col = F.col("event_date")
    partitions = [str(date_at(n)) for n in range(5)]
    table.replace_parts(
        make_history_for_days(spark, 1, 2, 3), partition_col, [], version=0
    )
    original_files = table.read([partitions[1]]).inputFiles()
    for version in (1, 2, 3):
        table.replace_parts(
            make_history_for_days(spark, 3, 4), partition_col, partitions[2:], version
        )
    assert table.parts() == [partitions[1], partitions[3], partitions[4]]
    assert values(table.read(), "seq") == [1, 3, 4]
    assert table.read([partitions[1]]).inputFiles() == original_files


def test_snapshot_stays_readable_after_later_commits(spark, output):
    table = VersionedTable(spark, output)
    table.replace(make_history_for_days(spark, 0), version=0)
    snapshot_df = table.read()
    for version in range(1, 5):
        table.replace(make_history_for_days(spark, version), version)
    assert values(snapshot_df, "seq") == [0]


def test_versioned_table_writes_are_atomic_and_idempotent(spark, output):
    table = VersionedTable(spark, output)
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(make_history_for_days(spark, 1), version=0)
    with pytest.raises(Exception, match="power cut"):
        table.replace(
            spark.range(1).selectExpr("bigint(raise_error('power cut')) as seq"),
            version=1,
        )
    assert values(table.read(), "seq") == [1]
    table.replace(make_history_for_days(spark, 2), version=1)
    table.replace(make_history_for_days(spark, 9), version=1)
    assert values(table.read(), "seq") == [2]
    assert values(table.read(before=1), "seq") == [1]
    with pytest.raises(ValueError, match="checkpoint"):
        table.replace(make_history_for_days(spark, 9), version=0)


def test_versioned_table_cleans_up_only_its_own_files(spark, output):
    VersionedTable(spark, output).replace(make_history_for_days(spark, 1), version=0)
    previous_run_entries = Folder(spark, output).names()
    table = VersionedTable(spark, output, grace_s=0)
    for version in range(1, 5):
        table.replace(table.read(), version)
    assert table.superseded() == [f"{output}/{name}" for name in previous_run_entries]
    assert len(Folder(spark, output).names()) == 6


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    def make_cluster_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        session.shared_folder(
            make_cluster_session({"spark.checkpoint.dir": "hdfs:///work"})
        )
        == "hdfs:///work"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.shared_folder(make_cluster_session({}))


def test_local_session_gets_default_checkpoint_dir_when_unset():
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    local_session = SimpleNamespace(conf={}, sparkContext=context)
    assert (
        session.shared_folder(local_session)
        == session.shared_folder(local_session)
        == checkpoint_dirs[1]
    )


def test_scratch_space_cleans_up_only_its_own_tables(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(session, "shared_folder", lambda _: str(tmp_path))
    retained_df = session.materialize(make_history_for_days(spark, 1), "step")
    with session.ScratchSpace(spark) as scratch:
        second_pass_df = scratch.next_pass(
            scratch.table(make_history_for_days(spark, 2), "step"), "step"
        )
        assert (
            values(second_pass_df, "seq") == [2] and len(list(tmp_path.iterdir())) == 2
        )
    assert values(retained_df, "seq") == [1] and len(list(tmp_path.iterdir())) == 1


def test_jdbc_read_is_partitioned_by_seq_range(spark, monkeypatch):
    """Stub Spark's JDBC reader to capture the options it receives, so no database is needed."""
    captured_options = []

    def fake_jdbc(_, url, table, **options):
        captured_options.append(options)
        return (
            make_history_for_days(spark, 4, 9)
            if table == "messages"
            else spark.sql("select 4, 9")
        )

    monkeypatch.setattr(DataFrameReader, "jdbc", fake_jdbc)
    df = database.read_database_history(
        spark, "jdbc:made-up", "messages", connections=3
    )
    assert_same_rows(df, make_history_for_days(spark, 4, 9).drop("event_date"))
    assert (
        captured_options[-1].items()
        >= {
            "column": "seq",
            "lowerBound": 4,
            "upperBound": 9,
            "numPartitions": 3,
        }.items()
    )
