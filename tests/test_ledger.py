"""Tests that the logger's ledger reconciles with stored rows across retries and reports discrepancies."""

import time
from pathlib import Path

import pytest

from tests.building import DAY, METER, timestamp_at, date_at, make_message, save, values
from tests.interrupting import power_cut
from wattyard.jobs.ingest import audit_ledger
from wattyard.sources import schemas, sinks, tables
from wattyard.sources.versioned import VersionedTable
from wattyard.streaming import ledger

COUNT_COLUMNS = (
    "rows_read unsubscribed quarantined written out_of_order late_rows max_lag_s"
)


@pytest.fixture
def inbox(spark, tmp_path):
    """Provide a function that writes messages to a new input file and returns a stream reading one file per batch."""

    def write_input_file(first_seq, *rows):
        sequenced_rows = [row | {"seq": seq} for seq, row in enumerate(rows, first_seq)]
        time.sleep(0.05)
        save(tmp_path / "in" / f"{first_seq}.parquet", sequenced_rows, schemas.MESSAGES)
        return tables.read_parquet_stream(
            spark, str(tmp_path / "in"), schemas.MESSAGES, max_bytes=1
        )

    return write_input_file


def test_batch_retried_after_write_is_counted_once(spark, inbox, tmp_path, output):
    inbox(
        10,
        make_message(DAY, "LAB/PING", "{}"),
        make_message(DAY - 2.5, METER, "{}"),
        make_message(DAY, METER, "{"),
    )
    inbox(20, make_message(7, METER, "{}"), make_message(0, METER, "{}", "B"))
    stream_df = inbox(1, make_message(DAY, METER, "{}"))
    with power_cut(sinks, "append_counted", at_call=2, after=True):
        ledger.start_accounted_logger(stream_df, output).awaitTermination()
    ledger.start_accounted_logger(stream_df, output).awaitTermination()

    assert values(
        ledger.read_ledger(spark, output),
        f"event_date {COUNT_COLUMNS}",
        by="station_id event_date",
    ) == [
        (date_at(0), 2, 0, 0, 2, 0, 2, DAY - 7),
        (date_at(1), 3, 1, 1, 0, 1, 0, 0),
        (date_at(0), 1, 0, 0, 1, 0, 0, 0),
    ]
    second_size, third_size = (
        (tmp_path / "in" / f"{seq}.parquet").stat().st_size for seq in (20, 1)
    )
    batches_df = ledger.read_batches(spark, output).filter("seconds > 0")
    assert values(
        batches_df, "rows_read written written_now repeated waiting_bytes", by="batch"
    ) == [
        (3, 1, 0, True, second_size + third_size),
        (2, 2, 2, False, third_size),
        (1, 0, 0, False, 0),
    ]
    assert values(tables.read_history(spark, f"{output}/history"), "seq") == [
        11,
        20,
        21,
    ]
    assert (
        audit_ledger(spark, output, output).isEmpty()
        and not Path(output, "discrepancies").exists()
    )


def test_rows_lost_during_or_after_write_are_reported_on_restart(
    spark, inbox, output, caplog
):
    def append_dropping_one_row(df, path, original_append=sinks.append_counted):
        return original_append(df.filter("seq != 2"), path)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(sinks, "append_counted", append_dropping_one_row)
        stream_df = inbox(
            1,
            make_message(0, METER, "{}"),
            make_message(1, METER, "{}"),
            make_message(DAY, METER, "{}"),
        )
        ledger.start_accounted_logger(stream_df, output).awaitTermination()
    sinks.truncate_partitions(spark, f"{output}/history", [date_at(1)], schemas.HISTORY)
    ledger.start_accounted_logger(
        inbox(4, make_message(2, METER, "{}")), output
    ).awaitTermination()
    assert values(
        spark.read.parquet(f"{output}/discrepancies"),
        "entry rows_read written",
        by="entry",
    ) == [
        (f"A {date_at(0)}", 1, 0),
        (f"A {date_at(1)}", 0, 1),
        ("batch 0", 1, 1),
    ]
    assert "contradict the books" in caplog.text


def test_silence_duration_tracks_wall_clock_while_stream_is_idle(spark, inbox, output):
    stream_df = inbox(
        1, make_message(0, METER, None), make_message(9, "LAB/PING", "{}")
    )
    service = ledger.start_accounted_logger(
        stream_df, output, "200 milliseconds", silence_every_s=0.5
    )
    durations = set()
    silence_table = VersionedTable(spark, f"{output}/silence")
    deadline = time.monotonic() + 180
    try:
        while len(durations) < 2:
            assert (
                not service.query.awaitTermination(0.3) and time.monotonic() < deadline
            )
            if silence_table.version() >= 0:
                durations.update(values(silence_table.read(), "silent_s", by=None))
    finally:
        service.stop()
    assert max(durations) == pytest.approx(
        time.time() - timestamp_at(0).timestamp(), abs=120
    )
    assert ledger.read_batches(spark, output).count() == 1
