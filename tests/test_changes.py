"""Test tables stored as change logs, using a dictionary as the reference model."""

import random

import pytest

from tests.building import values
from wattyard.jobs import reports
from wattyard.sources import changes
from wattyard.sources.changes import TOMBSTONE_COLUMN, ChangeTable
from wattyard.sources.files import Folder
from wattyard.sources.versioned import VersionedTable


def make_changes(spark, updates):
    """Build a DataFrame of ``key`` and ``number`` changes, marking rows with a null number as tombstones."""
    values_sql = ", ".join(
        f"({key}, int({'null' if number is None else number}))"
        for key, number in updates.items()
    )
    return spark.sql(
        f"select *, number is null as {TOMBSTONE_COLUMN} from values {values_sql} as changed(key, number)"
    ).coalesce(1)


def test_compaction_merges_small_deltas_and_rewrites_base_only_when_they_exceed_it(
    spark, output, monkeypatch
):
    monkeypatch.setattr(changes, "FOLD_FROM_STEPS", 3)
    table, rng, expected = (
        ChangeTable(spark, output, ["key"], grace_s=0),
        random.Random(0),
        {},
    )
    for version, batch_size in enumerate([40, 2, 2, 2, 2, 2, 2, 50, 2, 2]):
        updates = {
            key: rng.choice([None, version, version])
            for key in rng.sample(range(50), batch_size)
        }
        table.upsert(make_changes(spark, updates), version)
        expected = {
            key: number
            for key, number in (expected | updates).items()
            if number is not None
        }
        assert values(
            ChangeTable(spark, output).read(), "key number", by="key"
        ) == sorted(expected.items())
        assert len(table.log.parts()) <= 4 and (version > 7 or "0" in table.log.parts())
    assert "0" not in table.log.parts() and table.log.superseded() == []


def test_replayed_batch_reads_prior_state_and_is_idempotent(spark, output):
    table = ChangeTable(spark, output, ["key"])
    template_df = make_changes(spark, {1: 0, 2: 0}).drop(TOMBSTONE_COLUMN)
    assert (
        table.held_for(template_df.select("key"), before=0, like=template_df).collect()
        == []
    )
    table.upsert(make_changes(spark, {1: 10, 2: 20, 3: 30}), 0)
    for number in (11, 99):
        table.upsert(make_changes(spark, {1: number, 2: None}), 1)
        assert values(
            table.held_for(template_df.select("key"), before=1, like=template_df),
            "number",
            by="key",
        ) == [10, 20]
    assert values(table.read(), "key number", by="key") == [(1, 11), (3, 30)]
    with pytest.raises(ValueError, match="already at version 1"):
        table.upsert(make_changes(spark, {1: 0}), 0)


@pytest.mark.parametrize("filtered_keys", [0, 10])
@pytest.mark.parametrize(
    ("by", "expected"), [(["key"], [1, 4, 2, 5]), (["key", "slot"], [1, 5])]
)
def test_key_lookup_returns_same_rows_above_and_below_filter_threshold(
    spark, output, monkeypatch, filtered_keys, by, expected
):
    monkeypatch.setattr(changes, "FILTERED_KEYS", filtered_keys)
    table = ChangeTable(spark, output, ["key", "slot"])
    df = spark.range(0, 6, 1, 1).selectExpr(
        "id % 3 as key", "id div 3 as slot", "id as number"
    )
    table.upsert(df, 0)
    matched_df = table.held_for(
        df.filter("number in (1, 5)").select(*by), before=1, like=df
    )
    assert values(matched_df, "number", by="key slot") == expected


def test_key_lookup_skips_data_in_files_without_the_key(spark, tmp_path, output):
    table = ChangeTable(spark, output, ["key"])
    df = spark.range(0, 40_000, 1, 4).selectExpr(
        "md5(string(id)) as key", "id as number"
    )
    table.upsert(df, 0)
    other_files = [
        file
        for file in tmp_path.rglob("part-*.parquet")
        if not file.name.startswith("part-00000")
    ]
    for file in other_files:
        # Deliberately corrupt the first page, and empty the checksum file so Hadoop skips verification.
        file.write_bytes(b"PAR1" + bytes(1000) + file.read_bytes()[1004:])
        file.with_name(f".{file.name}.crc").write_bytes(b"")
    matched_df = table.held_for(
        df.filter("number = 7").select("key"), before=1, like=df
    )
    assert len(other_files) == 3 and values(matched_df, "number", by="key") == [7]
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        table.read().count()


def test_empty_table_preserves_columns(spark, output):
    ChangeTable(spark, output, ["key"]).upsert(make_changes(spark, {1: 1}).limit(0), 0)
    df = ChangeTable(spark, output).read()
    assert df.columns == ["key", "number"] and df.collect() == []


@pytest.mark.parametrize("table", ["overview", "rack_grid"])
def test_polled_table_retains_bounded_number_of_versions(spark, data, output, table):
    job, layout_args = (
        (reports.rack_grid, [data.layout_path])
        if table == "rack_grid"
        else (reports.station_overview, [])
    )
    assert (
        job(
            spark, data.history_path, *layout_args, output, refreshes=4, every_s=0
        ).count()
        > 0
    )
    assert VersionedTable(spark, f"{output}/{table}").version() == 3
    assert len(Folder(spark, f"{output}/{table}").data_files()) == 2
