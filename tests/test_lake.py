"""Tests for lake table file layout, partitioning and crash recovery."""

from dataclasses import replace
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import date_add, expr, lit

from tests.support import (
    bag,
    count_scratch_rows,
    data_files,
    day,
    create_df,
    spark_settings,
    table_names,
)
from varve.errors import InvalidTarget
from varve.operators.joins import semi_join
from varve.session import scratch_folder
from varve.sources.catalog import FileTable, in_partitions, split_by_partitions
from varve.sources.journal import FileJournal
from varve.sources.lake import Lake, LakeTable
from varve.sources.memory import MemoryTable
from varve.sources.table import KeyRanges, Partitioning

SCHEMA = "id bigint, on date"
ROWS = [(1, day("11-01")), (2, day("11-02")), (3, day("11-03")), (4, None)]
BATCH = [(2, day("11-03")), (4, day("11-04")), (None, day("11-04"))]
EXPECTED_AFTER_BATCH = [ROWS[0], ROWS[2], *BATCH]


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


def items(lake):
    return lake.table("items", Partitioning("on"))


@pytest.fixture
def table(spark, lake):
    items(lake).overwrite(create_df(spark, SCHEMA, *ROWS))
    return items(lake)


def crash_at_journal_write(monkeypatch, write_number):
    original_put = FileJournal.put
    write_counter = iter(range(1, 100))

    def put_or_crash(journal, entry, content):
        if next(write_counter) == write_number:
            raise SimulatedCrash
        original_put(journal, entry, content)

    monkeypatch.setattr(FileJournal, "put", put_or_crash)


@pytest.mark.parametrize("session_mode", ["static", "dynamic"])
def test_rewrites_only_affected_partitions_and_drops_empty_ones(
    spark, lake, table, session_mode
):
    unaffected_files = {name for name in data_files(table) if "11-01" in name}
    with spark_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": session_mode}
    ):
        table.delete_insert(create_df(spark, SCHEMA, *BATCH), ["id"])
        assert bag(table.read()) == bag(EXPECTED_AFTER_BATCH)
        assert unaffected_files and unaffected_files <= data_files(table)
        partitions = {"on=2024-11-01", "on=2024-11-03", "on=2024-11-04"}
        assert {
            path.name for path in Path(urlparse(table.location).path).glob("on=*")
        } == partitions
        assert {
            row[0] for row in spark.sql(f"SHOW PARTITIONS {table.name}").collect()
        } == partitions

        table.overwrite(create_df(spark, SCHEMA, ROWS[1]))
    assert {name.split("/")[0] for name in data_files(table)} == {"on=2024-11-02"}
    assert table_names(lake) == {"items"}


def test_append_preserves_existing_files(spark, table):
    files_before = data_files(table)
    table.append(create_df(spark, SCHEMA, *BATCH))
    assert files_before < data_files(table)
    assert bag(table.read()) == bag(ROWS + BATCH)


@pytest.mark.parametrize("write", [1, 2, 3])
def test_change_is_applied_exactly_once_after_crash_at_any_step(
    spark, lake, table, monkeypatch, write
):
    batch_df = create_df(spark, SCHEMA, *BATCH)
    crash_at_journal_write(monkeypatch, write)
    with pytest.raises(SimulatedCrash):
        table.rewrite_keys(
            table.freeze(batch_df).select("id"), lambda _: batch_df, ["day"]
        )

    reopened_table = items(lake)
    reopened_table.recover()
    if not reopened_table.has_loaded("day"):
        reopened_table.delete_insert(batch_df, ["id"], ["day"])
    assert bag(reopened_table.read()) == bag(EXPECTED_AFTER_BATCH)
    assert table_names(lake) == {"items"}


def test_recovery_in_new_catalog_restores_partitions_lost_during_publish(
    spark, lake, table, monkeypatch
):
    original_publish = LakeTable.publish

    def drop_partitions_and_crash(
        self, staged_df, written_partitions, emptied_partitions
    ):
        original_publish(self, staged_df.limit(0), [], written_partitions)
        raise SimulatedCrash

    unmatched_row = (5, day("11-02"))
    table.append(create_df(spark, SCHEMA, unmatched_row))
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(LakeTable, "publish", drop_partitions_and_crash)
        table.delete_insert(create_df(spark, SCHEMA, *BATCH), ["id"], ["day"])
    assert unmatched_row not in bag(table.read())
    spark.sql(f"DROP TABLE {table.name}")

    assert items(lake).recover() == ["day"]
    assert bag(items(lake).read()) == bag([*EXPECTED_AFTER_BATCH, unmatched_row])


@pytest.mark.parametrize("write", [1, 2, 3, 4])
def test_table_does_not_exist_after_incomplete_initial_write(
    spark, lake, monkeypatch, write
):
    crash_at_journal_write(monkeypatch, write)
    with pytest.raises(SimulatedCrash):
        items(lake).overwrite(create_df(spark, SCHEMA, *ROWS), ["first"])

    reopened_table = items(lake)
    reopened_table.recover()
    assert not reopened_table.exists() and not reopened_table.has_loaded("first")
    with spark_settings(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        reopened_table.overwrite(create_df(spark, SCHEMA, *BATCH))
    assert bag(reopened_table.read()) == bag(BATCH)


@pytest.mark.parametrize("write", ["append", "put_slice"])
def test_orphaned_task_output_is_not_committed_by_next_write(spark, table, write):
    orphan_path = (
        f"{table.location}/_temporary/0/task_202411040000_0001_m_000000/on=2024-11-05"
    )
    create_df(spark, "id bigint", (99,)).write.parquet(orphan_path)
    df = create_df(spark, SCHEMA, (5, day("11-05")))
    if write == "append":
        table.append(df)
    else:
        table.put_slice("on", day("11-05"), df)
    assert bag(table.read()) == bag([*ROWS, (5, day("11-05"))])


def test_recovery_registers_partitions_of_interrupted_append(
    spark, lake, table, monkeypatch
):
    crash_at_journal_write(monkeypatch, 2)
    with pytest.raises(SimulatedCrash):
        table.append(create_df(spark, SCHEMA, (5, day("11-05"))))
    spark.sql(f"ALTER TABLE {table.name} DROP PARTITION (on = '2024-11-05')")
    items(lake).recover()
    assert bag(table.read()) == bag([*ROWS, (5, day("11-05"))])


def test_staged_files_are_deleted_only_by_owning_process(spark, lake, table):
    staging_dir = Path(urlparse(lake.location).path) / "_staging"
    df = create_df(spark, SCHEMA, *BATCH)
    other_process_table = "items__batch_0123456789abcdef"
    df.write.saveAsTable(
        f"{lake.schema}.{other_process_table}",
        path=str(staging_dir / other_process_table),
    )
    lake.table("items__batch_notes").overwrite(df)

    table.delete_insert(df, ["id"])
    assert table_names(lake) == {"items", "items__batch_notes"}
    assert [path.name for path in staging_dir.iterdir()] == [other_process_table]


def test_exists_raises_for_journal_without_table(lake, table):
    missing_table = lake.table("lost", Partitioning("on"))
    missing_table.journal.put("layout", table.journal.get("layout"))
    with pytest.raises(InvalidTarget, match="are gone"):
        missing_table.exists()


def test_rejects_view_as_target(spark, lake):
    lake.create_schema()
    spark.sql(f"CREATE VIEW {lake.schema}.items AS SELECT 1 AS id")
    with pytest.raises(InvalidTarget, match="view"):
        items(lake).overwrite(create_df(spark, SCHEMA, *ROWS))


def test_does_not_overwrite_unrelated_files(spark, tmp_path):
    unrelated_file = tmp_path / "occupied" / "items" / "notes.txt"
    unrelated_file.parent.mkdir(parents=True)
    unrelated_file.write_text("keep")
    with pytest.raises(InvalidTarget, match="holds files"):
        items(Lake(spark, str(tmp_path), "occupied")).overwrite(
            create_df(spark, SCHEMA, *ROWS)
        )
    assert unrelated_file.read_text() == "keep"


def test_rejects_mismatched_partitioning_location_or_format(spark, lake):
    lake.table("items").overwrite(create_df(spark, SCHEMA, *ROWS))
    with pytest.raises(InvalidTarget, match="partitioned"):
        items(lake).delete_insert(create_df(spark, SCHEMA, *BATCH), ["id"])
    with pytest.raises(InvalidTarget, match="lies in"):
        replace(lake, root=f"{lake.root}/trial").table("items").overwrite(
            create_df(spark, SCHEMA, *BATCH)
        )
    with pytest.raises(InvalidTarget, match="stored as parquet"):
        replace(lake, table_format="orc").table("items").append(
            create_df(spark, SCHEMA, *BATCH)
        )
    assert bag(lake.table("items").read()) == bag(ROWS)


def test_staged_batch_is_isolated_from_source_changes(spark, lake, table):
    target = lake.table("target")
    with target.frozen(table.read()) as batch_df:
        table.overwrite(create_df(spark, SCHEMA))
        target.append(batch_df)
    assert bag(target.read()) == bag(ROWS)
    assert table_names(lake) == {"items", "target"}


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
    first_path = scratch_folder(spark, "work")
    second_path = scratch_folder(spark, "work")
    assert first_path != second_path and first_path.startswith(checkpoint_dir or "/")


def test_memory_table_is_cached_by_name_until_dropped(spark):
    df = create_df(spark, SCHEMA, *ROWS)
    with MemoryTable(df, "held") as cached_table:
        assert spark.catalog.isCached("held") and bag(cached_table.read()) == bag(ROWS)
    assert not spark.catalog.tableExists("held") and not df.storageLevel.useMemory


def test_insert_only_partitions_keep_existing_files(spark, table):
    files_before = {name for name in data_files(table) if "11-03" in name}
    table.delete_insert(create_df(spark, SCHEMA, *BATCH), ["id"])
    assert files_before and files_before < {
        name for name in data_files(table) if "11-03" in name
    }


def test_format_with_atomic_commits_skips_separate_append(spark, table, monkeypatch):
    monkeypatch.setattr(FileTable, "commits_at_once", True)
    monkeypatch.delattr(FileTable, "append")
    table.row_count()
    table.delete_insert(create_df(spark, SCHEMA, *BATCH), ["id"])
    assert bag(table.read()) == bag(EXPECTED_AFTER_BATCH) and table.row_count() == len(
        EXPECTED_AFTER_BATCH
    )


def test_late_correction_rewrites_one_key_range_of_large_table(spark, lake):
    table = lake.table("items", Partitioning("on", ranges=KeyRanges("id", bits=12)))
    table.overwrite(
        spark.range(120_000).withColumn(
            "on", date_add(lit(day("11-01")), expr("int(id / 60000)"))
        )
    )
    files_before = set(table.read().inputFiles())
    batch_df = create_df(
        spark,
        SCHEMA,
        (7, day("11-02")),
        *[(key, day("11-02")) for key in range(120_000, 120_100)],
    )
    assert table.read_near(batch_df.select("id")).count() == 1

    table.delete_insert(batch_df, ["id"])
    assert (
        spark.read.parquet(*set(table.read().inputFiles()) - files_before).count()
        == 4095 + 101
    )
    assert table.read().count() == 120_100 and bag(
        table.read().filter("id = 7")
    ) == bag([(7, day("11-02"))])


def test_drops_date_partition_when_all_key_ranges_are_empty(spark, lake):
    table = lake.table("items", Partitioning("on", ranges=KeyRanges("id", bits=1)))
    table.overwrite(create_df(spark, SCHEMA, *ROWS, (9, day("11-01"))))
    table.delete_insert(create_df(spark, SCHEMA, *BATCH, (9, day("11-04"))), ["id"])
    assert bag(table.read()) == bag([*EXPECTED_AFTER_BATCH, (9, day("11-04"))])
    date_partitions = {
        path.name for path in Path(urlparse(table.location).path).glob("on=*")
    }
    assert date_partitions == {"on=2024-11-01", "on=2024-11-03", "on=2024-11-04"}


@pytest.mark.parametrize("stops", [1, 2])
def test_recovery_completes_partial_append_without_duplicates(
    spark, lake, table, monkeypatch, stops
):
    original_append = FileTable.append
    original_publish = LakeTable.publish

    def append_partially_and_crash(file_table, df):
        original_append(file_table, df.filter("id IS NOT NULL"))
        raise SimulatedCrash

    def drop_partitions_and_crash(
        self, staged_df, written_partitions, emptied_partitions
    ):
        original_publish(self, staged_df.limit(0), [], written_partitions)
        raise SimulatedCrash

    with monkeypatch.context() as patch:
        patch.setattr(FileTable, "append", append_partially_and_crash)
        patch.setattr(LakeTable, "publish", drop_partitions_and_crash)
        for _ in range(stops):
            with pytest.raises(SimulatedCrash):
                table.delete_insert(create_df(spark, SCHEMA, *BATCH), ["id"], ["day"])
    assert items(lake).recover() == ["day"]
    assert bag(items(lake).read()) == bag(EXPECTED_AFTER_BATCH) and table_names(
        lake
    ) == {"items"}


@pytest.mark.parametrize("write", [1, 2, 3, 4])
def test_interrupted_rebuild_recovers_to_old_or_new_table(
    spark, lake, table, monkeypatch, write
):
    rebuilt_df = create_df(spark, "note string, on date", ("new", day("11-09")))
    crash_at_journal_write(monkeypatch, write)
    with pytest.raises(SimulatedCrash):
        table.rebuild(rebuilt_df, ["refresh"])
    spark.sql(f"DROP TABLE {table.name}")
    items(lake).recover()
    assert bag(items(lake).read()) == bag(ROWS if write == 1 else rebuilt_df)
    assert len(data_files(table)) == (4 if write == 1 else 1)


def test_tracked_row_count_is_updated_on_every_write(spark, table):
    assert table.row_count() == 4
    table.delete_insert(create_df(spark, SCHEMA, *BATCH), ["id"])
    assert table.journal.get("size") == {"rows": 5}
    table.append(create_df(spark, SCHEMA, *BATCH))
    assert table.row_count() == 8
    table.put_slice("on", day("11-04"), create_df(spark, SCHEMA))
    assert table.row_count() == 4


def test_cluster_requires_checkpoint_dir_regardless_of_data_size(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        Lake(spark, "/lake")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        semi_join(spark.range(1), spark.range(1))


@pytest.mark.parametrize(
    "layout", [Partitioning("on"), Partitioning("on", "day", KeyRanges("id"))]
)
def test_compaction_rewrites_only_partitions_with_many_small_files(spark, lake, layout):
    table = lake.table("items", layout)
    for rows in (ROWS, ROWS[1:], ROWS[2:]):
        table.append(create_df(spark, SCHEMA, *rows))
    unaffected_files = {
        name
        for name in data_files(table)
        if "=2024-11-01" in name or "=2024-11-02" in name
    }
    assert table.compact(tolerated=2, small_bytes=1) == 0 and table.row_count() == 9

    assert table.compact(tolerated=2) == 2
    assert (
        len(unaffected_files) == 3
        and unaffected_files < data_files(table)
        and len(data_files(table)) == 5
    )
    assert (
        bag(table.read()) == bag(ROWS + ROWS[1:] + ROWS[2:]) and table.row_count() == 9
    )
    assert table.compact(tolerated=2) == 0


def test_recovers_interrupted_compaction_of_unpartitioned_table(
    spark, lake, monkeypatch
):
    table = lake.table("items")
    for _ in range(2):
        table.append(create_df(spark, SCHEMA, *ROWS))
    crash_at_journal_write(monkeypatch, 2)
    with pytest.raises(SimulatedCrash):
        table.compact(tolerated=1)
    assert lake.table("items").compact(tolerated=1) == 0
    assert bag(table.read()) == bag(ROWS * 2) and len(data_files(table)) == 1


def test_batch_is_staged_only_once(spark, table, monkeypatch):
    scratch_row_counts = count_scratch_rows(monkeypatch)
    table.delete_insert(
        spark.range(2, 1002).withColumn("on", lit(day("11-04"))), ["id"]
    )
    assert sum(scratch_row_counts) == 1000 and table.read().count() == 1001


def test_recovery_does_not_repeat_completed_append(spark, lake, table, monkeypatch):
    def crash(*_):
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(LakeTable, "publish", crash)
        table.delete_insert(create_df(spark, SCHEMA, *BATCH), ["id"], ["day"])
    files_after_append = {name for name in data_files(table) if "11-03" in name}
    assert items(lake).recover() == ["day"]
    assert len(files_after_append) == 2 and files_after_append <= data_files(table)
    assert bag(items(lake).read()) == bag(EXPECTED_AFTER_BATCH) and table_names(
        lake
    ) == {"items"}


@pytest.mark.parametrize(
    "first", [day("11-01"), "2024-11-01"], ids=["as_found", "as_journaled"]
)
def test_partition_filters_match_both_columns_and_are_null_safe(spark, first):
    matched = [(day("11-01"), 1), (day("11-01"), 3), (None, 2)]
    unmatched = [(day("11-01"), 2), (day("11-02"), 1), (None, 1)]
    df = create_df(spark, "on date, part int", *matched * 2, *unmatched)
    partitions = [(first, 1), (first, 3), (None, 2)]
    assert list(map(bag, split_by_partitions(df, df.columns, partitions))) == [
        bag(matched * 2),
        bag(unmatched),
    ]
    assert bag(df.filter(in_partitions(df.columns, partitions))) == bag(matched * 2)
