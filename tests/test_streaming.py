"""Tests for streaming with out-of-order data, replays and failures. The malformed lines are synthetic."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tests.support import (
    assert_matches_sql,
    bag,
    count_scratch_rows,
    data_files,
    create_df,
    spark_settings,
)
from varve.jobs import ACCOUNT_PARTITIONING, account_snapshot
from varve.loads.quarantine import get_quarantine_table
from varve.loads.summary import Summary
from varve.plans import get_reference_sql
from varve.session import materialize
from varve.sources import exports
from varve.streaming import sinks
from varve.streaming.exports import load_exports
from varve.streaming.runner import TableSink


def assert_plan_matches_sql(spark, plan, data_dir):
    result_df = plan(spark, str(data_dir))
    assert_matches_sql(
        result_df.dtypes, result_df.collect(), get_reference_sql(plan), data_dir
    )


def test_snapshot_sink_rejects_hard_deletes(lake):
    with pytest.raises(ValueError, match="hard deletes"):
        sinks.snapshot_sink(account_snapshot(lake, hard_deletes=True))


def test_loads_each_export_once_and_quarantines_malformed_lines(lake, tmp_path):
    def load():
        return load_exports(
            str(tmp_path), StructType.fromDDL("id bigint, note string"), lake, "exports"
        )

    (tmp_path / "first export+1.csv").write_text('id,note\n1,a\n1,a\n\nx,b\n2,"open\n')
    load()
    load()
    (tmp_path / "second.csv").write_text("id,note\n3,\n")
    table = load()

    first_file = "first export+1.csv"
    assert bag(table.read(), "file_name", "id", "note") == {
        (first_file, 1, "a"): 2,
        ("second.csv", 3, None): 1,
    }
    assert bag(
        get_quarantine_table(table).read(), "file_name", "line_text", "reject_reason"
    ) == bag(
        [
            (first_file, "", "empty_line"),
            (first_file, "x,b", "bad_id"),
            (first_file, '2,"open', "bad_layout"),
        ]
    )


def test_always_skips_first_line_and_quarantines_repeated_header(spark, lake, tmp_path):
    (tmp_path / "shouting.csv").write_text("ID,NOTE\n1,a\nid,note\n")
    (tmp_path / "long.csv").write_text(
        "".join(f"{row_id},b\n" for row_id in range(5000))
    )
    with spark_settings(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        table = load_exports(
            str(tmp_path), StructType.fromDDL("id bigint, note string"), lake, "exports"
        )
    assert bag(table.read(), "id", "note") == bag(
        [(1, "a"), *[(row_id, "b") for row_id in range(1, 5000)]]
    )
    assert bag(get_quarantine_table(table).read(), "line_text") == bag([("id,note",)])


def test_multipart_export_skips_only_first_line(spark, lake, tmp_path, monkeypatch):
    monkeypatch.setattr(exports, "LINES_PER_PART", 4)
    schema = StructType.fromDDL("id bigint")
    lines_df = spark.range(1, 11).selectExpr(
        "'a.csv' AS file_name", "id AS line_no", "string(id) AS line_text"
    )
    exports.land_lines(lines_df, str(tmp_path), schema)
    assert bag(
        load_exports(str(tmp_path), schema, lake, "exports").read(), "id"
    ) == bag(spark.range(2, 11))


def test_micro_batch_rewrites_only_changed_key_ranges(spark, lake):
    target = lake.table("current", ACCOUNT_PARTITIONING)
    sink = sinks.latest_row_sink(target, ["account_id"], ["edit"])
    sink(spark.range(10_000).selectExpr("id AS account_id", "5 AS edit"), 0)
    files_before = data_files(target)
    sink(
        create_df(spark, "account_id bigint, edit int", (1, 6), (5000, 5), (9000, 4)), 1
    )
    assert len(files_before) == 10 and len(files_before - data_files(target)) == 1
    assert bag(target.read().filter("edit != 5")) == bag([(1, 6)])


def test_summary_state_table_keeps_one_row_per_key(spark, lake):
    summary = Summary(lake.table("totals"), ["edit"], count="n")
    sink = sinks.retracting_sink(
        summary,
        ["id"],
        "edit",
        lambda df: df.groupBy("edit").agg(F.sum("weight").alias("n")),
    )
    for batch_id in range(3):
        sink(spark.range(50).withColumn("edit", lit(batch_id)), batch_id)
    assert (
        bag(summary.target.read()) == bag([(2, 50)])
        and summary.target.sibling("latest").read().count() == 50
    )


def test_large_micro_batch_is_staged_once_for_state_table(spark, lake, monkeypatch):
    summary = Summary(lake.table("totals"), ["edit"], count="n")
    sink = sinks.retracting_sink(
        summary,
        ["id"],
        "edit",
        lambda df: df.groupBy("edit").agg(F.sum("weight").alias("n")),
    )
    sink(spark.range(10).withColumn("edit", lit(0)), 0)
    scratch_row_counts = count_scratch_rows(monkeypatch)
    with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        sink(spark.range(5, 1005).withColumn("edit", lit(1)), 1)
    assert bag(summary.target.read()) == bag([(0, 5), (1, 1000)])
    assert sum(scratch_row_counts) < 1100


def test_micro_batch_cleans_up_scratch_files(spark, lake):
    scratch_files = []
    sink = TableSink(
        lake.table("items"),
        lambda df, _: scratch_files.extend(materialize(df, "copy").inputFiles()),
    )
    sink(spark.range(9), 0)
    assert scratch_files and not any(
        Path(urlparse(file).path).exists() for file in scratch_files
    )
