"""Test that output table writes are atomic and upserts are idempotent."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from spokeflow.sources.exports import CsvTable, read_csv
from spokeflow.sources.scratch import materialize
from spokeflow.sources.tables import Table, table_name
from spokeflow.sources.upserts import UpsertTable, PartitionedTable
from tests.awkward import at
from tests.support import assert_same_rows

SCHEMA = "key int, amount bigint"


def make_amounts_df(spark, amounts_by_key: dict[int, int]):
    values_sql = ", ".join(
        f"({key}, {amount}L)" for key, amount in amounts_by_key.items()
    )
    return spark.sql(f"VALUES {values_sql}").toDF("key", "amount")


def read_sorted_rows(table: Table) -> list[tuple]:
    return sorted(table.read().collect())


def added_up(rows):
    return rows.groupBy("key").agg(F.sum("amount").alias("amount"))


def test_failed_write_leaves_table_unchanged(spark, output_dir):
    table = Table(spark, output_dir)
    table.replace(make_amounts_df(spark, {1: 10}), "first")
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.replace(
            spark.range(4).selectExpr("int(id) AS key", "1 DIV (3 - id) AS amount"),
            "broken",
        )
    assert (read_sorted_rows(table), table.labels()) == ([(1, 10)], {"first"})

    table.append(make_amounts_df(spark, {2: 20}), "second")
    reopened = Table(spark, output_dir)
    assert (read_sorted_rows(reopened), reopened.labels()) == (
        [(1, 10), (2, 20)],
        {"first", "second"},
    )


def test_replace_supports_self_referencing_query(spark, output_dir):
    table = Table(spark, output_dir)
    original_df = table.replace(make_amounts_df(spark, {1: 10}))
    (original_dir,) = table.folders()
    table.replace(original_df.withColumn("amount", F.col("amount") + 1))
    assert (original_df.collect(), read_sorted_rows(table)) == ([(1, 10)], [(1, 11)])
    assert table.obsolete_folders() == [original_dir]


def test_cache_is_written_once_and_only_when_min_rows_is_met(spark, output_dir):
    table = Table(spark, output_dir)
    assert table.read_or_build(
        lambda: make_amounts_df(spark, {1: 10}), min_rows=2
    ).collect() == [(1, 10)]
    with pytest.raises(FileNotFoundError):
        table.read()
    table.read_or_build(lambda: make_amounts_df(spark, {1: 10, 2: 20}), min_rows=2)
    assert table.read_or_build(pytest.fail).count() == 2


def test_merge_is_incremental_and_idempotent(spark, output_dir):
    table = PartitionedTable(
        spark, output_dir, SCHEMA, added_up, F.expr("int(key / 10)")
    )
    table.merge(make_amounts_df(spark, {1: 1, 11: 1, 13: 1}), "a")
    original_dirs = table.folders()
    for label in "bbc":
        table.merge(make_amounts_df(spark, {11: 1, 12: 5}), label)
    assert read_sorted_rows(table) == [(1, 1), (11, 3), (12, 10), (13, 1)]
    assert table.folders()[:2] == original_dirs
    assert sorted(spark.read.parquet(table.folders()[-1]).collect()) == [
        (11, 1),
        (12, 5),
    ]

    for label in "defghhi":
        table.merge(make_amounts_df(spark, {11: 1}), label)
    assert (read_sorted_rows(table), len(table.folders())) == (
        [(1, 1), (11, 9), (12, 10), (13, 1)],
        3,
    )
    assert table.read_partitions({0}).collect() == [(1, 1)]


class FakeDataFrame(int):
    """DataFrame stub that holds only a row count, so hundreds of merges can run without Spark jobs."""

    schema = SCHEMA

    def unionByName(self, other):
        return FakeDataFrame(self + other)


class FakeUpsertTable(UpsertTable):
    n_written = 0

    def _save(self, rows, directory):
        self.n_written += rows
        Path(directory, "tally").write_text(str(rows))

    def _load(self, directories):
        return FakeDataFrame(
            sum(int(Path(directory, "tally").read_text()) for directory in directories)
        )


def test_compaction_bounds_directory_count_and_write_amplification(spark, output_dir):
    table = FakeUpsertTable(spark, output_dir, SCHEMA, FakeDataFrame)
    max_dir_count = 0
    for batch_id in range(300):
        table.merge(FakeDataFrame(1), f"batch_{batch_id}")
        max_dir_count = max(max_dir_count, len(list(Path(output_dir).iterdir())))
    assert table.read() == 300
    assert max_dir_count <= 30 and table.n_written <= 3 * 300


def test_upsert_cleanup_preserves_directories_from_earlier_runs(spark, output_dir):
    FakeUpsertTable(spark, output_dir, SCHEMA, FakeDataFrame).merge(
        FakeDataFrame(5), "earlier_run"
    )
    table = FakeUpsertTable(spark, output_dir, SCHEMA, FakeDataFrame)
    for batch_id in range(20):
        table.merge(FakeDataFrame(1), f"batch_{batch_id}")
    assert table.read() == 25
    assert Path(table.obsolete_folders()[0]).name == "00000001-append-earlier_run"


def test_csv_input_is_splittable_unless_multiline(spark, tmp_path):
    (tmp_path / "events.csv").write_text("key,amount\n" + "1,2\n" * 5000)
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    split_df, unsplit_df = (
        read_csv(session, f"{tmp_path}/events.csv", SCHEMA, multi_line=flag)
        for flag in (False, True)
    )
    assert (split_df.rdd.getNumPartitions(), unsplit_df.rdd.getNumPartitions()) == (
        5,
        1,
    )
    assert_same_rows(split_df, unsplit_df)


def test_csv_table_round_trip_is_lossless(spark, output_dir):
    texts = [
        None,
        "",
        " padded\t",
        'a "quote"\\',
        "two\r\nlines",
        "#hash",
        "text",
        "\0",
        "\U0001f6b2",
    ]
    df = spark.createDataFrame(
        [(text, at("2022-03-27 01:30:00.000001"), 0.1 + 0.2) for text in texts],
        "text string, time timestamp_ntz, amount double",
    )
    assert_same_rows(CsvTable(spark, output_dir).replace(df), df)


def test_table_name_prevents_path_traversal():
    assert table_name("model_table", None, "../a*") == "model_table-~2e~~2e~~2f~a~2a~"


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )
