"""Check that stored tables are updated through atomic commits."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from plenaria.sources.store import (
    StoredTable,
    get_current_snapshot,
    publish_tables,
    read_output,
)
from tests.support import collect_sorted


def rows(spark, *values):
    return spark.createDataFrame(list(values), "key STRING, value INT").coalesce(1)


def add_failing_column(df):
    return df.withColumn("value", raise_error("made to fail").cast("int"))


def test_repeated_commit_number_replaces_earlier_commit(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path / "table"))
    assert not table.exists()
    table.add(rows(spark, ("a", 1)))
    table.add(rows(spark, ("a", 2), ("b", 2)), number=2)
    table.add(rows(spark, ("a", 3)), number=2)
    assert collect_sorted(table.read()) == [("a", 1), ("a", 3)]


def test_upsert_keeps_latest_row_per_key_before_and_after_compaction(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path / "with space, 100%"), key=["key"])
    table.replace(rows(spark, ("a", 1), ("b", 1), (None, 1)))
    table.add(rows(spark, ("a", 2), (None, 2)))
    table.add(rows(spark, ("a", 3), ("c", 3)))
    assert collect_sorted(table.read()) == [(None, 2), ("a", 3), ("b", 1), ("c", 3)]
    table.compact()
    assert len({file.rpartition("/")[0] for file in table.read().inputFiles()}) == 1
    table.add(rows(spark, ("b", 4)))
    assert collect_sorted(read_output(spark, table.path)) == [
        (None, 2),
        ("a", 3),
        ("b", 4),
        ("c", 3),
    ]


@pytest.mark.parametrize("key", [[], ["key"]])
def test_small_commits_are_merged_without_rewriting_large_commit(spark, tmp_path, key):
    table = StoredTable(spark, str(tmp_path), key)
    table.add(spark.range(5000).selectExpr("md5(string(id)) AS key", "0 AS value"))
    large_commit_files = set(table.read().inputFiles())
    for value in (2, 3, 4):
        table.add(rows(spark, ("a", value)))
    table.merge_recent()
    table.add(rows(spark, ("a", 4)), number=4)
    table.add(rows(spark, ("b", 5)))
    appended_rows = [] if key else [("a", 2), ("a", 3)]
    assert collect_sorted(table.read().filter("value > 0")) == [
        *appended_rows,
        ("a", 4),
        ("b", 5),
    ]
    files = {file for file in table.read().inputFiles() if str(tmp_path) in file}
    assert large_commit_files < files and len(files - large_commit_files) == 2


def test_table_can_be_overwritten_with_rows_derived_from_itself(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.replace(rows(spark, ("a", 1), ("b", 2)))
    table.replace(table.read().filter("value > 1"))
    assert collect_sorted(table.read()) == [("b", 2)]


def test_failed_publish_preserves_previous_snapshot(spark, tmp_path):
    old_df = rows(spark, ("a", 1))
    new_df = rows(spark, ("a", 2))
    publish_tables(spark, str(tmp_path), {"first": old_df, "second": old_df})
    with pytest.raises(PySparkException, match="made to fail"):
        publish_tables(
            spark,
            str(tmp_path),
            {"first": new_df, "second": add_failing_column(new_df)},
        )
    assert collect_sorted(read_output(spark, f"{tmp_path}/first")) == [("a", 1)]
    publish_tables(spark, str(tmp_path), {"first": new_df, "second": new_df})
    assert collect_sorted(read_output(spark, f"{tmp_path}/first")) == [("a", 2)]


def test_replace_preserves_unrelated_files_in_output_dir(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    for value in (1, 2):
        StoredTable(spark, str(tmp_path)).replace(rows(spark, ("a", value)))
    assert (tmp_path / "notes.txt").read_text() == "mine"


def test_reading_missing_snapshot_or_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="nothing has been stored"):
        get_current_snapshot(spark, str(tmp_path))
    publish_tables(spark, str(tmp_path), {"other": rows(spark, ("a", 1))})
    with pytest.raises(FileNotFoundError, match="no table"):
        read_output(spark, f"{tmp_path}/missing")
