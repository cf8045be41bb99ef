"""Test that datasets are overwritten safely and scratch storage is accessible to executors."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import assert_true, col

from jetstrata.session import create_local_dataframe, run_concurrently
from jetstrata.sources import compaction, layer
from jetstrata.sources.filesystem import Storage
from jetstrata.sources.layer import RowCountError, expect_row_count
from jetstrata.sources.publishing import SUPERSEDED_FOLDER, publish
from jetstrata.sources.scratch import materialise, get_shared_folder, working_folder
from tests.compare import list_data_files, rows


def make_monthly_df(spark, records):
    return create_local_dataframe(spark, records, "value int, ano int, mes int")


def test_write_overwrites_existing_dataset(spark, lake):
    lake.silver.write(spark.range(5), "numbers")
    assert rows(lake.silver.write(spark.range(2), "numbers")) == [(0,), (1,)]


@pytest.mark.parametrize("name", ["", "../gold/x", "a/b", "_hidden"])
def test_path_rejects_invalid_dataset_names(lake, name):
    with pytest.raises(ValueError, match="not a dataset name"):
        lake.silver.path(name)


def test_write_can_overwrite_its_source_dataset(spark, lake):
    stored_df = lake.silver.write(spark.range(3), "numbers")
    assert rows(lake.silver.write(stored_df.filter("id > 0"), "numbers")) == [
        (1,),
        (2,),
    ]


@pytest.mark.parametrize("partition_by", [(), ("ano", "mes")])
def test_task_or_validation_failure_preserves_existing_table(spark, lake, partition_by):
    lake.gold.write(make_monthly_df(spark, [(1, 2019, 1)]), "table", partition_by)
    files_before = list_data_files(lake.folder)
    new_df = make_monthly_df(spark, [(2, 2019, 1), (3, 2019, 2)])
    with pytest.raises(Exception, match="on purpose"):
        failing_df = spark.range(9).selectExpr(
            "if(id < 8, 1, raise_error('on purpose'))", "1", "1"
        )
        lake.gold.write(new_df.union(failing_df), "table", partition_by)
    with pytest.raises(RowCountError):
        lake.gold.write(new_df, "table", partition_by, expect_row_count(1))
    assert list_data_files(lake.folder) == files_before
    assert rows(lake.gold.read("table")) == [(1, 2019, 1)]

    assert rows(
        lake.gold.write(new_df, "table", partition_by, expect_row_count(2))
    ) == rows(new_df)
    assert not {file.name for file in files_before} & {
        file.name for file in list_data_files(lake.folder)
    }


def test_failure_during_overwrite_leaves_complete_table(spark, lake, monkeypatch):
    lake.gold.write(spark.range(3), "numbers")
    failing_df = spark.range(1).selectExpr("bigint(raise_error('on purpose'))")
    monkeypatch.setattr(
        layer, "_overwriter", lambda *_: failing_df.write.mode("overwrite")
    )
    with pytest.raises(Exception, match="on purpose"):
        lake.gold.write(spark.range(5), "numbers")
    assert lake.gold.read("numbers").count() == 5


@pytest.mark.parametrize("partition_by", [(), ("ano", "mes")])
def test_registered_table_returns_new_rows_after_overwrite(spark, lake, partition_by):
    lake.gold.write(make_monthly_df(spark, [(1, 2019, 1)]), "named", partition_by)
    lake.gold.register("named")
    assert rows(spark.sql("SELECT * FROM gold.named")) == [(1, 2019, 1)]
    lake.gold.write(make_monthly_df(spark, [(2, 2020, 2)]), "named", partition_by)
    assert rows(spark.sql("SELECT * FROM gold.named")) == [(2, 2020, 2)]


def test_compaction_minimises_file_count_and_preserves_rows(spark, lake, monkeypatch):
    lake.silver.append_by_month(
        make_monthly_df(spark, [(0, 2019, 1), *[(7, 2019, 3)] * 9]), "table"
    )
    for _ in range(5):
        lake.silver.append_by_month(
            make_monthly_df(spark, [(1, 2019, 2), (2, 2019, 2)]), "table"
        )
    rows_before = rows(lake.silver.read("table"))
    files_before = list_data_files(lake.folder)
    with monkeypatch.context() as patch, pytest.raises(RowCountError):
        patch.setattr(compaction, "_in_full_files", lambda df, *_: df.distinct())
        compaction.compact_months(lake.silver, "table", file_rows=4)
    assert list_data_files(lake.folder) == files_before

    assert compaction.compact_months(lake.silver, "table", file_rows=4) == {
        (2019, 2),
        (2019, 3),
    }
    compacted_df = lake.silver.read("table")
    assert rows(compacted_df) == rows_before
    assert rows(compaction.file_stats_by_month(compacted_df).drop("ano")) == [
        (1, 1, 1, 1),
        (2, 3, 10, 4),
        (3, 3, 9, 4),
    ]
    assert len(files_before & list_data_files(lake.folder)) == 1
    assert compaction.compact_months(lake.silver, "table", file_rows=4) == set()


def test_supersede_can_read_its_target_and_archives_previous_version(spark, lake):
    stored_df = lake.silver.write(spark.range(3), "numbers")
    assert rows(lake.silver.supersede(stored_df.filter("id > 1"), "numbers")) == [(2,)]
    archived_files = list_data_files(f"{lake.silver.folder}/{SUPERSEDED_FOLDER}")
    assert spark.read.parquet(*map(str, archived_files)).count() == 3


def test_failed_supersede_leaves_files_unchanged(spark, lake):
    lake.silver.write(spark.range(3), "numbers")
    files_before = list_data_files(lake.folder)
    with pytest.raises(Exception, match="on purpose"):
        failing_df = spark.range(3).filter(
            assert_true(col("id") < 2, "on purpose").isNull()
        )
        lake.silver.supersede(failing_df, "numbers")
    assert list_data_files(lake.folder) == files_before


def test_publish_rolls_back_when_move_fails(spark, lake):
    lake.silver.write(spark.range(3), "numbers")
    with pytest.raises(Exception, match="absent"):
        publish(Storage(spark), f"{lake.folder}/absent", lake.silver.path("numbers"))
    assert lake.silver.read("numbers").count() == 3


def test_replace_months_leaves_other_partitions_unchanged(spark, lake):
    lake.gold.write_by_month(
        make_monthly_df(spark, [(1, 2019, 1), (2, 2019, 2)]), "table"
    )
    january_path = f"{lake.gold.path('table')}/ano=2019/mes=1"
    files_before = list_data_files(january_path)
    lake.gold.replace_months(make_monthly_df(spark, [(3, 2019, 2)]), "table")
    assert rows(lake.gold.read("table")) == [(1, 2019, 1), (3, 2019, 2)]
    assert list_data_files(january_path) == files_before


def test_write_by_month_drops_stale_partitions(spark, lake):
    lake.gold.write_by_month(make_monthly_df(spark, [(1, 2019, 1)]), "table")
    stored_df = lake.gold.write_by_month(
        make_monthly_df(spark, [(2, 2019, 2)]), "table"
    )
    assert rows(stored_df) == [(2, 2019, 2)]


def test_scratch_tables_use_shared_folder_and_are_deleted_on_exit(spark):
    with working_folder(spark) as folder:
        assert folder.startswith(spark.conf.get("spark.checkpoint.dir"))
        stored_df = materialise(spark.range(3), folder)
        assert stored_df.count() == 3
        assert all(folder in file for file in stored_df.inputFiles())
    assert not Path(folder).exists()


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=cluster_context))


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda divisor: results.append(6 // divisor), [0, 1, 2])
    assert sorted(results) == [3, 6]
