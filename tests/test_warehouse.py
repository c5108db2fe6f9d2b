"""Tests for warehouse writes and table state after an interrupted write."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace
from unittest import mock
from urllib.parse import urlsplit

import pytest
from pyspark.sql.functions import lit

from skyledger.scratch import new_scratch_path
from skyledger.warehouse import FactTable, VersionedTable, Warehouse
from skyledger.warehouse.storage import find_orphaned_folders
from tests.support import make_fact_df, hour, reading, collect_sorted_rows, stopped_at


def test_replace_supports_self_overwrite_and_schema_changes(spark, warehouse):
    warehouse.replace("numbers", spark.range(3))

    write_result = warehouse.replace(
        "numbers", warehouse.read("numbers").filter("id > 0")
    )
    assert (write_result.rows, collect_sorted_rows(warehouse.read("numbers"))) == (
        2,
        [(1,), (2,)],
    )

    warehouse.replace("numbers", warehouse.read("numbers").withColumn("text", lit("a")))
    assert collect_sorted_rows(warehouse.read("numbers")) == [(1, "a"), (2, "a")]


def test_interrupted_write_leaves_table_unchanged(spark, warehouse):
    warehouse.replace("whole", spark.range(1))
    warehouse.append("grown", spark.range(1), "first")

    with stopped_at(Warehouse, "_alter"):
        warehouse.replace("whole", spark.range(5))
    with stopped_at(Warehouse, "_alter"):
        warehouse.append("grown", spark.range(5), "second")

    assert (
        collect_sorted_rows(warehouse.read("whole"))
        == collect_sorted_rows(warehouse.read("grown"))
        == [(0,)]
    )


def test_append_matches_columns_by_name_and_is_idempotent_per_load(spark, warehouse):
    warehouse.append("pairs", spark.sql("SELECT 1 AS a, 2 AS b"), "first")
    reordered_df = spark.sql("SELECT 4 AS B, 3 AS A")

    assert warehouse.append("pairs", reordered_df, "second") == 1
    assert warehouse.append("pairs", reordered_df, "second") == 0
    assert collect_sorted_rows(warehouse.read("pairs")) == [(1, 2), (3, 4)]
    with pytest.raises(ValueError, match="has the columns"):
        warehouse.append("pairs", reordered_df.drop("B"), "third")


def test_append_lists_partitions_only_for_current_load(spark, warehouse):
    warehouse.append("grown", spark.range(1), "first")

    with mock.patch.object(
        warehouse, "partitions", wraps=warehouse.partitions
    ) as partitions_spy:
        warehouse.append("grown", spark.range(1), "second")

    assert all(
        "second" in call.kwargs.values() for call in partitions_spy.call_args_list
    )


def test_bulk_load_writes_one_file_per_date(spark, warehouse):
    fact_table = FactTable(warehouse)
    fact_table.append(
        make_fact_df(spark, [reading(at=offset) for offset in range(72)]).repartition(
            8
        ),
        "first",
    )

    assert len(fact_table.stored().inputFiles()) == 3


def test_replace_rejects_managed_table(spark, warehouse):
    spark.range(2).write.saveAsTable(f"{warehouse.schema}.foreign")

    with pytest.raises(ValueError, match="not an external table"):
        warehouse.replace("foreign", spark.sql("SELECT 'a' AS other"))
    assert warehouse.read("foreign").count() == 2


@pytest.mark.parametrize("name", ["a`b", "../up", "two words", ""])
def test_unsafe_names_are_rejected(spark, warehouse, name):
    with pytest.raises(ValueError):
        warehouse.replace(name, spark.range(1))
    with pytest.raises(ValueError):
        warehouse.append("numbers", spark.range(1), name)


def test_reading_fact_table_by_date_prunes_partitions(spark, warehouse):
    fact_table = FactTable(warehouse)
    fact_table.append(
        make_fact_df(spark, [reading(at=offset) for offset in (0, 23, 24, 2000, None)]),
        "first",
    )
    for file_uri in fact_table.stored().inputFiles():
        if "fact_date=2025-03-09" not in file_uri:
            # Corrupt the other partitions' files so the test fails if they are read.
            Path(urlsplit(file_uri).path).write_bytes(b"not Parquet")

    assert collect_sorted_rows(
        fact_table.on_dates([date(2025, 3, 9)]), "validdate"
    ) == [(hour(0),), (hour(23),)]
    assert fact_table.on_dates([]).isEmpty()


def test_only_unreferenced_folders_are_listed_as_orphaned(spark, warehouse):
    first_write = warehouse.replace("numbers", spark.range(3))
    warehouse.replace("numbers", spark.range(0))
    warehouse.append("grown", spark.range(3), "first")
    versioned_table = VersionedTable(warehouse, "log", ["id", "day"])
    versioned_table.put(spark.range(2).withColumn("day", lit("a")))
    warehouse.note("topic", "entry")

    assert collect_sorted_rows(find_orphaned_folders(warehouse), "folder") == [
        (first_write.folder,)
    ]


def test_scratch_path_is_under_session_checkpoint_dir(spark):
    assert new_scratch_path(spark, "stage").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(sparkContext=spark_context, conf={}), "stage")
