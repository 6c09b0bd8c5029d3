"""Tests for warehouse guarantees: atomic loads, minimal file rewrites and idempotent bootstrap."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from loadstone.plans.bootstrap import seed_empty_tables, create_missing_tables
from loadstone.sources.warehouse import Warehouse
from loadstone.tables import JOKES, KEYED_TARGETS, LAYERS, PEOPLE, TARGETS, Table
from tests.support.rows import make_df, to_sorted_tuples, write_table

FIRST = Table(
    "first", "fact", "pair", columns={"id": "bigint", "value": "string"}, key=("id",)
)
SECOND = Table("second", "fact", "pair")


def test_aborted_load_commits_no_writes(spark, warehouse):
    warehouse.publish(FIRST, make_df(spark, FIRST, [{"id": 1, "value": "old"}]))
    with pytest.raises(RuntimeError, match="stopped"), warehouse.load("pair") as load:
        load.merge(FIRST, make_df(spark, FIRST, [{"id": 1, "value": "new"}]))
        load.replace(SECOND, spark.range(1))
        assert to_sorted_tuples(load.read(FIRST)) == [(1, "new")]
        raise RuntimeError("stopped")

    assert to_sorted_tuples(warehouse.read(FIRST)) == [(1, "old")]
    assert not warehouse.snapshot("pair").has(SECOND)


def test_reader_keeps_snapshot_when_data_and_schema_are_replaced(spark, warehouse):
    original_df = warehouse.publish(SECOND, spark.range(2))
    warehouse.publish(SECOND, spark.sql("SELECT 'other' AS name"))
    assert to_sorted_tuples(original_df) == [(0,), (1,)]
    assert warehouse.read(SECOND).first().asDict() == {"name": "other"}


def test_second_commit_of_concurrent_loads_fails(spark, warehouse):
    with pytest.raises(FileExistsError), warehouse.load("pair") as stale_load:
        warehouse.publish(SECOND, spark.range(1))
        stale_load.replace(SECOND, spark.range(5))
    assert warehouse.read(SECOND).count() == 1


def test_load_cannot_write_to_another_group(spark, warehouse):
    with pytest.raises(ValueError, match="cannot write"), warehouse.load(
        "other"
    ) as load:
        load.append(SECOND, spark.range(1))


def test_materialized_files_are_deleted_when_load_ends(spark, warehouse):
    with warehouse.load("pair") as load:
        materialized_file = Path(
            urlparse(load.hold(spark.range(1)).inputFiles()[0]).path
        )
        assert materialized_file.exists()
    assert not materialized_file.parent.exists()


@pytest.mark.parametrize(("changed", "rewritten"), [([5, 1_000], 1), ([1_000], 0)])
def test_small_merge_rewrites_only_affected_files(spark, tmp_path, changed, rewritten):
    warehouse = Warehouse(spark, str(tmp_path / "name with spaces"))
    before = warehouse.publish(
        FIRST, spark.range(100, numPartitions=10).withColumn("value", F.lit("old"))
    )
    with warehouse.load("pair") as load:
        load.merge(
            FIRST,
            make_df(spark, FIRST, ({"id": key, "value": "new"} for key in changed)),
        )

    after = warehouse.read(FIRST)
    assert len(set(before.inputFiles()) - set(after.inputFiles())) == rewritten
    expected = dict.fromkeys(range(100), "old") | dict.fromkeys(changed, "new")
    assert to_sorted_tuples(after) == sorted(expected.items())


def test_incremental_merges_compact_small_files(spark, warehouse):
    for ids in (range(800), *([key] for key in range(800, 805))):
        with warehouse.load("pair") as load:
            load.merge(FIRST, make_df(spark, FIRST, ({"id": key} for key in ids)))
    assert warehouse.read(FIRST).count() == 805
    assert len(warehouse.read(FIRST).inputFiles()) == 9


def test_snapshot_resolves_latest_commit(warehouse):
    for version in range(20):
        assert warehouse.snapshot("pair").record.number == version
        with warehouse.load("pair") as load:
            load.record.followed["other"] = version


def test_bootstrap_is_idempotent_and_preserves_existing_data(
    spark, warehouse, tmp_path
):
    for table in KEYED_TARGETS:
        write_table(tmp_path, table, [{"id": 1}] if table in (JOKES, PEOPLE) else [])
    warehouse.publish(JOKES, make_df(spark, JOKES, [{"id": 2}]))
    for _ in range(2):
        create_missing_tables(warehouse)
        seed_empty_tables(warehouse, str(tmp_path))

    assert all(Path(warehouse.root, layer).is_dir() for layer in LAYERS)
    assert all(warehouse.snapshot(table.group).has(table) for table in TARGETS)
    assert to_sorted_tuples(warehouse.read(JOKES), "id") == [(2,)]
    assert to_sorted_tuples(warehouse.read(PEOPLE), "id") == [(1,)]
