"""Tests for the physical plan properties that the jobs rely on at scale."""

import io
import re
from contextlib import redirect_stdout
from datetime import date

import pytest
from pyspark.sql import functions as F

from loadstone.operators.skew import salted_join
from loadstone.operators.upsert import upsert
from loadstone.plans.ledger import get_new_responses
from loadstone.plans.polls.feeds import (
    PEOPLE_FEED,
    get_accepted_records,
    validate_polls,
)
from loadstone.plans.quakes import lookups
from loadstone.plans.quakes.events import get_latest_events
from loadstone.plans.quakes.history import append_stage, read_range, versions
from loadstone.plans.quakes.responses import build_run_ledger
from loadstone.session import override_setting, get_shuffle_partitions
from loadstone.sources.filesystem import held
from loadstone.sources.landing import create_empty_df, land, read_table
from loadstone.sources.warehouse import Warehouse
from loadstone.tables import (
    PERSON_POLLS,
    QUAKE_EVENTS,
    QUAKE_LOCATIONS,
    QUAKE_RESPONSES,
    QUAKE_STAGE,
)
from tests.support.awkward_tables import write_edge_case_tables


@pytest.fixture(scope="module")
def read(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("plans")
    write_edge_case_tables(folder, seed=0)
    return lambda table: read_table(spark, str(folder), table)


def get_query_plan(rows) -> str:
    with redirect_stdout(io.StringIO()) as output:
        rows.explain("formatted")
    return output.getvalue()


def get_plan_operators(rows) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", get_query_plan(rows), re.MULTILINE)


def detail(rows, name: str) -> str:
    return re.search(rf"^{name}: (.*)$", get_query_plan(rows), re.MULTILINE)[1]


def test_bodies_are_decoded_once_and_validated_without_shuffle(read):
    ledger = build_run_ledger(read(QUAKE_RESPONSES)).filter("outcome != 'empty'")
    records = get_accepted_records(validate_polls(read(PERSON_POLLS), PEOPLE_FEED))
    for operators in map(get_plan_operators, (ledger, records)):
        assert operators.count("ArrowEvalPython") == 1
        assert "Exchange" not in operators
    assert "IsNotNull(logical_date)" in detail(ledger, "PushedFilters")


def test_latest_events_reduces_hot_keys_before_shuffle(read):
    operators = get_plan_operators(get_latest_events(read(QUAKE_STAGE)))
    assert operators.count("Exchange") == 1
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")


def test_small_upsert_does_not_shuffle_target(spark):
    target = spark.range(10**12).withColumn("value", F.lit("old"))
    assert "Exchange" not in get_plan_operators(
        upsert(target, spark.sql("SELECT 1L AS id, 'new' AS value"), ["id"])
    )


def shuffles_before_semi_join(rows, source_name: str) -> bool:
    """Return whether a `source_name` node's output is shuffled before any broadcast semi join."""

    def has_shuffled_source(node, is_shuffled: bool) -> bool:
        if (
            node.nodeName() == "BroadcastHashJoin"
            and node.joinType().toString() == "LeftSemi"
        ):
            is_shuffled = False
        is_shuffled |= node.nodeName() == "Exchange"
        children = map(node.children().apply, range(node.children().size()))
        is_source = node.nodeName() == source_name
        return (is_shuffled and is_source) or any(
            has_shuffled_source(child, is_shuffled) for child in children
        )

    return has_shuffled_source(
        rows._jdf.queryExecution().executedPlan().initialPlan(), False
    )


@pytest.fixture
def many_events(spark):
    """Yield synthetic events whose files fit the broadcast threshold but whose uncompressed ids do not."""
    df = spark.range(30_000, numPartitions=1).selectExpr(
        "format_string('event%015d', id) AS id",
        "float(5) AS mag",
        "float(1) AS latitude",
    )
    for table in (QUAKE_EVENTS, QUAKE_LOCATIONS):
        df = df.unionByName(create_empty_df(spark, table), allowMissingColumns=True)
    with override_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "256k"):
        yield held(df.withColumn("event_id", F.col("id")))


def test_large_merge_does_not_broadcast_keys(spark, many_events, tmp_path, monkeypatch):
    for table in (QUAKE_EVENTS, QUAKE_LOCATIONS):
        land(many_events, str(tmp_path), table)
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse", standing=str(tmp_path))
    df_class, operators = type(many_events), []

    def record_operators(action):
        return lambda rows: operators.extend(get_plan_operators(rows)) or action(rows)

    monkeypatch.setattr(df_class, "collect", record_operators(df_class.collect))
    monkeypatch.setattr(
        df_class, "write", property(record_operators(df_class.write.fget))
    )
    for latitude in (2.0, 3.0):
        with warehouse.load(QUAKE_LOCATIONS.group) as load:
            load.merge(
                QUAKE_LOCATIONS, many_events.withColumn("latitude", F.lit(latitude))
            )

    assert "BroadcastExchange" not in operators and "SortMergeJoin" in operators
    assert warehouse.read(QUAKE_LOCATIONS).groupBy("latitude").count().collect() == [
        (3, 30_000)
    ]


def test_lookup_does_not_broadcast_large_match_set(many_events, warehouse):
    for table in (QUAKE_EVENTS, QUAKE_LOCATIONS):
        warehouse.publish(table, many_events)
    matches = lookups.find_events(
        warehouse, lookups.BY_MAGNITUDE, lookups.magnitude_range(4, 6)
    )
    assert "BroadcastExchange" not in get_plan_operators(matches)
    assert matches.groupBy("mag", "latitude").count().collect() == [(5, 1, 30_000)]


def test_event_versions_use_at_most_five_shuffles(read):
    assert (
        get_plan_operators(versions(read(QUAKE_STAGE), ["mag", "status"])).count(
            "Exchange"
        )
        <= 5
    )


def test_new_responses_from_single_file_are_repartitioned_for_decoding(spark, read):
    responses = read(QUAKE_RESPONSES)
    for ledger in (None, responses.limit(3)):
        new_responses = get_new_responses(
            responses.coalesce(1), "request_id", {"is_new": ledger}, held
        )
        assert new_responses.select(
            F.spark_partition_id()
        ).distinct().count() == get_shuffle_partitions(spark)


def test_salted_join_with_small_table_skips_sampling_and_shuffle(spark):
    df = spark.range(10**12).selectExpr(
        "id", "IF(id < 0, 0L, raise_error('read')) AS key"
    )
    joined = salted_join(df, spark.range(1).toDF("key"), "key", spread="id")
    assert "Exchange" not in get_plan_operators(joined)


def test_salted_join_prunes_unused_columns(spark, tmp_path, as_on_a_cluster):
    spark.range(20_000).selectExpr("id", "0L AS key", "'wide' AS unused").write.parquet(
        f"{tmp_path}/rows"
    )
    joined = salted_join(
        spark.read.parquet(f"{tmp_path}/rows"),
        spark.range(1).toDF("key"),
        "key",
        spread="id",
    )
    assert "_salt" in get_query_plan(joined)
    assert "unused" not in detail(joined.select("id"), "ReadSchema")


def test_history_range_read_prunes_partitions(read, warehouse):
    append_stage(read(QUAKE_STAGE), warehouse)
    df = read_range(warehouse, date(1990, 1, 1), date(2001, 1, 1))
    assert "IN (2000,old)" in detail(df, "PartitionFilters")
    assert "LessThan(time," in detail(df, "PushedFilters")


@pytest.mark.parametrize(
    ("copy", "lookup", "bounds", "column"),
    [
        (
            lookups.BY_TIME,
            lookups.time_range,
            [date(y, 1, 1) for y in (2000, 2001, 2022)],
            "time",
        ),
        (lookups.BY_MAGNITUDE, lookups.magnitude_range, (1, 4.1, 6), "mag"),
        (lookups.BY_POSITION, lookups.bounding_box, (0, 36, 90), "latitude"),
    ],
    ids=["time", "magnitude", "position"],
)
def test_lookups_prune_partitions_and_row_groups(
    read, warehouse, copy, lookup, bounds, column
):
    warehouse.publish(copy.source, read(copy.source))
    lookups.create_lookups(warehouse, [copy])
    queries = {"lower": lookup(*bounds[:2]), "upper": lookup(*bounds[1:])}
    results = lookups.run_lookups(
        copy.read(warehouse.snapshot(copy.source.group)), queries, "name"
    )
    assert "band" in detail(results, "PartitionFilters")
    assert f"GreaterThanOrEqual({column}," in detail(results, "PushedFilters")
