"""Ingestion of raw people and joke polls: staging, surrogate keys and end-to-end loads."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadstone.operators.skew import repartition_evenly, salted_join
from loadstone.plans.polls.feeds import (
    JOKES_FEED,
    PEOPLE_FEED,
    get_accepted_records,
    deduplicate_polls,
    validate_polls,
    decode_valid_records,
)
from loadstone.plans.polls.keys import assign_surrogate_keys, look_up_ids
from loadstone.plans.polls.load import load_polls, read_with_baseline_id, replace_stage
from loadstone.queries.common import create_scratch_warehouse
from loadstone.reports.people import build_people_overview
from loadstone.sources.landing import read_table
from loadstone.tables import (
    JOKE_POLLS,
    JOKES,
    PEOPLE,
    PERSON_LOCATIONS,
    PERSON_LOGINS,
    PERSON_POLLS,
    Table,
)


def people_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all person polls into the people table and both child tables; return every person."""
    warehouse = create_scratch_warehouse(spark, standing=data_dir)
    load_polls(read_table(spark, data_dir, PERSON_POLLS), warehouse, PEOPLE_FEED)
    return build_people_overview(warehouse)


def person_locations_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load polled people and their addresses; return each address with the person's natural key."""
    return _load_child(spark, data_dir, PERSON_LOCATIONS)


def person_logins_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load polled people and their logins; return each login with the person's natural key."""
    return _load_child(spark, data_dir, PERSON_LOGINS)


def joke_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all joke polls into the jokes table and return the updated table."""
    warehouse = create_scratch_warehouse(spark, standing=data_dir)
    load_polls(read_table(spark, data_dir, JOKE_POLLS), warehouse, JOKES_FEED)
    return read_with_baseline_id(warehouse.snapshot(JOKES.group), JOKES)


def people_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten and stage records from valid person polls, with a null `user_id` placeholder."""
    polls_df = repartition_evenly(read_table(spark, data_dir, PERSON_POLLS), "poll_id")
    records_df = decode_valid_records(polls_df, PEOPLE_FEED)
    stage_df = records_df.drop("fetched_at").withColumn(
        "user_id", F.lit(None).cast("long")
    )
    return create_scratch_warehouse(spark).publish(PEOPLE_FEED.stage, stage_df)


def joke_stage_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage existing jokes, overwrite them with valid polls, then attempt an empty overwrite."""
    existing_df = read_table(spark, data_dir, JOKES).drop("id", "created_at")
    records_df = decode_valid_records(
        read_table(spark, data_dir, JOKE_POLLS), JOKES_FEED
    )
    incoming_df = records_df.drop("fetched_at", "position")

    warehouse = create_scratch_warehouse(spark)
    replace_stage(existing_df, warehouse, JOKES_FEED)
    was_replaced = replace_stage(incoming_df, warehouse, JOKES_FEED)
    replace_stage(incoming_df.limit(0), warehouse, JOKES_FEED)
    return warehouse.read(JOKES_FEED.stage) if was_replaced else incoming_df.limit(0)


def person_key_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the existing surrogate key for each polled person record by document number."""
    records_df = decode_valid_records(
        read_table(spark, data_dir, PERSON_POLLS), PEOPLE_FEED, ["id.value"]
    )
    keyed_df = look_up_ids(records_df, read_table(spark, data_dir, PEOPLE), "id_value")
    return keyed_df.withColumnRenamed("id", "user_id")


def joke_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive surrogate keys to new jokes in arrival order."""
    polls_df = deduplicate_polls(read_table(spark, data_dir, JOKE_POLLS), JOKES_FEED)
    records_df = get_accepted_records(
        validate_polls(polls_df, JOKES_FEED)
    ).withColumnRenamed("id", "joke_id")
    new_jokes_df = assign_surrogate_keys(
        records_df, read_table(spark, data_dir, JOKES), "joke_id"
    )
    return new_jokes_df.select(
        "poll_id", "id", "joke_id", F.col("fetched_at").alias("created_at")
    )


def _load_child(spark: SparkSession, data_dir: str, child_table: Table) -> DataFrame:
    warehouse = create_scratch_warehouse(spark, standing=data_dir)
    feed = replace(PEOPLE_FEED, children=(child_table,))
    load_polls(read_table(spark, data_dir, PERSON_POLLS), warehouse, feed)
    snapshot = warehouse.snapshot(PEOPLE.group)
    keys_df = snapshot.read(PEOPLE).select(F.col("id").alias("user_id"), "id_value")
    joined_df = salted_join(
        read_with_baseline_id(snapshot, child_table),
        keys_df,
        "user_id",
        "left",
        spread="id",
    )
    key_cols = ["id", "standing_id", "user_id", "id_value"]
    return joined_df.select(
        *key_cols, *(name for name in child_table.columns if name not in key_cols)
    )
