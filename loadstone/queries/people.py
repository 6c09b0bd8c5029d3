"""Profile, demographic and identity resolution reports on the people tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadstone.plans.polls.feeds import PEOPLE_FEED, decode_valid_records
from loadstone.queries.common import create_scratch_warehouse
from loadstone.reports import people
from loadstone.sources.landing import read_table
from loadstone.tables import PEOPLE, PERSON_LOCATIONS, PERSON_LOGINS, PERSON_POLLS

_PERSONS_SQL = """
addresses AS (SELECT DISTINCT ON (user_id) * FROM person_locations ORDER BY id),
logins AS (SELECT DISTINCT ON (user_id) * FROM person_logins ORDER BY id),
persons AS (
    SELECT *, CASE WHEN regexp_full_match(dob_age, '[0-9]{1,3}') THEN dob_age::INT END AS age
    FROM people
)"""


def person_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return one typed profile per person, excluding passwords and hashes."""
    input_dfs = (
        read_table(spark, data_dir, table)
        for table in (PEOPLE, PERSON_LOCATIONS, PERSON_LOGINS)
    )
    return people.publish_profiles(*input_dfs, create_scratch_warehouse(spark))


PERSON_PROFILES_SQL = rf"""
WITH {_PERSONS_SQL}
SELECT p.id, name_first, name_last, email, age, city, country, postcode,
    TRY_CAST(regexp_extract(coordinates_latitude, '^[+-]?\d+(\.\d+)?$') AS DOUBLE) AS latitude,
    TRY_CAST(regexp_extract(coordinates_longitude, '^[+-]?\d+(\.\d+)?$') AS DOUBLE) AS longitude,
    username, a.id IS NOT NULL AS has_location, l.id IS NOT NULL AS has_login
FROM persons p LEFT JOIN addresses a ON a.user_id = p.id LEFT JOIN logins l ON l.user_id = p.id
"""


def people_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count people by country, gender and age band, with subtotals."""
    locations_df = read_table(spark, data_dir, PERSON_LOCATIONS)
    return people.summarize_demographics(
        read_table(spark, data_dir, PEOPLE), locations_df
    )


PEOPLE_DEMOGRAPHICS_SQL = f"""
WITH {_PERSONS_SQL},
described AS (
    SELECT coalesce(country, 'unknown') AS c, coalesce(gender, 'unknown') AS g,
        coalesce((age - age % 10)::VARCHAR, 'unknown') AS b, age
    FROM persons p LEFT JOIN addresses a ON a.user_id = p.id
)
SELECT (3 - grouping(c) - grouping(g) - grouping(b))::INT AS level, coalesce(c, 'all') AS country,
    coalesce(g, 'all') AS gender, coalesce(b, 'all') AS age_band, count(*) AS people,
    avg(age) AS mean_age
FROM described GROUP BY ROLLUP (c, g, b)
"""


def identity_overwrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find document number collisions where a load would overwrite one person with another."""
    return people.find_conflicting_keys(*_read_identity_inputs(spark, data_dir))


def person_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group existing and polled records that refer to the same person."""
    return people.resolve_identities(*_read_identity_inputs(spark, data_dir))


def _read_identity_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, ...]:
    polls_df = read_table(spark, data_dir, PERSON_POLLS)
    return (
        decode_valid_records(
            polls_df, PEOPLE_FEED, only=["id.value", "email", "login.uuid"]
        ),
        read_table(spark, data_dir, PEOPLE),
        read_table(spark, data_dir, PERSON_LOGINS),
    )
