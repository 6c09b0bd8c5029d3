"""Reports on stored people: profiles, demographics, key conflicts and identity resolution."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadstone.functions.values import coalesce_unknown
from loadstone.operators.graphs import with_component_aggregates
from loadstone.operators.skew import salted_join
from loadstone.operators.statistics import with_subtotals
from loadstone.operators.upsert import get_lowest_id_per_key
from loadstone.plans.polls.load import read_with_baseline_id
from loadstone.session import checkpoint_reliably
from loadstone.sources.warehouse import Warehouse
from loadstone.tables import PEOPLE, PERSON_LOCATIONS, PERSON_LOGINS, Table

PROFILES = Table("person_profiles", PEOPLE.layer, "person_profiles")


def join_child_tables(people: DataFrame, **children: DataFrame) -> DataFrame:
    """Left join each child table to `people`, adding a `has_NAME` flag for whether a row matched.

    Each child needs `id` and `user_id` columns. If a person has several rows, the lowest id is used.
    """
    for name, child in children.items():
        columns = [
            column for column in child.columns if column not in ("id", "user_id")
        ]
        deduped = get_lowest_id_per_key(child, "user_id", columns).toDF(
            "id", f"has_{name}", *columns
        )
        people = people.join(deduped, "id", "left").withColumn(
            f"has_{name}", F.isnotnull(f"has_{name}")
        )
    return people


def build_people_overview(warehouse: Warehouse) -> DataFrame:
    """Return every stored person with their `standing_id`, location `city` and login `uuid`."""
    snapshot = warehouse.snapshot(PEOPLE.group)
    return join_child_tables(
        read_with_baseline_id(snapshot, PEOPLE),
        location=snapshot.read(PERSON_LOCATIONS).select("id", "user_id", "city"),
        login=snapshot.read(PERSON_LOGINS).select("id", "user_id", "uuid"),
    ).drop("has_location", "has_login")


def publish_profiles(
    people: DataFrame, locations: DataFrame, logins: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Publish and return `PROFILES`: one typed row per person, without password, salt or hashes."""
    address_columns = ["city", "country", "postcode"]
    joined = join_child_tables(
        people,
        location=locations.select(
            "id",
            "user_id",
            *address_columns,
            "coordinates_latitude",
            "coordinates_longitude",
        ),
        login=logins.select("id", "user_id", "username"),
    )
    profiles = joined.select(
        "id",
        "name_first",
        "name_last",
        "email",
        _parse_age().alias("age"),
        *address_columns,
        _parse_decimal("coordinates_latitude").alias("latitude"),
        _parse_decimal("coordinates_longitude").alias("longitude"),
        "username",
        "has_location",
        "has_login",
    )
    return warehouse.publish(PROFILES, profiles)


def summarize_demographics(people: DataFrame, locations: DataFrame) -> DataFrame:
    """Count people and average their ages by country, gender and decade of age, with subtotals."""
    dimensions = {
        "country": F.col("country"),
        "gender": F.col("gender"),
        "age_band": F.floor("age", -1).cast("string"),
    }
    base_aggregates = (
        join_child_tables(people, location=locations.select("id", "user_id", "country"))
        .withColumn("age", _parse_age())
        .groupBy(
            *(coalesce_unknown(value).alias(name) for name, value in dimensions.items())
        )
        .agg(
            F.count("*").alias("people"),
            F.sum("age").alias("years"),
            F.count("age").alias("ages"),
        )
    )
    mean_age = F.try_divide(F.sum("years"), F.sum("ages")).alias("mean_age")
    return with_subtotals(
        base_aggregates,
        list(dimensions),
        F.zeroifnull(F.sum("people")).alias("people"),
        mean_age,
    )


def find_conflicting_keys(
    records: DataFrame, people: DataFrame, logins: DataFrame
) -> DataFrame:
    """Find each `id_value` with multiple login uuids across polled records and stored logins."""
    person_keys = people.select(F.col("id").alias("user_id"), "id_value").dropna()
    stored = salted_join(
        logins.filter(F.isnotnull("user_id")), person_keys, "user_id", spread="id"
    )
    key_uuid_pairs = records.select(
        "id_value", F.col("login_uuid").alias("uuid")
    ).union(stored.select("id_value", "uuid"))
    existing_keys = (
        person_keys.select("id_value").distinct().withColumn("is_standing", F.lit(True))
    )
    return (
        key_uuid_pairs.dropna()
        .groupBy("id_value")
        .agg(F.count("*").alias("sightings"), F.count_distinct("uuid").alias("uuids"))
        .filter(F.col("uuids") > 1)
        .join(existing_keys, "id_value", "left")
        .fillna({"is_standing": False})
    )


def resolve_identities(
    records: DataFrame, people: DataFrame, logins: DataFrame
) -> DataFrame:
    """Group stored people and polled records connected by a document number, login or email.

    Members that share an identifier each get one edge to their lowest member id, not pairwise edges.
    """
    poll_member_id = F.concat_ws(":", F.lit("poll"), "poll_id", "position").alias(
        "member"
    )
    polled = records.select(poll_member_id, "id_value", "email", "login_uuid")
    stored = people.select(_stored_member_id("id"), "id_value", "email")
    members = checkpoint_reliably(polled.unionByName(stored, allowMissingColumns=True))

    identifiers = F.array("login_uuid", "id_value", F.lower(F.trim("email")))
    user_ids = people.select(F.col("id").alias("user_id"))
    matched_logins = salted_join(
        logins.filter(F.isnotnull("user_id")),
        user_ids,
        "user_id",
        "left_semi",
        spread="id",
    )
    match_keys = (
        members.select("member", F.posexplode(identifiers).alias("kind", "value"))
        .union(matched_logins.select(_stored_member_id("user_id"), F.lit(0), "uuid"))
        .filter(F.col("value") != "")
        .select("member", F.concat_ws(":", "kind", "value").alias("identifier"))
    )
    key_stats = match_keys.groupBy("identifier").agg(
        F.min("member").alias("least"), F.count("*").alias("claims")
    )
    edges = salted_join(
        match_keys, key_stats.filter(F.col("claims") > 1), "identifier", spread="member"
    )
    return with_component_aggregates(
        members.select("member"),
        "member",
        edges.select("member", "least"),
        totals=[F.min("member").alias("group_id"), F.count("*").alias("group_size")],
        spread="member",
    )


def _stored_member_id(id_column: str) -> Column:
    return F.concat_ws(":", F.lit("people"), id_column).alias("member")


def _parse_age() -> Column:
    text = F.col("dob_age")
    return F.when(text.rlike(r"\A[0-9]{1,3}\z"), text.try_cast("int"))


def _parse_decimal(column: str) -> Column:
    text = F.col(column)
    return F.when(text.rlike(r"\A[+-]?[0-9]+(\.[0-9]+)?\z"), text.try_cast("double"))
