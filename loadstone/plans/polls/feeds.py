"""Definitions of the two JSON feeds, and functions to decode, validate and flatten their polls."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadstone.functions.names import clean_name
from loadstone.functions.values import (
    successful_response_body,
    has_duplicates,
    request_failed,
    too_long,
)
from loadstone.operators.reshape import (
    clean_column_names,
    with_pushdown_barrier,
    explode_with_position,
    flatten_structs,
)
from loadstone.plans.ledger import LOADED, build_ledger_table
from loadstone.sources.json_bodies import JsonFormat, Leaf
from loadstone.tables import (
    JOKE_POLLS,
    MAX_JOKE_TYPE_LENGTH,
    JOKES,
    PEOPLE,
    PERSON_LOCATIONS,
    PERSON_LOGINS,
    PERSON_POLLS,
    MAX_TEXT_LENGTH,
    Table,
)

# The columns that sort records in arrival order.
RECORD_ORDER = ("fetched_at", "poll_id", "position")


@dataclass(frozen=True, eq=False)
class PollFeed:
    """A JSON endpoint and its target tables.

    Attributes:
        name: The feed's name, also used as its table group.
        landing: The landing table of raw polls.
        lands_twice: Whether the landing table may contain duplicate polls.
        marker: A substring that every valid response body contains.
        format: The schema of a response body.
        limited: The leaf fields whose target columns hold at most `limit` characters.
        limit: The maximum length of the `limited` fields.
        key_leaf: The leaf field that holds a record's natural key.
        renames: Mapping of staging to target column names, where the two differ.
        parent: The table with one row per key.
        children: The tables whose rows reference the parent's surrogate id.
    """

    name: str
    landing: Table
    lands_twice: bool
    marker: str
    format: JsonFormat
    limited: tuple[str, ...]
    limit: int
    key_leaf: str
    renames: Mapping[str, str]
    parent: Table
    children: tuple[Table, ...] = ()

    @property
    def key(self) -> str:
        """The parent table's natural key column, populated from `key_leaf`."""
        return self.parent.natural_key

    @property
    def stage(self) -> Table:
        """The staging table, holding the flattened records of the last load."""
        return Table(f"{self.name}_stage", "stage", self.name)

    @property
    def ledger(self) -> Table:
        """The table of processed polls, with each poll's outcome and, if rejected, its body."""
        return build_ledger_table(f"{self.name}_ledger", self.name, self.landing)

    @property
    def arrivals(self) -> Table:
        """The table of each key's first and last arrival, used to handle late-arriving polls."""
        return Table(
            f"{self.name}_arrivals",
            "stage",
            self.name,
            key=(self.key,),
            layout=("first_arrival",),
        )

    def orphans(self, child: Table) -> Table:
        """Return the table listing the `id` and foreign key of each orphaned row in `child`."""
        columns = {name: child.columns[name] for name in ("id", child.natural_key)}
        return Table(f"{child.name}_orphans", "stage", self.name, columns=columns)


# The leaf field paths of a person record.
_PERSON_LEAVES = """
    gender email phone cell nat
    name.title name.first name.last
    dob.date dob.age
    registered.date registered.age
    id.name id.value
    picture.large picture.medium picture.thumbnail
    location.street.number location.street.name
    location.city location.state location.country location.postcode
    location.coordinates.latitude location.coordinates.longitude
    location.timezone.offset location.timezone.description
    login.uuid login.username login.password login.salt login.md5 login.sha1 login.sha256
""".split()

PEOPLE_FEED = PollFeed(
    name=PEOPLE.group,
    landing=PERSON_POLLS,
    lands_twice=False,
    marker="results",
    format=JsonFormat(
        tuple(Leaf(path, (str, int)) for path in _PERSON_LEAVES), "results"
    ),
    limited=tuple(_PERSON_LEAVES),
    limit=MAX_TEXT_LENGTH,
    key_leaf="id.value",
    renames={
        clean_name(path): clean_name(path.partition(".")[2])
        for path in _PERSON_LEAVES
        if path.startswith(("location.", "login."))
    },
    parent=PEOPLE,
    children=(PERSON_LOCATIONS, PERSON_LOGINS),
)

JOKES_FEED = PollFeed(
    name=JOKES.group,
    landing=JOKE_POLLS,
    lands_twice=True,
    marker="setup",
    format=JsonFormat(
        (Leaf("id", (int,)), Leaf("type"), Leaf("setup"), Leaf("punchline"))
    ),
    limited=("type",),
    limit=MAX_JOKE_TYPE_LENGTH,
    key_leaf="id",
    renames={"id": "joke_id", "type": "joke_type"},
    parent=JOKES,
)

POLL_FEEDS = {feed.name: feed for feed in (PEOPLE_FEED, JOKES_FEED)}


def deduplicate_polls(polls: DataFrame, feed: PollFeed) -> DataFrame:
    """Deduplicate polls by `poll_id` if the feed can land duplicates."""
    return polls.dropDuplicates(["poll_id"]) if feed.lands_twice else polls


def validate_polls(unique_polls: DataFrame, feed: PollFeed) -> DataFrame:
    """Add `records` and `outcome` (`loaded` or a rejection reason) to each deduplicated poll."""
    decoded_polls = feed.format.with_records(
        unique_polls, body=successful_response_body()
    )
    return with_pushdown_barrier(decoded_polls, "outcome", _outcome(feed)).drop("fault")


def flatten_records(decoded_polls: DataFrame) -> DataFrame:
    """Return one row per record, with its arrival order columns and cleanly named leaf fields."""
    records = explode_with_position(decoded_polls, "records", "position", "record")
    return clean_column_names(
        flatten_structs(records.select(*RECORD_ORDER, "record.*"))
    )


def decode_valid_records(
    polls: DataFrame, feed: PollFeed, only: Collection[str] | None = None
) -> DataFrame:
    """Decode polls into flattened records, skipping duplicate, failed and malformed polls.

    Pass `only` to decode just the named leaf fields.
    """
    successful_polls = deduplicate_polls(polls.filter(~request_failed()), feed)
    return flatten_records(feed.format.with_records(successful_polls, only))


def get_accepted_records(validated_polls: DataFrame) -> DataFrame:
    """Return the flattened records of the polls that passed validation."""
    return flatten_records(validated_polls.filter(F.col("outcome") == LOADED))


@cache
def _outcome(feed: PollFeed) -> Column:
    length_limited_values = F.concat(*(f"records.{path}" for path in feed.limited))
    return (
        F.when(request_failed(), "failed")
        .when(~has_marker(feed), "no_marker")
        .when(F.isnotnull("fault"), F.col("fault"))
        .when(
            F.exists(length_limited_values, lambda text: too_long(text, feed.limit)),
            "too_long",
        )
        .when(has_duplicates(F.col(f"records.{feed.key_leaf}")), "repeated_key")
        .otherwise(LOADED)
    )


def has_marker(feed: PollFeed) -> Column:
    """True if `body` contains the feed's marker anywhere; never null."""
    return F.coalesce(F.col("body").contains(feed.marker), F.lit(False))
