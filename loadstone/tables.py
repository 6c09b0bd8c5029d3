"""Landing and target table definitions: schemas, primary keys and foreign keys."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field, replace

LAYERS = ("stage", "history", "fact", "detail", "joke")

# Maximum lengths, in characters, of seismic and people text columns and of the joke type.
MAX_TEXT_LENGTH = 255
MAX_JOKE_TYPE_LENGTH = 50


@dataclass(frozen=True, eq=False)
class Table:
    """A table's location, schema, keys and storage layout.

    Attributes:
        name: The table name, also used as its directory name.
        layer: The namespace the table belongs to.
        group: Tables in the same group are committed together; groups load independently.
        columns: Maps column names to SQL types. If empty, the schema comes from the written data.
        key: The primary key.
        natural_key: A unique, nullable column that identifies a row with a surrogate key.
        foreign_keys: Maps each foreign key column to the parent table it references.
        partition_by: The partition columns.
        layout: Columns that a merge sorts by before the key, so that rows that change together
            share a file. Columns found only in the parent table are stored as hidden columns.
    """

    name: str
    layer: str
    group: str
    columns: Mapping[str, str] = field(default_factory=dict, repr=False)
    key: tuple[str, ...] = ()
    natural_key: str | None = None
    foreign_keys: Mapping[str, Table] = field(default_factory=dict, repr=False)
    partition_by: tuple[str, ...] = ()
    layout: tuple[str, ...] = ()

    @property
    def ddl(self) -> str:
        """The schema as a Spark DDL string."""
        return ", ".join(
            f"`{name}` {sql_type}" for name, sql_type in self.columns.items()
        )

    @property
    def with_layout(self) -> Table:
        """The table as stored by a merge, including layout columns inherited from a parent."""
        inherited = {
            name: parent.columns[name]
            for parent in self.foreign_keys.values()
            for name in self.layout
            if name not in self.columns
        }
        return (
            replace(self, columns={**self.columns, **inherited}) if inherited else self
        )


@dataclass(frozen=True)
class QuakeField:
    """A field of the seismic feed: its CSV header name and the type it is stored as."""

    header: str
    stored_type: str

    @property
    def staged(self) -> str:
        """The column name in the staging table."""
        return self.header.lower()

    @property
    def staged_type(self) -> str:
        """The column type in the staging table, where timestamps are still strings."""
        return "double" if self.stored_type == "float" else "string"

    @property
    def stored(self) -> str:
        """The column name in the history and event tables."""
        return re.sub("([A-Z])", r"_\1", self.header).lower()


# The fields of the seismic CSV feed, in their usual order.
QUAKE_FIELDS = (
    QuakeField("time", "timestamp"),
    QuakeField("latitude", "float"),
    QuakeField("longitude", "float"),
    QuakeField("depth", "float"),
    QuakeField("mag", "float"),
    QuakeField("magType", "string"),
    QuakeField("nst", "float"),
    QuakeField("gap", "float"),
    QuakeField("dmin", "float"),
    QuakeField("rms", "float"),
    QuakeField("net", "string"),
    QuakeField("id", "string"),
    QuakeField("updated", "timestamp"),
    QuakeField("place", "string"),
    QuakeField("type", "string"),
    QuakeField("horizontalError", "float"),
    QuakeField("depthError", "float"),
    QuakeField("magError", "float"),
    QuakeField("magNst", "float"),
    QuakeField("status", "string"),
    QuakeField("locationSource", "string"),
    QuakeField("magSource", "string"),
)
QUAKE_HEADER = tuple(quake_field.header for quake_field in QUAKE_FIELDS)
_QUAKE_TYPES = {
    quake_field.stored: quake_field.stored_type for quake_field in QUAKE_FIELDS
}


def _build_quake_columns(key: str, column_names: str) -> dict[str, str]:
    column_types = {name: _QUAKE_TYPES[name] for name in column_names.split()}
    return {key: "string", **column_types, "updated_at": "timestamp"}


def _build_quake_detail_table(name: str, column_names: str) -> Table:
    return Table(
        name,
        layer="detail",
        group=QUAKE_EVENTS.group,
        columns=_build_quake_columns("event_id", column_names),
        key=("event_id",),
        foreign_keys={"event_id": QUAKE_EVENTS},
        layout=("time",),
    )


def _build_polled_columns(bigint_columns: str, string_columns: str) -> dict[str, str]:
    return {
        **dict.fromkeys(bigint_columns.split(), "bigint"),
        **dict.fromkeys(string_columns.split(), "string"),
        "created_at": "timestamp",
    }


def _build_person_child_table(name: str, string_columns: str) -> Table:
    return Table(
        name,
        layer=PEOPLE.layer,
        group=PEOPLE.group,
        columns=_build_polled_columns("id user_id", string_columns),
        key=("id",),
        natural_key="user_id",
        foreign_keys={"user_id": PEOPLE},
    )


QUAKE_RESPONSES = Table(
    "quake_responses",
    layer="landing",
    group="landing",
    columns={
        "request_id": "bigint",
        "fetched_at": "timestamp",
        "logical_date": "date",
        "probe_year": "int",
        "http_status": "int",
        "body": "string",
    },
)
_POLL_COLUMNS = {
    "poll_id": "bigint",
    "fetched_at": "timestamp",
    "http_status": "int",
    "body": "string",
}
PERSON_POLLS = Table(
    "person_polls", layer="landing", group="landing", columns=_POLL_COLUMNS
)
JOKE_POLLS = Table(
    "joke_polls", layer="landing", group="landing", columns=_POLL_COLUMNS
)

QUAKE_STAGE = Table(
    "quake_stage",
    layer="stage",
    group="quake_stage",
    columns={
        "batch_id": "bigint",
        "line_no": "int",
        "logical_date": "date",
        "loaded_at": "timestamp",
        **{quake_field.staged: quake_field.staged_type for quake_field in QUAKE_FIELDS},
    },
)
QUAKE_HISTORY = Table(
    "quake_history",
    layer="history",
    group="quake_history",
    columns={**_QUAKE_TYPES, "updated_at": "timestamp", "partition_name": "string"},
    partition_by=("partition_name",),
)

QUAKE_EVENTS = Table(
    "quake_events",
    layer="fact",
    group="quake_events",
    columns=_build_quake_columns("id", "type status time mag mag_type"),
    key=("id",),
    layout=("time",),
)
QUAKE_LOCATIONS = _build_quake_detail_table(
    "quake_locations", "latitude longitude place"
)
QUAKE_OBSERVATIONS = _build_quake_detail_table(
    "quake_observations",
    "depth nst gap dmin rms horizontal_error depth_error mag_error mag_nst",
)
QUAKE_SOURCES = _build_quake_detail_table(
    "quake_sources", "net updated location_source mag_source"
)

PEOPLE = Table(
    "people",
    layer="history",
    group="people",
    columns=_build_polled_columns(
        "id",
        "gender email phone cell nat name_title name_first name_last dob_date dob_age "
        "registered_date registered_age id_name id_value "
        "picture_large picture_medium picture_thumbnail",
    ),
    key=("id",),
    natural_key="id_value",
)
PERSON_LOCATIONS = _build_person_child_table(
    "person_locations",
    "street_number street_name city state country postcode "
    "coordinates_latitude coordinates_longitude timezone_offset timezone_description",
)
PERSON_LOGINS = _build_person_child_table(
    "person_logins", "uuid username password salt md5 sha1 sha256"
)

JOKES = Table(
    "jokes",
    layer="joke",
    group="jokes",
    columns=_build_polled_columns("id joke_id", "joke_type setup punchline"),
    key=("id",),
    natural_key="joke_id",
)

QUAKE_DETAILS = (QUAKE_LOCATIONS, QUAKE_OBSERVATIONS, QUAKE_SOURCES)
EVENT_TABLES = (QUAKE_EVENTS, *QUAKE_DETAILS)
KEYED_TARGETS = (*EVENT_TABLES, PEOPLE, PERSON_LOCATIONS, PERSON_LOGINS, JOKES)
TARGETS = (QUAKE_HISTORY, *KEYED_TARGETS)
