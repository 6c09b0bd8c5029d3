"""Audits of primary key, unique and foreign key constraints, which file storage does not enforce.

Each audit casts its keys to strings and counts them in a single shuffle instead of joining tables.
Partial aggregation collapses hot and null keys before the shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadstone.session import checkpoint_reliably, create_literal_df
from loadstone.sources.warehouse import Warehouse
from loadstone.tables import KEYED_TARGETS, Table

ORPHAN_KEYS = Table("orphan_keys", "stage", "orphan_keys")


class KeyConstraint(NamedTuple):
    """A uniqueness constraint on a column. If `kind` is primary, it must also be non-null."""

    table: Table
    column: str
    kind: str


class ForeignKey(NamedTuple):
    """A column of a child table whose non-null values should be primary keys of the parent."""

    child: Table
    column: str
    parent: Table


DECLARED_KEYS = (
    *(KeyConstraint(table, *table.key, "primary") for table in KEYED_TARGETS),
    *(
        KeyConstraint(table, table.natural_key, "unique")
        for table in KEYED_TARGETS
        if table.natural_key
    ),
)
DECLARED_FOREIGN_KEYS = tuple(
    ForeignKey(table, *reference)
    for table in KEYED_TARGETS
    for reference in table.foreign_keys.items()
)


def audit_keys(
    tables: Mapping[Table, DataFrame], keys: Sequence[KeyConstraint] = DECLARED_KEYS
) -> DataFrame:
    """Count total, null and duplicate rows per key constraint, and report whether it holds."""
    key_values = (
        tables[key.table].selectExpr(
            f"{index} AS position", f"string(`{key.column}`) AS value"
        )
        for index, key in enumerate(keys)
    )
    row_count = F.col("count")
    is_duplicate = F.isnotnull("value") & (row_count > 1)
    counts = (
        reduce(DataFrame.union, key_values)
        .groupBy("position", "value")
        .count()
        .groupBy("position")
        .agg(
            F.sum(row_count).alias("table_rows"),
            F.sum(F.when(F.isnull("value"), row_count)).alias("null_rows"),
            F.count_if(is_duplicate).alias("repeated_keys"),
            F.sum(F.when(is_duplicate, row_count)).alias("repeated_rows"),
        )
    )
    labels = create_literal_df(
        counts.sparkSession,
        [
            (index, key.table.name, key.column, key.kind)
            for index, key in enumerate(keys)
        ],
        "position int, table_name string, column_name string, kind string",
    )
    is_satisfied = F.expr("repeated_keys = 0 AND (kind != 'primary' OR null_rows = 0)")
    report = labels.join(counts, "position", "left").drop("position")
    return report.fillna(0).withColumn("holds", is_satisfied)


def audit_foreign_keys(
    tables: Mapping[Table, DataFrame],
    warehouse: Warehouse,
    foreign_keys: Sequence[ForeignKey] = DECLARED_FOREIGN_KEYS,
) -> DataFrame:
    """Return one row of counts per foreign key, and publish the orphaned keys as `ORPHAN_KEYS`."""

    def select_keys(index: int, table: Table, column: str, is_child: bool) -> DataFrame:
        values = tables[table].selectExpr(
            str(index), f"string(`{column}`)", str(is_child)
        )
        return values.toDF("position", "key", "is_child")

    key_values = []
    for index, (child, column, parent) in enumerate(foreign_keys):
        key_values += [
            select_keys(index, child, column, True),
            select_keys(index, parent, *parent.key, False),
        ]
    child_count = F.col("children")
    parent_count = F.col("parents")
    # Reduce to one row per orphan key, plus one row per foreign key for all its other values.
    key_counts = checkpoint_reliably(
        reduce(DataFrame.union, key_values)
        .groupBy("position", "key")
        .agg(
            F.count_if("is_child").alias("children"),
            F.count_if(~F.col("is_child")).alias("parents"),
        )
        .groupBy(
            "position", F.when(parent_count == 0, F.col("key")).alias("orphan_key")
        )
        .agg(
            F.sum(child_count).alias("child_rows"),
            F.sum(F.when(F.isnull("key"), child_count)).alias("null_keys"),
            F.sum(F.when(F.isnull("key") | (child_count == 0), parent_count)).alias(
                "childless_parents"
            ),
        )
    )
    labels = create_literal_df(
        warehouse.spark,
        [
            (index, foreign_key.child.name)
            for index, foreign_key in enumerate(foreign_keys)
        ],
        "position int, child_table string",
    )
    orphans = key_counts.filter(F.isnotnull("orphan_key")).join(labels, "position")
    warehouse.publish(
        ORPHAN_KEYS, orphans.select("child_table", "orphan_key", "child_rows")
    )

    counts = key_counts.groupBy("position").agg(
        F.sum("child_rows").alias("child_rows"),
        F.sum("null_keys").alias("null_keys"),
        F.sum(F.when(F.isnotnull("orphan_key"), F.col("child_rows"))).alias(
            "orphan_rows"
        ),
        F.count("orphan_key").alias("orphan_keys"),
        F.sum("childless_parents").alias("childless_parents"),
    )
    return labels.join(counts, "position", "left").drop("position").fillna(0)
