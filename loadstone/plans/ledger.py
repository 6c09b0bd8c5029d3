"""Batch tracking shared by all loads: finding unprocessed batches and recording their outcomes.

A ledger is a table with one row per processed batch. It is committed together with the rows of
those batches, which makes loads idempotent.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadstone.functions.values import any_of
from loadstone.operators.skew import repartition_evenly
from loadstone.tables import Table

LOADED = "loaded"


@dataclass(frozen=True)
class LoadResult:
    """Summary of one load.

    Attributes:
        outcomes: The number of newly processed batches per outcome.
        merged_rows: The number of rows upserted into each of the feed's keyed tables.
    """

    outcomes: Counter[str]
    merged_rows: int = 0


def build_ledger_table(name: str, group: str, landing_table: Table) -> Table:
    """Define a ledger: the landing columns plus `outcome`. Only rejected batches keep `body`."""
    return Table(
        name, "stage", group, columns={**landing_table.columns, "outcome": "string"}
    )


def find_unprocessed(
    responses: DataFrame, key: str, ledgers: Mapping[str, DataFrame | None]
) -> DataFrame:
    """Return the responses whose `key` is missing from at least one ledger.

    Adds a column named after each ledger that is true if the response is missing from it. Pass
    None for a ledger not yet written. Each ledger is first filtered to the responses' keys, so it
    is not shuffled when those can be broadcast.
    """
    keys = responses.select(key)
    for name, ledger in ledgers.items():
        if ledger is None:
            responses = responses.withColumn(name, F.lit(True))
        else:
            processed = ledger.join(keys, key, "left_semi").select(
                key, F.lit(False).alias(name)
            )
            responses = responses.join(processed, key, "left").fillna({name: True})
    return responses.filter(any_of(map(F.col, ledgers)))


def get_new_responses(
    responses: DataFrame,
    key: str,
    ledgers: Mapping[str, DataFrame | None],
    materialise: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Like `find_unprocessed`, but avoid scanning previously loaded response bodies.

    Spark estimates a filtered table at its unfiltered size, so the keys are materialised to expose
    their true size. Ids increase as responses land, so filtering on the lowest new id skips old
    files. New responses are clustered in a few files, so they are repartitioned to spread decoding
    across all tasks.
    """
    if not responses.inputFiles() or any(ledger is None for ledger in ledgers.values()):
        return repartition_evenly(find_unprocessed(responses, key, ledgers), key)
    new_keys = materialise(
        find_unprocessed(materialise(responses.select(key).distinct()), key, ledgers)
    )
    min_new_key = new_keys.agg(F.min(key)).first()[0]
    return repartition_evenly(
        responses.filter(F.col(key) >= F.lit(min_new_key)).join(new_keys, key), key
    )


def count_outcomes(batches: DataFrame) -> Counter[str]:
    """Count batches by `outcome`. A feed has few distinct outcomes, so collecting is safe."""
    return Counter(dict(batches.groupBy("outcome").count().collect()))
