"""Repartitioning and salted joins that mitigate data skew from hot keys or uneven files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadstone.session import fits_broadcast, get_shuffle_partitions
from loadstone.sources.filesystem import held

SAMPLE_FRACTION = 0.01
# A key gets one salt per this many rows, capped at the number of shuffle partitions.
ROWS_PER_SALT = 2_000


def repartition_evenly(rows: DataFrame, key: str) -> DataFrame:
    """Hash-partition `rows` by a unique `key`, ahead of work that costs far more than the shuffle.

    The partition count is explicit so that AQE does not coalesce partitions by their size in bytes.
    """
    return rows.repartition(get_shuffle_partitions(rows.sparkSession), key)


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    how: str = "inner",
    *,
    spread: str,
    salts: DataFrame | None = None,
    strategy: str | None = None,
) -> DataFrame:
    """Join `rows`, which may have hot keys (including null), to a `table` with few rows per key.

    A hot key's rows are salted by the `spread` column, and its rows in `table` are replicated for
    each salt. `salts` comes from `compute_salt_counts`. If omitted, it is estimated from a sample
    of `rows`. Salting only affects partitioning, so the result equals that of a plain join.
    `strategy` is a join hint, such as `merge`. Without one, a `table` within the session's
    broadcast threshold is broadcast instead, which avoids shuffling `rows` and needs no salts.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"A {how} join would repeat unmatched rows of the salted table"
        )

    def join_with_hint(left: DataFrame, right: DataFrame, *keys: str) -> DataFrame:
        return left.join(right.hint(strategy) if strategy else right, list(keys), how)

    if strategy is None and fits_broadcast(table):
        return join_with_hint(rows, F.broadcast(table), key)
    if salts is None:
        sample = rows.select(F.xxhash64(key).alias("hashed")).sample(
            SAMPLE_FRACTION, seed=0
        )
        salts = held(compute_salt_counts(sample, F.count("*") / SAMPLE_FRACTION))
        if salts.isEmpty():
            return join_with_hint(rows, table, key)

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = df.withColumn("_hashed", F.xxhash64(key)).join(
            salts, "_hashed", "left"
        )
        return with_salt_counts.withColumn("_salt", salt).drop("_hashed", "_salts")

    num_salts = F.coalesce("_salts", F.lit(1))
    # The partition id spreads out duplicate rows. Unlike a random salt, it is stable on retry.
    row_salt = F.pmod(F.xxhash64(spread, "_origin"), num_salts)
    all_salts = F.explode(F.sequence(F.lit(0).cast("long"), num_salts - 1))
    salted_df = with_salt(rows.withColumn("_origin", F.spark_partition_id()), row_salt)
    return join_with_hint(salted_df, with_salt(table, all_salts), key, "_salt").drop(
        "_origin", "_salt"
    )


def compute_salt_counts(hashed_keys: DataFrame, size: Column) -> DataFrame:
    """Return the number of salts for each hot key, as a table that several joins can share.

    `hashed_keys` has the column `hashed`, the `xxhash64` of a join key, and the aggregate `size`
    gives that key's row count. Materialise the result before use, so that Spark broadcasts it if
    it is small enough.
    """
    max_salts = F.lit(get_shuffle_partitions(hashed_keys.sparkSession))
    num_salts = F.least(F.floor(size / ROWS_PER_SALT), max_salts).alias("_salts")
    return (
        hashed_keys.groupBy(F.col("hashed").alias("_hashed"))
        .agg(num_salts)
        .filter("_salts > 1")
    )
