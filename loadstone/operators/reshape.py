"""Reshaping operators: flatten structs, explode arrays and clean column names."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loadstone.functions.names import clean_name


def flatten_structs(df: DataFrame) -> DataFrame:
    """Recursively flatten struct columns into their leaf fields, named by dotted path.

    Arrays and maps are left unchanged.
    """

    def quote_identifier(name: str) -> str:
        return "`" + name.replace("`", "``") + "`"

    def iter_leaf_exprs(
        struct: StructType, parent_path: tuple[str, ...]
    ) -> Iterator[str]:
        for field in struct.fields:
            path = (*parent_path, field.name)
            if isinstance(field.dataType, StructType):
                yield from iter_leaf_exprs(field.dataType, path)
            else:
                yield f"{'.'.join(map(quote_identifier, path))} AS {quote_identifier('.'.join(path))}"

    return df.selectExpr(*iter_leaf_exprs(df.schema, ()))


def clean_column_names(df: DataFrame) -> DataFrame:
    """Clean every column name. Raise `ValueError` if the cleaned names collide, ignoring case."""
    names = [clean_name(name) for name in df.columns]
    name_counts = Counter(name.lower() for name in names)
    colliding = [
        raw for raw, name in zip(df.columns, names) if name_counts[name.lower()] > 1
    ]
    if colliding:
        raise ValueError(f"Column names collide after cleaning: {colliding}")
    return df.toDF(*names)


def explode_with_position(
    df: DataFrame, array_col: str, position_col: str, element_col: str
) -> DataFrame:
    """Return one row per element of `array_col`, with its 1-based position in `position_col`."""
    exploded_df = df.select(
        "*", F.posexplode(array_col).alias(position_col, element_col)
    )
    return exploded_df.withColumn(position_col, F.col(position_col) + 1)


def with_pushdown_barrier(df: DataFrame, output_col: str, expr: Column) -> DataFrame:
    """Add an expensive column, blocking predicate pushdown so later filters do not recompute it.

    Spark pushes a filter below a projection by inlining the projected expressions, which can decode
    the same body many times. It cannot push a filter below the generator that produces the column.
    """
    return df.withColumn(output_col, F.explode(F.array(expr)))
