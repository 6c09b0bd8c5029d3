"""Connected components and tree roots, each computed in a logarithmic number of iterations."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import closing

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadstone.operators.skew import salted_join
from loadstone.sources.filesystem import TemporaryTables, held

# Maximum number of edges that a task holds in memory at a time.
EDGES_PER_CHUNK = 1_000_000
_EDGE_COLUMNS = ("node", "other")


def connected_components(
    edges: DataFrame, edges_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Label each `node` of an undirected graph with a `component`: one of the component's nodes.

    `edges` has two integer or string columns. Each iteration sorts the edges by node, splits them
    into chunks, and contracts each component within a chunk to one representative. Representatives
    that share a node form the next iteration's graph. They are chosen by a new hash each time,
    which shrinks any graph by a constant factor (Bögeholz, Brand and Todor, "In-database connected
    component analysis", 2020). A high-degree node's edges simply span several chunks.
    """
    edges = edges.toDF(*_EDGE_COLUMNS).filter("node != other")
    with closing(TemporaryTables(edges.sparkSession)) as temp_tables:
        label_stack = []
        while not label_stack or not edges.isEmpty():
            contracted = temp_tables.hold(
                _contract_edges(edges, len(label_stack), edges_per_chunk)
            )
            label_stack.append(
                contracted.select("node", F.col("leader").alias("component"))
            )
            next_edges = contracted.select("leader", F.explode("leaders"))
            edges = next_edges.toDF(*_EDGE_COLUMNS).filter("node != other")

        labels = label_stack.pop()
        while label_stack:
            final_labels = labels.toDF("component", "final")
            labels = salted_join(
                label_stack.pop(), final_labels, "component", "left", spread="node"
            ).select("node", F.coalesce("final", "component").alias("component"))
        return held(labels)


def with_component_aggregates(
    df: DataFrame,
    node_col: str,
    edges: DataFrame,
    *,
    totals: Sequence[Column],
    spread: str,
) -> DataFrame:
    """Add to each row the aggregates `totals` over the connected component of its `node_col`.

    `spread` is a high-cardinality column used as a salt to split a giant component across tasks.
    """
    labels = connected_components(edges).toDF(node_col, "component")
    labelled_df = held(
        salted_join(df, labels, node_col, "left", spread=spread).withColumn(
            "component", F.coalesce("component", node_col)
        )
    )
    component_totals = labelled_df.groupBy("component").agg(*totals)
    return salted_join(labelled_df, component_totals, "component", spread=spread).drop(
        "component"
    )


def resolve_roots(parent_links: DataFrame) -> DataFrame:
    """Add `root_id` and `generation` (depth) to a forest given as `id` and `parent_id` rows.

    Roots have no row. Uses pointer jumping: each iteration replaces a node's known ancestor with
    that ancestor's own, doubling the distance covered.
    """
    with closing(TemporaryTables(parent_links.sparkSession)) as temp_tables:
        initial_exprs = (
            "id",
            "parent_id",
            "parent_id AS root_id",
            "1 AS generation",
            "false AS arrived",
        )
        paths = temp_tables.hold(parent_links.selectExpr(*initial_exprs))
        while not (unresolved := paths.filter(~F.col("arrived"))).isEmpty():
            next_hop = F.struct("root_id", "generation", "arrived").alias("next")
            ancestors = paths.select(F.col("id").alias("root_id"), next_hop)
            extended_paths = salted_join(
                unresolved, ancestors, "root_id", "left", spread="id"
            ).select(
                "id",
                "parent_id",
                F.coalesce("next.root_id", "root_id"),
                F.col("generation") + F.zeroifnull("next.generation"),
                F.coalesce("next.arrived", F.lit(True)),
            )
            paths = temp_tables.supersede(paths.filter("arrived").union(extended_paths))
        return held(paths.drop("arrived"))


def union_edges(
    roots: np.ndarray, sources: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Merge edges into a union-find array that maps each node to its component's smallest node."""
    while not np.array_equal(left := roots[sources], right := roots[targets]):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
    return roots


def _contract_edges(edges: DataFrame, seed: int, edges_per_chunk: int) -> DataFrame:
    """Return each `node`, its representative (`leader`) and those of all its chunks (`leaders`)."""
    sorted_edges = (
        edges.selectExpr("stack(2, node, other, other, node) AS (node, other)")
        .distinct()
        .repartitionByRange(*_EDGE_COLUMNS)
        .sortWithinPartitions("node")
        .withColumns(
            {
                f"{endpoint}_rank": F.xxhash64(F.lit(seed), endpoint)
                for endpoint in _EDGE_COLUMNS
            }
        )
    )

    def find_representatives(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return map(_find_local_representatives, _iter_chunks(batches, edges_per_chunk))

    node_type = dict(edges.dtypes)["node"]
    candidates = sorted_edges.mapInArrow(
        find_representatives, f"node {node_type}, leader {node_type}, at_home boolean"
    )
    # A node has one candidate representative per chunk, regardless of its degree.
    return candidates.groupBy("node").agg(
        F.min(F.when(F.col("at_home"), F.col("leader"))).alias("leader"),
        F.collect_set("leader").alias("leaders"),
    )


def _iter_chunks(
    batches: Iterator[pa.RecordBatch], chunk_size: int
) -> Iterator[pa.Table]:
    buffer = None
    for batch in batches:
        buffer = pa.Table.from_batches(
            [*(buffer.to_batches() if buffer else []), batch]
        )
        while len(buffer) >= chunk_size:
            yield buffer.slice(0, chunk_size)
            buffer = buffer.slice(chunk_size)
    if buffer:
        yield buffer


def _find_local_representatives(edges: pa.Table) -> pa.RecordBatch:
    """Map each node to the lowest-ranked node of its connected component within the chunk."""
    endpoints = pa.concat_arrays(
        [*edges["node"].chunks, *edges["other"].chunks]
    ).dictionary_encode()
    codes = endpoints.indices.to_numpy()
    ranks = np.empty(len(endpoints.dictionary), np.int64)
    ranks[codes] = np.concatenate([edges["node_rank"], edges["other_rank"]])
    rank_order = np.argsort(ranks)
    sources, targets = np.split(np.argsort(rank_order)[codes], 2)

    roots = union_edges(np.arange(len(rank_order)), sources, targets)
    is_source = np.zeros(len(roots), bool)
    is_source[sources] = True
    nodes = endpoints.dictionary.take(rank_order)
    return pa.record_batch(
        {"node": nodes, "leader": nodes.take(roots), "at_home": is_source}
    )
