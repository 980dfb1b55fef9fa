"""Connected components for graphs of any diameter with integer node ids."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup_join
from tillhouse.storage import materialize, drop_materialized

# Maximum number of edges that a task holds in memory at a time.
EDGES_PER_CHUNK = 1_000_000


def connected_components(
    edges: DataFrame, chunk_size: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Map each connected ``node`` to its component's smallest node, ``root``. Roots are omitted.

    ``edges`` has two columns of node ids. After a local contraction within each task, this
    alternates the large-star and small-star steps of Kiveris et al. (2014) until every component is
    a star. The number of iterations is logarithmic in the longest path, and a node's neighbours
    are only ever aggregated, never collected into a list.
    """
    current_edges = _orient_edges(edges, *edges.columns).hint("rebalance", "root")
    current_edges = materialize(
        current_edges.mapInArrow(
            _make_contraction_fn(chunk_size), "node bigint, root bigint"
        )
    )
    while not _is_star_forest(current_edges):
        previous_edges = current_edges
        large_star_edges = materialize(_large_star(current_edges))
        current_edges = materialize(_small_star(large_star_edges))
        drop_materialized(previous_edges, large_star_edges)
    return current_edges


def _orient_edges(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """Direct each edge from its larger to its smaller node id and drop self-loops."""
    endpoints = [F.greatest(src, dst).cast("bigint"), F.least(src, dst).cast("bigint")]
    return (
        edges.filter(F.col(src) != F.col(dst)).select(*endpoints).toDF("node", "root")
    )


def _get_min_roots(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    joined = lookup_join(edges, _get_min_roots(edges).toDF("root", "lowest"), "root")
    return joined.select("node", F.coalesce("lowest", "root").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its smallest neighbour."""
    joined = lookup_join(edges, _get_min_roots(edges), "node")
    source_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return joined.select(
        source_node.alias("node"), F.col("lowest").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child node has exactly one root and is not itself a root."""
    endpoints = edges.unpivot([], ["node", "root"], "role", "id")
    node_stats = endpoints.groupBy("id").agg(
        F.count("*").alias("n"), F.bool_or(F.col("role") == "node").alias("child")
    )
    return node_stats.filter(F.col("child") & (F.col("n") > 1)).isEmpty()


def _make_contraction_fn(chunk_size: int):
    """Build a ``mapInArrow`` function that contracts each chunk of edges to one star per component.

    It is a closure so that executors do not need this package installed.
    """

    def contract_chunk(chunk: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(chunk)
        ids, endpoints = np.unique(
            [column.to_numpy() for column in table.columns], return_inverse=True
        )
        endpoints = endpoints.reshape(2, -1)
        root = np.arange(len(ids))
        while (root[endpoints[0]] != root[endpoints[1]]).any():
            np.minimum.at(
                root, root[endpoints].max(axis=0), root[endpoints].min(axis=0)
            )
            while (root != root[root]).any():
                root = root[root]
        is_child = ids != ids[root]
        return pa.record_batch({"node": ids[is_child], "root": ids[root][is_child]})

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk = []
        for batch in batches:
            chunk.append(batch)
            if sum(map(len, chunk)) >= chunk_size:
                yield contract_chunk(chunk)
                chunk = []
        if chunk:
            yield contract_chunk(chunk)

    return contract_partition
