"""Connected components of graphs and of grid cells.

Each task computes the components of its own partition of the edges. Where partitions assign a node different
roots, those roots become the edges of a much smaller graph, which is solved recursively. The root of a set is its
node with the smallest hash, re-salted at every level, so the graph shrinks by a constant factor per level
regardless of its shape (randomised contraction; Bögeholz, Brand and Todor 2020).
"""

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct, to_json

from fieldobs.sources.scratch import materialize

LINKS_PER_TASK = 100_000


def connected_components(
    edges: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Return ``node`` and ``component`` for each node in an edge list with string or numeric columns ``a`` and ``b``.

    The component ID is an arbitrary one of its nodes. Add a self-loop to include an isolated node.
    """
    return _label_components(edges.select("a", "b"), links_per_task, level=0)


def connected_cells(
    cells: DataFrame, within: Sequence[str] = (), links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Add a ``component`` ID to distinct cells (``n``, ``e``), using 8-connectivity (shared sides or corners).

    Cells are connected only if they have the same values in the ``within`` columns.
    """
    node_id = to_json(struct(*within, "n", "e"))
    nodes = materialize(cells.withColumn("node", node_id))
    offsets = (
        "array(struct(0, 0), struct(0, 1), struct(1, -1), struct(1, 0), struct(1, 1))"
    )
    edges = (
        nodes.selectExpr(
            "node AS a", *within, "n", "e", f"inline({offsets}) AS (north, east)"
        )
        .selectExpr("a", *within, "n + north AS n", "e + east AS e")
        .select("a", node_id.alias("b"))
        .join(nodes.selectExpr("node AS b"), "b", "left_semi")
    )
    return nodes.join(connected_components(edges, links_per_task), "node").drop("node")


def _label_components(edges: DataFrame, links_per_task: int, level: int) -> DataFrame:
    edges = materialize(edges)
    num_tasks = math.ceil(edges.count() / links_per_task)
    if num_tasks == 0:
        return edges.toDF("node", "component")
    partitioned = (
        edges.repartition(1)
        if num_tasks == 1
        else edges.repartitionByRange(num_tasks, "a", "b")
    )
    hashed = partitioned.selectExpr(
        "a", "b", f"xxhash64({level}, a) AS a_hash", f"xxhash64({level}, b) AS b_hash"
    )
    node_type = dict(edges.dtypes)["a"]
    local_roots = materialize(
        hashed.mapInArrow(
            _make_partition_merger(), f"node {node_type}, leader {node_type}"
        )
    )
    if num_tasks == 1:
        return local_roots.selectExpr("node", "leader AS component")

    labels = materialize(
        local_roots.groupBy("node").agg(
            expr(f"min_by(leader, xxhash64({level}, leader)) AS label")
        )
    )
    contracted = (
        local_roots.join(labels.selectExpr("node", "label AS a"), "node")
        .select("a", "leader")
        .distinct()
        .join(labels.selectExpr("node AS leader", "label AS b"), "leader")
        .filter("a <> b")
        .select("a", "b")
        .distinct()
    )
    components = _label_components(contracted, links_per_task, level + 1).selectExpr(
        "node AS label", "component"
    )
    return labels.join(components, "label", "left").selectExpr(
        "node", "coalesce(component, label) AS component"
    )


def _make_partition_merger() -> (
    Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]
):
    """Build the per-partition union-find function. It is nested so executors don't need this package installed."""

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (batches := list(batches)):
            return
        edges = pa.concat_batches(batches)
        endpoints = pa.concat_arrays([edges["a"], edges["b"]]).dictionary_encode()
        node_indices = endpoints.indices.to_numpy()
        hashes = np.empty(len(endpoints.dictionary), np.int64)
        hashes[node_indices] = np.concatenate([edges["a_hash"], edges["b_hash"]])
        hash_order = np.argsort(hashes)
        a, b = np.argsort(hash_order)[node_indices].reshape(2, -1)

        parent = np.arange(len(hash_order))
        while (parent[a] != parent[b]).any():
            np.minimum.at(
                parent,
                np.maximum(parent[a], parent[b]),
                np.minimum(parent[a], parent[b]),
            )
            while (parent != parent[parent]).any():
                parent = parent[parent]
        nodes = endpoints.dictionary.take(hash_order)
        yield pa.record_batch({"node": nodes, "leader": nodes.take(parent)})

    return merge_partition
