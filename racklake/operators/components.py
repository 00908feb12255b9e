"""Connected components for graphs too large to fit in a single task."""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from racklake.operators.joins import Lookup
from racklake.sources.workspace import written


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, identified by a representative node.

    ``edges`` must have non-null ``left`` and ``right`` columns of numeric, string or binary type.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each iteration merges every node
    into the neighbour with the smallest hash. This removes a constant fraction of the nodes, so
    even a long chain converges in a logarithmic number of iterations. Nodes connected within one
    Arrow batch are treated as neighbours, so co-located edges converge even faster.
    """
    node_type = edges.schema["left"].dataType.simpleString()
    edges, labels = written(edges.select("left", "right")), None
    for seed in count():
        priorities = (
            F.xxhash64(F.lit(seed), side).alias(f"{side}_hash")
            for side in edges.columns
        )
        roots = Lookup.of(
            edges.select("left", "right", *priorities)
            .mapInArrow(
                _find_local_roots,
                f"node {node_type}, leader {node_type}, priority long",
            )
            .groupBy("node")
            .agg(F.min(F.struct("priority", "leader"))["leader"].alias("leader"))
        )
        if labels is None:
            labels = roots.rows.toDF("node", "component")
        else:
            labels = written(_relabel_with_roots(labels, "component", roots))
        edges = _relabel_with_roots(
            _relabel_with_roots(edges, "left", roots), "right", roots
        )
        edges = edges.filter(F.col("left") != F.col("right"))
        if edges.isEmpty():
            return labels.select("node", "component")
        edges = written(edges.select("left", "right").distinct())


def min_component_labels(
    left: np.ndarray, right: np.ndarray, node_count: int
) -> np.ndarray:
    """Return the smallest node index in each node's component. Indices are zero-based."""
    roots = np.arange(node_count)
    while (roots[left] != roots[right]).any():
        endpoint_roots = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _find_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for edges in batches:
        endpoints = pa.concat_arrays([edges["left"], edges["right"]])
        priorities = pa.concat_arrays([edges["left_hash"], edges["right_hash"]])
        nodes = pa.table({"node": endpoints, "priority": priorities})
        nodes = nodes.group_by(["priority", "node"], use_threads=False).aggregate([])
        nodes = nodes.sort_by([("priority", "ascending"), ("node", "ascending")])
        node_indices = pc.index_in(endpoints, nodes["node"].combine_chunks()).to_numpy()
        roots = nodes.take(min_component_labels(*np.split(node_indices, 2), len(nodes)))
        result = {
            "node": nodes["node"],
            "leader": roots["node"],
            "priority": roots["priority"],
        }
        yield from pa.table(result).to_batches()


def _relabel_with_roots(df: DataFrame, column: str, roots: Lookup) -> DataFrame:
    joined = roots.named(column, "leader").join(df, [column], "left")
    return joined.withColumn(column, F.coalesce("leader", column)).drop("leader")
