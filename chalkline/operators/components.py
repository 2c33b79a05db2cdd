"""Connected components using iterative graph contraction.

Each pass assigns the nodes a pseudo-random priority. Every task finds the components within a bounded
slice of its edges and merges each into the node with the lowest priority value. Edges are then remapped to
the merged nodes. This removes a constant fraction of the nodes on average, so the number of passes is
logarithmic even for long chains, and no task has to hold an entire component or all the edges of a node.
"""

import sys
from collections.abc import Iterator
from functools import partial
from itertools import batched

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, struct

from chalkline.operators.joins import salted_join, skew_safe_join
from chalkline.operators.lineage import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ARROW_BATCHES_PER_SLICE = 50


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every node in the undirected edge list ``(a, b)``.

    Node IDs are strings or integers. Each component is labeled with the ID of one of its nodes.
    """
    mappings = []
    while True:
        # Materializing also fixes the edge order, so a retried task produces the same slices.
        edges = materialize(edges)
        mapping = materialize(_merge_nodes(edges, seed=len(mappings)))
        mappings.append(mapping.drop("disputed"))
        # If all slices agree on every node, both endpoints of each edge have been merged into the same node.
        if mapping.where("disputed").isEmpty():
            break
        edges = _contract_edges(edges, mappings[-1])

    components = mappings.pop()
    for previous_mapping in reversed(mappings):
        joined = skew_safe_join(
            previous_mapping,
            components.toDF("component", "later"),
            ["component"],
            "left",
        )
        components = joined.select(
            "node", coalesce("later", "component").alias("component")
        )
    return components


def with_component(df: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add a ``component`` column for each row's node. Isolated nodes form their own components."""
    joined = salted_join(
        df, connected_components(edges).toDF(node_col, "component"), [node_col], "left"
    )
    return joined.withColumn("component", coalesce("component", node_col))


def _merge_nodes(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the candidate ``component`` with the lowest priority value; ``disputed`` if slices disagree."""
    node_type = edges.schema["a"].dataType.simpleString()
    candidates = edges.mapInPandas(
        partial(_merge_slices, seed=seed),
        f"node {node_type}, component {node_type}, priority long",
    )
    candidate = struct("priority", "component")
    return candidates.groupBy("node").agg(
        F.min(candidate)["component"].alias("component"),
        (F.min(candidate) != F.max(candidate)).alias("disputed"),
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        edges = skew_safe_join(
            edges, mapping.toDF(endpoint, f"new_{endpoint}"), [endpoint]
        )
    cross_component_edges = edges.where("new_a != new_b")
    return cross_component_edges.selectExpr(
        "least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b"
    ).distinct()


def _merge_slices(batches: Iterator[pd.DataFrame], seed: int) -> Iterator[pd.DataFrame]:
    for frames in batched(batches, ARROW_BATCHES_PER_SLICE):
        edges = pd.concat(frames)
        endpoint_indices, nodes = pd.factorize(np.concatenate([edges["a"], edges["b"]]))
        priority = pd.util.hash_array(pd.util.hash_array(nodes) + np.uint64(seed)).view(
            np.int64
        )

        # Reindex the nodes by priority, so that the lowest index in a component has the lowest priority value.
        priority_order = np.argsort(priority)
        src, dst = np.split(np.argsort(priority_order)[endpoint_indices], 2)
        nodes = nodes[priority_order]
        priority = priority[priority_order]
        roots = compute_component_labels(src, dst, len(nodes))
        yield pd.DataFrame(
            {"node": nodes, "component": nodes[roots], "priority": priority[roots]}
        )


def compute_component_labels(
    src: np.ndarray, dst: np.ndarray, node_count: int
) -> np.ndarray:
    """Label each node with the lowest node index in its component, given undirected edges ``(src[i], dst[i])``."""
    roots = np.arange(node_count)
    while not np.array_equal(roots[src], roots[dst]):
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
    return roots
