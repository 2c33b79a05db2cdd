"""Resolve chains of links to their terminal nodes using pointer jumping.

Each node tracks one *jump*: the ``target`` it reaches after a number of ``steps``. Each pass extends it
with the jumps of successive targets, multiplying the distance covered. The number of passes is therefore
logarithmic in the longest chain's length, and there is one row per node no matter how many chains merge.
"""

from pyspark.sql import DataFrame

from chalkline.operators.joins import skew_safe_join
from chalkline.operators.lineage import materialize

# Each pass covers four times the distance of the previous one.
EXTENSIONS_PER_PASS = 3


def resolve_chains(links: DataFrame) -> DataFrame:
    """Return ``(node, last, length)`` for materialized ``(node, next)`` links, one per node.

    ``next`` must be a node or null. ``last`` is the final node before the chain terminates or revisits
    a node, and ``length`` is the number of distinct nodes in the chain.
    """
    jumps = _run_pointer_jumping(links)
    acyclic_chains = jumps.filter("ended").selectExpr(
        "node", "target AS last", "steps + 1 AS length"
    )
    cyclic_jumps = jumps.filter("NOT ended")
    return (
        acyclic_chains
        if cyclic_jumps.isEmpty()
        else acyclic_chains.unionByName(_resolve_cyclic_chains(cyclic_jumps))
    )


def _run_pointer_jumping(links: DataFrame) -> DataFrame:
    """Extend each jump until it reaches a terminal node (``ended``) or completes a cycle (``looped``).

    A cycle is detected when two segments of a jump contain the same ``lowest`` node.
    """
    jumps = links.selectExpr(
        "node",
        "next",
        "coalesce(next, node) AS target",
        "bigint(next IS NOT NULL) AS steps",
        "node AS lowest",
        "next IS NULL AS ended",
        "false AS looped",
    )
    while not jumps.filter("NOT ended AND NOT looped").isEmpty():
        jump_lookup = jumps.selectExpr(
            "node AS target", "struct(target, steps, lowest, ended, looped) AS onward"
        )
        active_jumps = jumps.filter("NOT ended")
        for _ in range(EXTENSIONS_PER_PASS):
            active_jumps = _extend_jumps(active_jumps, jump_lookup)
        jumps = materialize(active_jumps).unionByName(jumps.filter("ended"))
    return jumps


def _extend_jumps(jumps: DataFrame, jump_lookup: DataFrame) -> DataFrame:
    return skew_safe_join(jumps, jump_lookup, ["target"], "left").selectExpr(
        "node",
        "next",
        "onward.target",
        "steps + onward.steps AS steps",
        "least(lowest, onward.lowest) AS lowest",
        "onward.ended",
        "onward.looped OR lowest = onward.lowest AS looped",
    )


def _resolve_cyclic_chains(cyclic_jumps: DataFrame) -> DataFrame:
    """Resolve chains that enter a cycle. Each traverses the cycle once and ends just before its entry node.

    All cyclic jumps have the same length, so their targets are exactly the nodes on the cycles.
    """
    cycle_nodes = cyclic_jumps.selectExpr(
        "target AS node", "true AS on_loop"
    ).distinct()
    nodes = materialize(
        cyclic_jumps.select("node", "next", "lowest").join(cycle_nodes, "node", "left")
    )
    cycle_links = nodes.filter("on_loop").selectExpr(
        "lowest", "next AS target", "node AS last"
    )
    entry_points = skew_safe_join(
        cycle_links, cycle_links.groupBy("lowest").count(), ["lowest"]
    )
    jumps_to_cycle = _run_pointer_jumping(
        nodes.selectExpr("node", "if(on_loop, NULL, next) AS next")
    )
    return skew_safe_join(jumps_to_cycle, entry_points, ["target"]).selectExpr(
        "node", "last", "steps + count AS length"
    )
