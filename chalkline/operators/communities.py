"""Community detection on weighted graphs using label propagation (Raghavan, Albert and Kumara, 2007)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from chalkline.operators.joins import skew_safe_join
from chalkline.operators.lineage import materialize

# Labels usually converge within a few passes, but some may oscillate indefinitely.
MAX_PASSES = 12


def detect_communities(edges: DataFrame) -> DataFrame:
    """Return ``(node, community, loyalty)`` for ``(a, b, weight)`` edges, which must be given in both directions.

    Each node repeatedly joins the community with the largest share of its edge weight; ``loyalty`` is that
    share. Unlike connected components, communities are not merged by a single spurious edge.
    """
    edges = materialize(edges)
    # Give each node a self-loop with its maximum edge weight, so that two nodes do not just swap labels.
    self_loops = edges.groupBy("a").agg(
        col("a").alias("b"), F.max("weight").alias("weight")
    )
    votes = materialize(edges.unionByName(self_loops))
    labels = self_loops.selectExpr("a AS node", "a AS community")
    for _ in range(MAX_PASSES):
        neighbor_labels = skew_safe_join(
            votes, labels.selectExpr("node AS b", "community"), ["b"]
        )
        label_scores = neighbor_labels.groupBy(col("a").alias("node"), "community").agg(
            expr("-sum(weight) AS deficit"),
            expr("sum(if(a = b, 0, weight)) AS linked"),
            expr("bool_or(a = b) AS is_own"),
        )
        best_label_expr = F.min(
            struct("deficit", "community", "linked", "is_own")
        ).alias("best")
        best_labels = label_scores.groupBy("node").agg(
            best_label_expr, F.sum("linked").alias("linked")
        )
        loyalty_expr = "best.linked / linked AS loyalty"
        labels = materialize(
            best_labels.selectExpr(
                "node", "best.community", loyalty_expr, "best.is_own"
            )
        )
        if labels.filter("NOT is_own").isEmpty():
            break
    return labels.drop("is_own")
