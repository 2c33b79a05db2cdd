"""Exact k-nearest-neighbour search and distance-based clustering on an adaptive grid.

Each cell stores its members in a bounded array and is flagged ``crowded`` if it exceeds that capacity.
Crowded cells are subdivided and searched again wherever the omitted members could affect the result.
This bounds the work per point in dense cities or at default coordinates while keeping results exact.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    expr,
    get,
    inline,
    least,
    lit,
    sort_array,
    struct,
)

from chalkline.functions import geo
from chalkline.operators.components import with_component
from chalkline.operators.joins import skew_safe_join
from chalkline.operators.lineage import pushdown_barrier, materialize, union_all
from chalkline.operators.ranking import top_k_per_group

NEIGHBOUR_CELL_CAPACITY = 96
CLUSTER_CELL_CAPACITY = 24


def find_nearest_neighbours(
    origins: DataFrame, targets: DataFrame, k: int, radius_km: float
) -> DataFrame:
    """Return ``(origin, target, distance_km, nearness)`` for each origin's ``k`` nearest targets within the radius.

    Both inputs are ``(id, position)`` with unique ids. Self-matches are excluded and ties are broken
    by lowest id. Each origin's search radius (``reach``) starts at ``radius_km``. Any ``k + 1`` targets
    in one cell shrink it to the distance of the farthest of them, since at most one can be the origin.
    """
    cell_size = 2 * radius_km
    capacity = max(NEIGHBOUR_CELL_CAPACITY, k + 1)
    targets = targets.select(
        "*",
        geo.to_cartesian("position").alias("point"),
        struct("id", "position").alias("member"),
    )
    searches = _build_initial_searches(origins, cell_size, radius_km)
    join_key, resolved_results = col("cell"), []
    while True:
        targets = targets.withColumn("cell", geo.point_to_cell("point", cell_size))
        cells = materialize(_aggregate_cells(targets, capacity))
        crowded_cells = cells.filter("crowded").select("cell")
        results = _search_cells(
            searches, cells.withColumn("area", join_key), cell_size, k
        )
        if crowded_cells.isEmpty() or cell_size < geo.PRECISION_KM:
            break

        min_search_radius = F.min("reach").over(Window.partitionBy("origin"))
        results = materialize(
            results.withColumn("reach", min_search_radius).filter("gap <= reach")
        )
        resolved_results.append(results.filter("NOT crowded"))
        searches = results.filter("crowded").selectExpr(
            "origin", "position", "point", "cell AS area", "reach"
        )
        targets = skew_safe_join(targets, crowded_cells, ["cell"], "semi")
        # Subdividing cannot separate targets with identical coordinates, but only the first k + 1 can ever be selected.
        targets = materialize(top_k_per_group(targets, ["position"], ["id"], k + 1))
        join_key = geo.get_parent_cell("cell")
        cell_size = cell_size / geo.CELLS_PER_PARENT_SIDE

    candidates = union_all([*resolved_results, results]).select(
        "origin", inline("nearest")
    )
    ranked = top_k_per_group(
        candidates, ["origin"], ["distance_km", "target"], k, "nearness"
    )
    return ranked.select("origin", "target", "distance_km", "nearness")


def with_cluster(df: DataFrame, radius_km: float) -> DataFrame:
    """Add a ``cluster`` label shared by rows whose ``position`` is connected by hops of at most ``radius_km``.

    Top-level cells are small enough that all points in a cell are connected. These cells are the graph's
    nodes, and two cells share an edge if any pair of their positions is within the radius.
    """
    cell_size = (geo.arc_to_chord_km(radius_km) - geo.PRECISION_KM) / math.sqrt(3)
    df = df.withColumn("point", geo.to_cartesian("position")).withColumn(
        "cell", geo.point_to_cell("point", cell_size)
    )
    df = materialize(
        df.withColumn("node", concat_ws(",", "cell.x", "cell.y", "cell.z"))
    )
    positions = df.selectExpr("node", "cell", "point", "position AS member").distinct()
    labelled = with_component(
        df.drop("point", "cell"),
        "node",
        _find_cell_edges(positions, cell_size, radius_km),
    )
    return labelled.withColumnRenamed("component", "cluster").drop("node")


def _aggregate_cells(points: DataFrame, capacity: int, *extra_keys: str) -> DataFrame:
    """Return one row per ``cell`` with its first ``capacity + 1`` members, flagged ``crowded`` if over capacity."""
    keys = ["cell", *extra_keys]
    capped_members = top_k_per_group(
        points.select(*keys, "member"), keys, ["member"], capacity + 1
    )
    exceeds_capacity = count("*") > capacity
    return capped_members.groupBy(*keys).agg(
        collect_list("member").alias("members"), exceeds_capacity.alias("crowded")
    )


def _build_initial_searches(
    origins: DataFrame, cell_size: float, radius_km: float
) -> DataFrame:
    """Return one row per origin and top-level cell (``area``) that its search radius may intersect."""
    return (
        origins.select(
            col("id").alias("origin"),
            "position",
            geo.to_cartesian("position").alias("point"),
        )
        .withColumn(
            "cell", geo.point_to_cell("point", cell_size / geo.CELLS_PER_PARENT_SIDE)
        )
        .select(
            "origin",
            "position",
            "point",
            explode(geo.get_neighbouring_parent_cells("cell")).alias("area"),
        )
        .withColumn("reach", lit(float(radius_km)))
    )


def _search_cells(
    searches: DataFrame, cells: DataFrame, cell_size: float, k: int
) -> DataFrame:
    """Return one row per origin and cell in its search radius, with the ``nearest`` of the cell's stored members."""
    distances_sql = f"transform(members.position, other -> {geo.distance_km_sql('position', 'other')})"
    nearest_sql = "filter(arrays_zip(distance_km, target), it -> it.distance_km <= reach AND it.target != origin)"
    return (
        skew_safe_join(searches, cells, ["area"])
        .withColumn("gap", geo.min_distance_to_cell("point", "cell", cell_size))
        .filter("gap <= reach")
        .withColumns({"distance_km": expr(distances_sql), "target": col("members.id")})
        .withColumn("reach", least("reach", get(sort_array("distance_km"), k)))
        .select("*", pushdown_barrier(nearest=expr(nearest_sql)))
        .drop("area", "members", "distance_km", "target")
    )


def _find_cell_edges(
    positions: DataFrame, cell_size: float, radius_km: float
) -> DataFrame:
    """Return the edges ``(a, b)`` between top-level cells that have a pair of positions within the radius.

    Two cells are subdivided and rechecked if their stored members contain no such pair but either exceeds capacity.
    """
    pending_pairs, edges = None, []
    while True:
        cells = _aggregate_cells(positions, CLUSTER_CELL_CAPACITY, "node")
        pairs = (
            _join_neighbouring_cells(cells)
            if pending_pairs is None
            else _expand_to_child_pairs(pending_pairs, cells)
        )
        pairs = materialize(_filter_candidate_cell_pairs(pairs, cell_size, radius_km))
        unlinked_pairs = pairs.filter("NOT linked")
        edges.append(pairs.filter("linked").select("a", "b"))
        if unlinked_pairs.isEmpty() or cell_size < geo.PRECISION_KM:
            return union_all(edges)

        pending_pairs = unlinked_pairs.join(edges[-1], ["a", "b"], "anti").select(
            "area_a", "area_b"
        )
        pending_cells = pending_pairs.selectExpr(
            "explode(array(area_a, area_b)) AS cell"
        ).distinct()
        cell_size /= geo.CELLS_PER_PARENT_SIDE
        positions = skew_safe_join(positions, pending_cells, ["cell"], "semi")
        positions = materialize(
            positions.withColumn("cell", geo.point_to_cell("point", cell_size))
        )


def _filter_candidate_cell_pairs(
    pairs: DataFrame, cell_size: float, radius_km: float
) -> DataFrame:
    has_close_pair = f"exists(a.members, p -> exists(b.members, q -> {geo.distance_km_sql('p', 'q')} <= {radius_km}D))"
    return (
        pairs.filter(
            geo.min_distance_between_cells("a.cell", "b.cell", cell_size) <= radius_km
        )
        .select("a", "b", pushdown_barrier(linked=expr(has_close_pair)))
        .filter("linked OR a.crowded OR b.crowded")
        .selectExpr(
            "a.node AS a",
            "b.node AS b",
            "a.cell AS area_a",
            "b.cell AS area_b",
            "linked",
        )
    )


def _join_neighbouring_cells(cells: DataFrame) -> DataFrame:
    """Pair each cell ``a`` with its neighbouring cells ``b``. The grid bounds the fan-out to a fixed number."""
    exploded = cells.select(struct("*").alias("a")).withColumn(
        "area_b", explode(geo.get_neighbouring_parent_cells("a.cell"))
    )
    return exploded.join(_key_by_parent(cells, "b"), "area_b").filter("a.node < b.node")


def _expand_to_child_pairs(pairs: DataFrame, cells: DataFrame) -> DataFrame:
    return pairs.join(_key_by_parent(cells, "a"), "area_a").join(
        _key_by_parent(cells, "b"), "area_b"
    )


def _key_by_parent(cells: DataFrame, alias: str) -> DataFrame:
    return cells.select(
        struct("*").alias(alias), geo.get_parent_cell("cell").alias(f"area_{alias}")
    )
