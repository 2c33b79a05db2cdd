"""Tests for the distributed operators against brute-force implementations, using adversarial inputs."""

import math
import random
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql.functions import desc, levenshtein, spark_partition_id

from chalkline.operators import edit_distance, numbering, spatial
from chalkline.operators.chains import resolve_chains
from chalkline.operators.components import connected_components
from chalkline.operators.concurrency import run_concurrently
from chalkline.operators.joins import salted_join, skew_safe_join
from chalkline.operators.lineage import cached, materialize
from chalkline.operators.numbering import add_ordered_row_index, add_row_index
from tests.support.compare import assert_same_rows
from tests.support.plans import (
    NO_PARTITION_COALESCING,
    NO_BROADCAST,
    get_physical_plan,
    settings,
)

POSITION_SCHEMA = "id long, position struct<lat: double, lon: double>"


def group_by_label(df) -> set[frozenset]:
    groups = defaultdict(set)
    for member, label in df.collect():
        groups[label].add(member)
    return set(map(frozenset, groups.values()))


def find_connected_components(nodes, edges) -> set[frozenset]:
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in component_by_node[a]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node |= dict.fromkeys(merged, merged)
    return set(component_by_node.values())


def distance_km(a: tuple, b: tuple) -> float:
    lat_term, lon_term = (
        math.sin(math.radians(end - start) / 2) ** 2 for start, end in zip(a, b)
    )
    haversine = (
        lat_term
        + math.cos(math.radians(a[0])) * math.cos(math.radians(b[0])) * lon_term
    )
    return 2 * 6371.0088 * math.asin(math.sqrt(min(1, haversine)))


def generate_clustered_positions() -> list[tuple[float, float]]:
    """Generate scattered points, dense clusters ~1 km apart, duplicates, and points near the antimeridian and a pole."""
    rng = random.Random(3)

    def sample_around(lat, lon, max_offset, count):
        return [
            (
                lat + rng.uniform(-max_offset, max_offset),
                lon + rng.uniform(-max_offset, max_offset),
            )
            for _ in range(count)
        ]

    dense_clusters = [
        position
        for lat in (10, 10.0093, 10.0189)
        for position in sample_around(lat, 20, 0.0002, 150)
    ]
    near_antimeridian = [
        (lat, (lon + 180) % 360 - 180) for lat, lon in sample_around(0, 180, 0.03, 40)
    ]
    near_pole = [(90 - rng.uniform(0, 0.03), rng.uniform(-180, 180)) for _ in range(40)]
    return (
        sample_around(10, 20.1, 0.09, 200)
        + dense_clusters
        + [(10.03, 20.0)] * 300
        + near_antimeridian
        + near_pole
    )


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(2)
    edges = [(f"path{i}", f"path{i + 1}") for i in range(400)] + [
        ("hub", f"spoke{i}") for i in range(300)
    ]
    edges += [
        (str(rng.randrange(500)), str(rng.randrange(500))) for _ in range(300)
    ] + [("loop", "loop")]
    with settings(spark, NO_PARTITION_COALESCING):
        actual = group_by_label(
            connected_components(
                spark.createDataFrame(edges, "a string, b string").repartition(8)
            )
        )
    assert actual == find_connected_components(
        {node for edge in edges for node in edge}, edges
    )


def test_resolves_long_merging_and_cyclic_chains(spark):
    rng = random.Random(4)
    successors = {node: rng.randrange(220) for node in range(200)} | dict.fromkeys(
        range(200, 220)
    )
    successors |= {500: 501, 501: 502, 502: 501, 600: 600}
    for head, cycle_start in [(1000, None), (2000, 2000), (3000, 3070), (4000, 4130)]:
        successors |= {node: node + 1 for node in range(head, head + 130)} | {
            head + 130: cycle_start
        }

    expected = []
    for start in successors:
        path = [start]
        while successors[path[-1]] is not None and successors[path[-1]] not in path:
            path.append(successors[path[-1]])
        expected.append({"node": start, "last": path[-1], "length": len(path)})
    assert_same_rows(
        resolve_chains(
            materialize(
                spark.createDataFrame(successors.items(), "node long, next long")
            )
        ),
        expected,
    )


def test_similar_texts_match_brute_force_on_skewed_group(spark):
    rng = random.Random(5)

    def make_texts_df(count):
        streets = [
            "".join(rng.choices("aé𝒳", k=rng.randrange(7))) for _ in range(count)
        ]
        hot_key_rows = {
            ("hot", street + rng.choice([" rd", "rd"])) for street in streets
        }
        return spark.createDataFrame(
            [*hot_key_rows, ("other", "a rd"), ("hot", "")], ["group", "text"]
        )

    queries_df = make_texts_df(700)
    entries_df = make_texts_df(700)
    expected_df = queries_df.toDF("group", "query").join(
        entries_df.toDF("group", "entry"), "group"
    )
    expected_df = expected_df.withColumn(
        "distance", levenshtein("query", "entry")
    ).filter("distance <= 2")
    assert_same_rows(
        edit_distance.find_similar_texts(queries_df, entries_df), expected_df
    )


def test_nearest_neighbours_match_brute_force_on_dense_points(spark):
    points = list(enumerate(generate_clustered_positions()))
    origins = points[::3]
    targets = [point for point in points if point[0] % 10]
    expected = []
    for origin, position in origins:
        by_distance = sorted(
            (distance_km(position, other), target)
            for target, other in targets
            if target != origin
        )
        expected += [
            {
                "origin": origin,
                "target": target,
                "distance_km": distance,
                "nearness": rank,
            }
            for rank, (distance, target) in enumerate(by_distance[:3], 1)
            if distance <= 5
        ]
    input_dfs = [
        spark.createDataFrame(rows, POSITION_SCHEMA) for rows in (origins, targets)
    ]
    assert_same_rows(
        spatial.find_nearest_neighbours(*input_dfs, k=3, radius_km=5), expected
    )


def test_spatial_clusters_match_brute_force_on_dense_points(spark):
    points = list(enumerate(generate_clustered_positions()))
    edges = [
        (a, b)
        for (a, pos_a), (b, pos_b) in combinations(points, 2)
        if distance_km(pos_a, pos_b) <= 1
    ]
    clustered_df = spatial.with_cluster(
        spark.createDataFrame(points, POSITION_SCHEMA), radius_km=1
    )
    assert group_by_label(
        clustered_df.select("id", "cluster")
    ) == find_connected_components(range(len(points)), edges)


def test_row_index_is_contiguous_and_independent_of_file_splits(spark, tmp_path):
    spark.range(30_000, numPartitions=3).write.option(
        "parquet.block.size", 4096
    ).parquet(str(tmp_path / "rows"))

    def collect_row_indexes() -> dict[int, int]:
        return dict(
            add_row_index(
                spark.read.parquet(str(tmp_path / "rows")), "number"
            ).collect()
        )

    with settings(spark, {"spark.sql.files.maxPartitionBytes": "10000"}):
        small_split_indexes = collect_row_indexes()
    assert sorted(small_split_indexes) == list(range(1, 30_001))
    assert small_split_indexes == collect_row_indexes()


def test_row_index_rejects_filtered_input(spark):
    with pytest.raises(ValueError, match="filtered"):
        add_row_index(
            materialize(spark.range(10, numPartitions=1)).filter("id > 3"), "number"
        )


def test_ordered_row_index_is_global_across_partitions(spark):
    with settings(spark, NO_PARTITION_COALESCING):
        indexed_rows = add_ordered_row_index(
            spark.range(5000), [desc("id")], "number"
        ).collect()
    assert sorted(indexed_rows) == [(i + 1, 4999 - i) for i in range(5000)]


def test_skew_join_splits_hot_key_against_aggregated_lookup(spark):
    ids_df = spark.range(60_000, numPartitions=8)
    skewed_df = materialize(
        ids_df.selectExpr("if(id % 3 = 0, 0, id) AS key", "uuid() AS text")
    )
    small_partition_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
    }
    with settings(spark, NO_BROADCAST | small_partition_conf):
        joined_df = skew_safe_join(
            skewed_df, skewed_df.groupBy("key").count(), ["key"], "left"
        )
        assert len(joined_df.collect()) == 60_000
    assert "skew=true" in get_physical_plan(joined_df)


@pytest.mark.parametrize(("nulls_match", "matches"), [(False, 1), (True, 2)])
def test_null_keys_match_only_in_null_safe_join(spark, nulls_match, matches):
    keys_df = spark.sql("VALUES (1), (NULL) AS keys(key)")
    assert (
        skew_safe_join(keys_df, keys_df, ["key"], nulls_match=nulls_match).count()
        == matches
    )
    assert (
        skew_safe_join(
            keys_df, keys_df, ["key"], "anti", nulls_match=nulls_match
        ).count()
        == 2 - matches
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_distributes_duplicate_rows_and_matches_plain_join(spark, how):
    ids_df = spark.range(30_000, numPartitions=32)
    skewed_df = ids_df.selectExpr("CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key")
    lookup_df = spark.range(20_000).selectExpr("id AS key", "-id AS value")
    with settings(
        spark,
        NO_BROADCAST | NO_PARTITION_COALESCING | {"spark.sql.shuffle.partitions": "32"},
    ):
        joined_df = salted_join(skewed_df, lookup_df, ["key"], how)
        partition_sizes = [
            row["count"]
            for row in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
        assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", how))
    assert max(partition_sizes) < 0.15 * sum(partition_sizes)


def test_small_lookup_is_broadcast_without_salting(spark):
    plan = get_physical_plan(salted_join(spark.range(10**12), spark.range(10), ["id"]))
    assert "BroadcastHashJoin" in plan
    assert "_salt" not in plan


@pytest.mark.parametrize(
    ("limit", "size", "salted"),
    [
        ("1m", 10**5, False),
        ("1MB", 10**6, True),
        ("900", 100, False),
        ("-1", 1, True),
        ("2g", 10**18, True),
    ],
)
def test_lookup_is_salted_above_session_broadcast_threshold(spark, limit, size, salted):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        assert (
            "_salt"
            in get_physical_plan(
                salted_join(spark.range(10), spark.range(size), ["id"])
            )
        ) == salted


def test_size_estimation_does_not_unpersist_lookup(spark):
    with cached(spark.range(17)) as lookup_df:
        salted_join(spark.range(10), lookup_df, ["id"])
        assert lookup_df.storageLevel.useMemory


@pytest.mark.parametrize(("limit", "broadcast"), [(10_000, True), (100, False)])
def test_file_offsets_are_broadcast_only_below_size_limit(
    spark, monkeypatch, limit, broadcast
):
    monkeypatch.setattr(numbering, "MAX_BROADCAST_BYTES", limit)
    with settings(spark, NO_BROADCAST):
        indexed_df = add_row_index(
            materialize(spark.range(9, numPartitions=3)), "number"
        )
        assert sorted(row.number for row in indexed_df.collect()) == list(range(1, 10))
    assert ("BroadcastHashJoin" in get_physical_plan(indexed_df)) == broadcast


def test_failed_step_does_not_cancel_concurrent_steps(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(3).count())]
        )
    assert results == [3]
