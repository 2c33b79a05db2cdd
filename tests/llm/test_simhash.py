"""Test SimHash fingerprints, Hamming distance search and connected components against brute force."""

import re

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from chalkline.llm.queries import simhash_components
from chalkline.llm.simhash import (
    find_near_duplicate_pairs,
    drop_near_duplicates,
    near_duplicates,
)
from chalkline.llm.vantage import VantagePointTree
from tests.llm.corpus import (
    create_documents_df,
    sort_rows,
    make_edge_case_documents,
    generate_text,
    replace_random_words,
)


def fingerprint(text):
    words = re.findall(
        "[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array([xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64)
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def brute_force_clusters(documents):
    fingerprints = [fingerprint(text) for _, text in documents]
    for (doc_id, _), doc_fingerprint in zip(documents, fingerprints):
        visited, frontier = set(), {doc_fingerprint}
        while frontier:
            visited |= frontier
            frontier = {
                candidate
                for candidate in fingerprints
                for node in frontier
                if (node ^ candidate).bit_count() <= 2
            } - visited
        member_ids = [
            other_id
            for (other_id, _), value in zip(documents, fingerprints)
            if value in visited and other_id is not None
        ]
        yield doc_id, doc_fingerprint, min(member_ids, default=None)


def clustered_points():
    rng = np.random.default_rng(1)
    centres = rng.integers(2**64, size=300, dtype=np.uint64)
    points = np.concatenate([np.repeat(centres, 5), np.repeat(centres[0], 700)])
    for _ in range(3):
        flip_masks = np.uint64(1) << rng.integers(64, size=len(points), dtype=np.uint64)
        points ^= flip_masks * (rng.random(len(points)) < 0.5)
    return points


def brute_force_pairs(points, reach):
    points = np.unique(points)
    left_indices, right_indices = np.nonzero(
        np.triu(np.bitwise_count(points[:, None] ^ points) <= reach, 1)
    )
    return list(zip(points[left_indices].tolist(), points[right_indices].tolist()))


@pytest.mark.parametrize("reach", [0, 2, 5])
@pytest.mark.parametrize("leaf_points", [1, 16, 10_000])
def test_vantage_point_tree_finds_each_pair_once(reach, leaf_points):
    points = clustered_points()
    pair_batches = VantagePointTree(points, leaf_points).pairs_within(reach)
    pairs = [
        tuple(sorted(pair))
        for left, right in pair_batches
        for pair in zip(left.tolist(), right.tolist())
    ]
    assert sorted(pairs) == brute_force_pairs(points, reach)


def test_finds_all_pairs_across_shards(spark):
    points = clustered_points()
    pairs_df = find_near_duplicate_pairs(
        spark.createDataFrame(pa.table({"fingerprint": points.view(np.int64)})),
        shard_points=64,
    )
    assert sorted(
        tuple(sorted(value % 2**64 for value in pair)) for pair in pairs_df.collect()
    ) == brute_force_pairs(points, 2)


def test_edge_case_long_and_near_duplicate_texts_match_brute_force(spark):
    base_text = generate_text(1, 700)
    documents = [
        (doc_id, replace_random_words(base_text, doc_id, doc_id % 5))
        for doc_id in range(120)
    ]
    documents += [*make_edge_case_documents(), (200, generate_text(2, 170_000))]
    rows = near_duplicates(create_documents_df(spark, documents)).collect()
    actual = [
        (doc_id, value % 2**64, component_id) for doc_id, value, component_id in rows
    ]
    assert sort_rows(actual) == sort_rows(brute_force_clusters(documents))


def test_keeps_first_document_per_cluster(spark):
    text = generate_text(1, 5000)
    other_text = generate_text(2, 50)
    documents = [
        (4, text),
        (2, text + " end"),
        (2, text + " end"),
        (None, text),
        (3, other_text),
        (5, None),
        (6, " "),
    ]
    assert sort_rows(drop_near_duplicates(create_documents_df(spark, documents))) == [
        (2, text + " end"),
        (3, other_text),
        (5, None),
    ]


def test_sample_corpus(spark, sample_dir, sample):
    expected = [
        (doc_id, f"{value:016x}", component_id)
        for doc_id, value, component_id in brute_force_clusters(sample)
    ]
    assert sort_rows(simhash_components(spark, sample_dir)) == sort_rows(expected)
