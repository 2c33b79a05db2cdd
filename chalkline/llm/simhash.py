"""Near-duplicate detection using SimHash and an exact Hamming distance search.

Fingerprints are deduplicated, then partitioned into shards by a top-level vantage-point tree built from
a bounded sample. Fingerprints near a boundary are also replicated to neighboring shards as ``visitor`` rows.
Each shard builds its own tree and finds every pair, so the sample affects load balance but not the result.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby, islice, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, pmod, struct, xxhash64
from xxhash import xxh64_intdigest

from chalkline.llm.arrays import run_start_mask, to_bytes
from chalkline.llm.documents import (
    DOCUMENT_KEY,
    filter_documents_by_key,
    key_columns,
    text_bytes,
)
from chalkline.llm.tasks import (
    Batches,
    Columns,
    map_partitions,
    map_values,
    materialize_and_clean_shuffle,
)
from chalkline.llm.vantage import VantagePointTree
from chalkline.llm.words import iter_text_chunks
from chalkline.operators.components import (
    connected_components,
    compute_component_labels,
)
from chalkline.operators.joins import skew_safe_join

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42

# Bounds on the target shard size, which is chosen to use all cores, and the sample sizes used to set shard boundaries.
MIN_SHARD_POINTS = 2**11
MAX_SHARD_POINTS = 2**20
SAMPLES_PER_SHARD = 32
MAX_SAMPLES = 2**22

_ROUTING_BATCH_SIZE = 2**17
_PAIR_BATCH_SIZE = 2**20


def simhash(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Return ``doc_id``, the document key and the 64-bit SimHash ``fingerprint`` for each row.

    A bit is set if it is set in the XXH64 hash of more than half of the word shingles, after ASCII
    lowercasing. A text with too few words forms a single shingle, and one with no words has fingerprint zero.
    """
    texts = docs.select("doc_id", *key_columns(), text_bytes())
    return map_values(
        texts,
        "text",
        partial(_compute_fingerprints, shingle_words=shingle_words),
        "fingerprint long",
    )


def find_near_duplicate_pairs(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    shard_points: int | None = None,
    *,
    spanning: bool = False,
) -> DataFrame:
    """Return all pairs ``(a, b)`` of distinct ``fingerprint`` values within Hamming distance ``max_distance``.

    With ``spanning``, each shard reduces its pairs to a spanning forest over the same fingerprints,
    which keeps the output size linear for dense clusters.
    """
    spark = fingerprints.sparkSession
    points = materialize_and_clean_shuffle(
        fingerprints.select("fingerprint").dropna().distinct()
    )
    num_points = points.count()
    if shard_points is None:
        target_points = num_points // (4 * spark.sparkContext.defaultParallelism)
        shard_points = min(max(target_points, MIN_SHARD_POINTS), MAX_SHARD_POINTS)
    sample_modulus = max(
        shard_points // SAMPLES_PER_SHARD, num_points // MAX_SAMPLES + 1
    )
    sample = (
        points.filter(pmod(xxhash64("fingerprint"), lit(sample_modulus)) == 0)
        .limit(MAX_SAMPLES)
        .toArrow()
    )
    routing_tree = VantagePointTree(
        sample["fingerprint"].to_numpy().view(np.uint64),
        max(shard_points // sample_modulus, 1),
    )

    route = partial(
        _route_to_shards,
        top=spark.sparkContext.broadcast(routing_tree),
        reach=max_distance,
    )
    shards = map_partitions(
        points, route, "shard int, fingerprint long, visitor boolean"
    ).repartition("shard")
    search = partial(_search_shards, reach=max_distance, spanning=spanning)
    return map_partitions(
        shards.sortWithinPartitions("shard", "visitor"), search, "a long, b long"
    )


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` per row, labeling each connected component by its smallest id.

    Texts with no words all have fingerprint zero, so they share a component. ``component_id`` is null
    only if no member has an id. See ``chalkline.llm.documents`` for other edge cases.
    """
    members = _with_components(
        materialize_and_clean_shuffle(simhash(docs, shingle_words)), max_distance
    )
    component_ids = members.groupBy("component").agg(
        F.min("doc_id").alias("component_id")
    )
    return skew_safe_join(members, component_ids, ["component"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one row per connected component: its first document, with all columns."""
    members = _with_components(
        materialize_and_clean_shuffle(simhash(docs, shingle_words)), max_distance
    )
    first_keys = members.groupBy("component").agg(
        F.min(struct(DOCUMENT_KEY)).alias("first")
    )
    return filter_documents_by_key(docs, first_keys.select("first.*"))


def _with_components(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    components = connected_components(
        find_near_duplicate_pairs(fingerprints, max_distance, spanning=True)
    )
    joined = skew_safe_join(
        fingerprints,
        components.toDF("fingerprint", "component"),
        ["fingerprint"],
        "left",
    )
    return joined.withColumn("component", coalesce("component", "fingerprint"))


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> Columns:
    bits = np.array([_majority_bits(text, shingle_words) for text in to_bytes(texts)])
    return [np.packbits(bits, axis=1, bitorder="little").view("<i8").ravel()]


def _majority_bits(text: bytes, shingle_words: int) -> np.ndarray:
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    for shingles in _iter_shingles(text, shingle_words):
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8), bitorder="little")
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        num_shingles += len(hashes)
    return 2 * bit_counts > num_shingles


def _iter_shingles(text: bytes, size: int) -> Iterator[Iterator[bytes]]:
    """Yield shingles one text chunk at a time, to avoid holding all the words of a long text in memory."""
    words: list[bytes] = []
    num_words = 0
    for chunk in iter_text_chunks(text):
        chunk_words = chunk.lower().split()
        num_words += len(chunk_words)
        words = words[max(len(words) - size + 1, 0) :] + chunk_words
        yield map(
            b" ".join, zip(*(islice(words, shift, None) for shift in range(size)))
        )
    if 0 < num_words < size:
        yield iter([b" ".join(text.lower().split())])


def _route_to_shards(batches: Batches, top: Broadcast, reach: int) -> Iterator[Columns]:
    for points in _batch_fingerprints(batches):
        shards, members, visitors = zip(*top.value.route(points, reach))
        for groups, is_visitor in ((members, False), (visitors, True)):
            routed = np.concatenate(groups).view(np.int64)
            yield np.repeat(shards, [len(group) for group in groups]), routed, np.full(
                len(routed), is_visitor
            )


def _batch_fingerprints(batches: Batches) -> Iterator[np.ndarray]:
    """Yield fingerprints in arrays large enough to amortize a full tree traversal."""
    points = np.empty(0, np.uint64)
    for batch in batches:
        points = np.concatenate(
            [points, batch["fingerprint"].to_numpy().view(np.uint64)]
        )
        if len(points) >= _ROUTING_BATCH_SIZE:
            yield points
            points = points[:0]
    if len(points):
        yield points


def _search_shards(batches: Batches, reach: int, spanning: bool) -> Iterator[Columns]:
    buffer: list[np.ndarray] = []
    num_pairs = 0
    for pairs in _find_shard_pairs(batches, reach):
        buffer.append(np.stack(pairs))
        num_pairs += len(pairs[0])
        if num_pairs >= _PAIR_BATCH_SIZE:
            yield _pairs_to_edges(buffer, spanning)
            buffer, num_pairs = [], 0
    if num_pairs:
        yield _pairs_to_edges(buffer, spanning)


def _find_shard_pairs(
    batches: Batches, reach: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each shard's pairs within distance ``reach``. Members precede visitors, so only members stay in memory."""
    for _, shard_runs in groupby(_iter_shard_runs(batches), key=lambda run: run[0]):
        tree = VantagePointTree(np.empty(0, np.uint64))
        for is_visitor, group in groupby(shard_runs, key=lambda run: run[1]):
            group_batches = (run[2] for run in group)
            if is_visitor:
                for visitors in _batch_fingerprints(group_batches):
                    yield from tree.search(visitors, reach)
            else:
                tree = VantagePointTree(
                    np.concatenate(list(_batch_fingerprints(group_batches)))
                )
                yield from tree.pairs_within(reach)


def _iter_shard_runs(batches: Batches) -> Iterator[tuple[int, bool, pa.RecordBatch]]:
    for batch in batches:
        shards = batch["shard"].to_numpy()
        is_visitor = batch["visitor"].to_numpy(zero_copy_only=False)
        for start, end in pairwise(
            [
                *np.flatnonzero(run_start_mask(shards) | run_start_mask(is_visitor)),
                len(batch),
            ]
        ):
            yield shards[start], is_visitor[start], batch[start:end]


def _pairs_to_edges(pairs: list[np.ndarray], spanning: bool) -> Columns:
    endpoints = np.concatenate(pairs, axis=1).view(np.int64)
    if not spanning:
        return endpoints[0], endpoints[1]
    points, vertex_ids = np.unique(endpoints.ravel(), return_inverse=True)
    roots = points[compute_component_labels(*vertex_ids.reshape(2, -1), len(points))]
    return roots[roots != points], points[roots != points]
