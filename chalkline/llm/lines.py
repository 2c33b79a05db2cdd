"""Line deduplication: remove every line whose word set is similar to that of an earlier line in the corpus.

Lines are delimited by line feeds. Words are split on ASCII whitespace, and only A-Z is lowercased.
The Jaccard similarity join is exact:

1. Count all words and sort each line's distinct words by ascending frequency.
2. Deduplicate identical word sets, keeping the earliest line, so boilerplate enters the join only once.
3. Index the rarest words of each line in posting lists, from which ``set_join`` generates candidate pairs.
4. Verify the candidate pairs against the actual words.

One match is enough to mark a line as a duplicate, so the first pass fetches only a few candidates per
line, and only from its own slice of a long posting list. Unresolved lines then probe all slices, with
a larger candidate quota on each pass.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_remove,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    floor,
    isnull,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    spark_partition_id,
    split,
    struct,
    translate,
    when,
)

from chalkline.llm.arrays import (
    slice_by_size,
    flatten,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    to_binary,
    find_true_runs,
)
from chalkline.llm.documents import (
    DOCUMENT_KEY,
    key_columns,
    pack_metadata_columns,
    restore_document_columns,
    text_bytes,
)
from chalkline.llm.set_join import Postings, build_parity_bitmaps, compute_prefix_sizes
from chalkline.llm.skew import join_lookup, with_slice_counts
from chalkline.llm.tasks import (
    Batches,
    Columns,
    map_partitions,
    map_values,
    split_batches,
    materialize_and_clean_shuffle,
    rebatch_by_key,
)
from chalkline.llm.words import hash_words
from chalkline.operators.joins import skew_safe_join

SIMILARITY_THRESHOLD = 0.8
SLICE_POSTINGS = 2**15

# Maximum candidates per line and posting list in the first pass, and the multiplier for each later pass.
INITIAL_QUOTA = 4
QUOTA_GROWTH = 32

# Words are counted in a fixed-size hash table. Collisions distort the frequency order, but the join is exact for any order.
COUNT_STRIPES = 2**7
STRIPE_BUCKETS = 2**14

# Bit flags for an entry's role: it is indexed, it probes the index, and it probes only one slice of its posting list.
_POSTED, _PROBING, _PARTIAL = 1, 2, 4

_LINE_KEY = [*DOCUMENT_KEY, "line"]
_EARLIER_LINE_KEY = [f"earlier_{name}" for name in _LINE_KEY]
_SPLIT_CHUNK_BYTES = 2**18
_TABLES_PER_SUM = 1024


def deduplicate_lines(
    docs: DataFrame,
    similarity: float = SIMILARITY_THRESHOLD,
    slice_postings: int = SLICE_POSTINGS,
) -> DataFrame:
    """Return the document key and zero-based line number of each non-blank line with no similar earlier line.

    Each line is compared with all earlier input lines, including those that are themselves removed.
    """
    if not 0 < similarity <= 1:
        raise ValueError("The similarity must be above 0 and at most 1.")
    threshold = Fraction(similarity).limit_denominator(10**6)
    texts = docs.select(*key_columns(), text_bytes())
    word_sets = materialize_and_clean_shuffle(
        _build_distinct_word_sets(texts, threshold)
    )
    postings = with_slice_counts(
        word_sets, _LINE_KEY, _build_postings, "token", slice_postings
    )
    postings = postings.withColumn("slice", pmod(F.hash(*_LINE_KEY), col("slices")))

    retained_lines = word_sets.select(_LINE_KEY)
    quota = INITIAL_QUOTA
    entries = postings.withColumn(
        "role", when(col("slices") > 1, _PARTIAL).otherwise(0) + _POSTED + _PROBING
    )
    while True:
        candidates = materialize_and_clean_shuffle(
            _candidates(entries, threshold, quota)
        )
        duplicates = materialize_and_clean_shuffle(
            _verify_candidate_pairs(candidates.dropna(), texts, threshold)
        )
        retained_lines = retained_lines.join(duplicates, _LINE_KEY, "anti")
        unresolved = materialize_and_clean_shuffle(
            candidates.filter("earlier_line IS NULL")
            .select(_LINE_KEY)
            .join(duplicates, _LINE_KEY, "anti")
        )
        if unresolved.isEmpty():
            return retained_lines
        entries = _probe_all_slices(postings, unresolved)
        quota = quota * QUOTA_GROWTH


def line_report(
    docs: DataFrame,
    similarity: float = SIMILARITY_THRESHOLD,
    slice_postings: int = SLICE_POSTINGS,
) -> DataFrame:
    """Deduplicate lines and return ``(doc_id, n_lines, n_removed, text)`` for every row.

    A line is removed along with its trailing line feed. Blank lines are always kept and are not counted.
    Null text becomes an empty string. See ``chalkline.llm.documents`` for null ids and other edge cases.
    """
    rows = docs.select(*key_columns(), "doc_id", text_bytes())
    deduplicated = _remove_duplicate_lines(
        rows, deduplicate_lines(docs, similarity, slice_postings)
    )
    return deduplicated.select(
        "doc_id", "n_lines", "n_removed", col("text").cast("string")
    )


def remove_similar_lines(
    docs: DataFrame, similarity: float = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Return all documents with near-duplicates of earlier lines removed. Null text stays null."""
    rows = docs.select(
        *key_columns(),
        pack_metadata_columns(docs),
        isnull("text").alias("missing"),
        text_bytes(),
    )
    text = when(~col("missing"), col("text").cast("string"))
    return restore_document_columns(
        _remove_duplicate_lines(rows, deduplicate_lines(docs, similarity)),
        docs,
        text,
        edited=True,
    )


def _build_distinct_word_sets(texts: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the earliest line for each distinct word set, with the set's ``size``, ``bitmap`` and ``prefix``."""
    log_frequencies = texts.sparkSession.sparkContext.broadcast(
        _compute_log_frequencies(texts)
    )
    schema = "digest binary, place long, variant long, line int, size int, bitmap binary, prefix array<long>"
    sketches = map_partitions(
        texts,
        partial(_sketch_lines, commonness=log_frequencies, threshold=threshold),
        schema,
    )
    return (
        sketches.groupBy("digest")
        .agg(F.min(struct(sketches.columns[1:])).alias("first"))
        .select("first.*")
    )


def _compute_log_frequencies(texts: DataFrame) -> np.ndarray:
    """Return the log-scaled corpus word count of each hash bucket, quantized to 0-63."""
    schema = "stripe int, counts binary"
    partition_counts = map_partitions(texts.select("text"), _count_words, schema)
    bundled_counts = partition_counts.withColumn(
        "bundle", floor(spark_partition_id() / _TABLES_PER_SUM)
    )
    partial_sums = map_partitions(
        bundled_counts.repartition("stripe", "bundle"), _sum_stripes, schema
    )
    counts = np.zeros((COUNT_STRIPES, STRIPE_BUCKETS))
    for stripe, total in map_partitions(
        partial_sums.repartition("stripe"), _sum_stripes, schema
    ).collect():
        counts[stripe] = np.frombuffer(total, np.float32)
    return np.minimum(1.5 * np.log2(counts.ravel() + 1), 63).astype(np.uint8)


def _build_postings(sets: DataFrame) -> DataFrame:
    return sets.select(
        *_LINE_KEY, "size", "bitmap", posexplode("prefix").alias("position", "token")
    )


def _probe_all_slices(postings: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the postings of ``lines`` as probes for every slice, unioned with the posting lists they probe.

    Each list's probes are split into slice-sized bands. Every slice is replicated once per band,
    so a task holds about two slices of rows regardless of how many lines are unresolved.
    """
    probes = materialize_and_clean_shuffle(
        join_lookup(postings, lines, _LINE_KEY, "semi")
    )
    band_counts = materialize_and_clean_shuffle(
        probes.groupBy("token").agg(
            ceil(count("*") / F.max("slice_rows")).alias("bands")
        )
    )
    indexed = join_lookup(postings, band_counts, ["token"], "inner").withColumn(
        "role", lit(_POSTED)
    )
    indexed = indexed.withColumn("band", _explode_range("bands"))
    probes = join_lookup(probes, band_counts, ["token"], "inner").withColumn(
        "role", lit(_PROBING)
    )
    probes = probes.withColumn("band", pmod(F.hash(*_LINE_KEY), "bands")).withColumn(
        "slice", _explode_range("slices")
    )
    return indexed.unionByName(probes).withColumn("slice", expr("slice * bands + band"))


def _explode_range(count_column: str) -> Column:
    return explode(sequence(lit(0), col(count_column) - 1))


def _candidates(entries: DataFrame, threshold: Fraction, quota: int) -> DataFrame:
    """Return candidate (line, earlier line) pairs. A null earlier line means the line may have more candidates."""
    posting_lists = entries.selectExpr(
        "token ^ slice AS list", *_LINE_KEY, "size", "position", "role", "bitmap"
    )
    schema = "place long, variant long, line int, earlier_place long, earlier_variant long, earlier_line int"
    probe_fn = partial(_probe_postings, threshold=threshold, quota=quota)
    return map_partitions(
        posting_lists.repartition("list").sortWithinPartitions("list"), probe_fn, schema
    ).distinct()


def _verify_candidate_pairs(
    pairs: DataFrame, texts: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the distinct keys of the later lines in pairs whose Jaccard similarity meets the threshold."""
    line_keys = pairs.select(_LINE_KEY).union(pairs.select(_EARLIER_LINE_KEY))
    candidate_docs = texts.join(
        line_keys.groupBy(DOCUMENT_KEY).agg(collect_set("line").alias("wanted")),
        DOCUMENT_KEY,
    )
    lines = materialize_and_clean_shuffle(
        map_partitions(
            candidate_docs,
            _extract_lines,
            "place long, variant long, line int, text binary",
        ).distinct()
    )
    word_sets = lines.select(
        *_LINE_KEY, _word_set(col("text").cast("string")).alias("words")
    )

    joined = skew_safe_join(
        skew_safe_join(pairs, word_sets, _LINE_KEY),
        word_sets.toDF(*_EARLIER_LINE_KEY, "earlier_words"),
        _EARLIER_LINE_KEY,
    )
    overlap = size(array_intersect("words", "earlier_words")).cast("long")
    total_size = size("words").cast("long") + size("earlier_words")
    numerator, denominator = threshold.as_integer_ratio()
    return (
        joined.filter(overlap * (numerator + denominator) >= total_size * numerator)
        .select(_LINE_KEY)
        .distinct()
    )


def _word_set(line: Column) -> Column:
    words = split(
        translate(line, ascii_uppercase + "\t\n\v\f\r", ascii_lowercase + " " * 5), " "
    )
    return array_distinct(array_remove(words, ""))


def _remove_duplicate_lines(rows: DataFrame, kept: DataFrame) -> DataFrame:
    retained_by_doc = (
        kept.repartition(*DOCUMENT_KEY)
        .groupBy(DOCUMENT_KEY)
        .agg(collect_list("line").alias("kept"))
    )
    schema = "n_lines long, n_removed long, text binary"
    return map_values(
        rows.join(retained_by_doc, DOCUMENT_KEY, "left").drop(*DOCUMENT_KEY),
        "text",
        _filter_lines,
        schema,
        also=["kept"],
    )


def _split_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated text bytes, the byte offsets of the lines, and the line offsets of the texts."""
    data, text_offsets = flatten(texts)
    line_offsets = np.sort(
        np.concatenate([text_offsets, np.flatnonzero(data == ord("\n")) + 1])
    )
    line_offsets = line_offsets[run_start_mask(line_offsets)]
    return data, line_offsets, np.searchsorted(line_offsets, text_offsets)


def _word_byte_mask(data: np.ndarray) -> np.ndarray:
    return (data != ord(" ")) & (data - np.uint8(ord("\t")) > ord("\r") - ord("\t"))


def _iter_word_hashes(
    data: np.ndarray, line_offsets: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the line index and hash of every word, one chunk of lines at a time."""
    for chunk in slice_by_size(np.diff(line_offsets), _SPLIT_CHUNK_BYTES):
        offsets = line_offsets[chunk.start : chunk.stop + 1]
        text = np.frombuffer(data[offsets[0] : offsets[-1]].tobytes().lower(), np.uint8)
        starts, ends = find_true_runs(_word_byte_mask(text), offsets - offsets[0])
        words_per_line = np.diff(np.searchsorted(starts, offsets - offsets[0]))
        yield np.repeat(np.arange(chunk.start, chunk.stop), words_per_line), hash_words(
            text, starts, ends
        )


def _hashes_to_buckets(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64) & COUNT_STRIPES * STRIPE_BUCKETS - 1


def _count_words(batches: Batches) -> Iterator[Columns]:
    counts = np.zeros(COUNT_STRIPES * STRIPE_BUCKETS, np.uint32)
    for batch in split_batches(batches, "text"):
        data, line_offsets, _ = _split_lines(batch["text"])
        for _, hashes in _iter_word_hashes(data, line_offsets):
            np.add.at(counts, _hashes_to_buckets(hashes), np.uint32(1))
    if counts.any():
        yield range(COUNT_STRIPES), to_binary(
            counts.astype(np.float32), np.arange(COUNT_STRIPES + 1) * STRIPE_BUCKETS
        )


def _sum_stripes(batches: Batches) -> Iterator[Columns]:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        stripe_counts = (
            flatten(batch["counts"])[0].view(np.float32).reshape(-1, STRIPE_BUCKETS)
        )
        for stripe, counts in zip(batch["stripe"].to_pylist(), stripe_counts):
            sums[stripe] = sums.get(stripe, 0) + counts
    yield list(sums), [counts.tobytes() for counts in sums.values()]


def _sketch_lines(
    batches: Batches, commonness: Broadcast, threshold: Fraction
) -> Iterator[Columns]:
    for batch in split_batches(batches, "text"):
        data, line_offsets, first_lines = _split_lines(batch["text"])
        for line_indices, hashes in _iter_word_hashes(data, line_offsets):
            # Pack the word's log frequency into the high bits and its hash into the rest, so rare words sort first.
            tokens = commonness.value[_hashes_to_buckets(hashes)].astype(
                np.uint64
            ) << np.uint64(58) | hashes >> np.uint64(6)
            token_order = np.argsort(tokens)
            tokens = tokens[
                token_order[
                    np.sort(line_indices[token_order] << 32 | np.arange(len(tokens)))
                    & 2**32 - 1
                ]
            ]
            is_distinct = run_start_mask(tokens) | run_start_mask(line_indices)
            tokens, line_indices = tokens[is_distinct], line_indices[is_distinct]

            starts = np.flatnonzero(run_start_mask(line_indices))
            line_indices = line_indices[starts]
            sizes = np.diff(starts, append=len(tokens))
            digests = np.column_stack(
                [
                    np.add.reduceat(values, starts)
                    for values in (tokens, mix64(mix64(tokens)))
                ]
            )
            prefix_sizes = compute_prefix_sizes(sizes, threshold)
            doc_indices = np.searchsorted(first_lines, line_indices, "right") - 1
            yield (
                to_binary(digests.ravel(), 2 * np.arange(len(line_indices) + 1)),
                *(batch[name].to_numpy()[doc_indices] for name in DOCUMENT_KEY),
                line_indices - first_lines[doc_indices],
                sizes,
                build_parity_bitmaps(tokens, sizes),
                pa.LargeListArray.from_arrays(
                    lengths_to_offsets(prefix_sizes),
                    tokens[concat_ranges(starts, prefix_sizes)].view(np.int64),
                ),
            )


def _probe_postings(
    batches: Batches, threshold: Fraction, quota: int
) -> Iterator[Columns]:
    for batch in rebatch_by_key(batches, "list"):
        list_ids, *key_arrays, sizes, positions, roles = (
            column.to_numpy() for column in batch.drop_columns("bitmap").columns
        )
        corpus_order = np.lexsort(key_arrays[::-1])
        ranks = np.empty(len(batch), np.int64)
        ranks[corpus_order] = np.cumsum(
            np.any(
                [run_start_mask(column[corpus_order]) for column in key_arrays], axis=0
            )
        )
        order = corpus_order[
            np.argsort(
                (np.cumsum(run_start_mask(list_ids)) << 32 | sizes)[corpus_order],
                kind="stable",
            )
        ]

        roles = roles[order]
        sorted_columns = (
            column[order].astype(np.int64) for column in (sizes, positions, ranks)
        )
        postings = Postings(
            list_ids, *sorted_columns, batch["bitmap"].take(order), roles & _POSTED > 0
        )
        later, earlier, unresolved = postings.candidates(
            np.flatnonzero(roles & _PROBING), threshold, quota
        )
        yield [
            column[order[side]] for side in (later, earlier) for column in key_arrays
        ]
        unresolved = order[
            np.concatenate([unresolved, np.flatnonzero(roles & _PARTIAL)])
        ]
        yield [column[unresolved] for column in key_arrays] + [
            pa.nulls(len(unresolved))
        ] * len(key_arrays)


def _extract_lines(batches: Batches) -> Iterator[Columns]:
    for batch in split_batches(batches, "text"):
        data, line_offsets, first_lines = _split_lines(batch["text"])
        doc_indices, line_numbers = (
            batch["wanted"].value_parent_indices().to_numpy(),
            batch["wanted"].flatten().to_numpy(),
        )
        line_texts = to_binary(data, line_offsets).take(
            first_lines[doc_indices] + line_numbers
        )
        yield *(
            batch[name].take(doc_indices) for name in DOCUMENT_KEY
        ), line_numbers, line_texts


def _filter_lines(texts: pa.Array, kept: pa.Array) -> Columns:
    data, line_offsets, first_lines = _split_lines(texts)
    has_words = np.logical_or.reduceat(_word_byte_mask(data), line_offsets[:-1])
    keep_mask = ~has_words
    keep_mask[
        np.repeat(first_lines[:-1], kept.value_lengths().fill_null(0))
        + kept.flatten().to_numpy()
    ] = True
    retained_bytes, _ = flatten(to_binary(data, line_offsets).filter(keep_mask))
    counts = [
        np.diff(lengths_to_offsets(mask)[first_lines])
        for mask in (has_words, ~keep_mask)
    ]
    return *counts, to_binary(
        retained_bytes,
        lengths_to_offsets(np.diff(line_offsets) * keep_mask)[first_lines],
    )
