"""Test substring deduplication and the run-length index against brute force."""

import re
from hashlib import sha256
from itertools import compress

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from chalkline.llm.queries import repeated_substrings
from chalkline.llm.run_index import RunLengthIndex
from chalkline.llm.substrings import remove_repeats, repeat_report
from tests.llm.corpus import (
    create_documents_df,
    sort_rows,
    sort_distinct_documents,
    make_edge_case_documents,
    position,
    generate_text,
)

BYTE_FRAGMENTS = st.sampled_from([b"a", b"b", b"abab", b"\0", b"\xff", b"a" * 9])
BYTE_STRING_LISTS = st.lists(
    st.lists(BYTE_FRAGMENTS, max_size=14).map(b"".join), max_size=6
)


def brute_force_deduplicate(documents, min_bytes):
    seen, results = set(), {}
    for doc_position, text in sort_distinct_documents(documents):
        data = text.encode()
        keep_mask = bytearray(b"\1" * len(data))
        for start in range(len(data) - min_bytes + 1):
            window = data[start : start + min_bytes]
            if window in seen:
                keep_mask[start : start + min_bytes] = bytes(min_bytes)
            seen.add(window)
        results[doc_position] = (
            len(data),
            keep_mask.count(0),
            len(re.findall(b"\0+", keep_mask)),
            bytes(compress(data, keep_mask)),
        )
    return [(document[0], *results[position(document)]) for document in documents]


@settings(deadline=None, database=None, max_examples=300)
@given(BYTE_STRING_LISTS.filter(len), BYTE_STRING_LISTS)
def test_matching_statistics_equal_longest_match_lengths(strings, patterns):
    expected = [
        max(
            size
            for size in range(len(pattern) - start + 1)
            if any(pattern[start:][:size] in text for text in strings)
        )
        for pattern in patterns
        for start in range(len(pattern))
    ]
    index = RunLengthIndex(pa.array(strings, pa.binary()))
    assert (
        index.matching_statistics(pa.array(patterns, pa.binary())).tolist() == expected
    )


@settings(deadline=None, database=None, max_examples=300)
@given(BYTE_STRING_LISTS.filter(len), st.integers(1, 12))
def test_finds_repeats_within_indexed_strings(strings, length):
    windows = [
        text[start : start + length] for text in strings for start in range(len(text))
    ]
    expected = [
        len(window) == length and window in windows[:i]
        for i, window in enumerate(windows)
    ]
    assert (
        RunLengthIndex(pa.array(strings, pa.binary())).earlier_repeats(length).tolist()
        == expected
    )


def test_duplicate_texts_add_few_index_runs():
    text = generate_text(1, 300).encode()
    assert (
        RunLengthIndex(pa.array([text] * 50)).runs
        < RunLengthIndex(pa.array([text])).runs + 50
    )


def test_repeats_respect_min_bytes_and_document_boundaries(spark):
    texts = [
        "0123456789",
        "x0123456789y",
        "x123456789",
        "01234",
        "56789",
        "zzzzzzzzzzzz",
    ]
    assert sort_rows(
        repeat_report(create_documents_df(spark, list(enumerate(texts))), min_bytes=10)
    ) == [
        (0, 10, 0, 0, b"0123456789"),
        (1, 12, 10, 1, b"xy"),
        (2, 10, 0, 0, b"x123456789"),
        (3, 5, 0, 0, b"01234"),
        (4, 5, 0, 0, b"56789"),
        (5, 12, 11, 1, b"z"),
    ]


def test_edge_case_and_long_documents_match_brute_force(spark):
    chapter = generate_text(7, 3000)
    documents = [
        *make_edge_case_documents(),
        (1, " ".join(f"{chapter} {i}" for i in range(130))),
        (2, "-" * 200_000),
    ]
    assert sort_rows(repeat_report(create_documents_df(spark, documents))) == sort_rows(
        brute_force_deduplicate(documents, 100)
    )


def test_slicing_frequent_passages_preserves_results(spark):
    passage = generate_text(1, 40)
    line = generate_text(2, 9)
    documents = [
        (
            doc_id,
            f"{generate_text(doc_id % 40, 12)} {passage if doc_id % 3 else line} {generate_text(doc_id % 70, 12)}",
        )
        for doc_id in range(300)
    ]
    assert sort_rows(
        repeat_report(create_documents_df(spark, documents), block_segments=64)
    ) == sort_rows(brute_force_deduplicate(documents, 100))


def test_removal_preserves_valid_utf8_and_drops_emptied_documents(spark):
    shared = "a passage of some length"
    docs_df = spark.createDataFrame(
        [
            (1, f"é{shared}é", 26),
            (2, f"<ĩ{shared}è>", 28),
            (3, shared, 24),
            (4, None, None),
            (5, "", 0),
        ],
        "doc_id long, text string, n_chars long",
    )
    deduplicated_df = remove_repeats(docs_df, min_bytes=20)
    assert sort_rows(deduplicated_df) == [
        (1, f"é{shared}é", 26),
        (2, "<>", 2),
        (4, None, None),
        (5, "", 0),
    ]


def test_sample_corpus(spark, sample_dir, sample):
    expected = [
        (*fields, sha256(retained_bytes).hexdigest())
        for *fields, retained_bytes in brute_force_deduplicate(sample, 100)
    ]
    assert sort_rows(repeated_substrings(spark, sample_dir)) == sort_rows(expected)
