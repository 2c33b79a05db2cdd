"""Test line deduplication against a brute-force pairwise comparison."""

import random
import re
from fractions import Fraction

import pyarrow.parquet as pq
import pytest

from chalkline.llm.lines import line_report, remove_similar_lines
from chalkline.llm.queries import similar_lines_removed
from tests.llm.corpus import (
    create_documents_df,
    sort_rows,
    sort_distinct_documents,
    make_edge_case_documents,
    position,
    generate_text,
    replace_random_words,
)


def brute_force_line_dedup(documents, similarity="0.8"):
    numerator, denominator = Fraction(similarity).as_integer_ratio()
    seen, results = set(), {}
    for doc_position, text in sort_distinct_documents(documents):
        retained_lines = []
        line_count = 0
        removed_count = 0
        for line in re.findall("[^\n]*\n|[^\n]+", text):
            words = frozenset(line.encode().lower().split())
            line_count += bool(words)
            if words and any(
                len(words & other) * denominator >= len(words | other) * numerator
                for other in seen
            ):
                removed_count += 1
            else:
                retained_lines.append(line)
            seen.add(words)
        results[doc_position] = line_count, removed_count, "".join(retained_lines)
    return [(document[0], *results[position(document)]) for document in documents]


def test_threshold_is_inclusive_and_removed_lines_remain_match_candidates(spark):
    docs_df = spark.createDataFrame(
        [
            (1, "a b c d\n\nx y z", 14),
            (2, "D c b a e\n\nx y z w\n", 19),
            (3, "a b c d e f", 11),
            (4, None, None),
        ],
        "doc_id long, text string, n_chars long",
    )
    assert sort_rows(remove_similar_lines(docs_df)) == [
        (1, "a b c d\n\nx y z", 14),
        (2, "\nx y z w\n", 9),
        (3, "", 0),
        (4, None, None),
    ]


@pytest.mark.parametrize("similarity", ["0.5", "0.8"])
def test_near_threshold_lines_of_varying_length_match_brute_force(spark, similarity):
    rng = random.Random(3)
    sizes = [1, 2, 4, 5, 9, 10, 30, 64, 70, 80, 140, 170, 330, 700, 3500]
    base_lines = [generate_text(size, size) for size in sizes]
    lines = [
        f"{replace_random_words(base_line, rng.getrandbits(32), rng.randint(0, size // 4 + 1))} {generate_text(seed, rng.randint(0, size // 8))}"
        for base_line, size in zip(base_lines, sizes)
        for seed in range(14)
    ]
    rng.shuffle(lines)
    documents = [
        (doc_id, "\n".join(lines[doc_id::40])) for doc_id in range(40)
    ] + make_edge_case_documents()
    assert sort_rows(
        line_report(create_documents_df(spark, documents), float(similarity))
    ) == sort_rows(brute_force_line_dedup(documents, similarity))


def test_slicing_long_posting_lists_preserves_results(spark):
    rng = random.Random(5)
    words = generate_text(1, 26).split()
    documents = [
        (doc_id, " ".join(rng.sample(words, rng.randint(12, 20))))
        for doc_id in range(600)
    ]
    assert sort_rows(
        line_report(create_documents_df(spark, documents), slice_postings=40)
    ) == sort_rows(brute_force_line_dedup(documents))


def test_finds_match_among_many_false_positive_candidates(spark):
    shared_words = [f"core{i}" for i in range(50)]
    lines = [
        " ".join(shared_words + [f"own{i}-{j}" for j in range(7)]) for i in range(200)
    ]
    documents = list(enumerate([*lines, lines[-1] + " more", lines[100] + " more"]))
    expected = brute_force_line_dedup(documents)
    assert [doc_id for doc_id, _, removed_count, _ in expected if removed_count] == [
        200,
        201,
    ]
    assert sort_rows(line_report(create_documents_df(spark, documents))) == sort_rows(
        expected
    )


def test_long_documents_match_brute_force(spark):
    lines = [generate_text(i % 30, 200) for i in range(2000)]
    documents = [
        (1, "\n".join(lines)),
        (2, generate_text(99, 60_000)),
        (3, generate_text(99, 59_000)),
    ]
    assert sort_rows(line_report(create_documents_df(spark, documents))) == sort_rows(
        brute_force_line_dedup(documents)
    )


def test_sample_corpus(spark, sample_dir):
    small_sample_dir = sample_dir.replace("sf0.01", "sf0.001")
    documents = [
        (row["doc_id"], row["text"])
        for row in pq.read_table(f"{small_sample_dir}/documents.parquet").to_pylist()
    ]
    assert sort_rows(similar_lines_removed(spark, small_sample_dir)) == sort_rows(
        brute_force_line_dedup(documents)
    )
