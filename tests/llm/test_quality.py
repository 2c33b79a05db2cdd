"""Test ordinal quality grading on held-out texts. The ratings and insults are synthetic test data."""

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from chalkline.llm.quality import QualityModel, grade_documents, keep_good
from chalkline.llm.queries import quality_grades
from tests.llm.corpus import create_documents_df, sort_rows, generate_text

QUALITY_MARKER_WORDS = {1: "dreadful clumsy", 2: "clumsy", 4: "", 7: "lucid"}


def make_graded_text(grade, seed, word_count=40):
    return (
        f"{generate_text(seed * 10 + grade, word_count)} {QUALITY_MARKER_WORDS[grade]}"
    )


def fit_quality_model(spark, grades):
    rows = [
        (make_graded_text(grade, seed), grade)
        for grade in grades
        for seed in range(150)
    ]
    rows = [
        (doc_id, *row)
        for doc_id, row in enumerate([*rows, (None, 9), ("", 9), ("unrated", None)])
    ]
    training_df = spark.createDataFrame(rows, "doc_id long, text string, grade int")
    return QualityModel.fit(training_df, training_df)


@pytest.fixture(scope="module")
def model(spark):
    return fit_quality_model(spark, QUALITY_MARKER_WORDS)


def test_predicts_unevenly_spaced_grades(spark, model):
    assert model.grades.tolist() == list(QUALITY_MARKER_WORDS)
    assert (np.diff(model.thresholds) > 0).all()
    docs_df = create_documents_df(
        spark,
        [
            (grade, make_graded_text(grade, seed))
            for grade in QUALITY_MARKER_WORDS
            for seed in range(500, 520)
        ],
    )
    rows = grade_documents(docs_df, model, min_grade=3).collect()
    assert np.mean([abs(row.expected_grade - row.doc_id) for row in rows]) < 0.25
    assert all(row.keep == (row.doc_id >= 3) for row in rows)


def test_tail_probabilities_are_non_increasing_and_sum_to_expected_grade(spark, model):
    docs_df = create_documents_df(
        spark, [(1, make_graded_text(2, 999) + " lucid")], partitions=1
    )
    rows = [
        grade_documents(docs_df, model, min_grade).first() for min_grade in range(1, 9)
    ]
    tail_probs = [row.tail_probability for row in rows]
    assert tail_probs == sorted(tail_probs, reverse=True) and (
        tail_probs[0],
        tail_probs[-1],
    ) == (1, 0)
    assert sum(tail_probs) == pytest.approx(rows[0].expected_grade)


def test_drops_blank_texts_and_scores_long_texts_without_truncation(spark, model):
    long_text = (make_graded_text(4, 999) + " ") * 9000
    documents = [
        (1, None),
        (2, " \n"),
        (3, long_text + QUALITY_MARKER_WORDS[1]),
        (None, long_text),
    ]
    assert (
        sort_rows(keep_good(create_documents_df(spark, documents), model, min_grade=3))
        == documents[3:]
    )


def test_handles_training_data_with_one_or_no_grades(spark):
    docs_df = create_documents_df(spark, [(1, "word")])
    assert sort_rows(grade_documents(docs_df, fit_quality_model(spark, [2]), 3)) == [
        (1, 2.0, 0.0, False)
    ]
    assert sort_rows(grade_documents(docs_df, fit_quality_model(spark, []), 3)) == [
        (1, None, None, True)
    ]


def test_rejects_held_out_low_quality_and_toxic_documents(spark, sample_dir, tmp_path):
    source_dir = sample_dir.replace("sf0.01", "sf0.1")
    labels = pq.read_table(f"{source_dir}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{source_dir}/documents.parquet")
    pq.write_table(
        labels.filter(pc.field("doc_id") < 7000), tmp_path / "labels.parquet"
    )
    keep_by_id = {
        row.doc_id: row.keep for row in quality_grades(spark, str(tmp_path)).collect()
    }
    held_out = labels.filter(pc.field("doc_id") >= 7000).to_pylist()
    assert (
        np.mean(
            [
                keep_by_id[row["doc_id"]]
                for row in held_out
                if row["quality"] and not row["toxic"]
            ]
        )
        >= 0.98
    )
    assert (
        np.mean([keep_by_id[row["doc_id"]] for row in held_out if not row["quality"]])
        <= 0.05
    )
    assert (
        np.mean([keep_by_id[row["doc_id"]] for row in held_out if row["toxic"]]) <= 0.05
    )
