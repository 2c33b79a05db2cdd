"""Test how skewed keys are distributed across tasks. The lines are synthetic test data."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from chalkline.llm import lines
from chalkline.llm.skew import MIN_SLICE_ROWS, with_slice_counts
from tests.llm.corpus import create_documents_df, sort_rows
from tests.support.plans import settings


@pytest.mark.parametrize(
    ("tasks", "expected_rows"), [(2, 5000), (30, 1000), (500, MIN_SLICE_ROWS)]
)
def test_slice_size_decreases_with_more_shuffle_partitions(spark, tasks, expected_rows):
    skewed_df = spark.range(60_000).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
    with settings(spark, {"spark.sql.shuffle.partitions": str(tasks)}):
        result_df = with_slice_counts(skewed_df, ["id"], lambda df: df, "key", 5000)
    (_, rare_slices, rare_rows), (_, hot_slices, hot_rows) = sort_rows(
        result_df.groupBy(col("key") == 0, "slices").count()
    )
    assert (rare_slices, rare_rows, hot_rows) == (1, 40_000, 20_000)
    assert hot_rows / hot_slices == pytest.approx(expected_rows, rel=0.3)


def test_unmatched_lines_in_skewed_posting_list_are_split_across_tasks(
    spark, monkeypatch
):
    """A five-word line is indexed on two tokens. Only one is rare here, so all lines share a posting list, though few are similar."""
    dissimilar_docs = [(i, f"word{i} one two three four") for i in range(900)]
    similar_docs = [(1000 + i, f"word{i} one two three") for i in range(0, 900, 90)]
    max_slice_sizes = []
    original_candidates = lines._candidates

    def spy_on_candidates(postings_df, *args):
        max_slice_sizes.append(
            postings_df.groupBy("token", "slice").count().agg(F.max("count")).first()[0]
        )
        return original_candidates(postings_df, *args)

    monkeypatch.setattr(lines, "_candidates", spy_on_candidates)
    deduplicated_df = lines.deduplicate_lines(
        create_documents_df(spark, dissimilar_docs + similar_docs), slice_postings=60
    )
    assert sorted(row.place for row in deduplicated_df.collect()) == list(range(900))
    assert len(max_slice_sizes) > 1 and max(max_slice_sizes) < 3 * 60
