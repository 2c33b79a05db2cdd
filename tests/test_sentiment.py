"""Tests for sentiment scoring, including lexicons too large to inline, and for sketch error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from chalkline.functions.sentiments import SENTIMENTS
from chalkline.jobs import JOBS
from chalkline.plans.sentiment import lexicon, sketches
from chalkline.plans.sentiment.scoring import build_review_source
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.tables import run_sql_definition, make_input_df, read_input_rows


def test_single_review_matches_hand_computed_scores(spark):
    weights = [
        {"word": word, "weight": weight}
        for word, weight in {"the": 0, "kind": 50, "loud": -20}.items()
    ]
    review = {
        "review_text": "The KIND staff! Lunch at 12.\n kind, loud, loud hall? the loud bell"
    }
    scored_df = build_review_source(
        make_input_df(spark, "raw_school_review", [review]),
        make_input_df(spark, "sentiment_lexicon", weights),
    )
    expected = {
        "processed_review": "kind staff lunch at kind loud loud hall loud bell",
        "polarity": 0.08,
        "subjectivity": 5 / 12,
        "sentiment": "positive",
        "highlights": "The KIND staff. kind, loud, loud hall. the loud bell",
        "positive_highlights": "The KIND staff. kind, loud, loud hall",
        "negative_highlights": "the loud bell",
    }
    assert_same_rows(scored_df.select(*expected), [expected])


@pytest.mark.parametrize(
    "job",
    [
        "review_sentiment_analysis",
        "school_top_highlights",
        "school_opinion_terms",
        "review_scoring_stream",
    ],
)
def test_large_lexicon_join_preserves_results(spark, data_dirs, monkeypatch, job):
    monkeypatch.setattr(lexicon, "MAX_INLINE_WORDS", 10)
    assert_same_rows(
        JOBS[job](spark, data_dirs["odd"]), run_sql_definition(data_dirs["odd"], job)
    )


@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
def test_distinct_counts_are_within_five_percent(spark, data_dirs, tables):
    reviews_by_batch = defaultdict(list, {None: []})
    for row in read_input_rows(data_dirs[tables], "raw_school_review"):
        for batch_id in (row["batch_id"], None):
            reviews_by_batch[batch_id].append(
                (row["school_name"], row["address"], row["review_text"])
            )

    estimates = collect_rows(sketches.approx_review_counts(spark, data_dirs[tables]))
    assert Counter(row["batch_id"] for row in estimates) == Counter(
        list(reviews_by_batch)
    )
    for row in estimates:
        reviews = reviews_by_batch[row["batch_id"]]
        assert row["review_rows"] == len(reviews)
        assert row["distinct_reviews"] == pytest.approx(
            len(set(reviews)), rel=0.05, abs=2
        )
        assert row["distinct_schools"] == pytest.approx(
            len({review[:2] for review in reviews}), rel=0.05, abs=2
        )


@pytest.mark.parametrize("tables", ["sample", "odd"])
def test_quantile_rank_error_is_within_one_percent(spark, data_dirs, tables):
    cities_by_school = defaultdict(set)
    polarities_by_city = defaultdict(list)
    for row in read_input_rows(data_dirs[tables], "geoencoded_schools"):
        if None not in (row["school_name"], row["address"], row["city"]):
            cities_by_school[row["school_name"], row["address"]].add(row["city"])
    for row in read_input_rows(data_dirs[tables], "reviews_sentiment"):
        for city in (
            cities_by_school[row["school_name"], row["address"]]
            if row["polarity"] is not None
            else []
        ):
            polarities_by_city[city].append(row["polarity"])

    estimates = collect_rows(
        sketches.approx_polarity_quantiles(spark, data_dirs[tables])
    )
    assert sorted((row["city"], row["reviews"]) for row in estimates) == sorted(
        (city, len(values)) for city, values in polarities_by_city.items()
    )
    for row in estimates:
        values = sorted(polarities_by_city[row["city"]])
        for column, quantile in {"p10": 0.1, "p50": 0.5, "p90": 0.9}.items():
            ranks = range(
                bisect_left(values, row[column]) + 1,
                bisect_right(values, row[column]) + 1,
            )
            assert any(
                abs(rank - quantile * len(values)) <= 0.01 * len(values) + 1
                for rank in ranks
            )


def test_finds_frequent_terms_when_rare_terms_exceed_sketch_capacity(
    spark, data_dirs, data
):
    rare_term_reviews = [
        {
            "sentiment": "positive",
            "processed_review": "\t".join(
                f"rare{row_index}-{term_index}" for term_index in range(100)
            ),
        }
        for row_index in range(sketches.TERM_COUNTERS // 20)
    ]
    reviews = (
        read_input_rows(data_dirs["sample"], "reviews_sentiment") + rare_term_reviews
    )
    estimates = collect_rows(
        sketches.approx_frequent_terms(spark, data.land(reviews_sentiment=reviews))
    )

    for sentiment in SENTIMENTS:
        texts = [
            row["processed_review"] or ""
            for row in reviews
            if row["sentiment"] == sentiment
        ]
        exact_counts = Counter(
            term.decode() for text in texts for term in text.encode().split()
        )
        total, estimates_by_term = exact_counts.total(), {
            row["term"]: row for row in estimates if row["sentiment"] == sentiment
        }
        assert (
            set(estimates_by_term)
            >= {term for term, count in exact_counts.items() if count >= 0.005 * total}
            != set()
        )
        for term, row in estimates_by_term.items():
            assert exact_counts[term] >= 0.004 * total
            assert (row["occurrences"], row["total_terms"]) == (
                pytest.approx(exact_counts[term], abs=0.001 * total),
                total,
            )
