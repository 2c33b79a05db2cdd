"""Tests for the ML models: holdout error, model persistence, and parity with NumPy reference implementations."""

import random
from collections import Counter, defaultdict
from hashlib import md5
from itertools import combinations, product
from statistics import fmean

import numpy as np
import pytest
import regex

from chalkline.functions.ratings import SUBSCORES
from chalkline.functions.sentiments import SENTIMENTS
from chalkline.plans.learning import (
    composite,
    peer_groups,
    rating_model,
    review_models,
    topics,
)
from chalkline.plans.learning.registry import MODEL_RUNS, load_model
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.odd_rows import OAK
from tests.support.tables import make_input_df, read_input_rows


def held_out(text: str) -> bool:
    return md5(text.encode()).hexdigest()[0] in "012"


def generate_synthetic_words(count: int) -> list[str]:
    return ["".join(letters) for letters in product("bdfgklmnprstvwxz", repeat=3)][
        :count
    ]


def test_classifier_halves_majority_class_baseline_error(
    spark, data_dirs, warehouse, open_warehouse
):
    reviews = [
        row
        for row in read_input_rows(data_dirs["sample"], "reviews_sentiment")
        if row["review"]
    ]
    classified = collect_rows(
        review_models.sentiment_classifier(spark, data_dirs["sample"], warehouse)
    )
    assert sorted(row["review"] for row in classified) == sorted(
        {row["review"] for row in reviews}
    )
    assert all(row["held_out"] == held_out(row["review"]) for row in classified)

    predicted = {row["review"]: row["predicted_sentiment"] for row in classified}
    labelled = [
        (row["review"], row["sentiment"])
        for row in reviews
        if row["sentiment"] in SENTIMENTS
    ]
    ((majority_label, _),) = Counter(
        label for text, label in labelled if not held_out(text)
    ).most_common(1)
    accuracy = fmean(
        predicted[text] == label for text, label in labelled if held_out(text)
    )
    baseline = fmean(
        majority_label == label for text, label in labelled if held_out(text)
    )
    assert 1 - accuracy <= (1 - baseline) / 2
    assert warehouse.read(MODEL_RUNS).select(
        "value", "baseline"
    ).first() == pytest.approx((accuracy, baseline))

    reviews_df = make_input_df(
        spark,
        "reviews_sentiment",
        [{"review": "The gym is wonderful!"}, {"review": "The gym is awful."}],
    )
    saved_model = load_model(open_warehouse(), review_models.SENTIMENT_MODEL)
    assert [
        row.predicted_sentiment for row in saved_model.transform(reviews_df).collect()
    ] == ["positive", "negative"]


def test_holdout_labels_do_not_leak_into_training(spark, data):
    texts = [
        f"{word} {'!' * mark_count}"
        for word in ("up", "down")
        for mark_count in range(40)
    ]
    true_labels = {
        text: "positive" if text.startswith("up") else "negative" for text in texts
    }
    train_rows = [
        {"review": text, "sentiment": true_labels[text]}
        for text in texts
        if not held_out(text)
    ]
    mislabelled_rows = [
        {"review": text, "sentiment": "neutral"} for text in texts if held_out(text)
    ] * 100
    classified_df = review_models.sentiment_classifier(
        spark, data.land(reviews_sentiment=train_rows + mislabelled_rows)
    )
    assert {
        row.review: row.predicted_sentiment for row in classified_df.collect()
    } == true_labels


def test_polarity_model_beats_mean_baseline(spark, data_dirs, warehouse):
    labelled = [
        (row["review"], row["polarity"])
        for row in read_input_rows(data_dirs["sample"], "reviews_sentiment")
        if row["review"] and row["polarity"] is not None and abs(row["polarity"]) <= 1
    ]
    scored = collect_rows(
        review_models.review_polarity_model(spark, data_dirs["sample"], warehouse)
    )
    predicted = {
        (row["origin"], row["review"]): row["predicted_polarity"] for row in scored
    }
    raw_keys = {
        ("raw", row["review_text"])
        for row in read_input_rows(data_dirs["sample"], "raw_school_review")
    }
    assert len(predicted) == len(scored)
    assert set(predicted) == raw_keys | {
        ("held_out", text) for text, _ in labelled if held_out(text)
    }
    assert all(-1 <= polarity <= 1 for polarity in predicted.values())

    train_mean = fmean(polarity for text, polarity in labelled if not held_out(text))
    mae = fmean(
        abs(predicted["held_out", text] - polarity)
        for text, polarity in labelled
        if held_out(text)
    )
    baseline = fmean(
        abs(train_mean - polarity) for text, polarity in labelled if held_out(text)
    )
    assert mae <= 0.5 * baseline
    assert warehouse.read(MODEL_RUNS).select(
        "value", "baseline"
    ).first() == pytest.approx((mae, baseline))


def test_text_models_learn_large_vocabulary_of_rare_opinion_words(
    spark, data, warehouse
):
    rng = random.Random(2)
    opinion_words = generate_synthetic_words(3000)
    reviews = [
        {
            "review": f"The {rng.choice(['gym', 'bus', 'staff'])} is {word}, {copy_index}",
            "sentiment": SENTIMENTS[i % 3],
        }
        | {"polarity": (0.8, 0.0, -0.8)[i % 3]}
        for i, word in enumerate(opinion_words)
        for copy_index in range(10)
    ]
    data.land(reviews_sentiment=reviews)
    review_models.sentiment_classifier(spark, data.path, warehouse)
    review_models.review_polarity_model(spark, data.path, warehouse)
    accuracy, mae = warehouse.read(MODEL_RUNS).orderBy("metric").collect()
    assert accuracy.value > 0.99 and accuracy.baseline < 0.4
    assert mae.value < 0.5 * mae.baseline


def test_rating_model_halves_mean_baseline_rmse(spark, data_dirs, warehouse):
    schools = collect_rows(
        rating_model.missing_rating_model(spark, data_dirs["sample"], warehouse)
    )
    expected = []
    for (name, address), rows in group_rows_by_school(data_dirs["sample"]).items():
        rating = max(
            (row["gso_rating"] for row in rows if 1 <= (row["gso_rating"] or 0) <= 10),
            default=None,
        )
        role = (
            "unrated"
            if rating is None
            else "test" if held_out(f"{name}-{address}") else "train"
        )
        if any(row[score] is not None for row in rows for score in SUBSCORES):
            expected.append(
                {
                    "school_name": name,
                    "address": address,
                    "role": role,
                    "gso_rating": rating,
                }
            )
    assert_same_rows(
        [{column: row[column] for column in expected[0]} for row in schools], expected
    )
    assert all(1 <= row["predicted_rating"] <= 10 for row in schools)

    train_mean = fmean(row["gso_rating"] for row in schools if row["role"] == "train")
    test_rows = [row for row in schools if row["role"] == "test"]
    rmse = (
        fmean((row["predicted_rating"] - row["gso_rating"]) ** 2 for row in test_rows)
        ** 0.5
    )
    assert (
        rmse
        <= fmean((train_mean - row["gso_rating"]) ** 2 for row in test_rows) ** 0.5 / 2
    )
    assert warehouse.read(MODEL_RUNS).first().value == pytest.approx(rmse)


@pytest.mark.parametrize(
    ("sentiment", "polarity", "rating", "answers"),
    [
        (None, None, None, ("neutral", 0.0, 5.5)),
        ("positive", 0.5, 7.0, ("positive", 0.5, 7.0)),
    ],
    ids=["no examples", "one example"],
)
def test_models_handle_zero_or_one_training_row(
    spark, data, sentiment, polarity, rating, answers
):
    assert not held_out("Fine") and not held_out("Oak-a")
    data.land(
        reviews_sentiment=[
            {"review": "Fine", "sentiment": sentiment, "polarity": polarity}
        ],
        raw_school_review=[{"review_text": "🙂"}],
        geoencoded_schools=[
            OAK | {"address": "a", "test_scores": 3.0, "gso_rating": rating}
        ],
    )
    jobs = (
        review_models.sentiment_classifier,
        review_models.review_polarity_model,
        rating_model.missing_rating_model,
    )
    assert tuple(job(spark, data.path).first()[-1] for job in jobs) == answers


def test_loading_untrained_model_raises(warehouse):
    with pytest.raises(LookupError):
        load_model(warehouse, rating_model.RATING_MODEL)


def test_composite_weights_match_numpy_least_squares(spark, data_dirs):
    columns = [*composite.WEIGHTS.values(), "composite_score"]
    values = [
        [1, *map(row.get, columns)]
        for row in read_input_rows(data_dirs["sample"], "geoencoded_schools")
    ]
    matrix = np.array([row for row in values if None not in row])
    coefficients, (residual_sum_squares,), *_ = np.linalg.lstsq(
        matrix[:, :-1], matrix[:, -1]
    )
    expected = (len(matrix), *coefficients, (residual_sum_squares / len(matrix)) ** 0.5)
    assert composite.composite_weight_fit(spark, data_dirs["sample"]).collect() == [
        pytest.approx(expected, abs=1e-10)
    ]


@pytest.mark.parametrize(
    "inputs",
    [
        [(0.1, 0.5, 0.3), (0.2, 0.1, 0.9), (0.7, 0.3, 0.1)],
        [(i / 7, i**2 / 90, 0.1) for i in range(9)],
        [(i / 7, i**2 / 90, i / 7 - i**2 / 90 / 3) for i in range(9)],
    ],
    ids=["too few rows", "constant score", "dependent scores"],
)
def test_composite_weights_are_null_for_rank_deficient_input(spark, inputs):
    rows = [
        dict(zip(composite.WEIGHTS.values(), scores), composite_score=max(scores))
        for scores in inputs
    ]
    fit_df = composite.fit_composite_formula(
        make_input_df(spark, "geoencoded_schools", rows)
    )
    assert fit_df.collect() == [(len(rows), None, None, None, None, None)]


@pytest.mark.parametrize("tables", ["sample", "odd"])
def test_peer_groups_match_ten_numpy_kmeans_iterations(spark, data_dirs, tables):
    complete_scores = {
        school: [
            scores
            for row in rows
            if None not in (scores := [row[score] for score in SUBSCORES])
        ]
        for school, rows in group_rows_by_school(data_dirs[tables]).items()
    }
    schools = [school for school, scores in complete_scores.items() if scores]
    points = np.array([np.max(complete_scores[school], axis=0) for school in schools])
    centroids = np.array([[level] * 3 for level in (2.0, 4.0, 6.0, 8.0, 10.0)])
    for _ in range(10):
        labels = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        for label in set(labels):
            centroids[label] = points[labels == label].mean(axis=0)

    expected = [
        {
            "school_name": name,
            "address": address,
            "peer_group": label + 1,
            "group_size": int(sum(labels == label)),
        }
        | dict(
            zip(
                ["center_test", "center_progress", "center_equity"],
                centroids[label].tolist(),
            )
        )
        for (name, address), label in zip(schools, labels.tolist())
    ]
    assert_same_rows(peer_groups.school_peer_groups(spark, data_dirs[tables]), expected)


def test_topics_separate_subjects_and_aggregate_per_school(spark, data_dirs, warehouse):
    topics_df = topics.review_topics(spark, data_dirs["sample"], warehouse)
    topic_by_term = dict(
        warehouse.read(topics.TOPIC_TERMS).select("term", "topic").collect()
    )
    related_terms = {
        "lunch": "cafeteria",
        "math": "science",
        "soccer": "swim",
        "choir": "drama",
        "exam": "homework",
    }
    assert all(
        topic_by_term[word] == topic_by_term[other]
        for word, other in related_terms.items()
    )
    assert len({topic_by_term[word] for word in related_terms}) == len(related_terms)
    assert not {"the", "good", "awful", "monday", "daughter"} & set(topic_by_term)

    polarities = defaultdict(list)
    for row in read_input_rows(data_dirs["sample"], "reviews_sentiment"):
        for topic in {
            topic_by_term.get(word)
            for word in regex.findall(r"\p{L}+", (row["review"] or "").lower())
        }:
            polarities[row["school_name"], row["address"], topic].append(
                row["polarity"]
            )
    expected = [
        dict(zip(["school_name", "address", "topic"], key))
        | {
            "reviews": len(values),
            "mean_polarity": mean_or_none(
                [value for value in values if value is not None]
            ),
        }
        for key, values in polarities.items()
        if None not in key
    ]
    assert_same_rows(topics_df.select(*expected[0]), expected)


def test_detects_rare_negative_topic_in_large_vocabulary(spark, data, warehouse):
    rng = random.Random(4)
    common_words = generate_synthetic_words(2400)

    def make_review(topic_words: list[str], **scores) -> dict:
        return (
            OAK
            | {
                "review": " ".join(
                    f"The {word} {rng.random():.0%}." for word in topic_words
                )
            }
            | scores
        )

    reviews = [
        make_review(common_words[start : start + 3], polarity=0.5)
        for start in range(0, 2400, 3)
        for _ in range(8)
    ]
    reviews = [
        row | {"review": row["review"] + row["review"].replace("The", "Our")}
        for row in reviews
    ]
    complaints = [
        make_review(["soup", "stew", "SOUP", "STEW"], polarity=-0.9) for _ in range(5)
    ]
    complaints[0]["positive_highlights"] = "Hot soup"
    for row in complaints[1:4]:
        row["negative_highlights"] = f"Cold STEW, cold soup, and {common_words[0]}"

    topics_df = topics.review_topics(
        spark, data.land(reviews_sentiment=reviews + complaints), warehouse
    )
    assert topics_df.count() == 801
    (food_topic,) = topics_df.filter("topic_terms LIKE '%soup%'").collect()
    assert {"soup", "stew"} <= set(food_topic.topic_terms.split(", "))
    assert (
        food_topic.topic,
        food_topic.reviews,
        food_topic.praised,
        food_topic.criticized,
    ) == (801, 5, 1, 3)
    assert food_topic.mean_polarity == pytest.approx(-0.9)


def test_word_edges_include_all_cross_sentence_pairs_for_long_sentences(spark):
    sentence_lengths = [12, 3, 10, 2]
    mentions, expected = [], []
    for topic in range(10):
        sentences = [
            [f"{topic}-{sentence_no}-{i}" for i in range(length)]
            for sentence_no, length in enumerate(sentence_lengths)
        ]
        for text_id, (sentence_no, words) in product(
            range(4 * topic, 4 * topic + 4), enumerate(sentences)
        ):
            mentions += [(text_id, sentence_no, word) for word in words]
        for earlier, later in combinations(sentences, 2):
            expected += [
                (*edge, 4)
                for a, b in product(earlier, later)
                for edge in [(a, b), (b, a)]
            ]
    edges_df = topics._build_word_edges(
        spark.createDataFrame(mentions, "text_id long, sentence_no int, word string")
    )
    assert sorted(map(tuple, edges_df.collect())) == sorted(expected)


def mean_or_none(values: list[float]) -> float | None:
    return fmean(values) if values else None


def group_rows_by_school(data_dir: str) -> dict[tuple[str, str], list[dict]]:
    rows_by_school = defaultdict(list)
    for row in read_input_rows(data_dir, "geoencoded_schools"):
        rows_by_school[row["school_name"], row["address"]].append(row)
    return {
        school: rows for school, rows in rows_by_school.items() if None not in school
    }
