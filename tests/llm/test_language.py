"""Tests for language identification on held-out texts, using synthetic languages."""

import random
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest

from chalkline.llm.documents import sample_texts
from chalkline.llm.language import (
    LanguageModel,
    build_codewords,
    identify_languages,
    keep_identified,
)
from chalkline.llm.queries import language_predictions
from tests.llm.corpus import create_documents_df, sort_rows


def generate_language_text(language, seed, num_words=40):
    syllable_rng = random.Random(language)
    syllables = [
        syllable_rng.choice("bdgklmnprstжλ") + syllable_rng.choice("aeiouäé")
        for _ in range(12)
    ]
    rng = random.Random(f"{language} {seed}")
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def create_labelled_df(spark, class_sizes):
    rows = [
        (generate_language_text(language, seed), language)
        for language, size in class_sizes.items()
        for seed in range(size)
    ]
    return spark.createDataFrame(
        [*rows, (None, "zz"), ("123", "zz"), ("unlabelled", None)],
        "text string, lang string",
    )


@pytest.mark.parametrize(
    ("count", "distance"), [(2, 1), (4, 4), (5, 8), (12, 7), (100, 8)]
)
def test_codewords_meet_min_hamming_distance_and_correct_errors(count, distance):
    codewords = build_codewords(count)
    assert (codewords[:, None] != codewords).sum(axis=2)[
        np.triu_indices(count, 1)
    ].min() >= distance
    margins = 3.0 * codewords
    margins[:, : (distance - 1) // 2] *= -1
    model = LanguageModel([], codewords, np.empty(0), np.ones(codewords.shape))
    assert model.decode(margins).argmax(axis=1).tolist() == list(range(count))


def test_identifies_languages_with_imbalanced_classes(spark):
    class_sizes = {f"l{i:02d}": 8 for i in range(11)} | {"large": 3000}
    model = LanguageModel.fit(
        create_labelled_df(spark, class_sizes), max_training_rows=240
    )
    held_out = [
        (doc_id, generate_language_text(language, -1))
        for doc_id, language in enumerate(class_sizes)
    ]
    predictions = (
        identify_languages(create_documents_df(spark, held_out), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.lang_pred, row.ambiguous) for row in predictions] == [
        (language, False) for language in class_sizes
    ]


def test_sample_is_bounded_deduplicated_and_order_independent(spark):
    df = spark.range(9000).selectExpr(
        "if(id < 5, 'rare', 'common') AS label", "string(least(id, 3000)) AS text"
    )
    sampled_rows = sample_texts(df, 100).collect()
    assert 30 < len(sampled_rows) == len({row.text for row in sampled_rows}) <= 100
    assert [row.weight for row in sampled_rows if row.label == "rare"] == [1.0] * 5
    assert sampled_rows == sample_texts(df.repartition(7), 100).collect()


def test_rejects_non_alphabetic_and_ambiguous_texts(spark):
    model = LanguageModel.fit(create_labelled_df(spark, {"aa": 30, "bb": 30, "cc": 30}))
    long_text = (
        generate_language_text("aa", -1, 200)
        + " "
        + generate_language_text("bb", -1, 250_000)
    )
    documents = [
        (1, None),
        (2, ""),
        (3, "12 + 3 = 15"),
        (4, "語言"),
        (5, long_text),
        (None, generate_language_text("cc", -1).upper()),
    ]
    docs = create_documents_df(spark, documents)
    predictions = {row.doc_id: row for row in identify_languages(docs, model).collect()}
    assert [predictions[doc_id][1:] for doc_id in (1, 2, 3)] == [("und", 0.0, True)] * 3
    assert predictions[4].lang_pred in model.languages and predictions[4].ambiguous
    assert (predictions[5].lang_pred, predictions[None].lang_pred) == ("bb", "cc")
    assert sort_rows(keep_identified(docs, model)) == documents[4:]
    assert sort_rows(keep_identified(docs, model, ["cc"])) == documents[5:]


def test_handles_zero_or_one_training_language(spark):
    docs = create_documents_df(spark, [(1, "word"), (2, "?")])
    single_language_model, empty_model = (
        LanguageModel.fit(create_labelled_df(spark, class_sizes))
        for class_sizes in ({"aa": 3}, {})
    )
    assert sort_rows(identify_languages(docs, single_language_model)) == [
        (1, "aa", 1.0, False),
        (2, "und", 0.0, True),
    ]
    assert sort_rows(identify_languages(docs, empty_model)) == [
        (1, "und", 0.0, True),
        (2, "und", 0.0, True),
    ]
    assert sort_rows(keep_identified(docs, empty_model)) == [(1, "word")]


def test_accuracy_on_sample_corpus(spark, sample_dir):
    labels = {
        row["doc_id"]: row["lang"]
        for row in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    }
    predictions = language_predictions(spark, sample_dir).collect()
    assert sort_rows(row[:2] for row in predictions) == sort_rows(
        (doc_id, crc32(b"%d" % doc_id) % 4 == 2) for doc_id in labels
    )
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        >= 0.99
    )
    assert np.mean([row.ambiguous for row in predictions]) <= 0.005
    assert all(0 <= row.score <= 1 for row in predictions)
