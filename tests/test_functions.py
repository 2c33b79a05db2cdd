"""Tests for key, rating and text functions against hand-computed values."""

from hashlib import md5

from chalkline.functions.keys import (
    fingerprint,
    normalized_key_sql,
    school_id,
    surrogate_key,
)
from chalkline.functions.ratings import parse_rating, score_category
from chalkline.functions.text import sql_array
from tests.support.tables import make_input_df


def make_schools_df(spark, *pairs):
    return make_input_df(
        spark,
        "raw_school_info",
        [{"school_name": name, "address": address} for name, address in pairs],
    )


def values(df) -> list:
    return [row[0] for row in df.collect()]


def test_school_id_hashes_exact_text_and_propagates_nulls(spark):
    keys = values(
        make_schools_df(
            spark, ("École ", "1 Elm"), ("", ""), ("Oak", None), (None, "1 Elm")
        ).select(school_id())
    )
    assert keys == [
        md5("École -1 Elm".encode()).hexdigest(),
        md5(b"-").hexdigest(),
        None,
        None,
    ]


def test_normalized_key_ignores_only_case_and_surrounding_spaces(spark):
    variants_df = make_schools_df(
        spark,
        ("École", "1 Elm"),
        (" ÉCOLE", "1 elm "),
        ("École\t", "1 Elm"),
        ("École", "1  Elm"),
    )
    base_key, padded_key, tab_key, double_space_key = values(
        variants_df.selectExpr(normalized_key_sql("school_name", "address"))
    )
    assert base_key == padded_key == md5("école1 elm".encode()).hexdigest()
    assert len({base_key, tab_key, double_space_key}) == 3


def test_surrogate_keys_avoid_concatenation_collisions(spark):
    pairs = [
        ("a-b", "c"),
        ("a", "b-c"),
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("a", "-"),
        ("1:a", None),
        (None, None),
    ]
    for key_fn in (surrogate_key, fingerprint):
        assert make_schools_df(spark, *pairs).select(
            key_fn("school_name", "address")
        ).distinct().count() == len(pairs)


def test_score_category_boundaries(spark):
    ratings_by_category = {
        "Below Average": ["0", "4", "04.0"],
        "Average": ["5", " 5.5 ", "6"],
        "Above Average": ["4.5", "6.01", "11"],
        "Data Not Available": [None, "", "NR", "NaN", "-1", "7.", "1e1", "7/10"],
    }
    expected = [
        (rating, category)
        for category, ratings in ratings_by_category.items()
        for rating in ratings
    ]
    ratings_df = make_input_df(
        spark, "raw_school_info", [{"gs_rating": rating} for rating, _ in expected]
    )
    assert (
        ratings_df.select(
            "gs_rating", score_category(parse_rating("gs_rating"))
        ).collect()
        == expected
    )


def test_sql_array_escapes_special_characters(spark):
    texts = ["", "it's", "back\\slash\\", "\\'", '"', "line\nfeed", r"\p{L}+", "100%_"]
    assert values(spark.range(1).selectExpr(sql_array(texts))) == [texts]
