"""Assertions that compare results as multisets of rows."""

import math
from collections import Counter
from datetime import datetime

from pyspark.sql import DataFrame

Rows = DataFrame | list[dict]

REVIEW_LIST_COLUMNS = ("sentiments", "positive_highlights", "negative_highlights")


def collect_rows(rows: Rows) -> list[dict]:
    """Return the rows as a list of dicts."""
    return rows.toArrow().to_pylist() if isinstance(rows, DataFrame) else rows


def assert_same_rows(actual: Rows, expected: Rows) -> None:
    """Assert that column names, column order and rows (including duplicates) match, ignoring row order and float rounding."""
    actual, expected = (
        sorted(collect_rows(rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert list(actual_row) == list(
            expected_row
        ), f"columns {list(actual_row)} should be {list(expected_row)}"
        mismatches = {
            name: (actual_row[name], expected_row[name])
            for name in expected_row
            if not _values_equal(actual_row[name], expected_row[name])
        }
        assert (
            not mismatches
        ), f"(found, expected) differ in {mismatches} for {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows should be {len(expected)}"


def assert_same_mart(actual: Rows, expected: Rows) -> None:
    """Compare marts with ``assert_same_rows``, ignoring token order within the review list columns."""
    assert_same_rows(
        *(
            [row | _count_review_list_tokens(row) for row in collect_rows(rows)]
            for rows in (actual, expected)
        )
    )


def _count_review_list_tokens(row: dict) -> dict:
    return {
        name: row[name]
        and sorted(Counter(row[name].replace(",", "").split(" ")).items())
        for name in REVIEW_LIST_COLUMNS
    }


def _values_equal(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return type(actual) is type(expected) and actual == expected


def _sort_key(row: dict) -> tuple:
    normalized_values = [
        value.timestamp() if isinstance(value, datetime) else value
        for value in row.values()
    ]
    return (
        [
            "" if isinstance(value, float) else repr(value)
            for value in normalized_values
        ],
        [round(value, 6) for value in normalized_values if isinstance(value, float)],
    )
