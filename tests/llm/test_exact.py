"""Tests for exact deduplication and the Patricia trie."""

import re
from collections import Counter, defaultdict
from hashlib import sha256
from operator import add

import duckdb
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chalkline.llm.exact import TRIE_BYTES, drop_exact_duplicates, exact_duplicates
from chalkline.llm.patricia import PatriciaTrie
from chalkline.llm.queries import EXACT_DUPLICATE_GROUPS_SQL, exact_duplicate_groups
from tests.llm.corpus import (
    create_documents_df,
    sort_rows,
    make_edge_case_documents,
    position,
    generate_text,
)

KEYS = st.lists(st.text("ab\0", max_size=7).map(str.encode), max_size=60)


def brute_force_exact_dedup(documents):
    groups = defaultdict(list)
    for document in documents:
        groups[re.sub("[ \t-\r]", "", document[1] or "")].append(document)
    for text, members in groups.items():
        canonical = min(
            members, key=lambda member: (-len(member[1] or ""), position(member))
        )
        for member in members:
            is_canonical = position(member) == position(canonical)
            yield member[0], canonical[0], len(members), is_canonical, sha256(
                text.encode()
            ).hexdigest()


@settings(deadline=None, database=None)
@given(KEYS, st.integers(0, 5000))
def test_spill_preserves_counts_and_fully_aggregates_sorted_keys(keys, limit):
    def count_keys(input_keys):
        trie, entries = PatriciaTrie(add), []
        for key in input_keys:
            trie.insert(key, 1)
            entries += trie.spill(limit, keep=key)
        return [*entries, *trie.entries()]

    assert sum(
        (Counter({key: count}) for key, count in count_keys(keys)), Counter()
    ) == Counter(keys)
    assert sorted(count_keys(sorted(keys))) == sorted(Counter(keys).items())


def test_spill_keeps_trie_within_size_limit():
    trie = PatriciaTrie(add)
    for seed in range(2000):
        key = b"a long common prefix " + generate_text(seed, 20).encode()
        trie.insert(key, 1)
        list(trie.spill(50_000, keep=key))
        assert trie.size <= 50_000


def test_keeps_longest_duplicate(spark):
    documents = [
        (1, "ab c"),
        (2, "a b\tc"),
        (3, " abc\n"),
        (3, " abc\n"),
        (4, "ABC"),
        (4, "ABC"),
        (5, "ab c"),
    ]
    assert sort_rows(drop_exact_duplicates(create_documents_df(spark, documents))) == [
        (2, "a b\tc"),
        (4, "ABC"),
        (5, "ab c"),
    ]


@pytest.mark.parametrize("trie_bytes", [TRIE_BYTES, 1])
def test_edge_case_long_and_frequent_texts_match_brute_force(spark, trie_bytes):
    long_text = generate_text(1, 1000) * 400
    duplicates = [
        (doc_id, generate_text(doc_id % 3 and doc_id % 50, 20) + " " * (doc_id % 4))
        for doc_id in range(600)
    ]
    documents = [
        *duplicates,
        *make_edge_case_documents(),
        (700, long_text),
        (701, long_text + " "),
        (702, long_text + "."),
    ]
    assert sort_rows(
        exact_duplicates(create_documents_df(spark, documents), trie_bytes)
    ) == sort_rows(brute_force_exact_dedup(documents))


def test_sample_corpus_matches_sql_and_brute_force(spark, sample_dir, sample):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        sql_rows = connection.sql(EXACT_DUPLICATE_GROUPS_SQL).fetchall()
    assert (
        sort_rows(exact_duplicate_groups(spark, sample_dir))
        == sort_rows(sql_rows)
        == sort_rows(brute_force_exact_dedup(sample))
    )
