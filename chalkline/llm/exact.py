"""Exact deduplication: documents are duplicates if their texts are equal ignoring ASCII whitespace.

The canonical document for each text is selected using Patricia tries keyed on the full text. Each
scan task first combines its duplicates map-side, so even a text that makes up a third of the corpus
is emitted only a few times per task. The output is repartitioned by length and hash and aggregated
again. A trie that exceeds its memory budget spills subtrees downstream. Texts are sorted after the
shuffle, so any subtree spilled at that stage is fully aggregated.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from hashlib import sha256
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length, lit, sha2, xxhash64

from chalkline.llm.arrays import to_bytes
from chalkline.llm.documents import (
    filter_documents_by_key,
    key_columns,
    text_bytes,
    text_or_empty,
)
from chalkline.llm.patricia import PatriciaTrie
from chalkline.llm.tasks import (
    SLICE_BYTES,
    Batches,
    Columns,
    map_partitions,
    map_values,
    split_batches,
    materialize_and_clean_shuffle,
)
from chalkline.operators.joins import skew_safe_join

TRIE_BYTES = 64 * 2**20

_WHITE_SPACE = b" \t\n\v\f\r"
_CANDIDATE_SCHEMA = "text binary, precedence long, place long, variant long, keep_id long, group_size long"


class _CanonicalCandidate(NamedTuple):
    """The best candidate so far among ``group_size`` rows with the same text. The lowest sort key is preferred."""

    precedence: int
    place: int
    variant: int
    keep_id: int | None
    group_size: int


def select_canonical_documents(
    docs: DataFrame, trie_bytes: int = TRIE_BYTES
) -> DataFrame:
    """Return ``text_sha256``, ``group_size`` and the canonical document's key and ``keep_id`` per distinct text.

    The canonical document has the most characters, including whitespace. Ties are broken by document order.
    """
    candidates_df = docs.select(
        text_bytes(),
        -length(text_or_empty()).cast("long"),
        *key_columns(),
        col("doc_id").cast("long"),
        lit(1)
    ).toDF("text", *_CanonicalCandidate._fields)
    aggregate = partial(_aggregate_candidates, trie_bytes=trie_bytes)
    shuffled_df = map_partitions(
        candidates_df, aggregate, _CANDIDATE_SCHEMA
    ).repartition(length("text"), xxhash64("text"))
    canonical_df = map_partitions(
        shuffled_df.sortWithinPartitions("text"), aggregate, _CANDIDATE_SCHEMA
    )
    return canonical_df.select(
        sha2("text", 256).alias("text_sha256"),
        "place",
        "variant",
        "keep_id",
        "group_size",
    )


def exact_duplicates(docs: DataFrame, trie_bytes: int = TRIE_BYTES) -> DataFrame:
    """Return ``(doc_id, keep_id, group_size, kept, text_sha256)`` for every input row.

    Null, empty and blank texts form one group. ``group_size`` counts rows, and all repeats of the
    canonical row are marked ``kept``. See ``chalkline.llm.documents`` for null IDs and other edge cases.
    """
    hashed_df = map_values(
        docs.select("doc_id", *key_columns(), text_bytes()),
        "text",
        _hash_texts,
        "text_sha256 string",
    )
    canonical_df = select_canonical_documents(docs, trie_bytes).withColumnsRenamed(
        {"place": "owner_place", "variant": "owner_variant"}
    )
    return skew_safe_join(hashed_df, canonical_df, ["text_sha256"]).selectExpr(
        "doc_id",
        "keep_id",
        "group_size",
        "place = owner_place AND variant = owner_variant AS kept",
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame, trie_bytes: int = TRIE_BYTES) -> DataFrame:
    """Return one canonical row per distinct text, preserving all columns."""
    return filter_documents_by_key(
        docs,
        materialize_and_clean_shuffle(
            select_canonical_documents(docs, trie_bytes).select("place", "variant")
        ),
    )


def _hash_texts(texts: pa.Array) -> Columns:
    return [
        [
            sha256(text.translate(None, _WHITE_SPACE)).hexdigest()
            for text in to_bytes(texts)
        ]
    ]


def _aggregate_candidates(batches: Batches, trie_bytes: int) -> Iterator[Columns]:
    trie = PatriciaTrie(_merge_candidates)
    for batch in split_batches(batches, "text"):
        texts = [text.translate(None, _WHITE_SPACE) for text in to_bytes(batch["text"])]
        for text, *field_values in zip(
            texts, *(batch[name].to_pylist() for name in _CanonicalCandidate._fields)
        ):
            trie.insert(text, _CanonicalCandidate(*field_values))
        yield from _batch_entries(trie.spill(trie_bytes, keep=texts[-1]))
    yield from _batch_entries(trie.entries())


def _merge_candidates(
    one: _CanonicalCandidate, other: _CanonicalCandidate
) -> _CanonicalCandidate:
    best = min(
        one,
        other,
        key=lambda candidate: (
            candidate.precedence,
            candidate.place,
            candidate.variant,
        ),
    )
    return best._replace(group_size=one.group_size + other.group_size)


def _batch_entries(
    entries: Iterable[tuple[bytes, _CanonicalCandidate]],
) -> Iterator[Columns]:
    rows, batch_bytes = [], 0
    for text, candidate in entries:
        rows.append((text, *candidate))
        batch_bytes += len(text)
        if batch_bytes >= SLICE_BYTES:
            yield list(zip(*rows))
            rows, batch_bytes = [], 0
    if rows:
        yield list(zip(*rows))
