"""Tests for I-Match fingerprints against a pure Python reference implementation."""

import math
from collections import Counter
from functools import reduce
from statistics import fmean

import regex
from pyspark.sql.functions import col, lit
from xxhash import xxh64_intdigest

from chalkline.llm.imatch import (
    format_fingerprint,
    build_lexicon,
    compute_fingerprints,
    fingerprint_similarity,
)
from tests.llm.corpus import (
    create_documents_df,
    sort_rows,
    make_edge_case_documents,
    generate_text,
    replace_random_words,
)


def to_signed_int64(value):
    return (value + 2**63) % 2**64 - 2**63


def signature(terms):
    encoded_terms = [term.to_bytes(8, "little", signed=True) for term in sorted(terms)]
    digest = reduce(
        lambda seed, term_bytes: xxh64_intdigest(term_bytes, seed), encoded_terms, 42
    )
    return to_signed_int64(digest) if terms else None


def filter_terms_by_mask(terms, mask):
    return [term for term in terms if term & mask == mask & mask >> 1]


def compute_similarity_to_first(spark, texts, lexicon):
    fingerprints = compute_fingerprints(
        create_documents_df(spark, list(enumerate(texts))), lexicon
    )
    reference = lit(fingerprints.where("doc_id = 0").first().fingerprint)
    return [
        row[0]
        for row in fingerprints.orderBy("doc_id")
        .select(fingerprint_similarity(col("fingerprint"), reference))
        .collect()
    ]


def brute_force_imatch(documents, min_idf, max_idf):
    tokenized_docs = [
        regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())
        for _, text in documents
    ]
    term_sets = [
        {to_signed_int64(xxh64_intdigest(word, 42)) for word in words}
        for words in tokenized_docs
    ]
    doc_freqs = Counter(term for terms in term_sets for term in terms)
    masks = [(2**depth - 1) << 8 * chain for chain in range(8) for depth in range(1, 9)]
    for (doc_id, text), terms in zip(documents, term_sets):
        lexicon_terms = [
            term
            for term in terms
            if min_idf <= math.log(len(documents) / doc_freqs[term]) <= max_idf
        ]
        fallback_terms = terms if 3 * len(lexicon_terms) < len(terms) else []
        primary_signature = (
            signature(fallback_terms or lexicon_terms)
            if terms
            else to_signed_int64(xxh64_intdigest(text or "", 42))
        )
        subsets = (
            filter_terms_by_mask(lexicon_terms, mask)
            or filter_terms_by_mask(fallback_terms, mask)
            for mask in masks
        )
        yield doc_id, [primary_signature, *map(signature, subsets)]


def test_edge_case_and_long_documents_match_brute_force(spark):
    documents = [
        *make_edge_case_documents(),
        (100, generate_text(100, 200_000)),
        *((doc_id, generate_text(doc_id, 150)) for doc_id in range(60)),
    ]
    docs = create_documents_df(spark, documents)
    fingerprints = compute_fingerprints(docs, build_lexicon(docs, 1.0, 4.0))
    assert sort_rows(fingerprints) == sort_rows(brute_force_imatch(documents, 1.0, 4.0))
    assert not regex.search(
        "Python|Pandas|MapInArrow",
        fingerprints._jdf.queryExecution().executedPlan().toString(),
    )


def test_similarity_decreases_with_edit_size(spark):
    text = generate_text(0, 600)
    shuffled = " ".join(sorted(text.split() * 2)).replace("k", "K") + ", typo!"
    variants = [
        text,
        shuffled,
        replace_random_words(text, 1, 10),
        replace_random_words(text, 2, 200),
        generate_text(1000, 600),
    ]
    lexicon = build_lexicon(
        create_documents_df(
            spark, [(doc_id, generate_text(doc_id, 600)) for doc_id in range(200)]
        )
    )
    fingerprints = compute_fingerprints(
        create_documents_df(spark, list(enumerate(variants))), lexicon
    )
    reference = lit(fingerprints.where("doc_id = 0").first().fingerprint)
    identical, reordered, small_edit, large_edit, unrelated = (
        row[0]
        for row in fingerprints.orderBy("doc_id")
        .select(fingerprint_similarity(col("fingerprint"), reference))
        .collect()
    )
    assert 1 == identical == reordered > small_edit > large_edit > unrelated
    assert unrelated < 0.05


def test_near_duplicates_remain_similar_when_one_third_of_corpus(spark):
    text = generate_text(0, 300)
    cluster = [text] * 50 + [replace_random_words(text, seed, 2) for seed in range(50)]
    unrelated_texts = [generate_text(seed, 300) for seed in range(1, 201)]
    lexicon = build_lexicon(
        create_documents_df(spark, list(enumerate(cluster + unrelated_texts)))
    )
    suffix_variants = [
        " ".join(text.split()[:200] + other.split()[:100]) for other in unrelated_texts
    ]
    scores = compute_similarity_to_first(
        spark,
        [text, f"{text} ", *cluster[50:], *suffix_variants, *unrelated_texts],
        lexicon,
    )
    (identical, trailing_space), near_duplicates, edited, unrelated = (
        scores[:2],
        scores[2:52],
        scores[52:252],
        scores[252:],
    )
    assert 1 == identical == trailing_space
    assert min(near_duplicates) > 0.5 > fmean(edited) > 0.05 > max(unrelated)
    assert min(edited) > 0


def test_texts_remain_similar_across_lexicon_coverage_threshold(spark):
    known, unknown = (
        " ".join(f"{prefix}{i}" for i in range(size))
        for prefix, size in [("a", 100), ("b", 200)]
    )
    lexicon = build_lexicon(create_documents_df(spark, [(0, known)]), 0.0)
    assert (
        compute_similarity_to_first(
            spark, [f"{known} {unknown}", f"{known} {unknown} more"], lexicon
        )[1]
        > 0.7
    )


def test_similarity_ignores_signatures_only_when_both_are_null(spark):
    pair = spark.createDataFrame(
        [([255, 2, None, None], [255, 3, 4, None])], "a array<long>, b array<long>"
    )
    assert tuple(
        pair.select(
            fingerprint_similarity(col("a"), col("b")), format_fingerprint(col("a"))
        ).first()
    ) == (1 / 3, "FF.2..")
