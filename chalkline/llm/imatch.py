"""I-Match fingerprints (Chowdhury et al., 2002) with randomised lexicons (Kolcz et al., 2004), in pure Spark SQL.

The lexicon contains the terms that are neither very common nor very rare. A document's first signature
hashes its sorted distinct in-lexicon terms, so it ignores order, repetition, stop words and typos.
The other signatures do the same for random subsets of the lexicon. Sampling rates range from 1/2
to 1/256, so a document of any length has some signatures that are robust to small edits and some
that are robust to large ones.

Some texts have few or no in-lexicon terms, such as a heavily duplicated text that lowers the IDF of
its own terms. These low-coverage texts fall back to a secondary lexicon of all their distinct terms.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_insert,
    array_join,
    array_repeat,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    lit,
    ln,
    lower,
    regexp_extract_all,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
    zip_with,
)

from chalkline.llm.documents import (
    DOCUMENT_KEY,
    key_columns,
    pack_metadata_columns,
    text_or_empty,
)
from chalkline.llm.skew import join_lookup
from chalkline.llm.tasks import materialize_and_clean_shuffle

# Keep terms found in between 1 in 10 and 1 in 5,000 documents. IDF = ln(documents / documents with the term).
MIN_IDF = math.log(10)
MAX_IDF = math.log(5000)

# A text is flagged "thin" and uses the secondary lexicon if lexicon coverage of its distinct terms is below this.
MIN_SHARE = 1 / 3

# Each chain halves the lexicon SUBSAMPLE_LEVELS times, each time on a different bit of the 64-bit term hash.
# The split-off halves form disjoint subsets, so a changed term affects only one signature per chain.
CHAINS = 8
SUBSAMPLE_LEVELS = 8

# Letters, marks and digits. Listing a-z first skips the slower Unicode category check for most characters.
_TERM = r"[a-z\p{L}\p{M}\p{N}]+"

# xxhash64 returns its seed for an empty array.
_EMPTY_TERMS_HASH = 42


def build_lexicon(
    docs: DataFrame, min_idf: float = MIN_IDF, max_idf: float = MAX_IDF
) -> DataFrame:
    """Materialize the hash (``term``) and corpus-wide ``idf`` of each term with an IDF in ``[min_idf, max_idf]``.

    A term is a lowercased sequence of letters, marks and digits. Regardless of corpus size, the lexicon
    size is at most ``exp(max_idf)`` times the average number of distinct terms per document.
    """
    terms_df = docs.select(explode(array_distinct(_extract_terms())).alias("term"))
    doc_freq_df = terms_df.groupBy(xxhash64("term").alias("term")).count()
    idf_df = doc_freq_df.select("term", ln(docs.count() / col("count")).alias("idf"))
    return materialize_and_clean_shuffle(
        idf_df.filter(col("idf").between(min_idf, max_idf))
    )


def compute_fingerprints(docs: DataFrame, lexicon_df: DataFrame) -> DataFrame:
    """Replace each row's ``text`` with a ``fingerprint``, overwriting any existing column of that name.

    A fingerprint is an array of signatures, with null for subsets containing none of the text's terms.
    A low-coverage text uses the secondary lexicon for the first signature and for each subset with no
    in-lexicon terms. Its other signatures are unchanged, so it still matches a near-duplicate with
    sufficient coverage. A text with no terms, such as a null or empty one, has only the first signature,
    which hashes the text itself. Identical texts get identical fingerprints regardless of ID.
    """
    texts_df = docs.select(*key_columns(), "text")
    # Find the low-coverage texts first to avoid shuffling out-of-lexicon terms for all other texts.
    coverage_df = (
        _lookup_terms(texts_df, lexicon_df)
        .groupBy(DOCUMENT_KEY)
        .agg((count("known") / count("*")).alias("share"))
    )
    low_coverage_df = materialize_and_clean_shuffle(
        coverage_df.filter(col("share") < MIN_SHARE).select(
            *DOCUMENT_KEY, lit(True).alias("thin")
        )
    )
    terms_df = _lookup_terms(
        join_lookup(texts_df, low_coverage_df, DOCUMENT_KEY, "left"), lexicon_df
    ).filter("known OR thin")
    primary, secondary = (
        sort_array(collect_set(when(col(flag), col("term"))))
        for flag in ("known", "thin")
    )
    signatures_df = _compute_signatures(
        terms_df.groupBy(DOCUMENT_KEY).agg(
            primary.alias("terms"), secondary.alias("secondary")
        )
    )
    metadata_df = docs.select(
        *key_columns(), pack_metadata_columns(docs.drop("fingerprint"))
    )
    fallback = array_insert(
        array_repeat(lit(None).cast("long"), CHAINS * SUBSAMPLE_LEVELS),
        1,
        col("variant"),
    )
    return metadata_df.join(signatures_df, DOCUMENT_KEY, "left").select(
        "row.*", coalesce("signatures", fallback).alias("fingerprint")
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching signatures (0 to 1), ignoring positions where both are null."""
    matches = zip_with(
        left, right, lambda a, b: when(a.isNotNull() | b.isNotNull(), a.eqNullSafe(b))
    )
    return size(F.filter(matches, lambda is_match: is_match)) / size(
        array_compact(matches)
    )


def format_fingerprint(fingerprint: Column) -> Column:
    """Format a fingerprint as dot-separated hexadecimal signatures."""
    return array_join(transform(fingerprint, F.hex), ".", "")


def _extract_terms() -> Column:
    return regexp_extract_all(lower(text_or_empty()), lit(_TERM), 0)


def _lookup_terms(texts_df: DataFrame, lexicon_df: DataFrame) -> DataFrame:
    """Explode each text into one row per distinct hashed ``term``. ``known`` is null for out-of-lexicon terms."""
    # Exploding a named column would make Spark infer a filter on it and tokenize each text a second time.
    terms_df = texts_df.withColumn(
        "term", explode(array_distinct(_extract_terms()))
    ).drop("text")
    known_terms_df = lexicon_df.select("term", lit(True).alias("known"))
    return join_lookup(
        terms_df.withColumn("term", xxhash64("term")), known_terms_df, ["term"], "left"
    )


def _compute_signatures(term_sets_df: DataFrame) -> DataFrame:
    """Return each document's key and ``signatures`` from its sorted ``terms`` and any ``secondary`` terms.

    Spark runs ``filter`` lambdas in interpreted mode, so each one only tests a single constant bit.
    """
    remainder_cols = {
        f"rest_{source}_{chain}": (source, chain)
        for source in ("terms", "secondary")
        for chain in range(CHAINS)
    }
    term_sets_df = term_sets_df.withColumns(
        {remainder: col(source) for remainder, (source, _) in remainder_cols.items()}
    )
    for level in range(SUBSAMPLE_LEVELS):
        level_cols = {}
        for remainder, (source, chain) in remainder_cols.items():
            bit = chain * SUBSAMPLE_LEVELS + level
            mask = f"shiftleft(1L, {bit})"
            level_cols[f"{source}_{bit}"] = expr(
                f"xxhash64(filter({remainder}, term -> (term & {mask}) = 0L))"
            )
            level_cols[remainder] = expr(
                f"filter({remainder}, term -> (term & {mask}) = {mask})"
            )
        term_sets_df = term_sets_df.withColumns(level_cols)
    subset_exprs = ", ".join(
        f"if(terms_{bit} != {_EMPTY_TERMS_HASH}, terms_{bit}, if(secondary_{bit} != {_EMPTY_TERMS_HASH}, secondary_{bit}, NULL))"
        for bit in range(CHAINS * SUBSAMPLE_LEVELS)
    )
    return term_sets_df.selectExpr(
        *DOCUMENT_KEY,
        f"array(xxhash64(if(size(secondary) > 0, secondary, terms)), {subset_exprs}) AS signatures",
    )
