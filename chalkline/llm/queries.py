"""Queries that run each operator on the full corpus in a data directory, with production settings and compact output.

Most results contain digests instead of texts and token ids, so that two runs can be compared cheaply.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lower, lpad, sha2, when

from chalkline.llm.bpe import BytePairCodec, decode_documents
from chalkline.llm.documents import read_documents
from chalkline.llm.exact import exact_duplicates
from chalkline.llm.language import LanguageModel, identify_languages
from chalkline.llm.lines import line_report
from chalkline.llm.packing import chunk_documents, pack_chunks
from chalkline.llm.quality import QualityModel, grade_documents
from chalkline.llm.simhash import near_duplicates
from chalkline.llm.substrings import repeat_report
from chalkline.llm.token_store import TokenStore
from chalkline.llm.tokens import (
    JsonTokenizer,
    encode_documents,
    resolve_vocabulary_path,
)
from chalkline.sources.folders import Folder
from chalkline.sources.tables import read_unvalidated

TOKENIZER = "byte_bpe_50k.json"
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
SEQUENCE_TOKENS = 1024
PACKED_END_ID = 2
STORED_END_ID = 0

# Grades derived from the annotators' ``toxic`` and ``quality`` flags, ordered from worst to best.
TOXIC, JUNK, CLEAN = range(3)

# DuckDB equivalent of ``exact_duplicate_groups``.
EXACT_DUPLICATE_GROUPS_SQL = r"""
WITH hashed AS (
    SELECT doc_id, length(coalesce(text, '')) AS characters,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id, first_value(doc_id) OVER copies AS keep_id, count(*) OVER (PARTITION BY text_sha256) AS group_size,
       rank() OVER copies = 1 AS kept, text_sha256
FROM hashed
WINDOW copies AS (PARTITION BY text_sha256 ORDER BY characters DESC, doc_id NULLS LAST)
"""


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove substrings of at least 100 bytes that occur earlier in the corpus."""
    report = repeat_report(read_documents(spark, data_dir))
    return report.withColumn("kept_sha256", sha2("kept", 256)).drop("kept")


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = near_duplicates(read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def packing_layout(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return the sequence and offset of each document chunk, with a checksum of its token ids."""
    encoder = JsonTokenizer(resolve_vocabulary_path(TOKENIZER, tokenizer_dir))
    chunks = chunk_documents(docs, encoder, SEQUENCE_TOKENS, PACKED_END_ID)
    return pack_chunks(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into the fewest training sequences the planner can find."""
    return packing_layout(read_documents(spark, data_dir), tokenizer_dir)


def stored_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents' token ids to a token store in the shared folder, then read them back and checksum them."""
    encoder = JsonTokenizer(resolve_vocabulary_path(TOKENIZER, tokenizer_dir))
    store_uri = Folder.temporary(spark, "tokens").uri
    store = TokenStore.write(
        read_documents(spark, data_dir), encoder, store_uri, STORED_END_ID
    )
    return store.read().selectExpr(
        "doc_id", "start", "length(ids) DIV 4 AS n_tokens", "crc32(ids) AS ids_crc32"
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical copy retained by exact deduplication."""
    return exact_duplicates(read_documents(spark, data_dir))


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model on the labelled documents, grade every document, and flag those likely to be clean."""
    docs = read_documents(spark, data_dir)
    grade = when(col("toxic") == 1, TOXIC).when(col("quality") == 0, JUNK)
    grade = grade.when((col("quality") == 1) & (col("toxic") == 0), CLEAN)
    ratings = (
        read_unvalidated(spark, data_dir, "labels")
        .groupBy("doc_id")
        .agg(F.min(grade).alias("grade"))
    )
    return grade_documents(docs, QualityModel.fit(docs, ratings), CLEAN)


def similar_lines_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines whose word set has a Jaccard similarity of at least 0.8 with that of an earlier line."""
    return line_report(read_documents(spark, data_dir))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, holding out a quarter of the documents from training."""
    docs = read_documents(spark, data_dir)
    is_held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = identify_languages(docs, LanguageModel.fit(docs.filter(~is_held_out)))
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "ambiguous"
    )


def byte_pair_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode every document with the multilingual vocabulary, then decode the token ids back to text."""
    codec = BytePairCodec.from_file(
        resolve_vocabulary_path(MULTILINGUAL_RANKS, tokenizer_dir)
    )
    encoded = encode_documents(read_documents(spark, data_dir), codec)
    with_checksums = encoded.selectExpr(
        "doc_id", "length(ids) DIV 4 AS n_tokens", "sha2(ids, 256) AS ids_sha256", "ids"
    )
    return (
        decode_documents(with_checksums, codec)
        .withColumn("decoded_sha256", sha2("decoded", 256))
        .drop("decoded")
    )
