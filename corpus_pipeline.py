"""From a raw corpus to packed training sequences: filter by language, deduplicate three ways, and pack.

Each stage consumes the full output of the previous one. Results are materialized in the shared directory,
so losing an executor only requires recomputing tasks from the current stage.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <data folder> <output folder>
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from chalkline import build_session
from chalkline.llm.documents import read_documents
from chalkline.llm.exact import drop_exact_duplicates
from chalkline.llm.language import LanguageModel, keep_identified
from chalkline.llm.queries import packing_layout
from chalkline.llm.simhash import drop_near_duplicates
from chalkline.llm.substrings import remove_repeats
from chalkline.llm.tasks import materialize_and_clean_shuffle


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language classifier on labelled documents and drop documents with no letters or an ambiguous language."""
    return keep_identified(docs, LanguageModel.fit(docs))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text match, ignoring whitespace."""
    return drop_exact_duplicates(docs)


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each connected component of SimHash near-duplicates."""
    return drop_near_duplicates(docs)


def suffix_array_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeat occurrences of long substrings and drop documents with no remaining content."""
    return remove_repeats(docs)


def best_fit_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a training sequence."""
    return packing_layout(docs)


STAGES = [
    ("language_id", language_id),
    ("exact_dedup", exact_dedup),
    ("simhash_near_dedup", simhash_near_dedup),
    ("suffix_array_dedup", suffix_array_dedup),
    ("best_fit_packing", best_fit_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the sequence packing layout."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_and_clean_shuffle(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument("data", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the layout of the sequences")
    arguments = parser.parse_args()
    run(build_session(), arguments.data).write.parquet(arguments.output)
