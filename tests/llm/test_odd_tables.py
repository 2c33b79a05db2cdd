"""Test every operator on empty input and on extra columns that collide with its own column names."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.functions import lit

from chalkline.llm.exact import drop_exact_duplicates, exact_duplicates
from chalkline.llm.imatch import build_lexicon, compute_fingerprints
from chalkline.llm.language import LanguageModel, identify_languages, keep_identified
from chalkline.llm.lines import line_report, remove_similar_lines
from chalkline.llm.quality import QualityModel, grade_documents, keep_good
from chalkline.llm.queries import TOKENIZER, packing_layout
from chalkline.llm.simhash import drop_near_duplicates, near_duplicates
from chalkline.llm.substrings import remove_repeats, repeat_report
from chalkline.llm.token_store import TokenStore
from chalkline.llm.tokens import (
    JsonTokenizer,
    encode_documents,
    resolve_vocabulary_path,
)
from chalkline.sources.folders import Folder
from tests.llm.corpus import create_documents_df, sort_rows, make_edge_case_documents

CONFLICTING_COLUMN_NAMES = """place variant row origin kept missing copy label draw line spans term terms fingerprint component ids
length offset score lang_pred ambiguous expected_grade n_removed text_sha256 _metadata a.b a`b""".split()


def languages(docs_df):
    return LanguageModel.fit(docs_df.withColumn("lang", lit("aa")))


def grades(docs_df):
    return QualityModel.fit(docs_df, docs_df.withColumn("grade", lit(1)))


def tokenizer():
    return JsonTokenizer(resolve_vocabulary_path(TOKENIZER))


REPORTS = {
    "repeats": repeat_report,
    "near": near_duplicates,
    "packing": packing_layout,
    "store": lambda df: TokenStore.write(
        df, tokenizer(), Folder.temporary(df.sparkSession, "ids").uri, 0
    ).read(),
    "exact": exact_duplicates,
    "grades": lambda df: grade_documents(df, grades(df), 1),
    "lines": line_report,
    "fingerprints": lambda df: compute_fingerprints(df, build_lexicon(df)).select(
        "doc_id", "fingerprint"
    ),
    "languages": lambda df: identify_languages(df, languages(df)),
    "ids": lambda df: encode_documents(df, tokenizer()),
}
FILTERS = {
    "remove_repeats": remove_repeats,
    "drop_near_duplicates": drop_near_duplicates,
    "drop_exact_duplicates": drop_exact_duplicates,
    "keep_good": lambda df: keep_good(df, grades(df), 1),
    "remove_similar_lines": remove_similar_lines,
    "keep_identified": lambda df: keep_identified(df, languages(df)),
}


@pytest.mark.parametrize("name", REPORTS | FILTERS)
def test_handles_conflicting_column_names_and_empty_input(spark, name):
    def run_operator(docs_df):
        result_df = (REPORTS | FILTERS)[name](docs_df)
        return result_df.dtypes, sort_rows(result_df)

    base_df = create_documents_df(spark, make_edge_case_documents())
    extra_columns = [lit(column).alias(column) for column in CONFLICTING_COLUMN_NAMES]
    wide_df = base_df.select("*", *extra_columns, lit(None).cast("int").alias("unset"))
    with ThreadPoolExecutor() as pool:
        (_, expected), (dtypes, rows), empty_result = pool.map(
            run_operator, [base_df, wide_df, wide_df.filter("doc_id = -1")]
        )
    assert empty_result == (dtypes, [])
    if name in FILTERS:
        assert dtypes == wide_df.dtypes
        expected = sort_rows(
            (*row, *CONFLICTING_COLUMN_NAMES, None) for row in expected
        )
    assert rows == expected != []
