"""Test the pipeline end to end, from raw documents to packed sequences."""

import corpus_pipeline
from chalkline.llm.tasks import materialize_and_clean_shuffle
from tests.llm.corpus import sort_rows, generate_text

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_removes_expected_documents(spark, library_ids, tmp_path):
    article = generate_text(1, 5000)
    passage = generate_text(2, 80)
    texts = {
        1: article,
        2: f"{generate_text(3, 50)}:{passage}:",
        3: "1 2 3 4",
        4: None,
        5: article.replace(" ", "", 5),
        6: article + " postscript",
        7: f"{generate_text(4, 50)} ({passage}) {generate_text(5, 50)}",
        8: passage,
    }
    rows = [
        (doc_id, text, "aa" if doc_id < 7 else None, None, len(text or ""))
        for doc_id, text in texts.items()
    ]
    spark.createDataFrame([*rows, rows[1]], COLUMNS).write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    docs_df = input_df = spark.read.parquet(f"{tmp_path}/documents.parquet")
    doc_ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize_and_clean_shuffle(stage(spark, docs_df, str(tmp_path)))
        assert docs_df.dtypes == input_df.dtypes
        doc_ids_by_stage.append(sorted(row.doc_id for row in docs_df.collect()))
    assert doc_ids_by_stage == [
        [1, 2, 2, 5, 6, 7, 8],
        [1, 2, 6, 7, 8],
        [1, 2, 7, 8],
        [1, 2, 7],
    ]
    deduplicated_text = texts[7].replace(passage, "")
    assert sort_rows(docs_df) == [
        *rows[:2],
        (7, deduplicated_text, None, None, len(deduplicated_text)),
    ]

    token_counts_df = (
        corpus_pipeline.run(spark, str(tmp_path)).groupBy("doc_id").sum("length")
    )
    assert sort_rows(token_counts_df) == [
        (doc_id, len(library_ids(text)) + 1) for doc_id, text, *_ in sort_rows(docs_df)
    ]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    spark.createDataFrame([], COLUMNS).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
