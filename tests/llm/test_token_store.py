"""Test token store round trips, and check that its files are readable without Spark."""

from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest
import zstandard
from py4j.protocol import Py4JJavaError
from pyspark.errors import PythonException

from chalkline.llm.queries import stored_tokens
from chalkline.llm.token_store import TokenStore
from chalkline.llm.tokens import TOKEN_ID_DTYPE
from tests.llm.corpus import (
    create_documents_df,
    sort_rows,
    make_edge_case_documents,
    position,
    generate_text,
)


def build_expected_token_stream(documents, library_ids, end_id):
    start = 0
    for doc_id, text in sorted(documents, key=position):
        token_ids = np.array([*library_ids(text), end_id], TOKEN_ID_DTYPE)
        yield doc_id, start, token_ids.tobytes()
        start += len(token_ids)


@pytest.mark.parametrize("end_id", [0, 70_000])
def test_round_trips_edge_case_and_long_documents(
    spark, encoder, library_ids, tmp_path, end_id
):
    documents = [*make_edge_case_documents(), (1, generate_text(1, 1000) * 400)]
    store_path = str(tmp_path / "token store")
    TokenStore.write(create_documents_df(spark, documents), encoder, store_path, end_id)
    store = TokenStore(spark, store_path)
    assert sort_rows(store.read()) == sort_rows(
        build_expected_token_stream(documents, library_ids, end_id)
    )
    assert (store.manifest["id_bytes"], store.manifest["documents"]) == (
        4 if end_id else 2,
        len(documents),
    )


def test_short_documents_support_random_access_and_compress_better_with_dictionary(
    spark, encoder, library_ids, tmp_path
):
    documents = [(doc_id, generate_text(doc_id, 30)) for doc_id in range(500)]
    store = TokenStore.write(
        create_documents_df(spark, documents), encoder, str(tmp_path), end_id=0
    )
    expected = list(build_expected_token_stream(documents, library_ids, 0))
    assert sort_rows(store.read("doc_id IN (7, 8, 400)")) == sort_rows(
        expected[doc_id] for doc_id in (7, 8, 400)
    )

    index = store.index().orderBy("doc_id").collect()
    dictionary = (tmp_path / "dictionary.zstd").read_bytes()
    shard = (tmp_path / "shards" / index[9].shard).read_bytes()
    assert shard[8:40] == sha256(dictionary).digest()
    decompressor = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
    frame = decompressor.decompress(shard[index[9].offset :][: index[9].size])
    assert np.frombuffer(frame, "<u2").tolist() == [*library_ids(documents[9][1]), 0]
    serialized = [
        np.frombuffer(token_bytes, TOKEN_ID_DTYPE).astype("<u2").tobytes()
        for _, _, token_bytes in expected
    ]
    assert sum(row.size for row in index) < 0.9 * sum(
        len(zstandard.compress(token_bytes)) for token_bytes in serialized
    )


def test_ignores_orphan_files_and_detects_corrupt_shards(spark, encoder, tmp_path):
    docs_df = create_documents_df(spark, [(1, "one"), (2, "two")])
    store = TokenStore.write(docs_df, encoder, str(tmp_path), end_id=0)
    with pytest.raises(Py4JJavaError, match="already exists"):
        TokenStore.write(docs_df, encoder, str(tmp_path), end_id=0)

    # Simulate a partial file left by a failed task attempt, then a corrupt shard.
    (tmp_path / "shards" / "00000000-lost-attempt.bin").write_bytes(b"half a file")
    assert store.read().count() == 2
    (tmp_path / "shards" / store.index().first().shard).write_bytes(bytes(100))
    with pytest.raises(PythonException, match="dictionary"):
        store.read().collect()


def test_sample_corpus(spark, sample_dir, sample, library_ids):
    expected = [
        (doc_id, start, len(token_bytes) // 4, crc32(token_bytes))
        for doc_id, start, token_bytes in build_expected_token_stream(
            sample, library_ids, 0
        )
    ]
    assert sort_rows(stored_tokens(spark, sample_dir)) == sort_rows(expected)
