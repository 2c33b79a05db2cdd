"""On-disk token ID storage, compressed per document to allow random access.

Short documents compress poorly on their own, so all share one Zstandard dictionary. Directory layout:

- ``dictionary.zstd``: trained on the serialized token IDs of a bounded sample of the documents.
- ``shards/*.bin``: a header of ``MAGIC`` and the dictionary's SHA-256, then one frame per document,
  ordered by document ID. A frame holds little-endian token IDs of 2 bytes, or 4 if needed.
- ``index``: Parquet with ``doc_id``, ``start`` (global token offset), ``n_tokens``, ``shard``, ``offset`` and ``size``.
- ``manifest.json``: the dictionary's SHA-256, the token ID width, and the document and token counts. Written last.

Each task attempt writes a uniquely named shard. The index only references shards from attempts
that Spark committed, so losing an executor leaves at most an orphaned file.
"""

import json
from collections.abc import Iterator
from functools import partial
from hashlib import sha256
from itertools import chain, pairwise
from urllib.parse import quote
from uuid import uuid4

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, octet_length

from chalkline.llm.arrays import (
    slice_by_size,
    flatten,
    lengths_to_offsets,
    run_start_mask,
    to_binary,
    to_bytes,
)
from chalkline.llm.documents import DOCUMENT_KEY, key_columns, sample_texts, text_bytes
from chalkline.llm.tasks import (
    SLICE_BYTES,
    Batches,
    Columns,
    map_partitions,
    map_values,
    split_batches,
    materialize_and_clean_shuffle,
)
from chalkline.llm.tokens import TOKEN_ID_DTYPE, Encoder
from chalkline.sources.folders import Folder

MAGIC = b"CHALKID1"
COMPRESSION_LEVEL = 3
DICTIONARY_BYTES = 2**16

# Maximum count and size of the documents sampled to train the dictionary. Longer documents gain little from it.
DICTIONARY_SAMPLES = 2000
DICTIONARY_SAMPLE_BYTES = 2**14

# Zstandard dictionary training fails below these minimums.
_MIN_SAMPLES = 16
_MIN_TRAINING_BYTES = 2**12


class TokenStore:
    """A fully written token store. Its folder must be accessible to the executors through PyArrow."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = Folder(spark, folder)
        self.manifest: dict = json.loads(self._folder.read_bytes("manifest.json"))
        self._dictionary = self._folder.read_bytes("dictionary.zstd")
        if sha256(self._dictionary).hexdigest() != self.manifest["dictionary_sha256"]:
            raise ValueError(
                f"The dictionary in {folder} is not the one that the store was written with."
            )

    @classmethod
    def write(
        cls, docs: DataFrame, encoder: Encoder, folder: str, end_id: int
    ) -> "TokenStore":
        """Tokenize the documents into a new store, appending ``end_id`` to each. Never modifies an existing store.

        Every row is written, including duplicates; null or empty text encodes to just ``end_id``. The dictionary
        is empty if there is too little training data. See ``chalkline.llm.documents`` for the document order.
        """
        spark = docs.sparkSession
        output_folder = Folder(spark, folder)
        width = 2 if max(encoder.vocabulary_size, end_id + 1) <= 2**16 else 4
        serialize = partial(
            _serialize,
            encoder=spark.sparkContext.broadcast(encoder),
            end_id=end_id,
            width=width,
        )
        dictionary = _train_dictionary(docs, serialize)
        output_folder.write_bytes("dictionary.zstd", dictionary)

        texts = docs.select(col("doc_id").cast("long"), *key_columns(), text_bytes())
        sorted_texts = (
            texts.repartitionByRange(*DOCUMENT_KEY)
            .sortWithinPartitions(DOCUMENT_KEY)
            .drop(*DOCUMENT_KEY)
        )
        write_shard = partial(
            _write_shard,
            folder=output_folder.uri,
            serialize=serialize,
            dictionary=dictionary,
            width=width,
        )
        schema = "doc_id long, start long, n_tokens long, shard string, offset long, size long"
        entries = materialize_and_clean_shuffle(
            map_partitions(sorted_texts, write_shard, schema)
        )

        # Only one row per task is collected to the driver.
        shard_stats = entries.groupBy("shard").agg(
            F.sum("n_tokens").alias("tokens"), count("*").alias("documents")
        )
        shard_stats = shard_stats.toArrow().sort_by("shard")
        token_offsets = lengths_to_offsets(shard_stats["tokens"].to_numpy())
        base_offsets = spark.createDataFrame(
            pa.table({"shard": shard_stats["shard"], "base": token_offsets[:-1]})
        )
        index = entries.join(base_offsets, "shard").withColumn(
            "start", col("base") + col("start")
        )
        index.select(entries.columns).sortWithinPartitions("start").write.parquet(
            f"{output_folder.uri}/index"
        )

        manifest = {
            "dictionary_sha256": sha256(dictionary).hexdigest(),
            "id_bytes": width,
            "end_id": end_id,
            "documents": int(shard_stats["documents"].to_numpy().sum()),
            "tokens": int(token_offsets[-1]),
        }
        output_folder.write_bytes(
            "manifest.json", json.dumps(manifest, indent=2).encode()
        )
        return cls(spark, folder)

    def index(self) -> DataFrame:
        """Return the index of each document's position in the token stream and in the shards."""
        return self._spark.read.parquet(f"{self._folder.uri}/index")

    def read(self, condition: Column | str = "true") -> DataFrame:
        """Return ``(doc_id, start, ids)`` for index rows matching ``condition``, reading only their frames."""
        read_frames = partial(
            _read_frames,
            folder=self._folder.uri,
            dictionary=self._dictionary,
            width=self.manifest["id_bytes"],
        )
        return map_partitions(
            self.index().filter(condition),
            read_frames,
            "doc_id long, start long, ids binary",
        )


def _serialize(
    texts: pa.Array, encoder: Broadcast, end_id: int, width: int
) -> pa.Array:
    id_bytes, offsets = flatten(encoder.value.encode(texts, end_id))
    return to_binary(
        id_bytes.view(TOKEN_ID_DTYPE).astype(f"<u{width}"),
        offsets // TOKEN_ID_DTYPE.itemsize,
    )


def _train_dictionary(docs: DataFrame, serialize: partial) -> bytes:
    short_docs = docs.select(lit(0).alias("label"), "text").filter(
        octet_length("text") <= DICTIONARY_SAMPLE_BYTES
    )
    sampled_docs = map_values(
        sample_texts(short_docs, DICTIONARY_SAMPLES),
        "text",
        lambda texts: [serialize(texts)],
        "ids binary",
    )
    samples = sampled_docs.toArrow().sort_by("draw")["ids"].to_pylist()
    total_bytes = sum(map(len, samples))
    if len(samples) < _MIN_SAMPLES or total_bytes < _MIN_TRAINING_BYTES:
        return b""
    return zstandard.train_dictionary(
        min(DICTIONARY_BYTES, total_bytes // 4), samples, level=COMPRESSION_LEVEL
    ).as_bytes()


def _write_shard(
    batches: Batches, folder: str, serialize: partial, dictionary: bytes, width: int
) -> Iterator[Columns]:
    batches = iter(split_batches(batches, "text"))
    first_batch = next(batches, None)
    if first_batch is None:
        return
    compressor = zstandard.ZstdCompressor(
        COMPRESSION_LEVEL, _load_dictionary(dictionary), write_checksum=True
    )
    fs, shard_dir = _resolve_shard_folder(folder)
    fs.create_dir(shard_dir)
    shard = f"{TaskContext.get().partitionId():08d}-{uuid4().hex}.bin"
    tokens_written = 0
    with fs.open_output_stream(f"{shard_dir}/{shard}") as stream:
        stream.write(_build_header(dictionary))
        for batch in chain([first_batch], batches):
            serialized_docs = to_bytes(serialize(batch["text"]))
            frames = list(map(compressor.compress, serialized_docs))
            token_counts, frame_sizes = np.array(
                [len(ids) // width for ids in serialized_docs]
            ), np.array(list(map(len, frames)))
            token_offsets, byte_offsets = tokens_written + lengths_to_offsets(
                token_counts
            ), stream.tell() + lengths_to_offsets(frame_sizes)
            stream.write(b"".join(frames))
            tokens_written = token_offsets[-1]
            yield batch["doc_id"], token_offsets[:-1], token_counts, [shard] * len(
                batch
            ), byte_offsets[:-1], frame_sizes


def _read_frames(
    batches: Batches, folder: str, dictionary: bytes, width: int
) -> Iterator[Columns]:
    decompressor = zstandard.ZstdDecompressor(_load_dictionary(dictionary))
    fs, shard_dir = _resolve_shard_folder(folder)
    header = _build_header(dictionary)
    for entries in _batch_contiguous_reads(batches):
        shard, frame_offsets = entries["shard"][0].as_py(), lengths_to_offsets(
            entries["size"].to_numpy()
        )
        with fs.open_input_file(f"{shard_dir}/{shard}") as file:
            if file.read_at(len(header), 0) != header:
                raise ValueError(
                    f"The shard {shard} was not written with the store's dictionary."
                )
            frames = file.read_at(frame_offsets[-1], entries["offset"][0].as_py())
        serialized_docs = [
            decompressor.decompress(frames[start:end])
            for start, end in pairwise(frame_offsets)
        ]
        data, offsets = flatten(pa.array(serialized_docs, pa.large_binary()))
        yield entries["doc_id"], entries["start"], to_binary(
            data.view(f"<u{width}").astype(TOKEN_ID_DTYPE), offsets // width
        )


def _batch_contiguous_reads(batches: Batches) -> Batches:
    """Split index rows into batches that can each be fetched with one contiguous read of bounded size."""
    for batch in batches:
        offsets = batch["offset"].to_numpy()
        sizes = batch["size"].to_numpy()
        is_run_start = run_start_mask(
            batch["shard"].to_numpy(zero_copy_only=False)
        ) | run_start_mask(offsets - lengths_to_offsets(sizes)[:-1])
        for start, end in pairwise([*np.flatnonzero(is_run_start), len(batch)]):
            run = batch[start:end]
            for row_slice in slice_by_size(
                run["n_tokens"].to_numpy() * TOKEN_ID_DTYPE.itemsize, 4 * SLICE_BYTES
            ):
                yield run[row_slice]


def _resolve_shard_folder(folder: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(f"{folder}/shards", safe=":/@"))


def _build_header(dictionary: bytes) -> bytes:
    return MAGIC + sha256(dictionary).digest()


def _load_dictionary(dictionary: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(dictionary) if dictionary else None
