"""Read large CSV files as standalone chunks, to avoid holding a whole file in memory as one value."""

import re
import sys
from collections.abc import Iterator
from functools import partial
from hashlib import md5, sha256
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from chalkline.functions.delimited import WHOLE_RECORD

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_RECORD_PATTERN = re.compile(WHOLE_RECORD.encode())
_MULTI_RECORD_PATTERN = re.compile(f"(?:{WHOLE_RECORD})*+".encode())
_PART_SCHEMA = pa.schema(
    {"part_no": pa.int64(), "content": pa.binary(), "is_last": pa.bool_()}
    | {"checksum": pa.string(), "digest": pa.string()}
)


def read_in_parts(files: DataFrame, part_bytes: int) -> DataFrame:
    """Split the file at each ``uri`` into one row per chunk: the header and about ``part_bytes`` of complete records.

    ``part_no`` is the zero-based chunk index. The final chunk has ``is_last`` set and holds the MD5
    ``checksum`` and SHA-256 ``digest`` of the whole file.
    """
    schema = f"{files.schema.toDDL()}, part_no long, content binary, is_last boolean, checksum string, digest string"
    return files.mapInArrow(partial(_read_files, part_bytes=part_bytes), schema)


def _read_files(
    batches: Iterator[pa.RecordBatch], part_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i, uri in enumerate(batch["uri"].to_pylist()):
            fs, path = FileSystem.from_uri(uri)
            with fs.open_input_stream(path, compression=None) as stream:
                for part_no, part in enumerate(_iter_parts(stream, part_bytes)):
                    part_cols = [
                        pa.array([value], dtype)
                        for value, dtype in zip((part_no, *part), _PART_SCHEMA.types)
                    ]
                    yield pa.record_batch(
                        batch[i : i + 1].columns + part_cols,
                        batch.schema.names + _PART_SCHEMA.names,
                    )


def _iter_parts(
    stream: BinaryIO, part_bytes: int
) -> Iterator[tuple[bytes, bool, str | None, str | None]]:
    checksum = md5(usedforsecurity=False)
    digest = sha256()
    header = buffer = b""
    while block := stream.read(part_bytes):
        checksum.update(block)
        digest.update(block)
        buffer += block
        if end := _MULTI_RECORD_PATTERN.match(buffer).end():
            yield header + buffer[:end], False, None, None
            header = header or _RECORD_PATTERN.match(buffer)[0]
            buffer = buffer[end:]
    yield header + buffer, True, checksum.hexdigest(), digest.hexdigest()
