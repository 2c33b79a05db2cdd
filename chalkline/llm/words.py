"""Split UTF-8 text at word boundaries and hash words without creating a Python object per word."""

import re
from collections.abc import Iterator

import numpy as np
from xxhash import xxh3_64_intdigest

from chalkline.llm.arrays import mix64, pack_byte_windows

TEXT_CHUNK_BYTES = 2**20

# Hashing is vectorized for words up to this length. The few longer words are hashed individually.
_SHORT_WORD_BYTES = 32
_WHITE_SPACE = re.compile(rb"\s")


def iter_text_chunks(
    text: bytes, chunk_size: int = TEXT_CHUNK_BYTES
) -> Iterator[bytes]:
    """Yield the full text in chunks of about ``chunk_size`` bytes, split at word boundaries."""
    start = 0
    while start < len(text):
        whitespace_match = _WHITE_SPACE.search(text, start + chunk_size)
        end = whitespace_match.start() if whitespace_match else len(text)
        yield text[start:end]
        start = end


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each byte range. Ranges must be non-empty."""
    byte_windows = pack_byte_windows(data)
    lengths = ends - starts
    hashes = mix64(lengths.view(np.uint64))
    pending = np.arange(len(lengths))
    for offset in range(0, _SHORT_WORD_BYTES, 8):
        remaining_bytes = lengths[pending] - offset
        unused_bits = (64 - 8 * np.minimum(remaining_bytes, 8)).view(np.uint64)
        hashes[pending] = mix64(
            mix64(
                hashes[pending]
                ^ (byte_windows[starts[pending] + offset] << unused_bits >> unused_bits)
            )
        )
        pending = pending[remaining_bytes > 8]
    hashes[pending] = np.array(
        [xxh3_64_intdigest(data[starts[index] : ends[index]]) for index in pending],
        np.uint64,
    )
    return hashes
