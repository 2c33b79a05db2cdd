"""Text tokenization. Each text's token IDs are packed into one binary value as little-endian uint32.

A byte-level tokenizer pre-tokenizes text with a regex and encodes each match independently. Text can
therefore be split at any boundary that no match spans, and each distinct segment only needs encoding once.
"""

import os
from abc import ABC, abstractmethod
from codecs import charmap_decode
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer, pre_tokenizers

from chalkline.llm.arrays import flatten, to_binary, to_bytes
from chalkline.llm.documents import text_bytes
from chalkline.llm.tasks import map_values

TOKEN_ID_DTYPE = np.dtype("<u4")

# Entry count and word length limits for each Python worker's token ID cache. A full cache takes about 80 MB.
REMEMBERED_WORDS = 500_000
MAX_CACHED_WORD_BYTES = 32

# Byte-to-Unicode mapping of byte-level vocabularies: printable Latin-1 maps to itself, the rest in order from U+0100.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_ALPHABET = "".join(
    chr(
        0x100 + _NON_PRINTABLE_BYTES.index(byte)
        if byte in _NON_PRINTABLE_BYTES
        else byte
    )
    for byte in range(256)
)

_OTHER, _SPACE, _ALPHANUMERIC, _SIGN = range(4)
_BYTE_CLASSES = np.full(256, _OTHER, np.uint8)
_BYTE_CLASSES[0x21:0x7F] = [
    _ALPHANUMERIC if chr(byte).isalnum() else _SIGN for byte in range(0x21, 0x7F)
]
_BYTE_CLASSES[list(b" \t\n\v\f\r")] = _SPACE
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_MULTIBYTE_SPACE_BYTES = [0x80, 0x81, 0x9A, 0xC2]


class Encoder(ABC):
    """Encodes text word by word. Instances are broadcast so that each worker reuses its word cache across tasks."""

    vocabulary_size: int

    @abstractmethod
    def encode_words(self, words: list[str]) -> pa.Array:
        """Return the token IDs of each word, encoded as a standalone text."""

    def encode(self, texts: pa.Array, end_id: int | None = None) -> pa.Array:
        """Return the token IDs of each UTF-8 text, appending ``end_id`` if given."""
        data, offsets = flatten(texts)
        boundaries = _find_word_boundaries(data, offsets)
        words = to_binary(data, boundaries).dictionary_encode()
        id_bytes, word_offsets = flatten(
            self._look_up(to_bytes(words.dictionary)).take(words.indices)
        )
        ids = to_binary(id_bytes, word_offsets[np.searchsorted(boundaries, offsets)])
        if end_id is None:
            return ids
        suffix, separator = (
            pa.scalar(value, ids.type)
            for value in (np.array(end_id, TOKEN_ID_DTYPE).tobytes(), b"")
        )
        return pc.binary_join_element_wise(ids, suffix, separator)

    @cached_property
    def _remembered(self) -> dict[bytes, bytes]:
        return {}

    def _look_up(self, words: list[bytes]) -> pa.Array:
        cached_ids = pa.array(list(map(self._remembered.get, words)), pa.large_binary())
        is_cache_miss = cached_ids.is_null()
        uncached_words = [
            words[index]
            for index in pc.indices_nonzero(is_cache_miss).to_numpy().tolist()
        ]
        if not uncached_words:
            return cached_ids
        new_ids = self.encode_words(
            [word.decode(errors="replace") for word in uncached_words]
        )
        if len(self._remembered) < REMEMBERED_WORDS:
            entries = zip(uncached_words, to_bytes(new_ids))
            self._remembered.update(
                entry for entry in entries if len(entry[0]) <= MAX_CACHED_WORD_BYTES
            )
        return pc.replace_with_mask(cached_ids, is_cache_miss, new_ids)


class JsonTokenizer(Encoder):
    """A byte-level tokenizer backed by the ``tokenizers`` library and loaded from its JSON format.

    No special tokens are added, and special token strings in the input are encoded as ordinary text.
    """

    def __init__(self, path: str):
        self._definition = Path(path).read_text(encoding="utf-8")
        tokenizer = Tokenizer.from_str(self._definition)
        pre_tokenizer = tokenizer.pre_tokenizer
        uses_byte_level_regex = (
            isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
        )
        added_tokens = [
            token
            for token in tokenizer.get_added_tokens_decoder().values()
            if not token.special
        ]
        if (
            not uses_byte_level_regex
            or pre_tokenizer.add_prefix_space
            or tokenizer.normalizer
            or added_tokens
        ):
            raise ValueError(
                f"{path} is not a byte-level tokenizer without normalizer, prefix space and added words."
            )
        self.vocabulary_size = tokenizer.get_vocab_size()

    def encode_words(self, words: list[str]) -> pa.Array:
        tokenizer = self._tokenizer
        model = self._tokenizer.model
        ids, offsets = [], [0]
        for word in words:
            # Letters with at most one leading space form a single regex match, so skip pre-tokenization.
            if word.removeprefix(" ").isalpha():
                ids += [
                    token.id
                    for token in model.tokenize(
                        charmap_decode(word.encode(), "strict", _ALPHABET)[0]
                    )
                ]
            else:
                ids += tokenizer.encode(word, add_special_tokens=False).ids
            offsets.append(len(ids))
        return to_binary(np.array(ids, TOKEN_ID_DTYPE), np.array(offsets))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def resolve_vocabulary_path(filename: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], filename)


def encode_documents(
    docs: DataFrame, encoder: Encoder, end_id: int | None = None
) -> DataFrame:
    """Tokenize every row into ``(doc_id, ids)`` without a shuffle.

    Null or empty text produces no tokens other than ``end_id``. Document IDs and duplicate rows are
    preserved, and other columns are ignored.
    """
    broadcast_encoder = docs.sparkSession.sparkContext.broadcast(encoder)
    texts = docs.select("doc_id", text_bytes())
    return map_values(
        texts,
        "text",
        lambda batch: [broadcast_encoder.value.encode(batch, end_id)],
        "ids binary",
    )


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the offsets of text boundaries, whitespace after non-whitespace, and punctuation after alphanumerics."""
    byte_classes = _BYTE_CLASSES[data]
    before = byte_classes[:-1]
    after = byte_classes[1:]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (after == _SPACE) & (before != _SPACE) | (after == _SIGN) & (
        before == _ALPHANUMERIC
    )
    ambiguous_positions = np.flatnonzero(is_boundary[2:-1] & (before[1:] == _OTHER))
    is_boundary[ambiguous_positions + 2] = ~np.isin(
        data[ambiguous_positions], _MULTIBYTE_SPACE_BYTES
    )
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)
