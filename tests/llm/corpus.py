"""Helpers for building small test corpora. All texts are synthetic, including the malformed ones."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from xxhash import xxh64_intdigest

Document = tuple[int | None, str | None]

_SYLLABLES = "ka lo mi ne su ta ri vo pe du é ñá ß 語".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c",
    "x",
    "Two words",
    "two  WORDS\n",
    "\n\n\nline after blank lines\r\n\r\n",
    "12345 67,890 !!! ???",
    "it's  THEY'LL 'tis don't''s a'b",
    "no break   wide　   spaces\u0085 here \x1c \x1f",
    "nul\x00byte \x00",
    "é" * 130,
    "😀 👩‍👩‍👧 é " * 20,
    "语言没有空格" * 40,
    "a" * 3000,
    "ab " * 500,
    "<|endoftext|> spelled out",
]


def generate_text(seed: int, num_words: int) -> str:
    """Generate deterministic synthetic text with a large vocabulary."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_random_words(text: str, seed: int, num_replacements: int) -> str:
    """Return the text with randomly chosen words replaced."""
    rng = random.Random(seed)
    words = text.split(" ")
    for _ in range(num_replacements):
        words[rng.randrange(len(words))] = generate_text(rng.getrandbits(32), 1)
    return " ".join(words)


def make_edge_case_documents(first_id: int = 1000) -> list[Document]:
    """Build documents covering edge-case texts, null IDs, a duplicate row, an ID with two texts and a negative ID."""
    shared_text = generate_text(-1, 60)
    other_text = generate_text(-2, 60)
    id_edge_cases = [
        (None, shared_text),
        (None, other_text),
        (None, None),
        *[(5000, shared_text)] * 2,
        (5000, f"{other_text} {shared_text}"),
    ]
    return [
        *enumerate(EDGE_CASE_TEXTS, first_id),
        *id_edge_cases,
        (-7, generate_text(-3, 30)),
        (5001, generate_text(-3, 30)),
    ]


def create_documents_df(
    spark: SparkSession, documents: Sequence[Document], partitions: int = 3
) -> DataFrame:
    """Create a ``(doc_id, text)`` DataFrame from the documents."""
    ids, texts = zip(*documents) if documents else ([], [])
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(table).repartition(partitions)


def position(document: Document) -> tuple[int, int]:
    """Return the sort key used by the operators: document ID (nulls last), then the signed hash of the text."""
    doc_id, text = document
    return 2**63 - 1 if doc_id is None else doc_id, (
        xxh64_intdigest(text or "", 42) + 2**63
    ) % 2**64


def sort_distinct_documents(
    documents: Iterable[Document],
) -> list[tuple[tuple[int, int], str]]:
    """Return the sort key and text of each distinct document, in ascending order."""
    return sorted({(position(document), document[1] or "") for document in documents})


def sort_rows(rows: DataFrame | Iterable[tuple]) -> list[tuple]:
    """Return the rows as sorted tuples for order-independent comparison."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )
