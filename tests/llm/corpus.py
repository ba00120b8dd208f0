"""Small test corpora. All texts, names, numbers and credentials in this directory are synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r",
    "a",
    "12345 67",
    "it's  we'll \n\n  I'M x   ",
    "no\u00a0break \u00a0 em\u2003space \u0085 \x1c \u3000 wide",
    "e\u0301 \u0301 ÄÖÜ ßİ ΟΔΟΣ Σ",
    "中文没有空格。 日本語 한국어 فارسی ۱۲۳",
    "😀 👩\u200d👩\u200d👧 \U0001e4d0\U0001e4f1x \U00010d50a",
    "nul\x00 inside \ufeff \ufffd ▁ end",
    "<|endoftext|> and<|startoftext|>more",
    "line\nline\n\nline\r\n line\n \n \n",
]


def generate_text(seed: int, num_words: int) -> str:
    """Generate random pseudo-words mixed with stop words, twelve words per line."""
    rng = random.Random(seed)
    syllables = "ba ren to mi sul ka de for li nu pe gra".split()
    words = [
        (
            rng.choice(["the", "of", "and"])
            if i % 4 == 1
            else "".join(rng.choices(syllables, k=3))
        )
        for i in range(num_words)
    ]
    return "\n".join(" ".join(words[i : i + 12]) for i in range(0, num_words, 12))


def generate_near_duplicates(seed: int, num_variants: int) -> list[str]:
    """Generate texts by making small edits to earlier ones, so many pairs fall near the similarity threshold."""
    rng = random.Random(seed)
    variants = [generate_text(seed, 90).split()]
    for i in range(num_variants):
        words = list(rng.choice(variants))
        for _ in range(rng.randint(0, 3)):
            words[rng.randrange(len(words))] = f"edit{i % 7}"
        variants.append(words[: len(words) - rng.randint(0, 2)])
    return [" ".join(words) for words in variants]


def document(
    doc_id: int | None,
    text: str | None,
    lang: str | None = "en",
    source: str | None = "web",
) -> dict:
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": text and len(text) or None,
    }


def make_documents(texts: Iterable[str | None]) -> list[dict]:
    return [document(doc_id, text) for doc_id, text in enumerate(texts)]


def make_edge_case_documents() -> list[dict]:
    """Build documents covering nulls in every column, unusual and very long texts, duplicate rows, and duplicate or extreme IDs."""
    return [
        *make_documents(EDGE_CASE_TEXTS),
        document(None, None, None, None),
        document(None, generate_text(1, 80), None, None),
        document(None, generate_text(2, 80)),
        *[document(100, generate_text(3, 90), source="books")] * 3,
        document(100, generate_text(4, 70), source=""),
        document(-(2**63), generate_text(2, 80), source="Ünï"),
        document(2**63 - 1, generate_text(5, 40_000)),
    ]


def create_documents_df(spark: SparkSession, documents: list[dict]) -> DataFrame:
    return spark.createDataFrame(pa.Table.from_pylist(documents, DOCUMENT_SCHEMA))


def write_documents(output_dir: Path, documents: list[dict]) -> str:
    pq.write_table(
        pa.Table.from_pylist(documents, DOCUMENT_SCHEMA),
        output_dir / "documents.parquet",
    )
    return str(output_dir)
