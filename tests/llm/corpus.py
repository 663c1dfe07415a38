"""Small test corpora and related helpers. All texts defined here are synthetic."""

from __future__ import annotations

import hashlib
import random
import re
import string
import zlib
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from rollbook.session import create_local_df

# Names the operators use for their temporary columns, plus one name that requires quoting.
INTERNAL_COLUMN_NAMES = (
    "row",
    "key",
    "serial",
    "range_no",
    "position",
    "rate",
    "kind",
    "count",
    "__salt",
    "a.b`c",
)

_ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_prose(
    seed: int, num_words: int = 80, syllables: str = "ba ko mi ten sul ra do wen li fa"
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "Two  WORDS\n",
    "ÀÉ 😀 no\xa0break\u2003\x00 \x1c 漢字 #*|",
    "same line\nsame line\r\n \n \nsame line\n",
    "x" * 5000,
    generate_prose(1, 30_000),
]


def generate_edge_case_texts(count: int) -> list[str]:
    """Generate short random strings from fragments that tokenizers treat specially."""
    rng = random.Random(0)
    fragments = [
        *"  ''astdmS1.-\n\t\xa0\x85\x1c\u2003é漢😀²\u0301",
        "re",
        "ve",
        "ll",
        "   ",
        " the",
    ]
    fragments += ["<|endoftext|>", "<|", "<s>"]
    return ["".join(rng.choices(fragments, k=rng.randint(0, 9))) for _ in range(count)]


def split_words(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        (text or "").translate(_ASCII_LOWERCASE_MAP) if lower else text or "",
    )


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def is_held_out(doc_id: int, num_folds: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % num_folds == 1


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a multi-partition DataFrame from (doc_id, text) rows."""
    return create_local_df(spark, rows, "doc_id bigint, text string").repartition(3)


def add_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    return df.select(
        "*",
        *(lit("extra").alias(name) for name in (*INTERNAL_COLUMN_NAMES, *extra_names)),
    )


def are_extra_columns_preserved(rows: list[dict]) -> bool:
    return all(row[name] == "extra" for row in rows for name in INTERNAL_COLUMN_NAMES)


def read_parquet_rows(data_dir: str, table: str = "documents") -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
