"""Small test corpora and related helpers. All texts are synthetic."""

from __future__ import annotations

import random
import re
import string
from collections import Counter
from collections.abc import Iterable

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.building import make_df

Doc = tuple[int | None, str | None]

parametrize_join_strategy = pytest.mark.parametrize("joins", ["broadcast", "shuffle"])
parametrize_doc_id = pytest.mark.parametrize("doc_id", [7, None])

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row",
    "doc",
    "kept",
    "key",
    "fingerprint",
    "spans",
    "ids",
    "start",
    "batch",
    "_salt",
)

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_prose(seed: int, n_words: int = 80) -> str:
    """Generate prose-like text by mixing random words with stop words."""
    rng = random.Random(seed)

    def random_word() -> str:
        if rng.random() < 0.25:
            return rng.choice(["the", "of", "and", "to", "with"])
        return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 9)))

    return " ".join(random_word() for _ in range(n_words))


EDGE_CASE_DOCS: list[Doc] = [
    (900, None),
    (901, ""),
    (902, " \t\n\x0b\x0c\r"),
    (903, "one"),
    (
        904,
        "İstanbul ǅ ß Σ J̌ é\u00a0e\u0301 \u2028 \x1c \x85 😀 中文 \x00 it's <|endoftext|>",
    ),
    (905, generate_prose(905)),
    (905, generate_prose(905)),
    (906, generate_prose(906)),
    (906, generate_prose(9060)),
    (None, generate_prose(905)),
    (None, None),
    (-(2**63), generate_prose(907)),
    (2**63 - 1, generate_prose(907)),
    (908, generate_prose(908, 40_000)),
    (909, "x" * 20_000),
]


def documents(spark: SparkSession, docs: Iterable[Doc]) -> DataFrame:
    """Build a multi-partition documents DataFrame with extra columns to test name collisions."""
    df = make_df(spark, docs, "doc_id long, text string").repartition(3)
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("mine")))


def make_docs_with_duplicates(
    spark: SparkSession, docs: Iterable[Doc], duplicate_doc: Doc, n_copies: int
) -> DataFrame:
    """Return ``docs`` plus ``n_copies`` of ``duplicate_doc`` spread across many partitions."""
    doc_id, text = duplicate_doc
    columns = F.lit(doc_id).cast("long"), F.lit(text).cast("string")
    duplicates_df = spark.range(n_copies, numPartitions=12).select(*columns)
    return make_df(spark, docs, "doc_id long, text string").union(duplicates_df)


def read_documents(data_dir: str) -> list[Doc]:
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_ascii(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER)


def nulls_last(doc_id: int | None) -> tuple[bool, int]:
    return doc_id is None, doc_id or 0


def count_row_occurrences(df: DataFrame, *columns: str) -> Counter:
    """Count the occurrences of each distinct row over the given columns."""
    return Counter(map(tuple, df.select(*columns).collect()))


def assert_passes_columns_through(df: DataFrame) -> None:
    assert df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert set(count_row_occurrences(df, *CONFLICTING_COLUMNS)) == {
        ("mine",) * len(CONFLICTING_COLUMNS)
    }


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_no_python_udfs(df: DataFrame) -> None:
    assert not re.search("Python|Pandas|InArrow", get_physical_plan(df))
