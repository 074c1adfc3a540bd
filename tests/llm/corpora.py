"""Small test corpora built entirely from synthetic text."""

from __future__ import annotations

import random
from collections.abc import Mapping

import pyarrow as pa
import pyarrow.dataset as ds
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENTS = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row size taken kept score ids tokens label count rank spans changed group host _key_hash a.b"
).split()


def prose(
    seed: object, n_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    rng = random.Random(str(seed))
    words = (
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(n_words)
    )
    return " ".join(words)


def apply_random_edits(text: str, n_edits: int, seed: object) -> str:
    rng = random.Random(str(seed))
    words = text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = rng.choice(["", "the", prose((seed, index), 1)])
    return " ".join(filter(None, words))


EDGE_CASE_TEXTS: dict[int, str | None] = {
    -(2**63): prose("least", 60),
    -1: None,
    0: "",
    1: " \t\n\r\x0b\x0c ",
    2: "x",
    3: "12 34 !?",
    4: "Ünï cödé 日本語のテキスト 🙂🙂 é " * 9,
    5: prose("copy", 80),
    6: prose("copy", 80),
    7: prose("long", 180_000),
    8: "a" * 5000,
    9: "it's <|endoftext|> we'll\x00 see  \n\n  ﻿that\r\n. , 1,000.5 ",
    2**63 - 1: prose("greatest", 60),
}


def make_corpus(
    spark: SparkSession, texts: Mapping[int, str | None], **columns: Mapping
) -> DataFrame:
    """Build a documents DataFrame. ``lang`` and ``source`` are optional mappings keyed by ID."""
    rows = [
        {
            "doc_id": doc_id,
            "text": text,
            "n_chars": None if text is None else len(text),
            **{name: values.get(doc_id) for name, values in columns.items()},
        }
        for doc_id, text in texts.items()
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows, DOCUMENTS))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def make_edge_case_corpus(spark: SparkSession) -> DataFrame:
    """Build a corpus from ``EDGE_CASE_TEXTS`` with conflicting columns and three extra rows.

    None adds a document: an exact duplicate, a duplicate ID whose text sorts lower, and a null ID.
    """
    labels = {"lang": {5: "aa", 4: "bb", 3: "cc"}, "source": {5: "b", 6: "", 7: "b"}}
    extra_df = make_corpus(
        spark, {5: EDGE_CASE_TEXTS[5], 2: "w", None: prose("nameless", 70)}, **labels
    )
    return with_conflicting_columns(
        make_corpus(spark, EDGE_CASE_TEXTS, **labels).union(extra_df)
    )


def read_rows(data_dir: str, table: str) -> list[dict]:
    return ds.dataset(f"{data_dir}/{table}.parquet").to_table().to_pylist()


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_by_id(df: DataFrame, *columns: str) -> dict:
    """Map the first column, which must be unique, to a tuple of ``columns`` (a scalar if one)."""
    rows = [
        list(row.values()) for row in collect_rows(df.select(df.columns[0], *columns))
    ]
    values_by_id = {
        row[0]: tuple(row[1:]) if len(columns) > 1 else row[1] for row in rows
    }
    assert len(values_by_id) == len(rows)
    return values_by_id
