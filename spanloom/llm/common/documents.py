"""Helpers for normalizing document DataFrames on input and restoring their schema on output."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    length,
    lit,
    make_valid_utf8,
    max_by,
    struct,
    to_json,
    when,
)


def text_bytes() -> Column:
    """Return ``text`` as UTF-8 bytes, treating null as empty."""
    return coalesce(col("text").cast("binary"), lit(b"")).alias("text")


def valid_text(column: str = "text") -> Column:
    """Replace invalid UTF-8 in a text column with U+FFFD, treating null as empty."""
    return coalesce(make_valid_utf8(column), lit("")).alias(column)


def long_id(column: str = "doc_id") -> Column:
    return col(column).cast("long").alias(column)


def deduplicate_by_id(
    df: DataFrame, id_col: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Return one row per non-null id, for operators that compare documents with each other.

    Rows with a null id are dropped because they cannot be referenced or ordered. Among rows with
    the same id, the one with the greatest ``content_col`` is kept. The id column is checked for
    duplicates first, which usually avoids shuffling the content.
    """
    valid_df = df.filter(col(id_col).isNotNull())
    if valid_df.groupBy(id_col).count().filter("count > 1").isEmpty():
        return valid_df
    sort_key = struct(col("row")[content_col], to_json("row"))
    packed_df = valid_df.select(id_col, struct("*").alias("row"))
    return (
        packed_df.groupBy(id_col)
        .agg(max_by("row", sort_key).alias("row"))
        .select("row.*")
    )


def unpack_with_text(df: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Rebuild the columns of ``reference_df`` from the ``row`` struct and the updated ``text``.

    An int or bigint ``n_chars`` column is recomputed for rows where ``changed`` is true.
    """

    def restore_column(name: str, dtype: str) -> Column:
        if name == "text":
            return col("text")
        original = col("row")[name]
        if name == "n_chars" and dtype in ("int", "bigint"):
            return when(col("changed"), length("text").cast(dtype)).otherwise(original)
        return original

    return df.select(
        [restore_column(name, dtype).alias(name) for name, dtype in reference_df.dtypes]
    )


def null_safe_key(column: Column) -> Column:
    """Return a string key that preserves null-safe equality and sorts nulls last."""
    return coalesce(concat(lit("0"), column.cast("string")), lit("1"))
