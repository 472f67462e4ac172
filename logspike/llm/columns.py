"""Column expressions and joins shared by the corpus operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    size,
)

# Words are delimited by ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sanitize_text(text: Column | str) -> Column:
    """Replace invalid UTF-8 sequences with U+FFFD and nulls with an empty string."""
    return coalesce(make_valid_utf8(text), lit(""))


def extract_words(text: Column | str, pattern: str = WORD_PATTERN) -> Column:
    """Return all matches of ``pattern`` in order, or an empty array for null text."""
    return regexp_extract_all(sanitize_text(text), lit(pattern), 0)


def word_count(text: Column | str) -> Column:
    """Return the number of words as a long."""
    return size(extract_words(text)).cast("long")


def unused_column_names(df: DataFrame, *base_names: str) -> list[str]:
    """Return temporary column names that do not collide with the columns of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    names = [f"_{base_name}" for base_name in base_names]
    while existing_names.intersection(name.lower() for name in names):
        names = [f"_{name}" for name in names]
    return names


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column, ensuring that it is evaluated only once per row.

    Spark may inline a regular column's expression into downstream filters and into lambdas, where
    it would run once per array element. Generator output is never inlined.
    """
    return df.withColumn(name, explode(array(expr)))


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on the shared ``keys`` columns using null-safe equality."""
    right_keys = unused_column_names(left, *keys)
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in zip(keys, right_keys)
    ]
    return left.join(
        right.withColumnsRenamed(dict(zip(keys, right_keys))), conditions, how
    ).drop(*right_keys)
