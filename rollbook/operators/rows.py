"""Union, deduplication and top-N operators."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, min_by, row_number, sha2, struct, to_json, unhex


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def fingerprint(column: Column) -> Column:
    """Return the SHA-256 digest of an array, map or struct, to be shuffled in place of the full value.

    JSON serialization distinguishes null from the empty string and preserves value boundaries. Null struct
    fields are omitted, so adding one does not change the digest.
    """
    return unhex(sha2(to_json(column, {"ignoreNullFields": "true"}), 256))


def best_record(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row whose ``order_by`` values sort lowest.

    This uses an aggregate rather than a window, so each task shuffles one candidate per key and a hot key
    with a third of all rows costs no more than any other.
    """
    best_row = min_by(struct("*"), struct(*order_by))
    return df.groupBy(*keys).agg(best_row.alias("__best")).select("__best.*")


def top_n_rows(df: DataFrame, order_by: Sequence[Column | str], n: int) -> DataFrame:
    """Return the first ``n`` rows under a total ordering, with a 1-based ``ranking`` column."""
    top_df = df.orderBy(*order_by).limit(n)
    return top_df.select(
        row_number().over(Window.orderBy(*order_by)).alias("ranking"), "*"
    )


def top_n_per_group(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a ``ranking`` column.

    Spark applies the limit in every task before the shuffle, so no task receives a whole group.
    """
    ranked_df = df.withColumn(
        "ranking", row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    )
    return ranked_df.filter(col("ranking") <= n)
