"""Data-quality profiles, each computed in a single pass over its table."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, inline, isnull, lit

from feederlake.functions.basics import fill_null, build_struct
from feederlake.functions.numeric import percent


def union_with_label(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union the DataFrames, adding each one's name in a leading `label_col` column."""
    labelled = (df.select(lit(name).alias(label_col), "*") for name, df in dfs.items())
    return reduce(DataFrame.unionByName, labelled)


def count_nulls(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Count the null values in each field."""
    field_counts = [
        build_struct(
            field_name=name, total_rows=count("*"), null_rows=count_if(isnull(name))
        )
        for name in fields
    ]
    null_counts = df.agg(array(*field_counts).alias("tallies")).select(
        inline("tallies")
    )
    return null_counts.withColumns(
        {
            "null_pct": fill_null(percent(col("null_rows"), col("total_rows")), 0.0),
            "complete": col("null_rows") == 0,
        }
    )


def duplicate_rate(df: DataFrame, key: str) -> DataFrame:
    """Count the rows kept and removed by deduplicating on `key`, treating nulls as one key."""
    total_count = fill_null(F.sum("count"), 0)
    distinct_count = count("*")
    key_counts = df.groupBy(key).count()
    return key_counts.agg(
        total_count.alias("raw_rows"),
        distinct_count.alias("kept_rows"),
        (total_count - distinct_count).alias("removed_rows"),
        percent(total_count - distinct_count, total_count).alias("removed_pct"),
    )


def value_counts(
    df: DataFrame, fields: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count the rows per distinct value of each field, grouped by the `by` columns."""
    field_values = [
        build_struct(field_name=name, field_value=col(name).cast("string"))
        for name in fields
    ]
    return (
        df.select(*by, inline(array(*field_values)))
        .groupBy(*by, "field_name", "field_value")
        .agg(count("*").alias("row_count"))
    )
