"""Helpers for projections and for reshaping between long and wide formats."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct, when

from gridtally.functions.literals import as_column


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Convert all column names to lowercase."""
    return df.toDF(*[name.lower() for name in df.columns])


def with_columns_no_inline(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns like `withColumns`, but prevent Catalyst from inlining expensive expressions.

    Catalyst inlines a projected expression into every filter that references it, so a value gets
    parsed four times. These filters cannot be pushed below a generator, so one is used as a barrier.
    """
    fields = struct(*[value.alias(name) for name, value in columns.items()])
    passthrough_cols = [name for name in df.columns if name not in columns]
    return df.select(*passthrough_cols, inline(array(fields)))


def pivot_max(
    df: DataFrame,
    keys: Sequence[str],
    pivot_col: str,
    labels: Sequence[str] | Mapping[str, str],
) -> DataFrame:
    """Pivot the given `labels` of `pivot_col` into columns holding the maximum `value` per key.

    `labels` may map labels to column names. Keys with no non-null value for any label are dropped.
    Conditional aggregates need one shuffle where `pivot` needs two, and combine duplicates map-side.
    """
    output_cols = (
        labels if isinstance(labels, Mapping) else {name: name for name in labels}
    )
    value, label = col("value"), col(pivot_col)
    return (
        df.filter(label.isin(*output_cols) & value.isNotNull())
        .groupBy(*keys)
        .agg(
            *[
                F.max(when(label == key, value)).alias(name)
                for key, name in output_cols.items()
            ]
        )
    )


def stack(
    df: DataFrame,
    id_cols: Sequence[Column | str],
    label_col: str,
    cases: Mapping[str, Mapping[str, Column | str]],
) -> DataFrame:
    """Unpivot each row into one row per case, with `id_cols`, the case name in `label_col` and its columns."""
    structs = [
        struct(
            lit(case).alias(label_col),
            *[as_column(value).alias(name) for name, value in columns.items()],
        )
        for case, columns in cases.items()
    ]
    return df.select(*id_cols, inline(array(*structs)))


def unpivot_non_null(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], label_col: str
) -> DataFrame:
    """Unpivot `columns` into `label_col` (the column name) and `value`, dropping null values."""
    return df.unpivot(list(keys), list(columns), label_col, "value").filter(
        col("value").isNotNull()
    )


def sums(columns: Iterable[str]) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the column name."""
    return [F.sum(name).alias(name) for name in columns]


def max_aggregates(columns: Iterable[str]) -> list[Column]:
    """Return a max aggregate for each column, aliased to the column name."""
    return [F.max(name).alias(name) for name in columns]


def sum_or_zero(value: Column | str) -> Column:
    """Return the sum of `value`, or 0 if there are no non-null values."""
    return coalesce(F.sum(value), lit(0.0))
