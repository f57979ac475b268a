"""Column and DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, lit, make_valid_utf8, transform

from gridtally.session import new_scratch_path


def sanitize_text(text: Column | str) -> Column:
    """Cast to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    column = col(text) if isinstance(text, str) else text
    return make_valid_utf8(coalesce(column.cast("string"), lit("")))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once.

    Spark otherwise re-evaluates an expression referenced in a higher-order function's lambda for
    every array element, which makes a pass over a long text quadratic.
    """
    return transform(array(value), lambda bound: func(bound))[0]


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write `df` to the shared scratch directory as Parquet and read it back.

    Unlike a checkpoint, the result has size statistics that Spark can use to pick a join strategy.
    """
    path = new_scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
