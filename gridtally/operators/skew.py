"""Skew-resistant joins, aggregations and rankings for data with hot keys."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    desc,
    explode,
    floor,
    lit,
    log1p,
    pmod,
    row_number,
    sequence,
    signum,
    spark_partition_id,
    when,
    xxhash64,
)

# Salt buckets per hot key; adaptive query execution splits any partition that is still too large.
NUM_SALTS = 32

# A key is hot if it holds more than this fraction of the rows, so there are at most 1,000 of them.
HOT_KEY_THRESHOLD = 0.001

# Number of consecutive file lines that are sorted together in one task.
LINES_PER_BLOCK = 4096


def salt(*spread_by: Column | str) -> Column:
    """Return a deterministic salt below `NUM_SALTS`, so task retries partition rows identically."""
    return pmod(xxhash64(*spread_by), lit(NUM_SALTS)).cast("int")


def get_broadcast_threshold(df: DataFrame) -> int:
    """The session's `spark.sql.autoBroadcastJoinThreshold`; negative if it wants no broadcasts."""
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which for a plain scan is the total file size."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    """Whether Spark's size estimate is within `spark.sql.autoBroadcastJoinThreshold`."""
    return estimate_size_bytes(df) <= get_broadcast_threshold(df)


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join a large DataFrame to a much smaller lookup table; `how` is `inner` or `left`.

    The lookup is broadcast if it is small enough. Otherwise, one pass over `df` detects hot keys,
    and only their lookup rows are replicated once per salt. Hot rows in `df` are salted by
    `spread_by` and source partition id, which also distributes identical rows. Spark then chooses
    the join strategy. A streaming DataFrame cannot be scanned in advance, so all its keys are
    treated as hot.
    """
    if fits_broadcast(lookup):
        return df.join(broadcast(lookup), list(on), how)
    # Equal numbers of different types hash differently, so cast both sides to the types in `df`.
    key_hash = xxhash64(*[col(name).try_cast(df.schema[name].dataType) for name in on])
    is_hot = lit(True) if df.isStreaming else _is_hot_key(df, key_hash)
    lookup_salts = sequence(lit(0), when(is_hot, NUM_SALTS - 1).otherwise(0))
    row_salt = when(is_hot, salt(spread_by, spark_partition_id())).otherwise(0)
    salted_lookup = lookup.withColumn("salt", explode(lookup_salts))
    return (
        df.withColumn("salt", row_salt)
        .join(salted_lookup, [*on, "salt"], how)
        .drop("salt")
    )


def _is_hot_key(df: DataFrame, key: Column) -> Column:
    """Flag every `key` above `HOT_KEY_THRESHOLD`, and at most `1 / HOT_KEY_THRESHOLD` keys in total."""
    (hot_keys,) = (
        df.select(key.alias("key")).freqItems(["key"], HOT_KEY_THRESHOLD).first()
    )
    return key.isin(hot_keys)


def with_group_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    agg_func: Callable[[str], Column],
    column: str,
    spread_by: str,
) -> DataFrame:
    """Replace `column` with its sum, minimum or maximum over the row's group.

    A plain window would shuffle each group to a single task. This pre-aggregates per salt, then
    joins the result back on the group keys and salt.
    """
    salted = df.withColumn("salt", salt(spread_by))
    aggregates = (
        salted.groupBy(*keys, "salt")
        .agg(agg_func(column).alias(column))
        .withColumn(column, agg_func(column).over(Window.partitionBy(*keys)))
    )
    return salted.drop(column).join(aggregates, [*keys, "salt"]).drop("salt")


def with_split_count(
    df: DataFrame, keys: Sequence[str], rows_per_split: int, spread_by: str
) -> DataFrame:
    """Add `shares`, the number of splits of about `rows_per_split` rows in the row's group."""
    split_counts = df.groupBy(*keys).agg(
        ceil(count("*") / rows_per_split).alias("shares")
    )
    return join_lookup(df, split_counts, keys, spread_by)


def line_block(line_col: str) -> Column:
    """Bucket line numbers into blocks of `LINES_PER_BLOCK` consecutive lines."""
    return floor(col(line_col) / LINES_PER_BLOCK)


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    line_col: str,
    minima: Mapping[str, str] | None = None,
    then_by: Sequence[Column | str] = (),
) -> DataFrame:
    """Add `position`, a 1-based row number per group, ordered by integer `line_col`, then `then_by`.

    Rows are sorted within blocks and offset by the cumulative block sizes, so the group-level
    window processes only one row per block. `minima` maps output names to columns whose group
    minimum is also added, at no extra cost.
    """
    minima = minima or {}
    block_keys = [*keys, "block"]
    group_window = Window.partitionBy(*keys)
    bucketed = df.withColumn("block", line_block(line_col))
    offsets = (
        bucketed.groupBy(*block_keys)
        .agg(
            count("*").alias("size"),
            *[F.min(source_col).alias(name) for name, source_col in minima.items()],
        )
        .select(
            *block_keys,
            (F.sum("size").over(group_window.orderBy("block")) - col("size")).alias(
                "offset"
            ),
            *[F.min(name).over(group_window).alias(name) for name in minima],
        )
    )
    block_row_number = row_number().over(
        Window.partitionBy(*block_keys).orderBy(line_col, *then_by)
    )
    return (
        bucketed.join(offsets, block_keys)
        .withColumn("position", col("offset") + block_row_number)
        .drop("block", "offset")
    )


def with_rank(df: DataFrame, keys: Sequence[str], score_col: str) -> DataFrame:
    """Add `place`, the rank within the group by descending score, and the group size `peers`.

    Ties share a rank. Rows are counted per score, sorted within narrow log-scale bands, and
    offset by the cumulative band sizes, so no task sorts an entire group.
    """
    score = col(score_col)
    banded = df.withColumns(
        {
            "band": floor(signum(score) * log1p(F.abs(score)) * 1024),
            "salt": salt(*df.columns),
        }
    )
    band_keys = [*keys, "band"]
    score_keys = [*band_keys, score_col, "salt"]
    score_counts = banded.groupBy(*score_keys).agg(count("*").alias("size"))

    group_window = Window.partitionBy(*keys)
    rows_in_higher_bands = F.sum("size").over(group_window.orderBy(desc("band"))) - col(
        "size"
    )
    band_offsets = (
        score_counts.groupBy(*band_keys)
        .agg(F.sum("size").alias("size"))
        .select(
            *band_keys,
            rows_in_higher_bands.alias("offset"),
            F.sum("size").over(group_window).alias("peers"),
        )
    )
    band_window = Window.partitionBy(*band_keys)
    higher_rows_in_band = F.sum("size").over(band_window) - F.sum("size").over(
        band_window.orderBy(score_col)
    )
    ranks = (
        score_counts.withColumn("higher", higher_rows_in_band)
        .join(band_offsets, band_keys)
        .select(
            *score_keys, (col("offset") + col("higher") + 1).alias("place"), "peers"
        )
    )
    return banded.join(ranks, score_keys).drop("band", "salt")
