"""Bloom filter pre-filtering, to avoid shuffling rows that cannot match.

Candidate keys are hashed into a fixed-size Bloom filter, which can be broadcast regardless of the
number of keys. It has no false negatives. The false positive rate grows with the number of keys,
which costs time but does not affect results, because the exact join or aggregation still follows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, expr, get, lit, shiftright, xxhash64

from gridtally.operators.skew import get_broadcast_threshold, fits_broadcast

# A 32 MB filter, with a false positive rate of about 1% at 20 million keys.
_BLOCKS, _BLOCK_WORDS = 1 << 18, 16


def split_by_candidate_keys(
    df: DataFrame, candidate_keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into possible matches of `candidate_keys` and definite non-matches.

    Matching is null-safe and uses all columns of `candidate_keys`. Rows with equal keys end up in
    the same output, and each output scans `df` separately. If `df` is small enough to broadcast,
    or broadcasting is disabled, all rows are returned in the first output.
    """
    if get_broadcast_threshold(df) < 0 or fits_broadcast(df):
        return df, df.filter(lit(False))
    # Equal numbers of different types hash differently, so cast both sides to the types in `df`.
    key_cols = [
        col(name).try_cast(df.schema[name].dataType) for name in candidate_keys.columns
    ]
    key_hash = xxhash64(*key_cols).alias("sieve_hash")
    block_index = _hash_digit(32, _BLOCKS).alias("sieve_block")
    word_index = _hash_digit(24, _BLOCK_WORDS)
    bit_mask = expr(
        " | ".join(
            f"shiftleft(1L, int((sieve_hash >> {shift}) & 63))" for shift in (0, 8, 16)
        )
    )
    words_sql = ", ".join(
        f"bit_or(if(word = {index}, bits, 0L))" for index in range(_BLOCK_WORDS)
    )
    bloom_filter = (
        candidate_keys.select(key_hash)
        .select(block_index, word_index.alias("word"), bit_mask.alias("bits"))
        .groupBy("sieve_block")
        .agg(expr(f"array({words_sql})").alias("sieve_words"))
    )
    probed = df.select("*", key_hash).select("*", block_index)
    probed = probed.join(broadcast(bloom_filter), "sieve_block", "left")
    might_match = (
        get("sieve_words", word_index).bitwiseAND(bit_mask).eqNullSafe(bit_mask)
    )
    return probed.filter(might_match).select(df.columns), probed.filter(
        ~might_match
    ).select(df.columns)


def _hash_digit(shift: int, base: int) -> Column:
    return shiftright("sieve_hash", shift).bitwiseAND(base - 1).cast("int")
