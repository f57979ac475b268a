"""Build each text's set of word shingles, sorted by ascending document frequency.

Counting with one row per shingle would shuffle many times the size of the corpus. Instead, texts
are partitioned into blocks of bounded size. Each block sends one packed row of its distinct
shingles to each counting bucket and receives their rarity in the same order. A bucket therefore
receives a shingle at most once per block, regardless of how many documents contain it.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from gridtally.llm.tasks import lengths_to_offsets, slice_texts
from gridtally.llm.words import TokenizedTexts, hash_runs, hash_windows

# Hash bits in a shingle's key. Its rarity occupies the higher bits, so keys sort rarest first.
HASH_BITS = 56

# Rarity is log2(frequency) quantized to thirds; 0 means the shingle occurs in only one text.
_STEPS_PER_DOUBLING = 3
_SETS_SCHEMA = "doc_id long, copies long, size long, family long, keys array<long>"


def repartition_evenly(df: DataFrame, column: str, n_values: int) -> DataFrame:
    """Repartition by an int column with `n_values` values, avoiding hash partitioning skew."""
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionById(min(n_partitions, n_values), column)


def build_shingle_sets(
    blocks: DataFrame, n_blocks: int, width: int, threshold: Fraction
) -> DataFrame:
    """Return one row per text of `blocks` (block, doc_id, copies, text), partitioned by block.

    `size` is the number of distinct shingles in the text. Shingles unique to one text sort first
    and cannot match, so `keys` lists only the shared ones, and is empty if there are too few to
    reach `threshold`. `family` is their minimum hash, which similar texts tend to share.
    """

    def count_shingles(block: pa.Table) -> pa.Table:
        return _count_block_shingles(block, n_blocks, width)

    def order_by_rarity(block: pa.Table, rarities: pa.Table) -> pa.Table:
        return _order_block_by_rarity(block, rarities, width, threshold)

    key_schema = "block int, bucket int"
    partial_counts = blocks.groupBy("block").applyInArrow(
        count_shingles, f"{key_schema}, tags binary, counts binary"
    )
    buckets = repartition_evenly(partial_counts, "bucket", n_blocks).groupBy("bucket")
    rarities = repartition_evenly(
        buckets.applyInArrow(_compute_bucket_rarity, f"{key_schema}, rarity binary"),
        "block",
        n_blocks,
    )
    return (
        blocks.groupBy("block")
        .cogroup(rarities.groupBy("block"))
        .applyInArrow(order_by_rarity, _SETS_SCHEMA)
    )


def _fold_case(character: str) -> str:
    if character in " \t\n\v\f\r":
        return ""
    return character.lower() if character.isascii() else character


def _hash_shingles(texts: list[str], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each shingle's text index and hash. A text of 1 to `width - 1` words is one shingle."""
    words = TokenizedTexts(texts, _fold_case)
    window_hashes = hash_windows(words.hashes, width)
    text_indices = words.owner[: len(window_hashes)]
    in_one_text = text_indices == words.owner[width - 1 :]
    n_words = np.diff(words.offsets)
    short_texts = np.flatnonzero((n_words > 0) & (n_words < width))
    short_hashes = hash_runs(
        words.hashes[n_words[words.owner] < width],
        lengths_to_offsets(n_words[short_texts])[:-1],
    )
    return np.concatenate((text_indices[in_one_text], short_texts)), np.concatenate(
        (window_hashes[in_one_text], short_hashes)
    )


def _block_sets(
    texts: pa.ChunkedArray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's sorted distinct hashes and its distinct (text index, hash index) pairs."""
    text_indices, hashes = [], []
    for chunk in slice_texts(texts):
        chunk_indices, chunk_hashes = _hash_shingles(texts[chunk].to_pylist(), width)
        text_indices.append(chunk_indices + chunk.start)
        hashes.append(chunk_hashes)
    distinct_hashes, hash_indices = np.unique(
        np.concatenate(hashes), return_inverse=True
    )
    packed_pairs = np.sort(np.concatenate(text_indices) << 32 | hash_indices)
    packed_pairs = packed_pairs[np.diff(packed_pairs, prepend=-1) != 0]
    return distinct_hashes, packed_pairs >> 32, packed_pairs & 0xFFFFFFFF


def _pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack a numeric array into an Arrow binary array, split at `offsets`."""
    byte_offsets = pa.py_buffer((offsets * values.itemsize).astype(np.int32))
    buffers = [None, byte_offsets, pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _unpack_binary(packed: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(packed.to_pylist()), dtype)


def _count_block_shingles(block: pa.Table, n_buckets: int, width: int) -> pa.Table:
    """Count the texts that contain each shingle in a block, returning one packed row per bucket.

    The upper 32 bits of a hash select its bucket, and the lower 32 bits are its tag within it.
    Shingles that collide on both are counted together. They then sort later, but consistently for
    all texts, and any global ordering produces the same links.
    """
    distinct_hashes, _, hash_indices = _block_sets(block["text"], width)
    buckets, bucket_sizes = np.unique(
        (distinct_hashes >> 32) * n_buckets >> 32, return_counts=True
    )
    return pa.table(
        {
            "block": pa.repeat(block["block"][0], len(buckets)),
            "bucket": buckets.astype(np.int32),
            "tags": _pack_binary(
                distinct_hashes.astype(np.uint32), lengths_to_offsets(bucket_sizes)
            ),
            "counts": _pack_binary(
                np.bincount(hash_indices).astype(np.uint32),
                lengths_to_offsets(bucket_sizes),
            ),
        }
    )


def _compute_bucket_rarity(asked: pa.Table) -> pa.Table:
    _, tag_indices = np.unique(
        _unpack_binary(asked["tags"], np.uint32), return_inverse=True
    )
    frequency = np.bincount(tag_indices, _unpack_binary(asked["counts"], np.uint32))
    rarity = np.ceil(np.log2(frequency) * _STEPS_PER_DOUBLING).astype(np.uint8)
    offsets = lengths_to_offsets(pc.binary_length(asked["tags"]).to_numpy() // 4)
    packed_rarity = _pack_binary(rarity[tag_indices], offsets)
    return asked.select(["block", "bucket"]).append_column("rarity", packed_rarity)


def _order_block_by_rarity(
    block: pa.Table, rarities: pa.Table, width: int, threshold: Fraction
) -> pa.Table:
    distinct_hashes, text_indices, hash_indices = _block_sets(block["text"], width)
    rarity = _unpack_binary(rarities.sort_by("bucket")["rarity"], np.uint8)[
        hash_indices
    ]
    sizes = np.bincount(text_indices, minlength=len(block))
    n_shared = np.bincount(text_indices[rarity > 0], minlength=len(block))
    can_link = n_shared * threshold.denominator >= sizes * threshold.numerator

    is_candidate = (rarity > 0) & can_link[text_indices]
    hashes = (distinct_hashes[hash_indices[is_candidate]] >> (64 - HASH_BITS)).astype(
        np.int64
    )
    keys = rarity[is_candidate].astype(np.int64) << HASH_BITS | hashes
    min_hashes = np.full(len(block), 1 << HASH_BITS)
    np.minimum.at(min_hashes, text_indices[is_candidate], hashes)
    sorted_keys = keys[np.lexsort((keys, text_indices[is_candidate]))]
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "copies": block["copies"],
            "size": sizes,
            "family": min_hashes,
            "keys": pa.ListArray.from_arrays(
                lengths_to_offsets(n_shared * can_link), sorted_keys
            ),
        }
    )
