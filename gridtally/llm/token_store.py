"""On-disk storage for a tokenised corpus, where shards serve as both training data and index.

A store is a folder of shard files plus a `manifest` table with each shard's offset in the token
stream. A shard is a single-row, Zstandard-compressed Arrow file holding the bit-planes of a wavelet
matrix over its tokens, and the ids and lengths of its documents.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exists, lit

from gridtally.llm.encoding import (
    WordEncoder,
    CachedWordEncoder,
    load_tokenizer,
    packed_ids,
)
from gridtally.llm.frames import sanitize_text
from gridtally.llm.tasks import (
    WorkerCachedModel,
    create_output_folder,
    create_file,
    lengths_to_offsets,
    open_file,
    read_model,
    slice_by_size,
    slice_texts,
)
from gridtally.llm.wavelet import BitPlane, WaveletMatrix
from gridtally.session import checkpoint
from gridtally.sources.files import Location

ID_TYPE = np.dtype("<u4")

_LOOKUP_BATCH_SIZE = 1 << 15

# A document's id and its token ids.
_EncodedDocument = tuple[int | None, np.ndarray]


def write_token_store(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    by_word: bool = False,
    shard_tokens: int = 1 << 21,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> "TokenStore":
    """Tokenise each document, append `end_id`, and write the results sorted by integer id.

    `folder` must be new. A shard ends with the document that brings it to `shard_tokens`, so
    documents never span shards. Set `by_word` only if the tokenizer drops whitespace and no token
    crosses it; each distinct word is then encoded once, which is several times faster.

    Null text is treated as empty and stores only `end_id`. Null ids sort first. Duplicate ids are
    all kept, ordered by text. Empty input produces an empty store. Other columns are ignored.
    Task retries are idempotent, and the manifest is written last.
    """
    spark = docs.sparkSession
    output_dir = create_output_folder(spark, folder)
    encoder = WorkerCachedModel(
        spark, _Encoder, definition=read_model(tokenizer_path), by_word=by_word
    )

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        offset = 0
        shards = _build_shards(encoder.get().encode_rows(batches), end_id, shard_tokens)
        for index, shard in enumerate(shards):
            name = f"{partition_id:06d}-{index:04d}.wavelet"
            n_tokens = shard.tokens.length
            shard.write(f"{output_dir}/{name}")
            entry = {
                "part": partition_id,
                "name": name,
                "before": offset,
                "n_tokens": n_tokens,
            }
            yield pa.RecordBatch.from_pylist([entry])
            offset += n_tokens

    texts = docs.select(col(id_column).cast("long"), sanitize_text(text_column)).toDF(
        "id", "text"
    )
    shards = checkpoint(
        texts.repartitionByRange("id")
        .sortWithinPartitions("id", "text")
        .mapInArrow(write_shards, "part long, name string, before long, n_tokens long")
    )
    # Each task tracks its own offsets, so the global running total needs one row per partition.
    partition_offset = F.sum("size").over(Window.orderBy("part")) - col("size")
    partition_sizes = shards.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    partitions = partition_sizes.withColumn("origin", partition_offset)
    start = (col("origin") + col("before")).alias("start")
    shards.join(partitions, "part").select("name", start, "n_tokens").write.parquet(
        f"{output_dir}/manifest"
    )
    return TokenStore(spark, output_dir)


class TokenStore:
    """Reads and searches a store one shard at a time. Token positions are global to the store."""

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = Location(spark, folder).uri()
        self.manifest = spark.read.parquet(f"{self._folder}/manifest")

    def documents(self) -> DataFrame:
        """Return each document's `start`, `n_tokens` and `ids` (little-endian 32-bit integers)."""

        def read_documents(shard: Shard, start: int) -> Iterator[dict]:
            ids = shard.tokens.to_array()
            for chunk in slice_by_size(shard.lengths):
                bounds = shard.bounds[chunk.start : chunk.stop + 1]
                yield {
                    "doc_id": shard.doc_ids[chunk],
                    "start": start + bounds[:-1],
                    "n_tokens": shard.lengths[chunk],
                    "ids": [
                        ids[a:b].astype(ID_TYPE).tobytes() for a, b in pairwise(bounds)
                    ],
                }

        return self._map(
            self.manifest,
            read_documents,
            "doc_id long, start long, n_tokens long, ids binary",
        )

    def tokens_at(self, positions: Sequence[int]) -> DataFrame:
        """Return the `token_id` at each distinct valid `position`, reading only matching shards."""
        requested = np.unique(np.array(positions, np.int64))

        def read_tokens(shard: Shard, start: int) -> Iterator[dict]:
            in_shard = requested[
                (requested >= start) & (requested < start + shard.tokens.length)
            ]
            yield {
                "position": in_shard,
                "token_id": shard.tokens.access(in_shard - start),
            }

        has_position = exists(
            lit(requested.tolist()).cast("array<long>"),
            lambda pos: (pos - col("start")).between(0, col("n_tokens") - 1),
        )
        return self._map(
            self.manifest.filter(has_position),
            read_tokens,
            "position long, token_id long",
        )

    def counts(self, token_ids: Sequence[int]) -> DataFrame:
        """Count the `occurrences` of each `token_id` using only rank queries."""
        requested = np.unique(np.array(token_ids, np.int64))

        def count_tokens(shard: Shard, start: int) -> Iterator[dict]:
            yield {"token_id": requested, "occurrences": shard.tokens.count(requested)}

        per_shard = self._map(
            self.manifest, count_tokens, "token_id long, occurrences long"
        )
        return per_shard.groupBy("token_id").agg(
            F.sum("occurrences").alias("occurrences")
        )

    def occurrences(self, token_id: int) -> DataFrame:
        """Return every `position` of a token, with its `doc_id` and `offset` in that document."""

        def find_occurrences(shard: Shard, start: int) -> Iterator[dict]:
            count = int(shard.tokens.count(np.array([token_id]))[0])
            for batch_start in range(0, count, _LOOKUP_BATCH_SIZE):
                ranks = np.arange(
                    batch_start, min(batch_start + _LOOKUP_BATCH_SIZE, count)
                )
                positions = shard.tokens.locate(token_id, ranks)
                doc_indices = np.searchsorted(shard.bounds, positions, "right") - 1
                yield {
                    "position": start + positions,
                    "doc_id": shard.doc_ids.take(doc_indices),
                    "offset": positions - shard.bounds[doc_indices],
                }

        return self._map(
            self.manifest, find_occurrences, "position long, doc_id long, offset long"
        )

    def _map(
        self,
        shards: DataFrame,
        read_fn: Callable[["Shard", int], Iterator[dict]],
        schema: str,
    ) -> DataFrame:
        folder = self._folder

        def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for entry in batch.to_pylist():
                    shard = Shard.read(f"{folder}/{entry['name']}")
                    yield from map(pa.record_batch, read_fn(shard, entry["start"]))

        # An explicit partition count stops Spark from coalescing these tiny rows into one task.
        n_partitions = int(shards.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        return shards.repartition(n_partitions, "name").mapInArrow(read_shards, schema)


class Shard:
    """The contents of one shard file: consecutive documents and a wavelet matrix of their tokens."""

    def __init__(self, doc_ids: pa.Array, lengths: np.ndarray, tokens: WaveletMatrix):
        self.doc_ids = doc_ids
        self.lengths = lengths
        self.bounds = lengths_to_offsets(lengths)
        self.tokens = tokens

    def write(self, path: str) -> None:
        planes = pa.array(
            [plane.packed for plane in self.tokens.planes], pa.large_binary()
        )
        columns = {"doc_ids": self.doc_ids, "lengths": self.lengths, "planes": planes}
        row = pa.record_batch(
            {
                name: pa.ListArray.from_arrays([0, len(values)], values)
                for name, values in columns.items()
            }
        )
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        with create_file(path) as file, pa.ipc.new_file(
            file, row.schema, options=options
        ) as writer:
            writer.write_batch(row)

    @classmethod
    def read(cls, path: str) -> "Shard":
        options = pa.ipc.IpcReadOptions(use_threads=False)
        with open_file(path) as file:
            row = pa.ipc.open_file(file, options=options).get_batch(0)
        lengths = row["lengths"].values.to_numpy()
        n_tokens = int(lengths.sum())
        planes = [
            BitPlane(packed, n_tokens) for packed in row["planes"].values.to_pylist()
        ]
        return cls(row["doc_ids"].values, lengths, WaveletMatrix(planes, n_tokens))


def _build_shards(
    documents: Iterator[_EncodedDocument], end_id: int, shard_tokens: int
) -> Iterator[Shard]:
    while True:
        doc_ids, sequences, n_tokens = [], [], 0
        for doc_id, ids in documents:
            doc_ids.append(doc_id)
            sequences.append(np.append(ids, end_id).astype(ID_TYPE))
            if (n_tokens := n_tokens + len(ids) + 1) >= shard_tokens:
                break
        if not doc_ids:
            return
        lengths = np.array([len(ids) for ids in sequences])
        tokens = WaveletMatrix.of(np.concatenate(sequences))
        yield Shard(pa.array(doc_ids, pa.int64()), lengths, tokens)


class _Encoder:
    """Encodes texts as token ids with the `tokenizers` library."""

    def __init__(self, definition: bytes, by_word: bool):
        self._tokenizer = load_tokenizer(definition)
        self._memo = (
            CachedWordEncoder(WordEncoder(self._tokenizer)) if by_word else None
        )

    def encode_rows(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[_EncodedDocument]:
        for batch in batches:
            for chunk in slice_texts(batch["text"], CachedWordEncoder.SLICE_BYTES):
                doc_ids, texts = batch[chunk].to_pydict().values()
                yield from zip(doc_ids, self._encode(texts))

    def _encode(self, texts: list[str]) -> Sequence[np.ndarray]:
        if not self._memo:
            return [
                np.frombuffer(packed_ids(self._tokenizer, text), np.int32)
                for text in texts
            ]
        encoded = self._memo.encode([text.replace("\n", " ") for text in texts])
        return encoded.to_numpy(zero_copy_only=False)
