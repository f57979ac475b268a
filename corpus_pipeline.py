"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate, redact and tokenize.

Each stage consumes the full output of the previous one. All but the last preserve the input
schema. The first stage drops null and empty texts; a later stage that is run on one passes it
through, and it is encoded as an empty id list. See each operator for how it handles null and
duplicate ids.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size

from gridtally.llm.decontamination import drop_contaminated
from gridtally.llm.frames import materialize
from gridtally.llm.jaccard import JaccardJoin
from gridtally.llm.pieces import encode_and_decode
from gridtally.llm.pii import redact
from gridtally.llm.quality import filter_by_quality
from gridtally.llm.queries import PIECE_MODEL, read_corpus_table
from gridtally.llm.tasks import get_tokenizer_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive or match none of the corpus languages."""
    return filter_by_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates."""
    return JaccardJoin(docs).survivors()


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table in `sf_dir`."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars`."""
    redacted = docs.withColumn("text", redact("text"))
    return redacted.withColumn("n_chars", length("text").cast("long"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's SentencePiece `ids` and whether they round-trip losslessly."""
    encoded = encode_and_decode("text", get_tokenizer_path(PIECE_MODEL)).alias("coded")
    return docs.select("doc_id", "text", encoded).select(
        "doc_id",
        size("coded.ids").cast("long").alias("n_tokens"),
        "coded.ids",
        (col("coded.decoded") == coalesce("text", lit(""))).alias("lossless"),
    )


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("pii", redact_personal_data),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents` in `sf_dir`, materializing each result to shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
