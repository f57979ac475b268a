"""Queries that run the corpus operators on a directory of Parquet tables and summarize the output.

The tables are `documents` (doc_id, text, lang), `pages` (page_id, url, html) and `benchmark`
(item_id, text). By default, tokenizer files are loaded from the `TOKENIZER_DIR` directory.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    sha2,
    size,
    transform,
)

from gridtally.llm.decontamination import flag_contaminated
from gridtally.llm.jaccard import JaccardJoin
from gridtally.llm.licenses import scan_licenses
from gridtally.llm.pieces import encode_and_decode
from gridtally.llm.pii import detect_pii_spans
from gridtally.llm.pii_patterns import PATTERN_KINDS
from gridtally.llm.quality import score_quality
from gridtally.llm.tasks import get_tokenizer_path
from gridtally.llm.token_counts import count_section_tokens
from gridtally.llm.token_store import write_token_store
from gridtally.llm.warc import PAGE_ID_FIELD, read_warc, write_warc
from gridtally.session import checkpoint, new_scratch_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def line_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens per line by encoding each document once and attributing its tokens to lines."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return count_section_tokens(docs, get_tokenizer_path(BYTE_TOKENIZER), by_word=True)


def archive_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages as WARC files, read them back, and summarize the record for each page.

    Revisit records have no payload, so their size and digest come from the referenced response.
    """
    archive_dir = output_dir or new_scratch_path(spark, "archives")
    write_warc(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    headers = col("headers")
    records = checkpoint(
        read_warc(spark, archive_dir).select(
            headers[PAGE_ID_FIELD.lower()].cast("long").alias("page_id"),
            length("payload").cast("long").alias("payload_bytes"),
            sha2("payload", 256).alias("payload_digest"),
            "record_type",
            coalesce(headers["warc-refers-to"], headers["warc-record-id"]).alias(
                "response"
            ),
        )
    )
    is_revisit = col("record_type") == "revisit"
    responses = records.filter(~is_revisit)
    originals = (
        responses.drop("record_type")
        .withColumnRenamed("page_id", "refers_to")
        .distinct()
    )
    revisits = records.filter(is_revisit).select("page_id", "record_type", "response")
    resolved_revisits = revisits.join(originals, "response", "left")
    return responses.unionByName(resolved_revisits, allowMissingColumns=True).drop(
        "response"
    )


def piece_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip each text through SentencePiece and return digests of the ids and decoded text."""
    round_trip = encode_and_decode("text", get_tokenizer_path(PIECE_MODEL)).alias(
        "coded"
    )
    serialized_ids = concat_ws(",", col("coded.ids").cast("array<string>"))
    return (
        read_corpus_table(spark, data_dir, "documents")
        .select("doc_id", round_trip)
        .select(
            "doc_id",
            size("coded.ids").cast("long").alias("n_tokens"),
            sha2(serialized_ids, 256).alias("ids_sha256"),
            sha2("coded.decoded", 256).alias("decoded_sha256"),
        )
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a digest of its regex matches."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column | str) -> Column:
        fields = ("kind", "start", "end")
        span_strings = transform(
            spans, lambda span: concat_ws(":", *[span[field] for field in fields])
        )
        return array_join(span_strings, ",")

    return (
        read_corpus_table(spark, data_dir, "documents")
        .select("doc_id", detect_pii_spans("text").alias("spans"))
        .select(
            "doc_id",
            *[
                size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
                for kind in PATTERN_KINDS
            ],
            sha2(serialize_spans(filter_spans(*PATTERN_KINDS)), 256).alias(
                "base_sha256"
            ),
            serialize_spans("spans").alias("spans"),
        )
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or with substituted values."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return flag_contaminated(docs, read_corpus_table(spark, data_dir, "benchmark"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, distance to the nearest language and `kept` flag."""
    return score_quality(read_corpus_table(spark, data_dir, "documents"))


def store_tokens(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the corpus as searchable token shards and return a checksum of each document's stored ids."""
    store = write_token_store(
        read_corpus_table(spark, data_dir, "documents"),
        output_dir or new_scratch_path(spark, "tokens"),
        get_tokenizer_path(WORD_TOKENIZER),
        end_id=2,
        by_word=True,
    )
    return store.documents().withColumn("ids_crc32", crc32("ids")).drop("ids")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of direct matches."""
    return JaccardJoin(read_corpus_table(spark, data_dir, "documents")).groups()


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses declared in each document."""
    return scan_licenses(read_corpus_table(spark, data_dir, "documents"))
