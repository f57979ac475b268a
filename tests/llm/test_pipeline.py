"""Test that each corpus pipeline stage takes effect and leaves clean documents unchanged."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

from corpus_pipeline import STAGES, run
from gridtally.llm.queries import PIECE_MODEL
from gridtally.llm.tasks import get_tokenizer_path
from tests.builders import collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_prose

BENCHMARK_ITEM = generate_prose(30, 100)


@pytest.fixture
def corpus_dir(tmp_path) -> str:
    pq.write_table(
        pa.table({"item_id": [0], "text": [BENCHMARK_ITEM]}),
        tmp_path / "benchmark.parquet",
    )
    return str(tmp_path)


def test_pipeline_filters_deduplicates_redacts_and_tokenizes(spark, corpus_dir):
    clean_texts = [generate_prose(200, seed) for seed in range(12)]
    # Synthetic cases: low-quality text, exact and near duplicates, a leaked benchmark item, and an email address.
    rejected_texts = [
        generate_prose(200, 20).upper(),
        None,
        clean_texts[0],
        f"{clean_texts[1]} more",
        f"{generate_prose(200, 21)} {BENCHMARK_ITEM}",
    ]
    pii_template = generate_prose(200, 22) + " ask {} today"
    texts = [*clean_texts, pii_template.format("someone@example.org"), *rejected_texts]
    columns = {"doc_id": range(len(texts)), "text": texts, "lang": ["en"] * len(texts)}
    pq.write_table(pa.table(columns), f"{corpus_dir}/documents.parquet")

    tokenizer = SentencePieceProcessor(model_file=get_tokenizer_path(PIECE_MODEL))
    expected_ids = tokenizer.encode([*clean_texts, pii_template.format("[EMAIL]")])
    actual = collect_sorted_rows(
        run(spark, corpus_dir), "doc_id", "ids", "n_tokens", "lossless"
    )
    assert actual == [
        (doc_id, ids, len(ids), True) for doc_id, ids in enumerate(expected_ids)
    ]


@pytest.mark.parametrize("name, apply", STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, corpus_dir, name, apply):
    docs_df = documents(spark, EDGE_CASE_TEXTS, lang=None).selectExpr(
        "*", "0L AS n_chars"
    )
    result_df = apply(spark, docs_df, corpus_dir)
    assert result_df.count() == (2 if name == "quality" else len(EDGE_CASE_TEXTS))
    assert result_df.dtypes == docs_df.dtypes or name == STAGES[-1][0]
    assert apply(spark, docs_df.limit(0), corpus_dir).collect() == []
