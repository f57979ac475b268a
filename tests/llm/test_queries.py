"""Every named corpus query finishes on tables without rows, and on rows without content."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from gridtally.llm import queries
from tests.background import started_cases

QUERIES = (
    queries.line_token_counts,
    queries.archive_pages,
    queries.piece_digests,
    queries.personal_data,
    queries.benchmark_contamination,
    queries.document_quality,
    queries.store_tokens,
    queries.near_duplicate_groups,
    queries.document_licenses,
)
TABLE_COLUMNS = {
    "documents": "doc_id text lang",
    "pages": "page_id url html",
    "benchmark": "item_id text",
}


@pytest.fixture(scope="module")
def outcomes(request, spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("blank")

    def run(query, n_rows: int) -> list:
        folder = root / f"{query.__name__}-{n_rows}"
        folder.mkdir()
        for name, (key, *others) in zip(
            TABLE_COLUMNS, map(str.split, TABLE_COLUMNS.values())
        ):
            nulls = dict.fromkeys(others, pa.nulls(n_rows, pa.string()))
            table = pa.table({key: pa.array(range(n_rows), pa.int64()), **nulls})
            pq.write_table(table, folder / f"{name}.parquet")
        return query(spark, str(folder)).collect()

    with started_cases(request, run) as futures:
        yield futures


@pytest.mark.parametrize("n_rows", [0, 2])
@pytest.mark.parametrize("query", QUERIES)
def test_each_blank_row_gives_one_row(request, outcomes, query, n_rows):
    assert sorted(row[0] for row in outcomes[request.node.name].result()) == list(
        range(n_rows)
    )
