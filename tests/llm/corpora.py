"""Small test corpora. All texts are synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from gridtally.llm.languages import FUNCTION_WORDS

# Names that the operators use for their output and intermediate columns.
COLLIDING_COLUMN_NAMES = """words lines rare n_words kept row_key row place salt size keys block digest copies
    family tile source window at id spans coded matches sections names texts payload original
    license dice position branch length total ancestor end component_id item_id""".split()


def generate_prose(n_words: int, seed: int, lang: str = "en") -> str:
    """Generate random sentences in which about a third of the words are function words."""
    rng = random.Random(seed)
    function_words = FUNCTION_WORDS[lang].split()[:20]
    weights = [1 / rank for rank in range(2, 22)]
    words = []
    for index in range(n_words):
        word = "".join(rng.choices("bcfgklvwxz", k=1) + rng.choices("aeilnortu", k=5))
        if rng.random() < 0.33:
            (word,) = rng.choices(function_words, weights)
        words.append(
            word.title() if index % 12 == 0 else word + "." * (index % 12 == 11)
        )
    return " ".join(words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\v\f",
    "one",
    "  two   blanks ▁and▁▁marks ",
    "line\n\nline\r\nline\nline\n",
    "É é İ ß Σς 😀👩‍👩‍👧 中文    \x00\x1f ﻿ é",
    "<s> </s> <unk> <|endoftext|> <0x41>",
    "a" * 30_000,
    "ab " * 5_000,
    generate_prose(40_000, 1),
]


def documents(
    spark: SparkSession, texts: list, ids: list | None = None, lang="en"
) -> DataFrame:
    """Build a documents DataFrame from `texts`, with the extra `COLLIDING_COLUMN_NAMES` columns."""
    columns = {
        "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        "lang": pa.array(
            lang if isinstance(lang, list) else [lang] * len(texts), pa.string()
        ),
    }
    return with_colliding_columns(
        spark.createDataFrame(pa.table(columns)).repartition(2)
    )


def with_colliding_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: lit("extra")
            for name in COLLIDING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def load_sample_texts(data_dir: str) -> dict[int, str]:
    return {
        row["doc_id"]: row["text"] or ""
        for row in read_table_rows(data_dir, "documents")
    }


def collect_by_id(df: DataFrame, id_col: str = "doc_id") -> dict:
    return {row[id_col]: row for row in df.collect()}
