"""Helpers for building small test corpora. All texts, addresses and numbers in these tests are synthetic."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Sequence

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [None, "", " \t\n", "One", "ÉTÉ été\xa0x \U0001f600 a\x0bb"]
# Column names that the operators also use internally.
CONFLICTING_COLUMN_NAMES = "score words row copies rate digest text_key spans cuts kept count node start training wide".split()

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def plain_words(text: str | None, fold_case: bool = True) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWER if fold_case else {})
    )


def generate_text(seed: int, num_words: int, vocabulary: int = 20_000) -> str:
    """Generate a text of alphabetic words sampled uniformly from a vocabulary of the given size."""
    rng = random.Random(seed)
    word_ids = (str(rng.randrange(vocabulary)) for _ in range(num_words))
    return " ".join(
        word_id.translate(str.maketrans(string.digits, "abdeiklmor"))
        for word_id in word_ids
    )


def create_documents_df(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Sequence[int | None] | None = None,
) -> DataFrame:
    """Create a DataFrame of ``doc_id`` and ``text``, plus columns that collide with the operators' internal names."""
    ids = range(len(texts)) if ids is None else ids
    df = spark.createDataFrame(
        pa.table(
            {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
        )
    )
    return df.withColumns({name: F.lit("own") for name in CONFLICTING_COLUMN_NAMES})


def collect_by_id(df: DataFrame, id_col: str = "doc_id") -> dict:
    return {row[id_col]: row for row in df.collect()}


def read_sample_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def run_reference_sql(statement: str, data_dir: str, table: str) -> list[tuple]:
    """Run a DuckDB query against one table and return the sorted rows."""
    connection = duckdb.connect()
    connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    return sorted(connection.sql(statement).fetchall())


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
