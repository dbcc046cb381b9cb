"""Helpers for reading corpus tables and materializing intermediate results as scratch tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwise.sources.tables import table_path
from cohortwise.storage.scratch import releasing_shuffles, staged


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of the ``documents``, ``embeddings``, ``pages``, ``benchmark`` or ``labels`` table."""
    return spark.read.parquet(table_path(data_dir, name))


def stored(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared scratch directory and release its upstream shuffle files."""
    with releasing_shuffles(df.sparkSession):
        return staged(df)


def repartition_and_sort(df: DataFrame, key: str, *order: str) -> DataFrame:
    """Repartition and sort so that each key's rows are contiguous in one partition. Group sizes must be bounded.

    After a join on the same key, Spark would optimize away a shuffle on that key, yet could still split skewed join
    partitions in the middle of a group. Repartitioning by a hash of the key forces the shuffle.
    """
    return df.repartition(F.xxhash64(key)).sortWithinPartitions(key, *order)
