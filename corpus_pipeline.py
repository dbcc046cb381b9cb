"""From raw documents to a training mixture: filter, deduplicate, decontaminate, redact and mix.

Each stage takes the Spark session, the previous stage's output and the corpus table directory. Its result is
written to Parquet and read back, so losing an executor only requires recomputing part of one stage.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <tables> <output>
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwise.llm.decontamination import find_benchmark_matches, drop_contaminated
from cohortwise.llm.mixing import sample_mixture
from cohortwise.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from cohortwise.llm.personal_data import find_personal_data, redact
from cohortwise.llm.quality import keep_good_documents
from cohortwise.llm.queries import compute_language_rates, train_quality_model
from cohortwise.llm.tables import read_corpus_table, stored
from cohortwise.session import get_session


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Null text is treated as empty."""
    return keep_good_documents(
        docs, train_quality_model(docs, read_corpus_table(spark, sf_dir, "labels"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per cluster at 80% five-word shingle similarity. Documents with no words are all kept."""
    return drop_near_duplicates(
        docs, cluster_near_duplicates(docs, shingle_words=5, threshold=0.8)
    )


def remove_benchmark_items(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Nothing is dropped if the benchmark is empty."""
    return drop_contaminated(
        docs,
        find_benchmark_matches(docs, read_corpus_table(spark, sf_dir, "benchmark")),
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. Null text stays null."""
    return redact(docs, find_personal_data(docs)).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Downsample or upsample each language to its target weight. Documents with no words are dropped."""
    return sample_mixture(
        docs, compute_language_rates(docs, read_corpus_table(spark, sf_dir, "labels"))
    )


STAGES = [
    ("quality", filter_by_quality),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_items),
    ("pii", redact_personal_data),
    ("mixing", mix_to_target_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table. The result has the input columns plus ``copy_number``."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder that holds documents, labels and benchmark as Parquet"
    )
    parser.add_argument("output", help="new folder for the mixture")
    arguments = parser.parse_args()
    run(get_session(), arguments.tables).write.parquet(arguments.output)
