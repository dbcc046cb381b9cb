"""Predefined corpus queries. Each applies one operator to a full table in the corpus data directory."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwise.llm.boosted_trees import TreeEnsemble
from cohortwise.llm.decontamination import find_benchmark_matches
from cohortwise.llm.domains import fit_domain_model
from cohortwise.llm.known_licenses import load_known_licenses
from cohortwise.llm.labelled import in_fold
from cohortwise.llm.language_model import score_documents
from cohortwise.llm.licenses import scan_licenses
from cohortwise.llm.mentions import SEED_PATTERNS
from cohortwise.llm.mixing import compute_mixture_rates
from cohortwise.llm.near_duplicates import cluster_near_duplicates
from cohortwise.llm.personal_data import find_personal_data, collect_spans_by_document
from cohortwise.llm.quality import fit_quality_model, quality_score
from cohortwise.llm.tables import read_corpus_table
from cohortwise.llm.token_counts import count_tokens, read_pieces
from cohortwise.llm.top_k import top_k_search
from cohortwise.operators.sizing import repartition_small_input

# Target share of training tokens for each language.
LANGUAGE_WEIGHTS = {"en": 0.4, "de": 0.2, "es": 0.2, "fr": 0.2}
DEFAULT_VOCABULARY = "piece_bpe_32k.model"


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect licenses that match a whole document or a standalone line or paragraph within it."""
    return scan_licenses(
        read_corpus_table(spark, data_dir, "documents"), load_known_licenses(spark)
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a trigram model trained on an 80% split of the corpus."""
    return score_documents(
        read_corpus_table(spark, data_dir, "documents"), training=~in_fold(1, 5)
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 neighbors by inner product for every 50th embedding, quantizing components to steps of 1/256."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    quantized = F.transform(
        "embedding",
        lambda x: F.when(F.abs(x) < 2.0**54, F.floor(256 * x.cast("double"))),
    )
    vectors = embeddings.select("vec_id", quantized.alias("embedding"))
    return top_k_search(vectors, vectors.filter(F.col("vec_id") % 50 == 0), k=5)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, linking those that share at least 80% of their word bigrams."""
    return cluster_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"), shingle_words=2, threshold=0.8
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match documents to the benchmark items they contain."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_benchmark_matches(docs, benchmark)


def document_token_counts(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Count tokens per document with a SentencePiece vocabulary, loaded from ``$TOKENIZER_DIR`` by default."""
    pieces = read_pieces(
        model_path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )
    return count_tokens(read_corpus_table(spark, data_dir, "documents"), pieces)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's seed span counts, a digest of its seed spans, and all spans as ``kind:start:end``."""
    docs = read_corpus_table(spark, data_dir, "documents")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return collect_spans_by_document(docs, find_personal_data(docs)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in SEED_PATTERNS
        ),
        F.sha2(format_spans(filter_spans(*SEED_PATTERNS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def language_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's sampling rate and copy count to match ``LANGUAGE_WEIGHTS`` at the same corpus size."""
    return compute_language_rates(
        *(read_corpus_table(spark, data_dir, name) for name in ("documents", "labels"))
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of every document. One third of the labels is held out for model evaluation."""
    docs = read_corpus_table(spark, data_dir, "documents")
    score = quality_score(
        train_quality_model(docs, read_corpus_table(spark, data_dir, "labels"))
    )
    texts = repartition_small_input(docs.select("doc_id", "text"))
    scored = texts.select(
        "doc_id", in_fold(1, 3).alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def train_quality_model(docs: DataFrame, labels: DataFrame) -> TreeEnsemble:
    """Train the quality model, excluding the held-out third of the labels."""
    return fit_quality_model(docs, labels.filter(~in_fold(1, 3)))


def compute_language_rates(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute sampling rates for ``LANGUAGE_WEIGHTS``.

    The ``lang`` column is trusted only for labelled documents. The language of all other documents is predicted.
    """
    lang_labels = docs.select("doc_id", F.col("lang").alias("domain")).join(
        labels.select("doc_id"), "doc_id", "semi"
    )
    return compute_mixture_rates(
        docs,
        fit_domain_model(docs, lang_labels, list(LANGUAGE_WEIGHTS)),
        LANGUAGE_WEIGHTS,
    )
