"""Compare the tables of a previous build with those derived from the current history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortwise.functions.numbers import percentage_point_diff
from cohortwise.models.changes import WITHDRAWAL
from cohortwise.models.graph import FACT, LATEST, TableProvider
from cohortwise.models.privacy import COHORT_KEY
from cohortwise.models.responses import FACT_VALUE_COLUMNS, FACT_KEY
from cohortwise.operators.checksums import sides_differ
from cohortwise.operators.compare import (
    CHANGE_TYPE_COLUMN,
    INSERT,
    diff_by_key,
    union_by_name,
)
from cohortwise.operators.keyed import null_safe_join
from cohortwise.operators.sieve import filter_matching_keys
from cohortwise.storage.scratch import staged


def diff_facts(old_fact: DataFrame, new_fact: DataFrame) -> DataFrame:
    """Return the inserts, updates and deletes between two fact tables, with the old and new school and answer."""
    output_columns = [
        F.col(f"{side}.{name}").alias(f"{side}_{name}")
        for name in ("school_id", "answer_value")
        for side in ("old", "new")
    ]
    return diff_by_key(old_fact, new_fact, FACT_KEY, FACT_VALUE_COLUMNS).select(
        *FACT_KEY, CHANGE_TYPE_COLUMN, *output_columns
    )


def find_stale_documents(snapshot: TableProvider, expected: TableProvider) -> DataFrame:
    """Return submissions whose stored latest version or fact rows differ from those derived from the history.

    ``missing_fact_rows`` and ``surplus_fact_rows`` count the rows that the snapshot lacks or should not have, so a
    changed answer counts in both. ``withdrawn_but_present`` flags withdrawn submissions that still have stored answers.
    """
    combined_facts = union_by_name(
        [
            snapshot[FACT].withColumn("is_stored", F.lit(True)),
            expected[FACT].withColumn("is_true", F.lit(True)),
        ]
    )
    stored_count = F.col("stored")
    expected_count = F.col("true")
    count_exprs = F.count("is_stored").alias("stored"), F.count("is_true").alias("true")
    differs = sides_differ([*FACT_KEY, *FACT_VALUE_COLUMNS], F.col("is_stored")).alias(
        "differs"
    )
    document_stats = staged(
        combined_facts.groupBy("document_id").agg(*count_exprs, differs)
    )
    # Only shuffle answer rows for submissions that exist on both sides with different content.
    changed_documents = document_stats.filter(
        F.col("differs") & (stored_count > 0) & (expected_count > 0)
    )
    matches_by_document = (
        filter_matching_keys(combined_facts, changed_documents, ["document_id"])
        .repartition("document_id")
        .groupBy(*FACT_KEY, *FACT_VALUE_COLUMNS)
        .agg(*count_exprs)
        .groupBy("document_id")
        .agg(F.sum(F.least(stored_count, expected_count)).alias("shared"))
    )
    matched_count = F.when(F.col("differs"), F.zeroifnull("shared")).otherwise(
        stored_count
    )
    fact_diff_counts = null_safe_join(
        document_stats, matches_by_document, ["document_id"], "left"
    ).select(
        "document_id",
        (expected_count - matched_count).alias("missing_fact_rows"),
        (stored_count - matched_count).alias("surplus_fact_rows"),
        stored_count,
    )
    stored_latest = snapshot[LATEST].select(
        "document_id", F.col("event_id").alias("snapshot_event_id")
    )
    expected_latest = expected[LATEST].select(
        "document_id", F.col("event_id").alias("history_event_id"), "operation"
    )
    is_same_event = F.col("snapshot_event_id").eqNullSafe(F.col("history_event_id"))
    return (
        stored_latest.join(expected_latest, "document_id", "full")
        .join(fact_diff_counts, "document_id", "full")
        .fillna(0)
        .filter(
            ~is_same_event
            | (F.col("missing_fact_rows") + F.col("surplus_fact_rows") > 0)
        )
        .withColumn(
            "withdrawn_but_present",
            F.col("operation").eqNullSafe(WITHDRAWAL) & (stored_count > 0),
        )
        .drop("operation", "stored")
    )


def find_restatements(published: DataFrame, current: DataFrame) -> DataFrame:
    """Return published cohorts whose size, rate or coverage has since changed, or that no longer exist.

    Corrections, withdrawals and late submissions change closed periods, and consumers who quoted a figure need to be
    notified. Only privacy-protected metrics are compared, and new cohorts do not count as restatements.
    """
    metric_aliases = {
        "eligible_submission_count": "eligible_count",
        "adverse_response_rate": "adverse_rate",
        "coverage_status": "coverage_status",
    }
    changes = diff_by_key(published, current, COHORT_KEY, list(metric_aliases))
    return changes.filter(F.col(CHANGE_TYPE_COLUMN) != INSERT).select(
        *COHORT_KEY,
        *(
            F.col(f"{side}.{name}").alias(f"{side}_{alias}")
            for name, alias in metric_aliases.items()
            for side in ("old", "new")
        ),
        percentage_point_diff(
            "new.adverse_response_rate", "old.adverse_response_rate"
        ).alias("restatement_pp"),
    )
