"""Scalability tests that bound broadcasts, shuffle size and task counts. All data is synthetic."""

from __future__ import annotations

import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cohortwise.dashboard import export, opening_pages, panels
from cohortwise.models import changes, graph
from cohortwise.models.responses import flatten_answers
from cohortwise.operators import sizing
from cohortwise.operators.compare import repeated_keys
from cohortwise.plans import incremental
from cohortwise.plans.build import store_model
from cohortwise.plans.equivalence import compare_builds
from cohortwise.quality.snapshots import find_stale_documents
from cohortwise.queries.dashboard import trust_answer_distribution
from cohortwise.queries.quality import mart_invariant_checks
from cohortwise.storage.object_io import iter_blocks_by_file
from cohortwise.storage.scratch import staged
from cohortwise.storage.store import Store
from cohortwise.streaming.changes import _find_winner_changes
from cohortwise.streaming.ingest import start_landing_stream
from tests import rows as made_up
from tests.rows import collect_multiset
from tests.traffic import create_no_broadcast_session, traffic

# Incompressible padding, so the shuffle size reveals whether full rows were shuffled.
PADDING_EXPR = (
    "array_join(transform(sequence(1, 16), n -> sha2(concat(id, '/', n), 512)), '')"
)
PADDING_BYTES = 2_048


@pytest.fixture(scope="module")
def strict(spark):
    return create_no_broadcast_session(spark)


def test_selections_join_to_mart_without_broadcast(spark, capsys):
    mart = spark.range(300).selectExpr(
        "string(id % 3) as trust_id",
        "string(id) as school_id",
        "'q' as subject",
        "'2025_spring' as survey_period",
    )
    selections = mart.filter("school_id in ('0', '1')").selectExpr(
        "school_id as selection_id",
        "trust_id",
        "nullif(school_id, '0') as school_id",
        "subject",
        "survey_period as period_from",
        "survey_period as period_to",
    )
    joined_df = panels.join_selections_to_mart(selections, mart, "subject")
    joined_df.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert collect_multiset(joined_df, "selection_id") == {("0",): 100, ("1",): 1}


def test_compare_builds_does_not_shuffle_matching_rows(spark):
    full_df = spark.range(2_000).selectExpr(
        "id", f"{PADDING_EXPR} as text", "'x' as a", "string(null) as b"
    )
    swapped_df = full_df.filter("id = 0").selectExpr("id", "text", "b as a", "a as b")
    with traffic(spark) as metrics:
        actual = collect_multiset(
            compare_builds(
                full_df.filter("id > 1")
                .union(swapped_df)
                .union(full_df.filter("id = 2")),
                full_df,
            )
        )
    assert actual == {(2_000, 2_000, 2, 2, False): 1}
    assert 0 < metrics["shuffled"] < 2_000 * PADDING_BYTES / 4


@pytest.fixture(scope="module")
def events(strict):
    """Return one event for each of 2,000 submissions, plus a late-arriving older version for ten of them."""
    template_df = changes.parse_deliveries(
        made_up.create_deliveries_df(strict, [made_up.make_envelope("e", "d")])
    )
    overrides = {
        "event_id": "concat('e', id)",
        "document_id": "string(id % 2000)",
        "source_version": "2 - id div 2000",
        "source_file_row_number": "id",
        "year_group": PADDING_EXPR,
    }
    df = strict.range(2_010, numPartitions=2).crossJoin(
        F.broadcast(template_df.drop("envelope", "reason"))
    )
    return staged(
        df.withColumns({name: F.expr(expr) for name, expr in overrides.items()}).drop(
            "id"
        )
    )


def test_finds_common_rare_and_null_duplicate_keys_without_full_shuffle(strict):
    unique_df = strict.range(200_000).selectExpr(
        "md5(string(id div 50)) as document", "string(id % 50) as question"
    )
    rare_keys = [("d", f"rare{number}") for number in range(40)]
    duplicate_keys = [*rare_keys, ("a", "1"), ("b", None), (None, "2")]
    edge_cases_df = made_up.create_df(
        strict,
        [*duplicate_keys, *duplicate_keys, ("c", None), ("c", "x")],
        "document string, question string",
    )
    df = staged(unique_df.union(edge_cases_df))
    with traffic(strict) as metrics:
        assert collect_multiset(repeated_keys(df, df.columns)) == {
            (*key, 2): 1 for key in duplicate_keys
        }
    assert 0 < metrics["shuffled"] < 600_000


def test_landing_stream_uses_fewer_tasks_than_input_files(spark, store, tmp_path):
    for number in range(300):
        made_up.write_gzip(tmp_path / "landing" / f"{number}.ndjson.gz", ["{}"])
    original_conf = spark.conf.getAll
    with traffic(spark) as metrics:
        start_landing_stream(store, str(tmp_path / "landing")).awaitTermination()
    assert store[graph.RAW].count() == 300 and spark.conf.getAll == original_conf
    assert 0 < metrics["tasks"] < 300


def test_read_pages_uses_fewer_tasks_than_trusts(spark, tmp_path):
    for number in range(300):
        entry = f'"trust_id":"{number}","panel":"options","sort_position":1,"option_kind":"k","option_value":"v"'
        (tmp_path / f"t{number}").mkdir()
        (tmp_path / f"t{number}" / opening_pages.PAGE_FILENAME).write_text(
            f"{{{entry}}}\n"
        )
    with traffic(spark) as metrics:
        assert (
            len(
                collect_multiset(
                    opening_pages.read_pages(spark, str(tmp_path)), "trust_id"
                )
            )
            == 300
        )
    assert 0 < metrics["tasks"] < 300


def test_deduplication_shuffles_only_rows_with_duplicate_keys(events):
    with traffic(events.sparkSession) as metrics:
        latest_df = staged(
            changes.latest_versions(staged(changes.first_deliveries(events)))
        )
    assert latest_df.columns == events.columns
    assert collect_multiset(latest_df, "event_id") == {
        (f"e{number}",): 1 for number in range(2_000)
    }
    assert 0 < metrics["shuffled"] < 2_000 * PADDING_BYTES / 4


def test_find_winner_changes_does_not_shuffle_non_conflicting_events(events):
    existing_df = events.filter("document_id = '50'").withColumn(
        "source_version", F.lit(3).cast("bigint")
    )
    with traffic(events.sparkSession) as metrics:
        winner_changes = staged(_find_winner_changes(events, existing_df))
    assert collect_multiset(winner_changes, "event_id") == {
        (f"e{number}",): 1 for number in range(2_000) if number != 50
    }
    assert 0 < metrics["shuffled"] < 2_000 * PADDING_BYTES / 4


def test_snapshot_audit_shuffles_only_answers_of_revised_submissions(events):
    current_df = events.filter("source_version = 2")
    previous_df = events.filter("source_version = 2 and document_id != '1'")
    stored_facts = flatten_answers(previous_df).withColumn(
        "answer_value", F.expr("if(document_id = '2', null, answer_value)")
    )
    snapshot = {graph.LATEST: previous_df, graph.FACT: stored_facts}
    expected = {graph.LATEST: current_df, graph.FACT: flatten_answers(current_df)}
    with traffic(events.sparkSession) as metrics:
        stale = collect_multiset(
            find_stale_documents(snapshot, expected),
            "document_id",
            "missing_fact_rows",
            "surplus_fact_rows",
        )
    assert stale == {("1", 1, 0): 1, ("2", 1, 1): 1}
    assert 0 < metrics["shuffled"] < 2_000 * PADDING_BYTES / 4


def test_incremental_merge_shuffles_only_events_with_matching_keys(events, tmp_path):
    with traffic(events.sparkSession) as metrics, Store(
        events.sparkSession, str(tmp_path)
    ).run() as run:
        incremental.merge_latest_state(
            run, events.filter("source_file_row_number >= 1990"), 1
        )
        upserts = incremental.merge_latest_state(
            run, events.filter("source_version = 2"), 2
        )
    assert collect_multiset(upserts, "change_type", "inserted_in_run") == {
        ("insert", 2): 1_980,
        ("update", 1): 10,
    }
    assert 0 < metrics["shuffled"] < 2_000 * PADDING_BYTES / 4


def test_small_input_is_repartitioned_only_when_cores_would_be_idle(spark, monkeypatch):
    monkeypatch.setattr(sizing, "TINY_SHARE_BYTES", 0)
    balanced_df, skewed_df = (
        staged(spark.range(8_000, numPartitions=num_files)) for num_files in (8, 1)
    )
    assert (
        sizing.repartition_small_input(balanced_df, sizing.FULL_SHARE_BYTES, by=["id"])
        is balanced_df
    )
    repartitioned_df = sizing.repartition_small_input(
        skewed_df, sizing.FULL_SHARE_BYTES, by=["id"]
    )
    partition_sizes = collect_multiset(
        repartitioned_df.withColumn("task", F.spark_partition_id()), "task"
    )
    assert partition_sizes.total() == 8_000 and max(partition_sizes.values()) < 2_000


def test_iter_blocks_by_file_copies_one_block_at_a_time():
    batch = pa.record_batch(
        {"key": ["a"] * 49 + ["b"], "packed": [bytes(100_000)] * 50}
    )
    tracemalloc.start()
    try:
        sizes = {
            key: sum(map(len, blocks)) for key, blocks in iter_blocks_by_file([batch])
        }
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert sizes == {"a": 4_900_000, "b": 100_000} and peak_bytes < 500_000


@pytest.fixture(scope="module")
def wide_history(spark, catalog, tmp_path_factory) -> str:
    """Write input tables for 2,000 submissions, each with a long free-text answer, and return their directory."""
    data_dir = tmp_path_factory.mktemp("wide")
    template = made_up.make_envelope(
        "e%1$s", "d%1$s", answers={"feels_low": made_up.FINE, "remark": "%2$s"}
    )
    overrides = {
        "envelope": F.format_string(template, "id", F.expr(PADDING_EXPR)),
        "source_file_row_number": F.col("id"),
    }
    raw_df = (
        spark.range(2_000)
        .crossJoin(made_up.create_deliveries_df(spark, [""]))
        .withColumns(overrides)
        .drop("id")
    )
    for name, df in zip(
        ("raw_deliveries", "indicator_catalog", "answer_scales"), (raw_df, *catalog)
    ):
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_mart_checks_shuffle_submissions_only_for_parsing_and_clustering(
    strict, wide_history
):
    with traffic(strict) as metrics:
        report = collect_multiset(mart_invariant_checks(strict, wide_history))
    assert ("grain", graph.FACT, 4_000, 0) in report
    assert 0 < metrics["shuffled"] < 3 * 2_000 * PADDING_BYTES


def test_export_sorts_records_once_regardless_of_selection_count(spark, tmp_path):
    columns = dict.fromkeys(["trust_id", *export.EXPORT_COLUMNS], "'x'")
    columns |= {
        "school_id": "string(id)",
        "survey_period": "'2025_spring'",
        "interpretation_note": PADDING_EXPR,
    }
    mart = staged(
        spark.range(1_000).selectExpr(
            *(f"{expr} as {name}" for name, expr in columns.items())
        )
    )
    requests = [
        (year, "x", None, "x", "x", f"{year}_spring", "2025_spring")
        for year in range(2000, 2020)
    ]
    resolved_df = made_up.table(spark, "dashboard_requests", requests).withColumn(
        "outcome", F.lit("ok")
    )
    with traffic(spark) as metrics:
        files = collect_multiset(
            export.export_selections(resolved_df, mart, str(tmp_path)),
            "row_count",
            "file_sha256",
        )
    assert [(row_count, copies) for (row_count, _), copies in files.items()] == [
        (1_000, 20)
    ]
    assert 0 < metrics["shuffled"] < 2.5 * 20 * 1_000 * PADDING_BYTES


def test_trust_distribution_shuffles_submissions_only_for_parsing_and_clustering(
    strict, wide_history
):
    with traffic(strict) as metrics:
        answers = collect_multiset(
            trust_answer_distribution(strict, wide_history),
            "answer_value",
            "response_count",
        )
    assert answers == {(made_up.FINE, 2_000): 1}
    assert 0 < metrics["shuffled"] < 3 * 2_000 * PADDING_BYTES


def test_comparing_mismatched_wide_builds_does_not_exhaust_optimizer(spark):
    def create_wide_df(start, end):
        return staged(
            spark.range(start, end).select(
                *((F.col("id") + n).alias(f"value_{n}") for n in range(40))
            )
        )

    assert tuple(
        compare_builds(create_wide_df(0, 10), create_wide_df(2, 13)).first()
    ) == (10, 11, 2, 3, False)


def test_mart_is_computed_once_and_range_partitioned_by_trust(strict, tmp_path):
    rows_computed = strict.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_computed.add(len(batch))
            yield batch

    schools = strict.range(4_000).selectExpr(
        "string(nullif(id % 40, 0)) as trust_id", "string(id) as school_id"
    )
    with Store(strict, str(tmp_path)).run() as run:
        run.replace(graph.LATEST, schools.union(schools).filter("school_id != '40'"))
        stored_df = store_model(
            run, graph.INDICATORS, schools.mapInArrow(count_rows, schools.schema)
        )
    assert rows_computed.value == 4_000 and collect_multiset(
        stored_df
    ) == collect_multiset(schools)
    assert (
        len(stored_df.inputFiles()) == 8
        and len(collect_multiset(stored_df.select("trust_id", "_metadata.file_path")))
        < 40 + 8
    )
