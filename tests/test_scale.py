"""Test query plan properties that determine scalability but are not visible in the results of small inputs."""

from __future__ import annotations

import gzip
import zlib

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from cohortwise.dashboard.panels import build_answer_panel
from cohortwise.models import graph
from cohortwise.models.graph import DerivedModels
from cohortwise.operators.ordered import with_row_number
from cohortwise.operators.sieve import filter_matching_keys
from cohortwise.operators.sizing import BROADCAST_LIMIT_SETTING
from cohortwise.operators.skew import cluster_by_group, with_group_totals, join_lookup
from cohortwise.plans.build import store_model
from cohortwise.queries import inputs
from cohortwise.sources.batches import as_per_file_deliveries, write_batch_files
from cohortwise.sources.text_files import read_lines
from cohortwise.storage.objects import LINES_PER_BLOCK, inspect_files
from cohortwise.storage.store import Store
from tests.rows import (
    collect_multiset,
    batch_lines,
    collect_by_key,
    make_cohort_envelopes,
    create_deliveries_df,
    create_df,
    sha256,
)

NUM_ROWS = 9_000


@pytest.fixture(scope="module")
def cluster(spark):
    """Return a session with automatic broadcasts and partition coalescing disabled to simulate large input."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "16")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="module")
def skewed(cluster) -> DataFrame:
    """Return a DataFrame with half of its rows in one group and the rest in groups of ten."""
    group = F.when(F.col("id") < NUM_ROWS / 2, -1).otherwise(F.floor(F.col("id") / 10))
    return cluster.range(NUM_ROWS).withColumn("group", group)


def measure_max_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition. All columns are collected, so no step is pruned."""
    partition_ids = df.withColumn("task", F.spark_partition_id()).toPandas().task
    return partition_ids.value_counts(normalize=True).max()


def capture_explain_output(df: DataFrame, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def test_group_totals_match_window_without_partition_skew(skewed):
    salted_df = with_group_totals(skewed, ["group"], "id", total=F.sum("id"))
    windowed_df = skewed.withColumn(
        "total", F.sum("id").over(Window.partitionBy("group"))
    )
    assert collect_multiset(salted_df) == collect_multiset(windowed_df)
    assert (
        measure_max_partition_share(salted_df)
        < 0.15
        < 0.5
        <= measure_max_partition_share(windowed_df)
    )


def test_unused_group_totals_add_no_shuffle(skewed, capsys):
    pruned_df = with_group_totals(skewed, ["group"], "id", total=F.sum("id")).drop(
        "total"
    )
    assert "Exchange" not in capture_explain_output(pruned_df, capsys)


def test_join_lookup_avoids_skew_above_broadcast_limit(cluster, skewed):
    lookup_df = cluster.range(-1, 600).selectExpr("id as group", "2 * id as value")
    cluster.conf.set(BROADCAST_LIMIT_SETTING, "0")
    try:
        salted_df = join_lookup(skewed, lookup_df, ["group"], "id")
    finally:
        cluster.conf.unset(BROADCAST_LIMIT_SETTING)
    unsalted_df = skewed.join(lookup_df, "group", "left")
    assert (
        collect_multiset(salted_df)
        == collect_multiset(unsalted_df)
        == collect_multiset(join_lookup(skewed, lookup_df, ["group"], "id"))
    )
    assert (
        measure_max_partition_share(salted_df)
        < 0.15
        < 0.5
        <= measure_max_partition_share(unsalted_df)
    )


def test_clustering_splits_skewed_group_and_colocates_small_groups(skewed):
    clustered_df = cluster_by_group(skewed, ["group"], "id")
    group_partition_count = (
        clustered_df.select("group", F.spark_partition_id()).distinct().count()
    )
    assert measure_max_partition_share(clustered_df) < 0.15
    assert group_partition_count < skewed.select("group").distinct().count() + 16


def test_row_number_distributes_skewed_group_across_partitions(skewed):
    assert measure_max_partition_share(with_row_number(skewed, ["group"], ["id"])) < 0.3


def test_large_school_answers_are_flattened_across_partitions(cluster, catalog):
    models = DerivedModels.from_history(
        create_deliveries_df(cluster, make_cohort_envelopes("a", 2_000)), *catalog
    )
    assert measure_max_partition_share(models[graph.FACT]) < 0.15


@pytest.mark.parametrize("name", graph.MODELS)
def test_models_use_only_jvm_operators_and_equi_joins(cluster, data_dir, name, capsys):
    plan = capture_explain_output(
        inputs.derive_models(cluster, data_dir)[name], capsys
    ).partition("===== Subqueries")[0]
    for node in (
        "CartesianProduct",
        "NestedLoopJoin",
        "SinglePartition",
        "Python",
        "InArrow",
    ):
        assert node not in plan


def test_benchmark_is_pruned_when_no_trust_metric_is_selected(spark, data_dir, capsys):
    movement_df = inputs.derive_models(spark, data_dir)[graph.INDICATORS].select(
        "school_id", "movement_status"
    )
    assert "_salt" not in capture_explain_output(movement_df, capsys)


def test_panel_filters_are_pushed_down_to_mart_scan(spark, store, catalog, capsys):
    mart_df = DerivedModels.from_history(
        create_deliveries_df(spark, make_cohort_envelopes("a", 12)), *catalog
    )[graph.DISTRIBUTION]
    with store.run() as run:
        stored_df = run.replace(graph.DISTRIBUTION, mart_df)
    plan = capture_explain_output(
        build_answer_panel(stored_df, "north", "feels_low", "2025_spring"), capsys
    )
    (pushed_filters,) = (
        line for line in plan.splitlines() if line.startswith("PushedFilters")
    )
    assert all(
        f"EqualTo({column}," in pushed_filters
        for column in ("trust_id", "question_code", "survey_period")
    )


def test_large_file_is_written_as_single_multi_member_gzip(cluster, tmp_path):
    lines = [f"line {number}" for number in range(1, 3 * LINES_PER_BLOCK)]
    written_df = write_batch_files(
        batch_lines(cluster, {"large.gz": lines}).orderBy(F.rand(1)), str(tmp_path)
    )

    content = (tmp_path / "large.gz").read_bytes()
    first_block = zlib.decompressobj(wbits=31).decompress(content)
    assert len(first_block.splitlines()) < LINES_PER_BLOCK
    assert gzip.decompress(content).decode().splitlines() == lines
    assert collect_by_key(
        read_lines(cluster, str(tmp_path)), "line_number", "line_text"
    ) == dict(enumerate(lines, 1))
    inspected_df = inspect_files(
        create_df(cluster, [("large.gz",)], "key string"), str(tmp_path)
    )
    assert (
        collect_by_key(written_df, "key", "sha256")
        == collect_by_key(inspected_df, "key", "sha256")
        == {"large.gz": sha256(lines)}
    )


def collect_shuffle_metrics(df: DataFrame) -> list[tuple[int, list[int]]]:
    """Execute the plan and return the row count and bytes per output partition for each shuffle."""
    df.collect()

    def iter_shuffle_metrics(node):
        if node.nodeName() == "ShuffleQueryStage" and node.mapStats().isDefined():
            yield int(node.getRuntimeStatistics().rowCount().get()), list(
                node.mapStats().get().bytesByPartitionId()
            )
        if node.nodeName().endswith("QueryStage"):
            yield from iter_shuffle_metrics(node.plan())
        for index in range(node.children().size()):
            yield from iter_shuffle_metrics(node.children().apply(index))

    return list(
        iter_shuffle_metrics(df._jdf.queryExecution().executedPlan().executedPlan())
    )


@pytest.fixture
def without_lookups(cluster):
    """Yield the ``cluster`` session with lookup broadcasts disabled and AQE skew size thresholds lowered to 1 KB."""
    settings = {
        BROADCAST_LIMIT_SETTING: "0",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    for name, value in settings.items():
        cluster.conf.set(name, value)
    yield cluster
    for name in settings:
        cluster.conf.unset(name)


def test_incremental_read_shuffles_matching_keys_instead_of_full_table(
    without_lookups, tmp_path
):
    def create_state_df(num_rows: int) -> DataFrame:
        return without_lookups.range(num_rows).selectExpr(
            "string(id) as key", f"{num_rows} as version"
        )

    with Store(without_lookups, str(tmp_path)).run() as run:
        run.replace("state", create_state_df(200_000))
        run.upsert("state", create_state_df(100), ["key"])
    matched_df = filter_matching_keys(run["state"], create_state_df(300), ["key"])
    assert collect_multiset(matched_df, "version") == {(100,): 100, (200_000,): 200}
    assert (
        300
        <= sum(row_count for row_count, _ in collect_shuffle_metrics(matched_df))
        < 3_000
    )


def test_large_file_is_loaded_across_partitions_without_broadcast(
    without_lookups, skewed
):
    lines_df = skewed.selectExpr(
        "string(group) as data_file",
        "id as line_number",
        "md5(string(id)) as line_text",
        "now() as landed_at",
    )
    assert (
        measure_max_partition_share(
            as_per_file_deliveries(
                lines_df, lines_df.select("data_file").distinct(), "run:"
            )
        )
        < 0.3
    )


def test_stored_mart_is_clustered_by_trust(cluster, tmp_path):
    mart_df = (
        cluster.range(NUM_ROWS)
        .selectExpr("string(id % 40) as trust_id", "string(id) as school_id")
        .repartition(16)
    )
    with Store(cluster, str(tmp_path)).run() as run:
        stored_df = store_model(run, graph.INDICATORS, mart_df)
    file_counts_df = stored_df.groupBy("trust_id").agg(
        F.count_distinct("_metadata.file_path").alias("files")
    )
    assert (
        len(stored_df.inputFiles()) == 16
        and max(collect_by_key(file_counts_df, "trust_id", "files").values()) <= 2
    )
