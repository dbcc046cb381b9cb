from __future__ import annotations

import random
from dataclasses import replace

import pytest

from cohortwise.errors import DataQualityError
from cohortwise.models import graph
from cohortwise.models.graph import (
    EVENTS,
    FACT,
    LATEST,
    MODELS,
    RAW,
    TREND,
    DerivedModels,
)
from cohortwise.operators.compare import union_by_name
from cohortwise.plans import build, incremental
from cohortwise.plans.equivalence import verify_equivalence
from cohortwise.quality.snapshots import find_stale_documents
from cohortwise.queries.quality import build_integrity_report
from cohortwise.storage.store import Store
from tests.rows import (
    BAD,
    FINE,
    SCALES,
    collect_multiset,
    collect_by_key,
    make_cohort_envelopes,
    create_deliveries_df,
    make_envelope,
    table,
    make_delete_envelope,
)


def random_envelope(rng: random.Random) -> str:
    """So few ids that events repeat with other content and versions tie, move and are withdrawn."""
    event_id = f"e{rng.randrange(90)}"
    document_id = f"d{rng.randrange(40)}"
    version = rng.choice([1, 2, 3, "x"])
    if rng.random() < 0.2:
        return make_delete_envelope(event_id, document_id, version)
    answers = {
        q: rng.choice([BAD, FINE, None])
        for q in ("feels_low", "feels_on_edge", "other")
        if rng.random() < 0.7
    }
    return make_envelope(
        event_id,
        document_id,
        version,
        answers=answers,
        school_id=rng.choice([None, *"abcdefgh"]),
    )


def test_out_of_order_increments_match_full_build(spark, store, catalog, dimension):
    rng = random.Random(5)
    batches = [
        create_deliveries_df(spark, [random_envelope(rng) for _ in range(60)], load_day)
        for load_day in (2, 3, 1)
    ]
    for run_number, batch_df in enumerate(batches, 1):
        incremental.run_increment(store, batch_df, run_number, dimension, [FACT, TREND])
    full_build = DerivedModels.from_history(union_by_name(batches), *catalog).staging(
        EVENTS
    )
    for model in (EVENTS, LATEST, FACT, TREND):
        columns = full_build[model].drop("answers").columns
        assert collect_multiset(store[model], *columns) == collect_multiset(
            full_build[model], *columns
        ), model


def test_increment_rewrites_only_changed_answers_and_is_idempotent(
    spark, store, dimension
):
    initial_envelope = make_envelope(
        "e1",
        "d",
        1,
        answers={"feels_low": FINE, "feels_on_edge": None, "meal_choice": "Weak"},
    )
    update_df = create_deliveries_df(
        spark,
        [
            make_envelope(
                "e2", "d", 2, answers={"feels_low": BAD, "feels_on_edge": None}
            ),
            "?",
        ],
        1,
    )
    incremental.run_increment(
        store, create_deliveries_df(spark, [initial_envelope]), 1, dimension, [FACT]
    )
    for _ in range(2):
        incremental.run_increment(store, update_df, 2, dimension, [FACT])
    assert collect_by_key(store[FACT], "question_code", "written_in_run") == {
        "feels_low": 2,
        "feels_on_edge": 1,
    }
    assert collect_multiset(store[LATEST], "inserted_in_run", "changed_in_run") == {
        (1, 2): 1
    }
    assert (store.latest_version(), store[build.QUARANTINE_TABLE].count()) == (2, 1)


@pytest.fixture(scope="module")
def built(spark, catalog, tmp_path_factory):
    """Return a store with all models built for two trusts whose IDs differ only in case and a small third trust."""
    envelopes = [
        *make_cohort_envelopes("a", 12, adverse=3),
        *make_cohort_envelopes("b", 11, adverse=2, trust_id="North"),
        *make_cohort_envelopes("c", 4, adverse=1, trust_id="../x=y"),
        *make_cohort_envelopes("d", 2, trust_id=None),
        make_delete_envelope("gone", "a0", 2),
        "[]",
    ]
    store = Store(spark, str(tmp_path_factory.mktemp("built")))
    with store.run() as run:
        run.append(RAW, create_deliveries_df(spark, envelopes))
        build.full_refresh(run, *catalog)
    return store


def test_grain_violation_skips_downstream_models_and_preserves_previous_build(
    built, catalog
):
    def duplicate_fact_rows(*inputs):
        return union_by_name([MODELS[FACT].transform(*inputs)] * 2)

    models = build.resolve_dependencies([graph.INDICATORS, graph.FRESHNESS]) | {
        FACT: replace(MODELS[FACT], transform=duplicate_fact_rows)
    }
    with pytest.raises(build.BuildFailed) as exc_info, built.run() as run:
        build.full_refresh(run, *catalog, models)
    outcomes = {
        outcome.model: (outcome.status, outcome.repeated_keys)
        for outcome in exc_info.value.outcomes
    }
    assert (outcomes[FACT], outcomes[graph.FRESHNESS]) == (("failed", 28), ("built", 0))
    assert outcomes[TREND] == outcomes[graph.INDICATORS] == ("skipped", None)
    assert built.latest_version() == 1


def test_write_dimension_rejects_ambiguous_catalog(spark, store, catalog):
    scales_df = table(spark, "answer_scales", [*SCALES, ("marks", "WEAK", 3, False)])
    with pytest.raises(DataQualityError, match="same answer twice"), store.run() as run:
        build.write_dimension(run, catalog[0], scales_df)


def test_equivalence_check_fails_on_incremental_rows_missing_from_history(
    spark, store, catalog
):
    with store.run() as run:
        run.append(RAW, create_deliveries_df(spark, make_cohort_envelopes("a", 2)))
    with pytest.raises(DataQualityError, match="'only_incremental_rows': 1"):
        verify_equivalence(
            store,
            [create_deliveries_df(spark, make_cohort_envelopes("a", 3))],
            *catalog,
        )


def test_strict_build_fails_on_invalid_delivery(built):
    with pytest.raises(
        DataQualityError, match="Line 31 of day_0.ndjson.gz"
    ), built.run() as run:
        build.require_empty_quarantine(run)
