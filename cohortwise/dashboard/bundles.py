"""Process a backlog of dashboard requests in a single pass over the marts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortwise.dashboard.options import resolve_requests
from cohortwise.dashboard.panels import build_selection_panels, with_selection_id
from cohortwise.models.graph import INDICATORS, TableProvider
from cohortwise.operators.compare import union_by_name
from cohortwise.operators.concurrent import background_actions
from cohortwise.operators.sizing import as_lookup
from cohortwise.storage.scratch import staged
from cohortwise.storage.store import Run

ACCEPTED = "accepted_requests"
REFUSED = "refused_requests"


def get_panel_table_name(panel: str) -> str:
    """Return the name of the table that stores a panel."""
    return f"{panel}_panel"


def process_requests(run: Run, requests: DataFrame, marts: TableProvider) -> None:
    """Write rejected requests with their reasons, and accepted requests with the panels for their selections."""
    resolved = staged(resolve_requests(requests, marts[INDICATORS]))
    is_ok = F.col("outcome") == "ok"
    accepted = with_selection_id(resolved.filter(is_ok).drop("outcome"))
    with background_actions(run.spark) as submit:
        submit(run.replace, ACCEPTED, accepted)
        submit(
            run.replace,
            REFUSED,
            resolved.filter(~is_ok).select("request_id", "trust_id", "outcome"),
        )
        for panel, df in build_selection_panels(
            accepted.drop("request_id").distinct(), marts
        ).items():
            submit(run.replace, get_panel_table_name(panel), df)


def compute_bundle_sizes(tables: TableProvider) -> DataFrame:
    """Compute row counts and totals from the stored panels for each accepted request."""
    panel_metrics = {
        "trend": {
            "trend_rows": F.count("*"),
            "trend_answered": F.sum("answered_response_count"),
        },
        "categories": {"category_rows": F.count("*")},
        "distribution": {"distribution_rows": F.count("*")},
        "drivers": {"driver_rows": F.count("*")},
        "freshness": {"logical_event_count": F.max("logical_event_count")},
    }
    panel_sizes = union_by_name(
        tables[get_panel_table_name(panel)]
        .groupBy("selection_id")
        .agg(*(expr.alias(name) for name, expr in metrics.items()))
        for panel, metrics in panel_metrics.items()
    )
    metric_cols = panel_sizes.columns[1:]
    sizes = panel_sizes.groupBy("selection_id").agg(
        *(F.max(name).alias(name) for name in metric_cols)
    )
    bundles = tables[ACCEPTED].join(as_lookup(sizes), "selection_id", "left")
    return bundles.select("request_id", "trust_id", *metric_cols).fillna(0, metric_cols)
