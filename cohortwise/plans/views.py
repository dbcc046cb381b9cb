"""Expose stored tables as temporary views for analysts using Spark SQL."""

from __future__ import annotations

from pyspark.sql import SparkSession

from cohortwise.dashboard.panels import filter_by_tenant
from cohortwise.models.graph import CURRENT, LATEST, DerivedModels
from cohortwise.plans.tenants import DATASETS
from cohortwise.storage.store import Snapshot


def create_operator_session(snapshot: Snapshot) -> SparkSession:
    """Create a session with temporary views for every stored table and the live submissions."""
    isolated_snapshot = snapshot.in_new_session()
    models = DerivedModels(isolated_snapshot)
    for name in [*snapshot, CURRENT] if LATEST in snapshot else snapshot:
        models[name].createTempView(name)
    return isolated_snapshot.spark


def create_tenant_session(snapshot: Snapshot, trust_id: str) -> SparkSession:
    """Create a session whose only views are the aggregate marts filtered to one trust.

    This prevents accidental access but is not a security boundary: SQL can still query files by path. Give untrusted
    readers the folders written by :func:`cohortwise.plans.tenants.publish_to_tenants` instead.
    """
    isolated_snapshot = snapshot.in_new_session()
    for name in DATASETS:
        filter_by_tenant(isolated_snapshot[name], trust_id).createTempView(name)
    return isolated_snapshot.spark
