"""Rule evaluation in priority order."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_matching_rule(
    rules: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the name of the first rule whose condition is true. Null conditions are treated as false."""
    (first_name, first_condition), *remaining_rules = rules.items()
    outcome = F.when(first_condition, first_name)
    for name, condition in remaining_rules:
        outcome = outcome.when(condition, name)
    return outcome.otherwise(otherwise)
