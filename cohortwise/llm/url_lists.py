"""Point-in-time screening of crawled pages against URL blocklists and allowlists.

Domain ownership changes and lists get corrected, so each page is checked against the lists as of its fetch time.
List change events are converted to validity intervals, and an as-of join finds the interval, if any, containing each
fetch. Both steps use range partitioning instead of grouping by key to avoid skew: neither a site with a third of all
captures nor a frequently changing entry ends up in a single task, and the two never form a cross product.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwise.llm.tables import stored
from cohortwise.operators.keyed import null_safe_join
from cohortwise.operators.ordered import RunningAggregate, with_running_aggregates
from cohortwise.operators.projection import with_columns_evaluated_once
from cohortwise.operators.sizing import as_lookup

_ENTRY_KEY = ["pattern", "list_name", "effect"]
# An optional scheme and user, the host (group 1), an optional port, and the path (group 2).
_URL_PATTERN = (
    r"^\s*+(?:(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//)?+(?:[^/?#]*@)?+"
    r"(\[[0-9A-Fa-f:.]++\]|[\p{L}\p{N}_.-]++)(?::[0-9]*+)?(?:(/(?:[^?#]*[^?#\s])?)|[?#]|\s*+$)"
)
_MAX_TIMESTAMP_SQL = "timestamp '9999-12-31 00:00:00Z'"


def build_validity_intervals(changes: DataFrame) -> DataFrame:
    """Convert list changes to ``pattern``, ``list_name``, ``effect``, ``valid_from`` and exclusive ``valid_to``.

    Each change has a ``list_name``, that list's ``effect`` (``block`` or ``allow``), a ``pattern`` (a domain with an
    optional path), an ``action`` (``add`` or ``remove``) and a ``dated_at`` timestamp. An entry is valid from its
    addition until its next removal; ``valid_to`` is null for open intervals. Adding an active entry or removing an
    inactive one is a no-op, and ``add`` takes precedence over ``remove`` at the same timestamp. Changes with a null
    or invalid field are ignored.
    """
    parsed = _with_url_parts(
        changes.select(*_ENTRY_KEY, "action", F.col("dated_at").cast("timestamp")),
        "pattern",
    )
    is_valid = (
        F.col("effect").isin("block", "allow")
        & F.col("action").isin("add", "remove")
        & (F.size("labels") > 0)
    )
    events = parsed.filter(is_valid).withColumn(
        "pattern", _format_pattern(F.col("labels"), F.col("segments"))
    )
    events = (
        events.groupBy(*_ENTRY_KEY, "dated_at")
        .agg(F.min("action").alias("action"))
        .dropna()
    )

    removed_at = F.when(F.col("action") == "remove", F.col("dated_at"))
    with_valid_to = with_running_aggregates(
        events,
        _ENTRY_KEY,
        [F.desc("dated_at"), "action"],
        valid_to=RunningAggregate.least(removed_at),
    )
    intervals = (
        with_valid_to.filter("action = 'add'")
        .groupBy(*_ENTRY_KEY, "valid_to")
        .agg(F.min("dated_at").alias("valid_from"))
    )
    return intervals.select(*_ENTRY_KEY, "valid_from", "valid_to")


def screen_captures(captures: DataFrame, intervals: DataFrame) -> DataFrame:
    """Return each capture's ``page_id``, ``url`` and ``fetched_at`` with a ``verdict`` and the matching interval.

    A pattern matches its domain and all subdomains, and its path is matched as a prefix of whole segments. Host
    matching is case-insensitive; scheme, user, port, query and fragment are ignored. Entries active at fetch time
    are ranked by most host labels, then longest path, then ``allow`` over ``block``, then list name.

    The verdict is ``blocked``, ``allowed``, ``unlisted``, or ``invalid`` if the URL is null or has no host. Captures
    with a null timestamp are matched against open intervals. Duplicate rows are preserved, and other columns are
    ignored.
    """
    intervals = stored(intervals)
    parsed = _with_url_parts(
        captures.select("page_id", "url", F.col("fetched_at").cast("timestamp")), "url"
    )
    parsed = parsed.withColumn("url_key", F.unhex(F.md5("url")))
    fetch_key = ["url_key", "fetched_at"]

    entries = _with_url_parts(intervals.select(*_ENTRY_KEY).distinct(), "pattern")
    entries = stored(
        entries.select(
            *_ENTRY_KEY,
            F.size("labels").alias("labels"),
            F.size("segments").alias("segments"),
        )
    )
    max_depths = entries.agg(
        F.coalesce(F.max("labels"), F.lit(1)), F.zeroifnull(F.max("segments"))
    ).first()
    patterns = F.explode(_covering_patterns(*max_depths)).alias("pattern")
    candidates = parsed.filter(F.size("labels") > 0).select(*fetch_key, patterns)
    # Materialize first: Spark only splits a skewed join partition if no downstream operator reuses the partitioning.
    probes = stored(candidates.join(as_lookup(entries), "pattern")).distinct()

    # Interval starts sort before fetches at the same timestamp, so only the latest preceding interval needs checking.
    interval_starts = intervals.selectExpr(
        *_ENTRY_KEY, "valid_from as at", "struct(valid_from, valid_to) as span"
    )
    timeline = probes.withColumn(
        "at", F.coalesce("fetched_at", F.expr(_MAX_TIMESTAMP_SQL))
    )
    timeline = timeline.unionByName(interval_starts, allowMissingColumns=True)
    as_of = with_running_aggregates(
        timeline,
        _ENTRY_KEY,
        ["at", *fetch_key],
        latest=RunningAggregate.greatest(F.col("span")),
    )
    active = as_of.filter(
        "span is null and latest is not null and coalesce(at < latest.valid_to, true)"
    )

    precedence = F.struct(
        -F.col("labels"),
        -F.col("segments"),
        "effect",
        "list_name",
        "pattern",
        "latest.*",
    )
    best_matches = active.groupBy(*fetch_key).agg(F.min(precedence).alias("entry"))
    verdict = (
        F.when(F.col("entry.effect") == "block", "blocked")
        .when(F.col("entry.effect") == "allow", "allowed")
        .when(F.size("labels") > 0, "unlisted")
        .otherwise("invalid")
    )
    entry_cols = [
        f"entry.{name}" for name in ("list_name", "pattern", "valid_from", "valid_to")
    ]
    joined = null_safe_join(parsed, as_lookup(stored(best_matches)), fetch_key, "left")
    return joined.select(
        "page_id", "url", "fetched_at", verdict.alias("verdict"), *entry_cols
    )


def _with_url_parts(df: DataFrame, url_col: str) -> DataFrame:
    """Add arrays of host ``labels`` and path ``segments``. Both are empty if the value is not a valid URL."""
    host, path = (
        F.regexp_extract(F.coalesce(url_col, F.lit("")), _URL_PATTERN, group)
        for group in (1, 2)
    )
    labels = F.split(F.lower(host), r"\.")
    segments = F.split(path, "/")
    return with_columns_evaluated_once(
        df, labels=F.array_remove(labels, ""), segments=F.array_remove(segments, "")
    )


def _format_pattern(labels: Column, segments: Column) -> Column:
    return F.concat_ws("/", F.array_join(labels, "."), segments)


def _covering_patterns(max_labels: int, max_segments: int) -> Column:
    """Return every combination of host suffix and path prefix, up to ``max_labels`` and ``max_segments``."""
    suffix_lengths = F.sequence(F.lit(1), F.least(F.size("labels"), F.lit(max_labels)))
    prefix_lengths = F.sequence(
        F.lit(0), F.least(F.size("segments"), F.lit(max_segments))
    )

    def build_patterns(num_labels: Column) -> Column:
        return F.transform(
            prefix_lengths,
            lambda n: _format_pattern(
                F.slice("labels", -num_labels, num_labels), F.slice("segments", 1, n)
            ),
        )

    return F.flatten(F.transform(suffix_lengths, build_patterns))
