from __future__ import annotations

import random
from datetime import UTC, datetime, timedelta

from cohortwise.llm.url_lists import screen_captures, build_validity_intervals

CHANGES_SCHEMA = (
    "list_name string, effect string, pattern string, action string, dated_at timestamp"
)


def day(offset: int | None) -> datetime | None:
    return (
        None
        if offset is None
        else datetime(2024, 1, 1, tzinfo=UTC) + timedelta(days=offset)
    )


def intervals_of(spark, changes):
    return build_validity_intervals(
        spark.createDataFrame(
            [(*change[:-1], day(change[-1])) for change in changes], CHANGES_SCHEMA
        )
    )


def collect_verdicts(spark, changes, captures) -> list[str]:
    rows = [
        (page_id, url, day(fetch_day), "own", "own")
        for page_id, (url, fetch_day) in enumerate(captures)
    ]
    captures_df = spark.createDataFrame(
        rows,
        "page_id long, url string, fetched_at timestamp, verdict string, labels string",
    )
    return [
        row.verdict
        for row in screen_captures(captures_df, intervals_of(spark, changes))
        .orderBy("page_id")
        .collect()
    ]


def test_builds_validity_intervals_from_changes(spark):
    actions = [
        ("remove", 0),
        ("add", 1),
        ("add", 1),
        ("add", 2),
        ("remove", 3),
        ("remove", 4),
        ("add", 5),
    ]
    actions += [("remove", 6), ("add", 6), ("add", None), ("toggle", 7), (None, 8)]
    changes = [
        ("spam", "block", "HTTP://Spam.Example./a/", *action) for action in actions
    ]
    intervals = intervals_of(spark, changes).orderBy("valid_from").toArrow().to_pylist()
    assert [
        (row["pattern"], row["valid_from"], row["valid_to"]) for row in intervals
    ] == [
        ("spam.example/a", day(1), day(3)),
        ("spam.example/a", day(5), None),
    ]


def test_screen_captures_returns_expected_verdicts(spark):
    changes = [
        ("spam", "block", "bad.example", "add", 10),
        ("spam", "block", "bad.example", "remove", 20),
        ("reviewed", "allow", "docs.bad.example", "add", 15),
        ("legal", "block", "docs.bad.example/private", "add", 0),
        ("spam", "block", "tied.example", "add", 0),
        ("reviewed", "allow", "tied.example", "add", 0),
        (None, "block", "notbad.example", "add", 0),
        ("spam", "block", None, "add", 0),
    ]
    cases = [
        ("http://bad.example/", 9, "unlisted"),
        ("http://bad.example/", 10, "blocked"),
        ("http://bad.example/", 10, "blocked"),
        ("http://bad.example/", 20, "unlisted"),
        ("http://bad.example/", None, "unlisted"),
        (" HTTPS://user:pw@WWW.Bad.Example.:8080/x y?q=1#top ", 12, "blocked"),
        ("http://bad.example@good.example/?next=http://bad.example", 12, "unlisted"),
        ("http://notbad.example", 12, "unlisted"),
        ("http://docs.bad.example/a", 14, "blocked"),
        ("http://docs.bad.example/privateer", 15, "allowed"),
        ("http://docs.bad.example/private" + "/x" * 50_000, None, "blocked"),
        ("tied.example", 1, "allowed"),
        ("not a url", 1, "invalid"),
        ("http://", 1, "invalid"),
        ("", 1, "invalid"),
        (None, 1, "invalid"),
    ]
    assert collect_verdicts(spark, changes, [case[:2] for case in cases]) == [
        case[2] for case in cases
    ]


def test_verdicts_match_change_log_replay_with_hot_key(at_scale):
    rng = random.Random(1)
    hosts = ["hot.example"] * 6 + [f"site{i}.example" for i in range(9)]
    changes = [
        (
            rng.choice("ab"),
            "block",
            rng.choice(hosts),
            rng.choice(["add", "remove", "remove"]),
            rng.randrange(200),
        )
        for _ in range(400)
    ]
    captures = [(rng.choice(hosts), rng.randrange(200)) for _ in range(900)]

    def replay_changes(host: str, fetch_day: int) -> str:
        sorted_changes = sorted(
            changes, key=lambda change: (change[4], change[3] == "add")
        )
        state = {
            name: action
            for name, _, pattern, action, change_day in sorted_changes
            if pattern == host and change_day <= fetch_day
        }
        return "blocked" if "add" in state.values() else "unlisted"

    verdicts = collect_verdicts(
        at_scale,
        changes,
        [(f"http://www.{host}/page", fetch_day) for host, fetch_day in captures],
    )
    assert verdicts == [replay_changes(*capture) for capture in captures]


def test_screen_captures_handles_empty_inputs(spark):
    assert collect_verdicts(spark, [], [("http://a.example", 1)]) == ["unlisted"]
    assert collect_verdicts(spark, [("spam", "block", "a.example", "add", 0)], []) == []
