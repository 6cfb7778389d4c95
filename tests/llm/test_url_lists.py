"""Tests for the point-in-time URL list join against a replay of each list's history for every capture."""

from datetime import UTC, datetime, timedelta
from random import Random

from pyspark.sql import functions as F

from starmart.llm.url_lists import SCOPES, classify_captures, build_validity_intervals
from starmart.llm.urls import url_host
from starmart.session import create_literal_df
from tests.llm.corpus import with_conflicting_columns
from tests.support import collect_tuples

HOSTS = ["a.example", "www.a.example", "ba.example", "b.test"]
PATHS = ["", "/news", "/news/1", "/newsletter", "/news/1?p=2"]


def day(offset: float) -> datetime:
    return datetime(2020, 1, 1, tzinfo=UTC) + timedelta(offset)


def make_entries_df(spark, rows):
    schema = "list_name string, action string, scope string, pattern string, dated_at timestamp, listed boolean"
    return with_conflicting_columns(create_literal_df(spark, rows, schema))


def make_captures_df(spark, rows):
    indexed_rows = [(index, *row) for index, row in enumerate(rows)]
    return with_conflicting_columns(
        create_literal_df(
            spark, indexed_rows, "number int, url string, fetched_at timestamp"
        )
    )


def compute_expected_decision(
    history, host: str, path: str, fetched_at: datetime
) -> tuple:
    state = {
        row[:4]: row[5]
        for row in sorted(history, key=lambda row: row[4:])
        if row[4] <= fetched_at
    }
    matchers = {
        "domain": lambda pattern: f".{host}".endswith(f".{pattern}"),
        "host": lambda pattern: host == pattern,
        "prefix": lambda pattern: f"{host}{path.partition('?')[0]}/".startswith(
            f"{pattern}/"
        ),
        "url": lambda pattern: host + path == pattern,
    }
    active_matches = [
        entry
        for entry, listed in state.items()
        if listed and matchers[entry[2]](entry[3])
    ]
    if not active_matches:
        return False, None, None, None, []
    list_name, action, scope, pattern = max(
        active_matches,
        key=lambda entry: (SCOPES.index(entry[2]), len(entry[3]), entry[1], entry[0]),
    )
    return (
        action == "block",
        list_name,
        scope,
        pattern,
        sorted({entry[0] for entry in active_matches}),
    )


def test_decisions_match_list_history_replay(spark, either_join):
    rng = Random(4)
    patterns = [
        *(
            (scope, host)
            for scope in ("domain", "host")
            for host in [*HOSTS, "example"]
        ),
        *(("prefix", host + path) for host in HOSTS for path in PATHS[:3]),
        *(("url", host + path) for host in HOSTS for path in PATHS),
    ]
    lists = [("spam", "block"), ("fraud", "block"), ("reviewed", "allow")]
    history = [
        (
            *rng.choice(lists),
            *rng.choice(choices),
            day(rng.randrange(400)),
            rng.random() < 0.4,
        )
        for choices in [patterns, patterns[:1]] * 300
    ]
    captures = [
        (rng.choice(HOSTS), rng.choice(PATHS), day(rng.randrange(-10, 900) / 2))
        for _ in range(600)
    ]
    captures_df = make_captures_df(
        spark,
        [(f"https://{host}{path}", fetched_at) for host, path, fetched_at in captures],
    )
    classified_df = classify_captures(
        captures_df, make_entries_df(spark, history * 2)
    ).orderBy("number")
    expected = [compute_expected_decision(history, *capture) for capture in captures]
    assert {row[2] for row in expected} == {None, *SCOPES}
    assert (
        collect_tuples(
            classified_df.select("blocked", "list_name", "scope", "pattern", "lists")
        )
        == expected
    )


def test_validity_interval_ends_at_next_change_to_entry(spark):
    changes = [
        (-5, False),
        (0, True),
        (3, False),
        (3, True),
        (200, False),
        (201, False),
        (500, True),
    ]
    rows = [
        ("spam", "block", "host", "HTTP://A.example./x", day(offset), listed)
        for offset, listed in changes
    ]
    intervals = sorted(
        collect_tuples(
            build_validity_intervals(make_entries_df(spark, rows)).select(
                "pattern", "valid_from", "valid_to"
            )
        )
    )
    assert intervals == [
        ("a.example", day(0), day(3)),
        ("a.example", day(3), day(200)),
        ("a.example", day(500), None),
    ]


def test_ignores_invalid_entries_and_preserves_edge_case_captures(spark):
    valid_entry = ("spam", "block", "prefix", "a.example/x/", day(0), True)
    base_entry = ("spam", "block", "host", "b.test", day(0), True)
    entries_with_nulls = [
        (*base_entry[:i], None, *base_entry[i + 1 :]) for i in range(6)
    ]
    invalid_entries = [
        ("spam", "mute", *base_entry[2:]),
        (*base_entry[:2], "regex", *base_entry[3:]),
        (*base_entry[:3], "", *base_entry[4:]),
    ]
    rows = [
        ("https://user@A.EXAMPLE:8080//x#top", day(0)),
        ("a.example/x" + "/deep" * 50_000, day(1)),
        ("a.example/X", day(1)),
        ("a.example/x", None),
        ("b.test", day(1)),
        (None, day(1)),
        ("", day(1)),
        ("::not a url::", day(1)),
    ]
    duplicated_df = make_captures_df(spark, rows).unionAll(
        make_captures_df(spark, rows)
    )
    classified_df = classify_captures(
        duplicated_df,
        make_entries_df(spark, [valid_entry, *entries_with_nulls, *invalid_entries]),
    ).orderBy("number")
    assert (
        collect_tuples(classified_df.select("blocked", "key"))
        == [(True, "clash")] * 4 + [(False, "clash")] * 12
    )


def test_handles_empty_entries_or_captures(spark):
    classified_df = classify_captures(
        make_captures_df(spark, [("a.example", day(0))]), make_entries_df(spark, [])
    )
    assert collect_tuples(classified_df.select("blocked", "lists")) == [(False, [])]
    entries_df = make_entries_df(
        spark, [("spam", "block", "host", "a.example", day(0), True)]
    )
    assert classify_captures(make_captures_df(spark, []), entries_df).count() == 0


def test_url_host_returns_canonical_host(spark):
    expected_hosts = {
        " HTTP://Www.A.example.:80?q=@b": "www.a.example",
        "//[::1]:8/x": "[::1]",
        "/only/a/path": None,
    }
    urls_df = create_literal_df(spark, [(url,) for url in expected_hosts], "url string")
    assert (
        dict(collect_tuples(urls_df.select("url", url_host(F.col("url")))))
        == expected_hosts
    )
