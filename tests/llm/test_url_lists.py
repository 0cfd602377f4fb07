"""Tests for URL blocklists. All hosts and lists are synthetic."""

import random
from datetime import UTC, date, datetime, timedelta

from tests.support import sort_rows, collect_sorted_rows
from tillhouse.llm.url_lists import (
    normalise_url,
    build_validity_intervals,
    with_blocklist_status,
)

ENTRIES_SCHEMA = (
    "list_name string, pattern string, action string, listed_on date, expires_on date"
)
CAPTURES_SCHEMA = "url string, fetched_at timestamp_ntz"


def day(offset):
    return date(2024, 1, 1) + timedelta(offset)


def noon_on_day(offset):
    return datetime(2024, 1, 1, 12) + timedelta(offset)


def test_urls_are_normalised_to_host_and_path(frame):
    expected = {
        " HTTPS://user:pw@WWW.Shop.Example.:8080/A//b/?q=/c#d\n": "shop.example/A/b",
        "//shop.example?to=x@other.example": "shop.example",
        "http://good.example@bad.example/": "bad.example",
        "shop.example/a@b": "shop.example/a@b",
        "http://[::1]:80/x": "[::1]/x",
        "http:///path": None,
        "not an address": None,
        "": None,
        None: None,
    }
    urls_df = frame([(url,) for url in expected], "url string")
    assert dict(urls_df.select("url", normalise_url("url")).collect()) == expected


def test_builds_validity_intervals_from_entries(frame):
    entries = [
        ("spam", "a.example", "block", day(0), None),
        ("spam", "a.example", "block", day(0), day(2)),
        ("spam", "a.example", "remove", day(10), None),
        ("spam", "A.example/", "allow", day(20), None),
        ("spam", "a.example", "block", day(20), day(25)),
        (None, "a.example", "allow", day(5), None),
        ("spam", "b.example", "block", day(5), day(5)),
        ("spam", "b.example", "unheard of", day(7), None),
        ("spam", "b.example", None, day(7), None),
        ("spam", "b.example", "block", None, None),
        ("spam", None, "block", day(0), None),
    ]
    assert collect_sorted_rows(
        build_validity_intervals(frame(entries * 2, ENTRIES_SCHEMA))
    ) == [
        (None, "a.example", "allow", day(5), None),
        ("spam", "a.example", "block", day(0), day(10)),
        ("spam", "a.example", "block", day(20), day(25)),
    ]


def reference_matching_entry(entries, url, as_of_date):
    """Return the highest-priority active match as (list, pattern, action), by brute force."""
    host, latest_actions = url.split("/")[0], {}
    for list_name, pattern, action, listed_on, expires_on in sorted(
        entries, key=lambda entry: entry[3]
    ):
        is_match = f".{host}".endswith(f".{pattern}") or f"{url}/".startswith(
            f"{pattern}/"
        )
        if is_match and listed_on <= as_of_date:
            latest_actions[list_name, pattern] = (
                action if as_of_date < (expires_on or date.max) else "remove"
            )
    active_entries = [
        (*key, action) for key, action in latest_actions.items() if action != "remove"
    ]
    return min(
        active_entries,
        key=lambda e: (-len(e[1]), e[2] != "block", e[0]),
        default=(None,) * 3,
    )


def test_blocklist_status_matches_brute_force(frame, many_partitions):
    rng = random.Random(1)
    hosts = ["a.example", "x.a.example", "y.x.a.example", "xa.example", "b.example"]
    urls = [host + path for host in hosts for path in ("", "/en", "/en/1", "/english")]
    entry_keys = {
        (rng.choice("pq"), rng.choice(urls), day(rng.randrange(400)))
        for _ in range(150)
    }
    actions = ["block", "block", "allow", "remove"]
    entries = [
        (
            list_name,
            pattern,
            rng.choice(actions),
            start,
            rng.choice([None, start + timedelta(70)]),
        )
        for list_name, pattern, start in sorted(entry_keys)
    ]
    captures = [(rng.choice(urls), rng.randrange(-5, 500)) for _ in range(600)]
    captures_df = frame(
        [(f"https://{url}?x=1", noon_on_day(offset)) for url, offset in captures],
        CAPTURES_SCHEMA,
    )
    result_df = with_blocklist_status(captures_df, frame(entries, ENTRIES_SCHEMA))
    expected = []
    for url, offset in captures:
        entry = reference_matching_entry(entries, url, day(offset))
        expected.append(
            (f"https://{url}?x=1", noon_on_day(offset), entry[2] == "block", *entry)
        )
    columns = (
        "url",
        "fetched_at",
        "blocked",
        "entry.list_name",
        "entry.pattern",
        "entry.action",
    )
    assert collect_sorted_rows(result_df, *columns) == sort_rows(expected)
    assert {row[-1] for row in expected} == {"block", "allow", None}


def test_preserves_all_rows_and_columns_of_edge_case_captures(frame):
    entries = [
        ("l", "a.example", "block", day(1), None),
        ("l", "b.example", "block", day(0), day(9)),
    ]
    midnight = datetime(2024, 1, 2, tzinfo=UTC)
    cases = [
        ("http://a.example", midnight, True),
        ("http://a.example", midnight, True),
        ("http://a.example", midnight - timedelta(microseconds=1), False),
        ("http://" + "x." * 20_000 + "a.example" + "/y" * 50_000, midnight, True),
        ("http://a.example", None, True),
        ("http://b.example", None, False),
        ("", midnight, False),
        (None, midnight, False),
    ]
    rows = [(url, fetched_at, n, "old") for n, (url, fetched_at, _) in enumerate(cases)]
    captures_df = frame(
        rows, "url string, fetched_at timestamp, _visit int, blocked string"
    )
    result_df = with_blocklist_status(captures_df, frame(entries, ENTRIES_SCHEMA))
    assert result_df.columns == [*captures_df.columns, "entry"]
    assert collect_sorted_rows(result_df, "_visit", "blocked") == [
        (n, case[2]) for n, case in enumerate(cases)
    ]


def test_handles_empty_inputs(frame):
    captures_df = frame([("http://a.example", noon_on_day(0))], CAPTURES_SCHEMA)
    entries_df = frame(
        [("l", "a.example", "block", day(0), None)], ENTRIES_SCHEMA
    ).drop("expires_on")
    assert collect_sorted_rows(
        with_blocklist_status(captures_df, entries_df.limit(0)), "blocked"
    ) == [(False,)]
    assert with_blocklist_status(captures_df.limit(0), entries_df).isEmpty()


def test_entry_timestamps_are_converted_to_utc_dates(frame, setting):
    setting("spark.sql.session.timeZone", "America/Los_Angeles")
    timestamps = datetime(2024, 3, 2, 1, tzinfo=UTC), datetime(
        2024, 3, 9, 1, tzinfo=UTC
    )
    schema = ENTRIES_SCHEMA.replace(" date", " timestamp")
    intervals_df = build_validity_intervals(
        frame([("spam", "a.example", "block", *timestamps)], schema)
    )
    assert collect_sorted_rows(intervals_df, "valid_from", "valid_to") == [
        (date(2024, 3, 2), date(2024, 3, 9))
    ]
