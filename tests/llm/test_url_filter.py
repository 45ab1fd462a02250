"""Tests for effective-dated URL blocklists and allowlists. All URLs are synthetic."""

import random
from datetime import UTC, datetime, timedelta

from pyspark.sql.functions import col

from fleettrail.llm.url_filter import ACTIONS, filter_urls
from fleettrail.llm.urls import url_key
from tests.llm.support import with_conflicting_columns
from tests.support import frame, collect_tuples, values

CAPTURES_SCHEMA = "seq int, url string, fetched_at timestamp"
ENTRIES_SCHEMA = "list_name string, pattern string, action string, effective_at timestamp, expires_at timestamp"


def day(epoch_days: float | None) -> datetime | None:
    return (
        None
        if epoch_days is None
        else datetime(1970, 1, 1, tzinfo=UTC) + timedelta(days=epoch_days)
    )


def run_url_filter(spark, captures: list[tuple], entries: list[tuple], **options):
    captures_df = frame(
        spark,
        CAPTURES_SCHEMA,
        [(seq, url, day(fetch_day)) for seq, (url, fetch_day) in enumerate(captures)],
    )
    entries_df = frame(
        spark,
        ENTRIES_SCHEMA,
        [(*entry[:3], day(entry[3]), day(entry[4])) for entry in entries],
    )
    return filter_urls(
        with_conflicting_columns(captures_df, "blocked", "pattern", "_verdict"),
        with_conflicting_columns(entries_df, "url"),
        **options,
    )


def test_url_key_normalizes_urls_for_sorting_by_domain(spark):
    expected_keys = {
        "HTTPS://user:word@WWW.Example.com.:443/A b?x=1#top": "com,example,www)/A%20b?x=1",
        "http://example.com:8080": "com,example:8080)/",
        " example.com/a\r\n": "com,example)/a",
        "http://[::1]/?": "[::1])/",
        "http://example.com/?to=a@b.example": "com,example)/?to=a@b.example",
        None: ")/",
    }
    urls_df = frame(spark, "seq int, url string", enumerate(expected_keys))
    assert values(urls_df.withColumn("key", url_key(col("url"))), "key") == list(
        expected_keys.values()
    )


def test_filter_handles_boundaries_and_edge_case_rows(spark):
    entries = [
        ("a", "Bad.example", "block", 10, None),
        ("a", "bad.example", "remove", 200, None),
        ("a", "good.bad.example", "allow", 0, None),
        ("b", "https://mixed.example/games/", "block", 10, 20),
        ("b", "tie.example", "allow", 5, None),
        ("b", "tie.example", "block", 5, None),
        (None, "old.example", "block", None, None),
        ("a", None, "block", 0, None),
        ("a", "other.example", None, 0, None),
    ]
    cases = [
        ("http://bad.example", 9.999, False),
        ("http://bad.example", 10, True),
        ("http://bad.example", 10, True),
        ("https://x.y.BAD.example:8/" + "a/" * 50_000, 199.999, True),
        ("http://bad.example", 200, False),
        ("http://notbad.example/bad.example", 50, False),
        ("http://www.good.bad.example/", 50, False),
        ("http://mixed.example/games/1?x", 15, True),
        ("http://mixed.example/gamesroom", 15, False),
        ("http://mixed.example/games", 20, False),
        ("http://tie.example", 5, True),
        ("http://tie.example", None, True),
        ("http://bad.example", None, False),
        ("http://old.example", -9000, True),
        ("http://other.example", 50, False),
        (None, 50, False),
        ("", 50, False),
    ]
    result_df = run_url_filter(spark, [case[:2] for case in cases], entries)
    assert values(result_df, "blocked") == [case[2] for case in cases]
    assert not any(
        operator in result_df._jdf.queryExecution().toString()
        for operator in ("Python", "Cartesian", "NestedLoop")
    )


def test_filter_handles_empty_captures_or_entries(spark):
    unmatched_df = run_url_filter(spark, [("a.example", 1)], [])
    assert collect_tuples(unmatched_df, "blocked", "list_name", "pattern") == [
        (False, None, "pattern")
    ]
    assert (
        run_url_filter(spark, [], [("a", "a.example", "block", 0, None)]).collect()
        == []
    )


def test_as_of_join_matches_brute_force(spark):
    rng = random.Random(1)
    hosts = ["a.example", "www.a.example", "b.example"]
    paths = ["", "/x", "/x/y"]
    captures = [
        (rng.choice(hosts), rng.choice(paths), rng.randint(-45, 45)) for _ in range(400)
    ]
    entries = [
        (
            rng.choice("pq"),
            rng.choice(hosts),
            rng.choice(paths),
            rng.choice(ACTIONS),
            effective_day,
            effective_day + ttl_days,
        )
        for effective_day, ttl_days in (
            (rng.randint(-40, 40), rng.choice([0, 3, 20, 999])) for _ in range(90)
        )
    ]

    def get_expected_decision(host: str, path: str, fetch_day: int) -> tuple:
        latest_entries = {}
        for list_name, domain, prefix, action, effective_day, expiry_day in sorted(
            entries, key=lambda e: (e[4], ACTIONS.index(e[3]), e[5])
        ):
            if (
                effective_day <= fetch_day
                and f".{host}".endswith(f".{domain}")
                and path.startswith(prefix)
            ):
                latest_entries[list_name, domain, prefix] = (
                    action,
                    effective_day,
                    expiry_day,
                )
        active_entries = [
            (
                len(domain),
                len(prefix),
                action == "block",
                list_name,
                domain + prefix,
                day(effective_day),
            )
            for (list_name, domain, prefix), (
                action,
                effective_day,
                expiry_day,
            ) in latest_entries.items()
            if action != "remove" and fetch_day < expiry_day
        ]
        return max(active_entries)[2:] if active_entries else (False, None, None, None)

    result_df = run_url_filter(
        spark,
        [(f"http://{host}{path}", fetch_day) for host, path, fetch_day in captures],
        [
            (list_name, domain + prefix, *rest)
            for list_name, domain, prefix, *rest in entries
        ],
        salts=3,
    )
    actual = collect_tuples(
        result_df, "seq", "blocked", "list_name", "list_pattern", "listed_at"
    )
    assert [row[1:] for row in actual] == [
        get_expected_decision(*capture) for capture in captures
    ]
