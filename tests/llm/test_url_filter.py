"""Tests for point-in-time URL filtering using the rules active at fetch time. All sites are fictional."""

import random
from datetime import datetime, timedelta

import pytest

from shopmart.llm.url_filter import apply_url_rules, build_validity_intervals
from tests.comparing import assert_rows
from tests.llm.brute_force import with_conflicting_columns

ENTRIES_SCHEMA = """
    list_name string, pattern string, action string,
    effective_at timestamp_ntz, expires_at timestamp_ntz"""
CAPTURES_SCHEMA = "page_id long, url string, fetched_at timestamp_ntz"


def hour(number: float | None) -> datetime | None:
    return None if number is None else datetime(2024, 3, 9) + timedelta(hours=number)


@pytest.fixture
def entries_of(spark):
    def create_rules_df(rows):
        return spark.createDataFrame(
            [(*row[:3], *map(hour, row[3:])) for row in rows], ENTRIES_SCHEMA
        )

    return create_rules_df


def test_rule_is_valid_until_expired_or_superseded(entries_of):
    rules = [
        ("spam", "A.test", "block", 0, None),
        ("spam", "a.test.", "block", 0, 3),
        ("spam", "a.test", "remove", 10, None),
        ("spam", "http://a.test/", "allow", 20, None),
        ("spam", "a.test", "BLOCK", 20, 25),
        ("spam", "a.test", "block", 30, 30),
        (None, "a.test", "allow", 5, None),
        ("spam", "a.test", "shrug", 1, None),
        ("spam", "a.test", None, 2, None),
        ("spam", None, "block", 1, None),
        ("spam", "a.test", "block", None, None),
    ]
    assert_rows(
        build_validity_intervals(entries_of(rules)).drop(
            "labels", "folders", "priority"
        ),
        [
            ("spam", "a.test", "block", hour(0), hour(10)),
            ("spam", "a.test", "block", hour(20), hour(25)),
            (None, "a.test", "allow", hour(5), None),
        ],
    )


def test_most_specific_active_rule_takes_precedence(spark, entries_of):
    rules = [
        ("spam", "a.test", "block", 10, 48),
        ("fine", "a.test/docs", "allow", 20, None),
        ("spam", "x.a.test", "block", 0, None),
        ("fine", "x.a.test", "allow", 0, None),
        ("spam", "0.1", "block", 0, None),
    ]
    cases = [
        (1, "http://a.test", 9.999, False, None),
        (2, "HTTPS://me@WWW.A.test.:8080/?to=/docs", 10, True, "a.test"),
        (2, "HTTPS://me@WWW.A.test.:8080/?to=/docs", 10, True, "a.test"),
        (None, "a.test/documents", 47.999, True, "a.test"),
        (3, "http://a.test/", 48, False, None),
        (4, "http://a.test/docs#top", 19, True, "a.test"),
        (5, "http://a.test//docs" + "/deep" * 20_000, 20, False, "a.test/docs"),
        (6, "http://x.a.test/docs", 30, True, "x.a.test"),
        (7, "http://a.test@nota.test/a.test", 30, False, None),
        (8, "http://10.0.0.1/", 30, False, None),
        (9, "http://a.test", None, False, None),
        (10, None, 30, False, None),
        (11, "", 30, False, None),
    ]
    captures_df = spark.createDataFrame(
        [(*case[:2], hour(case[2])) for case in cases], CAPTURES_SCHEMA
    )
    captures_df = with_conflicting_columns(
        captures_df, "blocked", "pattern", "row", "capture"
    )
    result_df = apply_url_rules(captures_df, entries_of(rules)).where("row = capture")
    assert_rows(
        result_df.select("page_id", "blocked", "pattern"),
        [(case[0], *case[3:]) for case in cases],
    )
    assert apply_url_rules(captures_df, entries_of([])).where(
        "NOT blocked"
    ).count() == len(cases)
    assert apply_url_rules(captures_df.limit(0), entries_of(rules)).collect() == []


def test_host_with_many_rule_changes_matches_sequential_replay(
    spark, entries_of, many_tasks
):
    rng = random.Random(0)
    rules = [
        (
            "spam",
            "hot.test",
            rng.choice(["block", "allow", "remove"]),
            start_hour,
            start_hour + rng.randrange(60),
        )
        for start_hour in sorted(rng.sample(range(2000), 150))
    ]

    def is_blocked(fetch_hour: int) -> bool:
        rule_history = [rule for rule in rules if rule[3] <= fetch_hour]
        return (
            bool(rule_history)
            and rule_history[-1][2] == "block"
            and fetch_hour < rule_history[-1][4]
        )

    rows = [
        (fetch_hour, f"http://hot.test/{fetch_hour}", hour(fetch_hour))
        for fetch_hour in range(2100)
    ]
    result_df = apply_url_rules(
        spark.createDataFrame(rows, CAPTURES_SCHEMA), entries_of(rules)
    )
    assert_rows(
        result_df.select("page_id", "blocked"),
        [(n, is_blocked(n)) for n in range(2100)],
    )
