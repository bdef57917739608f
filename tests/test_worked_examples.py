"""Test queries against hand-computed results on small inputs."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest

from tests.support import collect_sorted_rows, write_inputs
from tipsight.queries import all_queries

QUERIES = all_queries()
MONDAY = datetime(2024, 1, 1, 9)
DEFAULT_TIP_RATE = 0.500111

# User 1 tips yes, yes, no, yes and then has an unlabelled order; orders 2 and 3 share a timestamp.
ORDERS = [
    (1, 1, MONDAY),
    (3, 1, datetime(2024, 1, 2, 18)),
    (2, 1, datetime(2024, 1, 2, 18)),
    (4, 1, datetime(2024, 1, 8, 9)),
    (5, 1, datetime(2024, 3, 1, 7)),
    (6, 2, None),
    (7, 2, datetime(2024, 3, 2, 9)),
    (8, 3, MONDAY),
]
TIPS = [
    (1, True),
    (2, True),
    (3, False),
    (4, True),
    (6, True),
    (7, False),
    (8, None),
    (99, True),
]
LINES = [
    (1, 10, 1, "milk", 5, "dairy", 9, "chilled"),
    (1, 10, 1, "milk", 5, "dairy", 9, "chilled"),
    (2, 11, 1, "ale", 6, "beer", 8, "alcohol"),
    (3, 11, 1, "ale", 6, "beer", 8, "alcohol"),
    (4, 10, 1, "Milk", 5, "dairy", None, None),
    (77, 12, 1, None, None, None, 9, "chilled"),
    (77, 12, 2, None, None, None, 9, "chilled"),
]
FEED = [(1, MONDAY, 1, 1, None, None), (2, MONDAY, None, 50, None, None)]


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    tables = {"orders": ORDERS, "tips": TIPS, "lines": LINES, "feed": FEED}
    folder = write_inputs(
        tmp_path_factory.mktemp("worked"), template=[(0, 5), (1, 5)], **tables
    )
    return lambda name: QUERIES[name](spark, folder)


def test_tip_transitions(run):
    assert collect_sorted_rows(run("tip_transitions")) == [
        (0, 0, 2, 1, 0.5),
        (0, 1, 1, 1, 1.0),
        (1, 0, 1, 1, 1.0),
        (1, 1, 1, 0, 0.0),
    ]


def test_tip_history_preview(run):
    expected = [(1, 1, 1), (2, 2, 1), (3, 3, 0), (4, 4, 1), (5, 7, 0), (6, 6, 1)]
    assert (
        collect_sorted_rows(run("tip_history_preview"), "row_no", "order_id", "tip")
        == expected
    )


def test_user_summaries(run):
    assert collect_sorted_rows(run("user_tip_summary")) == [
        (1, 5, 3, 0.75, pytest.approx(0.5), 0, 1),
        (2, 2, 1, 0.5, pytest.approx(0.5**0.5), 0, 1),
        (3, 1, None, None, None, None, None),
    ]
    expected_user_counts = {1: 3, 4: 1, 5: 1, 10: 0, 20: 0, 40: 0, 100: 0}
    assert dict(collect_sorted_rows(run("users_with_at_least"))) == expected_user_counts


def test_calendar_profiles(run):
    rows = collect_sorted_rows(run("calendar_profiles_job"))
    assert len(rows) == 2 + 7 + 12 + 4
    assert [row for row in rows if row[3:] != (0, None)] == [
        ("hour", 9, "9", 3, 66.67),
        ("hour", 18, "18", 2, 50.0),
        ("month", 1, "January", 4, 75.0),
        ("month", 3, "March", 1, 0.0),
        ("season", 1, "Spring", 1, 0.0),
        ("season", 4, "Winter", 4, 75.0),
        ("weekday", 0, "Monday", 2, 100.0),
        ("weekday", 1, "Tuesday", 2, 50.0),
        ("weekday", 5, "Saturday", 1, 0.0),
    ]


def test_foreign_key_audit(run):
    assert collect_sorted_rows(run("foreign_key_audit")) == [
        ("order_feed", "order_id", 2, 1, 0, 0, 7),
        ("order_feed", "user_id", 2, 0, 1, 1, 2),
        ("order_lines", "order_id", 7, 0, 2, 1, 4),
        ("order_tips", "order_id", 8, 0, 1, 1, 1),
        ("tip_template", "order_id", 2, 0, 0, 0, 7),
    ]


def test_product_trainability(run):
    assert collect_sorted_rows(run("product_trainability")) == [
        (10, 2, 1, False, False, None),
        (11, 2, 2, True, False, None),
        (12, 0, 0, False, False, None),
    ]


def test_catalog_dimensions(run):
    assert collect_sorted_rows(run("catalog_dimensions")) == [
        ("aisle", 5, "dairy", None, 2),
        ("aisle", 5, "dairy", 9, 2),
        ("aisle", 6, "beer", 8, 1),
        ("department", 8, "alcohol", None, 1),
        ("department", 9, "chilled", None, 1),
        ("product", 10, "Milk", 5, 2),
        ("product", 10, "milk", 5, 2),
        ("product", 11, "ale", 6, 1),
        ("product", 12, None, None, 1),
    ]


def test_point_in_time_features(run):
    cold_start_features = (0, 0, 0, 0, None, 12, 0, 1, None, DEFAULT_TIP_RATE)
    features_after_first_order = (1, 2, 0, 1, 0.5, 9, 0, 1, None, 1.0)
    assert collect_sorted_rows(run("point_in_time_features_job")) == [
        (1, 1, *cold_start_features, 1),
        (2, 1, *features_after_first_order, 1),
        (3, 1, *features_after_first_order, 0),
        (4, 1, 3, 4, 2, 2, 0.5, 18, 1, 1, 16.5, 2 / 3, 1),
        (5, 1, 4, 5, 2, 2, 0.4, 9, 0, 1, 56.0, 0.75, None),
        (6, 2, *cold_start_features, 1),
        (7, 2, *cold_start_features, 0),
        (8, 3, *cold_start_features, None),
    ]


def test_square_root_trends(spark, tmp_path):
    # Weeks 0 and 4 have 1,200 orders each, with tip rates of 25% and 75%. Week 1 has one order.
    week_tip_pairs = (
        [(0, n < 300) for n in range(1200)]
        + [(4, n < 900) for n in range(1200)]
        + [(1, True)]
    )
    orders = [
        (n, 1, MONDAY + timedelta(weeks=week))
        for n, (week, _) in enumerate(week_tip_pairs)
    ]
    tips = [(n, tip) for n, (_, tip) in enumerate(week_tip_pairs)]
    folder = write_inputs(tmp_path, orders=orders, tips=tips)

    def approx_each(*values: float) -> list:
        return [pytest.approx(value) for value in values]

    assert collect_sorted_rows(QUERIES["weekly_trend_job"](spark, folder)) == [
        (date(2024, 1, 1), 1200, True, *approx_each(25, 25, 50, 1, 25)),
        (date(2024, 1, 8), 1, False, 100, None, None, None, None),
        (date(2024, 1, 29), 1200, True, *approx_each(75, 25, 50, 1, 75)),
    ]
    assert collect_sorted_rows(QUERIES["elapsed_week_trend_job"](spark, folder)) == [
        (0, 1200, 300, 25, True, *approx_each(25, 25, 25)),
        (1, 1, 1, 100, False, None, None, None),
        (4, 1200, 900, 75, True, *approx_each(25, 25, 75)),
    ]
